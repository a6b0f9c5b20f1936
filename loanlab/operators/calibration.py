"""Scores turned into probabilities by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.operators.ordering import attach_scalars, checkpoint_frame


def pool_firsts(pos: Sequence[int], neg: Sequence[int]) -> np.ndarray:
    """For each of some rows in order, the place of the first row that it is pooled with.

    A row joins the rows before it while their share of positives is no lower than its own. The shares are
    compared in whole numbers, so rounding never decides.
    """
    firsts, hits, misses = [], [], []
    for first, (p, n) in enumerate(zip(map(int, pos), map(int, neg), strict=True)):
        while firsts and hits[-1] * n >= p * misses[-1]:
            first, p, n = firsts.pop(), p + hits.pop(), n + misses.pop()
        firsts.append(first)
        hits.append(p)
        misses.append(n)
    return np.repeat(np.array(firsts, int), np.diff([*firsts, len(pos)]))


def calibrated_scores(scored: DataFrame, positive_share: DataFrame, group: str, label: str = "label",
                      score: str = "score") -> DataFrame:
    """Per ``group`` and distinct ``score``: ``n`` rows and the ``probability`` of label 1.

    The probability never falls as the score rises and fits the labels best by least squares. Rows are weighted
    so that a group's positives together weigh as much as ``positive_share`` says, a table of one row and one
    column; a group may have been scored on resampled rows. A group without positives or without others gets
    null. Rows whose score is null or NaN are left out.

    Weights keep the order of any two shares of positives, so pools are found on plain counts. Ranges
    of scores are pooled in parallel; rows pooled within a range stay together in the whole. One task then pools a
    group's pools. Their shares of positives rise within each range, and as fractions of whole numbers only
    some n^(2/3) such shares fit into a range of n rows, so that task gets far fewer rows than were scored.
    """
    counts = (scored.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(group, F.col(score).cast("double").alias("score"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = counts.repartitionByRange(ranges, group, "score").sortWithinPartitions(group, "score")

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            for _, rows in pd.concat(frames).groupby(group, sort=False, dropna=False):
                yield rows.assign(pool=rows["score"].to_numpy()[pool_firsts(rows["pos"], rows["neg"])])

    def pool_group(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        whole = pools.groupby(pool_firsts(pools["pos"], pools["neg"]))[["pos", "neg"]].transform("sum")
        both = pools["pos"].sum() > 0 and pools["neg"].sum() > 0
        return pd.DataFrame({group: pools[group], "pool": pools["pool"],
                             "hits": whole["pos"] / pools["pos"].sum() if both else None,
                             "misses": whole["neg"] / pools["neg"].sum() if both else None})

    name = counts.schema[group]
    # Range bounds are sampled, so the pools and the rows in them must come from one evaluation.
    rows = checkpoint_frame(ordered.mapInPandas(pool_range, T.StructType([*counts.schema, T.StructField("pool", T.DoubleType())])))
    pools = rows.groupBy(group, "pool").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).groupBy(group).applyInPandas(
        pool_group, T.StructType([name, *(T.StructField(c, T.DoubleType()) for c in ("pool", "hits", "misses"))]))
    share = positive_share.toDF("_share")
    hits, misses = F.col("_share") * F.col("hits"), (1 - F.col("_share")) * F.col("misses")
    return attach_scalars(rows.join(pools, [group, "pool"]), share).select(
        group, "score", (F.col("pos") + F.col("neg")).alias("n"), F.try_divide(hits, hits + misses).alias("probability"))
