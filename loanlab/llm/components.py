"""Connected components by alternating large-star and small-star steps.

Both steps only group and join links, so no task ever holds a component. Large-star hangs a
node's larger neighbours on the smallest node it knows, small-star does so with the smaller
ones; repeated in turn they leave one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return hung.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph given by ``links``, whose two columns are node ids.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node that is not
    its component's smallest. Null ids, loops and repeated links are ignored. The links of each
    round are written to the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == known:
            return links.toDF("node", "component")
        known = state
        links = _small_star(_large_star(links)).checkpoint()
