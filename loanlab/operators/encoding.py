"""Category coding, feature vectors and the repeatable train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import uniform

# Largest dictionary joined by broadcast; larger ones are joined with a shuffle.
BROADCAST_DICTIONARY_ROWS = 1_000_000


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, label, code, n`` for every non-null label of ``cols``.

    Codes rank labels by row count, most frequent first, ties by label in code-point order;
    code 0 is the most frequent. All columns are counted in one shuffle; the ranking window
    per column holds one row per distinct label.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
            for c in cols
        ])).alias("p")
    ).select("p.*").filter(F.col("label").isNotNull())
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select(
        "column_name", "label", (F.row_number().over(w) - 1).cast("int").alias("code"),
        F.col("n").cast("long"),
    )


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_DICTIONARY_ROWS else df


def apply_dictionary(df: DataFrame, dictionary: DataFrame, cols: Sequence[str],
                     suffix: str = "_index") -> DataFrame:
    """Add ``<col><suffix>`` codes (doubles) from ``dictionary``; rows with a null or a label
    missing from the dictionary are dropped (inner joins).

    The dictionary is counted first and broadcast only when it is small enough; it is cached
    so the count and the joins share one computation of it.
    """
    dictionary = dictionary.select("column_name", "label", "code").persist()
    rows = dictionary.count()
    if rows <= BROADCAST_DICTIONARY_ROWS:
        dictionary = dictionary.coalesce(1)  # else each join would read every partition of the shuffle, most of them empty
    out = df
    for c in cols:
        codes = dictionary.filter(F.col("column_name") == F.lit(c)).select(
            F.col("label").alias(f"_label_{c}"), F.col("code").cast("double").alias(f"{c}{suffix}")
        )
        out = out.join(
            _maybe_broadcast(codes, rows), out[c] == codes[f"_label_{c}"], "inner"
        ).drop(f"_label_{c}")
    return out


def feature_array(cols: Sequence[str]) -> F.Column:
    """The named columns as one ``array<double>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assign_split(df: DataFrame, key: str, train: float = 0.8, seed: int = 42,
                 split_col: str = "split") -> DataFrame:
    """Add ``split`` = ``train`` or ``test`` from a hash of ``key`` and ``seed``.

    The same key always falls on the same side, whatever the partitioning or row order, so
    copies of a record share a side and reruns are repeatable.
    """
    u = uniform("split", seed, F.col(key))
    return df.withColumn(split_col, F.when(u < F.lit(train), F.lit("train")).otherwise(F.lit("test")))
