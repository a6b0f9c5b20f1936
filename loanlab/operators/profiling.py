"""Counting, ranking, shares, histograms and column profiles.

Every aggregate is a ``groupBy`` or a global ``agg``: Spark runs a partial aggregate in each
map task and only the partial results cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import is_missing
from loanlab.operators.ordering import attach_scalars, positions

#: Histogram bins that one row makes.
BINS_AT_ONCE = 10_000


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct value of ``col``; null is one value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows, nulls included, as ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def frequency_ranking(df: DataFrame, col: str, count_col: str = "n",
                      position_col: str = "position") -> DataFrame:
    """Every value of ``col`` with its count and its rank: most frequent first, ties by value
    in code-point order, null after non-null values on ties."""
    counts = value_counts(df, col, count_col)
    return positions(
        counts, [F.col(count_col).desc(), F.col(col).asc_nulls_last()], position_col
    ).select(F.col(position_col).cast("int"), col, count_col)


def sorted_distinct(df: DataFrame, col: str, position_col: str = "position") -> DataFrame:
    """Distinct values of ``col`` in ascending code-point order, null last, numbered 1..k."""
    distinct = df.select(col).distinct()
    return positions(distinct, [F.col(col).asc_nulls_last()], position_col).select(
        F.col(position_col).cast("int"), col
    )


def category_share(df: DataFrame, col: str, count_col: str = "n",
                   share_col: str = "share") -> DataFrame:
    """Rows per value of ``col`` and their fraction of all rows."""
    counts = value_counts(df, col, count_col)
    return attach_scalars(counts, row_count(df).withColumnRenamed("n", "_total")).select(
        col, count_col, (F.col(count_col) / F.col("_total")).alias(share_col)
    )


def grouped_share(df: DataFrame, group_cols: Sequence[str], key: str,
                  count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Rows per (group, key) and their fraction of the group's rows."""
    counts = df.groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias(count_col))
    within = Window.partitionBy(*group_cols)
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(within))


def _kept_amounts(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(0))


def histogram_fixed_width(df: DataFrame, col: str, width: int = 1000,
                          group_cols: Sequence[str] = (),
                          extra_aggs: Sequence[Column] = (),
                          extra_fill: dict | None = None) -> DataFrame:
    """Counts in bins ``[width*i, width*(i+1))`` from 0 to the bin holding the largest value,
    empty bins included with 0. Null, NaN and negative values are skipped; no kept value gives
    no rows. With ``group_cols`` each group gets its own range of bins.

    The top bin is read from the aggregated counts, so the data is scanned once.
    """
    kept = df.filter(_kept_amounts(df, col)).withColumn(
        "_bin", F.floor(F.col(col) / F.lit(float(width))).cast("long")
    )
    counts = kept.groupBy(*group_cols, "_bin").agg(
        F.count(F.lit(1)).alias("n"), *extra_aggs
    )
    value_cols = [c for c in counts.columns if c not in (*group_cols, "_bin")]
    tops = counts.groupBy(*group_cols).agg(F.max("_bin").alias("_top"))
    # Bins are made a stretch at a time, and stretches are dealt to all tasks: one huge value makes many.
    stretches = tops.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], "_top",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_top"), F.lit(BINS_AT_ONCE).cast("long"))).alias("_from"),
    ).repartition("_from")
    bins = stretches.select(
        *[f"_g{i}" for i in range(len(group_cols))],
        F.explode(F.sequence("_from", F.least("_top", F.col("_from") + BINS_AT_ONCE - 1))).alias("_b"),
    )
    # Null group keys must meet their counts, so join with null-safe equality.
    cond = [bins["_b"] == counts["_bin"]] + [
        bins[f"_g{i}"].eqNullSafe(counts[g]) for i, g in enumerate(group_cols)
    ]
    joined = bins.join(counts, cond, "left")
    fill = {"n": 0, **(extra_fill or {})}
    return joined.select(
        *[F.col(f"_g{i}").alias(g) for i, g in enumerate(group_cols)],
        (F.col("_b") * width).alias("bin_lo"),
        ((F.col("_b") + 1) * width).alias("bin_hi"),
        *[
            (F.coalesce(F.col(c), F.lit(fill[c])) if c in fill else F.col(c)).alias(c)
            for c in value_cols
        ],
    )


def histogram_edges(df: DataFrame, col: str, edges: Sequence) -> DataFrame:
    """Counts in bins between consecutive sorted ``edges``: ``[e_i, e_i+1)``, except the last,
    which also holds its upper edge. Values outside the edges, null and NaN are skipped; empty
    bins are kept. Works for numeric and for string edges (compared in code-point order).
    """
    edges = list(edges)
    if len(edges) < 2:
        spark = df.sparkSession
        return spark.createDataFrame([], "bin_lo string, bin_hi string, n bigint")
    c = F.col(col)
    numeric = not isinstance(edges[0], str)
    lits = [F.lit(e) for e in edges]
    index = None
    last = len(edges) - 2
    for i in range(len(edges) - 1):
        upper_ok = (c <= lits[i + 1]) if i == last else (c < lits[i + 1])
        cond = (c >= lits[i]) & upper_ok
        index = F.when(cond, F.lit(i)) if index is None else index.when(cond, F.lit(i))
    valid = c.isNotNull()
    if numeric:
        valid = valid & ~F.isnan(c)
    counts = (
        df.filter(valid).select(index.alias("_bin")).filter(F.col("_bin").isNotNull())
        .groupBy("_bin").agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    edge_type = "double" if numeric else "string"
    bins = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
        f"_bin int, bin_lo {edge_type}, bin_hi {edge_type}",
    )
    # ``bins`` has one row per edge pair given by the caller.
    return (
        F.broadcast(bins).join(counts, "_bin", "left")
        .select("bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_bin")
        .orderBy("_bin").drop("_bin")
    )


def string_edge_histogram(df: DataFrame, col: str) -> DataFrame:
    """Bin ``col`` on its own sorted distinct non-null values as text edges.

    With edges ``e_1 < ... < e_k`` the bins are ``[e_i, e_i+1)`` and a closed last bin
    ``[e_k-1, e_k]``, so the two greatest values share a bin. Each value is counted once, in
    the bin whose edges bound it; the edges come from a distributed ``distinct`` and the
    counts are joined on the value's edge position.
    """
    c = F.col(col)
    counts = df.filter(c.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = positions(counts, [c.asc()], "_pos")
    # Each distinct value is its own edge; the greatest value joins the bin below it.
    with_k = attach_scalars(ranked, counts.agg(F.count(F.lit(1)).cast("int").alias("_k")))
    binned = with_k.withColumn(
        "_bin", F.when(F.col("_pos") == F.col("_k"), F.col("_k") - 1).otherwise(F.col("_pos"))
    )
    hi = with_k.select(F.col("_pos").alias("_hi_pos"), F.col(col).alias("bin_hi"))
    sums = binned.filter(F.col("_k") >= 2).groupBy("_bin").agg(
        F.sum("_n").alias("n"),
        F.min(F.when(F.col("_pos") == F.col("_bin"), c)).alias("bin_lo"),
    )
    return (
        sums.join(hi, hi["_hi_pos"] == sums["_bin"] + 1)
        .select("bin_lo", "bin_hi", F.col("n").cast("long").alias("n"))
    )


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, rows whose value is null (or NaN for floating point), as
    ``column_name, n_missing``. One aggregation pass, then an unpivot."""
    types = dict(df.dtypes)
    cols = list(cols or df.columns)
    aggs = [F.count_if(is_missing(c, types[c])).alias(c) for c in cols]
    wide = df.agg(*aggs)
    return wide.unpivot([], cols, "column_name", "n_missing")


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``n_rows``, ``n_missing`` (null, or NaN for doubles) and ``n_distinct``
    (exact distinct non-missing values).

    The columns are stacked into ``(column_name, value)`` pairs with the value rendered to a
    type-preserving text form, so one distinct-then-count covers all columns in a single
    shuffle of distinct pairs, which a map-side partial aggregate has already shrunk.
    """
    types = dict(df.dtypes)
    cols = list(cols or df.columns)
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    missing = missing_counts(df, cols)

    def text(c: str) -> Column:
        col = F.col(c)
        if types[c] in ("double", "float"):
            # Doubles compare by value: -0.0 and 0.0 are one value.
            col = F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)
            return F.when(~F.isnan(col), col.cast("string"))
        return col.cast("string")

    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(missing, "column_name", "left")
        .join(distinct, "column_name", "left")
        .transform(lambda t: attach_scalars(t, n_rows))
        .select(
            "column_name", "n_rows",
            F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        )
    )


def stacked_counts(df: DataFrame, cols: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Rows per (column, value as text) for several columns in one shuffle; null is a value."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
        ).alias("p"),
        *[c for c in df.columns if c not in cols],
    ).select("p.column_name", "p.value", *[c for c in df.columns if c not in cols])
    return stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), *extra_aggs
    )
