"""How far the distribution of each column has moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.functions.columns import is_missing
from loanlab.operators.ordering import checkpoint_frame, running_totals


def _counted(old: DataFrame, new: DataFrame, numeric: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """How many rows of both tables have each value: ``feature, number, label, in_old, in_new``.

    Missing values are counted under two nulls. Each table is read once for all its columns.
    """
    def values(df: DataFrame, is_old: int) -> DataFrame:
        types = dict(df.dtypes)
        cells = [F.struct(F.lit(c).alias("feature"), *[
            (F.when(~is_missing(c, types[c]), F.col(c)) if c in cols else F.lit(None)).cast(kind).alias(name)
            for name, kind, cols in (("number", "double", numeric), ("label", "string", labels))]) for c in [*numeric, *labels]]
        return df.select(F.inline(F.array(*cells))).groupBy("feature", "number", "label").agg(F.count("*").alias("n")).select(
            "feature", "number", "label", *[(F.col("n") if side == is_old else F.lit(0)).cast("long").alias(name)
                                            for name, side in (("in_old", 1), ("in_new", 0))])

    return values(old, 1).unionByName(values(new, 0)).groupBy("feature", "number", "label").agg(
        F.sum("in_old").alias("in_old"), F.sum("in_new").alias("in_new"))


def _shares(old: str, new: str) -> tuple[Column, Column]:
    """Shares of both tables' present values; null where a table has none."""
    return F.try_divide(F.col(old), F.col("all_old")), F.try_divide(F.col(new), F.col("all_new"))


def _with_totals(counts: DataFrame) -> DataFrame:
    """Add each column's number of present values per table: one row per column, so small enough to broadcast."""
    totals = counts.groupBy("feature").agg(F.sum("in_old").alias("all_old"), F.sum("in_new").alias("all_new"))
    return counts.join(F.broadcast(totals), "feature")


def _numeric_distances(counts: DataFrame) -> DataFrame:
    """``feature, distance``: the largest difference between the two cumulative distributions.

    Both distributions are summed along the same ranges of values, so no column is sorted in one task.
    Null where a table has no value; columns without any are left out.
    """
    both = running_totals(counts.where("number is not null"), ["feature"], "number", ["in_old", "in_new"])
    a, b = _shares("cum_in_old", "cum_in_new")
    return _with_totals(both).groupBy("feature").agg(F.max(F.abs(a - b)).alias("distance"))


def _label_distances(counts: DataFrame) -> DataFrame:
    """``feature, distance``: half the summed differences between the labels' shares, labels taken as stored."""
    a, b = _shares("in_old", "in_new")
    return _with_totals(counts.where("label is not null")).groupBy("feature").agg((F.sum(F.abs(a - b)) / 2).alias("distance"))


def _missing_shares(counts: DataFrame) -> DataFrame:
    """``feature, missing_old, missing_new``: the shares of rows where it is null or NaN; null without rows."""
    missing = F.col("number").isNull() & F.col("label").isNull()
    return counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(missing, F.col(f"in_{side}")).otherwise(0)), F.sum(f"in_{side}")).alias(f"missing_{side}")
        for side in ("old", "new")])


def drift(old: DataFrame, new: DataFrame, numeric: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """One row per column: its missing shares in both tables and the distance of its present values, 0 to 1."""
    counts = checkpoint_frame(_counted(old, new, numeric, labels))
    features = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, [*numeric, *labels]))).alias("feature"))
    return (features.join(_missing_shares(counts), "feature", "left")
            .join(_numeric_distances(counts).unionByName(_label_distances(counts)), "feature", "left")
            .select("feature", "missing_old", "missing_new", "distance"))
