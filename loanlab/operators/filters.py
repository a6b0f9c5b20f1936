"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.functions.columns import is_missing, tenure_years


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> DataFrame:
    """Keep or drop columns by name; duplicate rows stay."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def equality_filter(df: DataFrame, **values) -> DataFrame:
    """Rows where every ``column == literal`` holds. A null never matches; strings compare
    exactly. Plain comparisons are pushed into the Parquet scan."""
    if not values:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()])
    return df.filter(F.coalesce(cond, F.lit(False)))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``, or a NaN in a floating-point one.

    Empty or blank strings count as present. No imputation.
    """
    types = dict(df.dtypes)
    missing = reduce(lambda a, b: a | b, [is_missing(c, types[c]) for c in cols])
    return df.filter(~missing)


def tenure_filter(df: DataFrame, over_years: int = 5, work_year: str = "work_year") -> DataFrame:
    """Rows whose tenure parsed from ``work_year`` is greater than ``over_years``."""
    return df.filter(tenure_years(work_year) > F.lit(over_years))
