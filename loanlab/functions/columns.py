"""Built-in Column expressions (JVM-side, codegen friendly) used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenure_years(work_year: str | Column = "work_year") -> Column:
    """Employment tenure in whole years parsed from a label such as ``7 years`` or ``10+ years``.

    ``< 1 year`` is 0; otherwise the leading run of ASCII digits. Null, or a label that does not
    start with a digit (a leading space, ``n/a``), gives null.
    """
    c = _col(work_year)
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return (
        F.when(c == F.lit("< 1 year"), F.lit(0))
        .when(digits != F.lit(""), digits.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def total_money(
    year_of_loan: str | Column = "year_of_loan",
    monthly_payment: str | Column = "monthly_payment",
    total_loan: str | Column = "total_loan",
) -> Column:
    """Interest a loan costs: ``year_of_loan * 12 * monthly_payment - total_loan``.

    Evaluated left to right in double arithmetic with no rounding; null if any operand is null.
    """
    return (
        _col(year_of_loan).cast("double") * F.lit(12.0) * _col(monthly_payment)
        - _col(total_loan)
    )


def uniform(purpose: str, seed: int, key: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) decided by ``purpose``, ``seed`` and ``key``.

    The first 8 hex digits of ``md5('<purpose>:<seed>:<key>')`` over 2^32. It depends on the key
    alone, so it is the same whatever the partitioning or row order, and distinct purposes give
    independent draws.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def is_missing(c: str | Column, data_type: str) -> Column:
    """True when a value is null, or NaN for floating-point columns."""
    column = _col(c)
    if data_type in ("double", "float"):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def run_score(probability: str | Column = "probability",
              raw_prediction: str | Column = "raw_prediction") -> Column:
    """Default score of a scored row: P(default) when a probability exists, else the margin.

    Both vectors are stored as ``[for class 0, for class 1]`` arrays; element 1 is taken.
    """
    p = _col(probability)
    return F.when(p.isNotNull(), F.get(p, 1)).otherwise(F.get(_col(raw_prediction), 1))
