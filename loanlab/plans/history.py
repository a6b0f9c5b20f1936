"""What each borrower had borrowed, and defaulted on, before a loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.operators.dedup import deduplicate
from loanlab.sources.tables import loan_records


def earlier_loans(loans: DataFrame) -> DataFrame:
    """``loans`` (``loan_id``, ``user_id``, ``issue_date``, ``is_default``; one row per loan) with the
    borrower's loans of strictly earlier dates: ``earlier_loans``, ``earlier_defaults`` and
    ``previous_issue_date``, the latest of their dates.

    Loans are added up per borrower and date before any ordering, so a window holds one row per date
    however many loans a pooled account has. Adaptive execution splits such an account's rows where the
    sums are joined back. Loans without a borrower or a date have no earlier ones.
    """
    dates = loans.groupBy("user_id", "issue_date").agg(
        F.count("*").alias("_loans"), F.count_if(F.col("is_default") == 1).alias("_defaults"))
    before = Window.partitionBy("user_id").orderBy("issue_date")
    upto = before.rowsBetween(Window.unboundedPreceding, -1)
    history = dates.where("user_id is not null and issue_date is not null").select(
        "user_id", "issue_date", F.sum("_loans").over(upto).alias("earlier_loans"), F.sum("_defaults").over(upto).alias("earlier_defaults"),
        F.lag("issue_date").over(before).alias("previous_issue_date"))
    return loans.join(history, ["user_id", "issue_date"], "left").fillna(0, ["earlier_loans", "earlier_defaults"])


def borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan once, with what its borrower had borrowed and defaulted on before its issue date."""
    loans = loan_records(spark, data_dir).select("loan_id", "user_id", "issue_date", "is_default")
    return earlier_loans(deduplicate(loans, "loan_id")).select(
        "loan_id", "user_id", "issue_date", "earlier_loans", "earlier_defaults", "previous_issue_date")


# --- the same result stated in SQL (DuckDB) ---------------------------------------------------

BORROWER_HISTORY_SQL = """
WITH loans AS (SELECT DISTINCT loan_id, user_id, issue_date, is_default FROM loan_records)
SELECT loan_id, user_id, issue_date,
  CAST(count(*) OVER earlier AS BIGINT) AS earlier_loans,
  CAST(count(*) FILTER (WHERE is_default = 1) OVER earlier AS BIGINT) AS earlier_defaults,
  CAST(max(issue_date) OVER earlier AS DATE) AS previous_issue_date
FROM loans
WINDOW earlier AS (PARTITION BY user_id ORDER BY issue_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
