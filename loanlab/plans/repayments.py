"""When the loans' repayments fall due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators.dedup import deduplicate
from loanlab.operators.filters import drop_incomplete
from loanlab.sources.tables import loan_records

AMOUNTS = ["total_loan", "monthly_payment", "interest"]


def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Instalments of ``loans`` (``issue_date``, ``year_of_loan``, ``total_loan``, ``monthly_payment``, ``interest``;
    one row per loan) by calendar ``month``.

    A loan is repaid in equal monthly instalments, the first in the month after its issue; what an instalment
    leaves over after the month's interest lowers the balance. Per month: ``loans`` with an instalment, their
    ``outstanding`` balances before it, and what is ``due``, split into ``interest_due`` and ``principal_due``.
    Loans with a null or NaN amount, or a negative ``total_loan``, are left out.

    A balance is a linear function of the amount lent and the instalment, with factors that depend on the
    rate and the month alone. So loans of one issue month, term and rate are added up first, and only their sums
    are spread over the months: the number of rows made depends on the dates and rates in use, not on the loans.
    """
    rate, paid = F.col("interest") / 1200, F.col("number") - 1
    growth = F.expm1(paid * F.log1p(rate))  # of one unit over the instalments paid so far
    paid_back = F.when(rate == 0, paid).otherwise(growth / rate)  # by instalments of one unit, with their interest
    alike = (drop_incomplete(loans, AMOUNTS).where("total_loan >= 0 and year_of_loan > 0")
             .groupBy(F.trunc("issue_date", "month").alias("issued"), "year_of_loan", "interest")
             .agg(F.count("*").alias("loans"), F.sum("total_loan").alias("lent"), F.sum("monthly_payment").alias("due")))
    instalments = alike.select("*", F.explode(F.sequence(F.lit(1), 12 * F.col("year_of_loan"))).alias("number")).select(
        F.add_months("issued", F.col("number")).alias("month"), "loans", "due",
        (F.col("lent") * (1 + growth) - F.col("due") * paid_back).alias("outstanding"), rate.alias("rate"))
    return instalments.groupBy("month").agg(
        F.sum("loans").alias("loans"), F.sum("outstanding").alias("outstanding"), F.sum("due").alias("due"),
        F.sum(F.col("outstanding") * F.col("rate")).alias("interest_due"),
        F.sum(F.col("due") - F.col("outstanding") * F.col("rate")).alias("principal_due"))


def repayments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments, their interest and principal, and the outstanding debt of the loan table by month."""
    loans = loan_records(spark, data_dir).select("loan_id", "issue_date", "year_of_loan", *AMOUNTS)
    return repayment_schedule(deduplicate(loans, "loan_id"))


# --- the same result stated in SQL (DuckDB) ---------------------------------------------------

REPAYMENTS_BY_MONTH_SQL = """
WITH RECURSIVE loans AS (
  SELECT DISTINCT loan_id, issue_date, year_of_loan, total_loan, monthly_payment, interest FROM loan_records
  WHERE total_loan >= 0 AND NOT isnan(total_loan) AND NOT isnan(monthly_payment) AND NOT isnan(interest)),
instalments AS (
  SELECT loan_id, 1 AS number, 12 * year_of_loan AS last, date_trunc('month', issue_date) + INTERVAL 1 MONTH AS month,
         total_loan AS balance, monthly_payment AS due, interest / 1200 AS rate FROM loans WHERE year_of_loan > 0
  UNION ALL
  SELECT loan_id, number + 1, last, month + INTERVAL 1 MONTH, balance - (due - balance * rate), due, rate
  FROM instalments WHERE number < last)
SELECT CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS loans, sum(balance) AS outstanding, sum(due) AS due,
       sum(balance * rate) AS interest_due, sum(due - balance * rate) AS principal_due
FROM instalments GROUP BY month
"""
