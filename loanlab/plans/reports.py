"""The descriptive loan reports: each computes a table and writes it in its file format.

* industry ranking from the industry text file (tab-separated counts, most frequent first)
* the industry column exported as a text file, the ranking's input
* loan-amount histogram in bins of 1,000 (``((lo,hi),n)`` lines)
* employer-type shares (``key, share`` lines)
* per-loan total interest (CSV ``user_id,total_money``)
* borrowers employed more than five years (CSV ``user_id,censor_status,work_year``)
* the deduplicated loan table (Parquet), and one entry point running four reports together
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import total_money
from loanlab.operators.dedup import deduplicate
from loanlab.operators.filters import project_columns, tenure_filter
from loanlab.operators.profiling import (
    category_share,
    frequency_ranking,
    histogram_fixed_width,
)
from loanlab.session import fresh_output
from loanlab.sources import sinks
from loanlab.sources.files import text_scan
from loanlab.sources.tables import industry_lines, loan_records


# --- building blocks over a loan DataFrame -------------------------------------------------

def industry_ranking(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Records per line value, ranked: ``position, industry, n``. Values are opaque keys."""
    ranked = frequency_ranking(lines.select(F.col(value_col).alias("industry")), "industry")
    return ranked.select(F.col("position").cast("int"), "industry", F.col("n").cast("long"))


def loan_histogram(loans: DataFrame, width: int = 1000) -> DataFrame:
    return histogram_fixed_width(loans, "total_loan", width).select(
        F.col("bin_lo").cast("long"), F.col("bin_hi").cast("long"), F.col("n").cast("long")
    )


def employer_shares(loans: DataFrame) -> DataFrame:
    return category_share(loans, "employer_type").select(
        "employer_type", F.col("n").cast("long"), "share"
    )


def loan_interest(loans: DataFrame) -> DataFrame:
    """One row per loan row: ``user_id`` and ``total_money``, the interest it costs."""
    return loans.select("user_id", total_money().alias("total_money"))


def long_tenure(loans: DataFrame, over_years: int = 5) -> DataFrame:
    return project_columns(tenure_filter(loans, over_years), keep=["user_id", "censor_status", "work_year"])


# --- jobs ------------------------------------------------------------------------------------

def deduplicated_loan_records(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the loan table with each loan once; a rerun replaces the output whole."""
    out = out_dir or fresh_output(spark, "deduplicated_loan_records")
    loans = loan_records(spark, data_dir)
    deduplicate(loans, "loan_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def industry_rank_report(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Rank the records of the industry text file and write ``industry<TAB>n`` lines in rank
    order. Refuses to write into an existing folder."""
    out = out_dir or fresh_output(spark, "industry_rank_report")
    lines = industry_lines(spark, data_dir).select(F.col("line").alias("value"))
    ranked = industry_ranking(lines)
    sinks.count_tsv_sink(ranked, "industry", out)
    return ranked


def industry_lines_export(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the industry column of the loan table as a headerless text folder, one value per
    line (null as an empty line), and return what was written."""
    out = out_dir or fresh_output(spark, "industry_lines_export")
    sinks.column_text_sink(loan_records(spark, data_dir), "industry", out)
    return spark.read.text(out)


def rank_text_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Rank the lines of any plain text under ``folder`` and write ``line<TAB>n`` in rank order to ``out_dir``.

    Each line is one record, taken whole. Refuses to write into an existing folder.
    """
    ranked = industry_ranking(text_scan(spark, folder))
    sinks.count_tsv_sink(ranked, "industry", out_dir)
    return ranked


def industry_count_main_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The industry count end to end: write the loan table's industries as plain text, then rank what lies there.

    ``out_dir`` gets the folders ``industries`` and ``ranking``.
    """
    out = out_dir or fresh_output(spark, "industry_count_main_run")
    sinks.column_text_sink(loan_records(spark, data_dir), "industry", f"{out}/industries")
    return rank_text_folder(spark, f"{out}/industries", f"{out}/ranking")


def loan_amount_histogram_report(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output(spark, "loan_amount_histogram_report")
    hist = loan_histogram(loan_records(spark, data_dir))
    sinks.histogram_text_sink(hist, out)
    return hist


def employer_share_report(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output(spark, "employer_share_report")
    shares = employer_shares(loan_records(spark, data_dir))
    sinks.share_text_sink(shares, "employer_type", out)
    return shares


def loan_interest_report(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output(spark, "loan_interest_report")
    rows = loan_interest(loan_records(spark, data_dir))
    sinks.csv_sink(rows, out)
    return rows


def long_tenure_report(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output(spark, "long_tenure_report")
    rows = long_tenure(loan_records(spark, data_dir))
    sinks.csv_sink(rows, out)
    return rows


def statistics_main_run(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Run the histogram, employer-share, interest and long-tenure reports over one read of the
    loan table. Each output folder is replaced whole, so a rerun after a stop or a success
    leaves exactly one copy of each report."""
    out = (out_dir or fresh_output(spark, "statistics_main_run")).rstrip("/")
    loans = loan_records(spark, data_dir)
    reports = {
        "loan_histogram": (loan_histogram(loans), sinks.histogram_text_sink),
        "employer_share": (employer_shares(loans),
                           lambda df, p, mode: sinks.share_text_sink(df, "employer_type", p, mode=mode)),
        "loan_interest": (loan_interest(loans), sinks.csv_sink),
        "long_tenure": (long_tenure(loans), sinks.csv_sink),
    }
    for name, (df, write) in reports.items():
        write(df, f"{out}/{name}", mode="overwrite")
    counted = []
    for name in reports:
        path = f"{out}/{name}"
        written = (spark.read.option("header", "true").csv(path)
                   if name in ("loan_interest", "long_tenure") else spark.read.text(path))
        counted.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("output_name"), "rows_written"))
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result


# --- the same results stated in SQL (DuckDB, tables registered as views by name) ---------------------------

INDUSTRY_RANK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, industry) AS INTEGER) AS position, industry, n
FROM (SELECT line AS industry, CAST(count(*) AS BIGINT) AS n FROM industry_lines GROUP BY line)
"""

INDUSTRY_LINES_EXPORT_SQL = """
SELECT coalesce(industry, '') AS value FROM loan_records
"""

LOAN_HISTOGRAM_SQL = """
WITH kept AS (
  SELECT CAST(floor(total_loan / 1000) AS BIGINT) AS b FROM loan_records
  WHERE total_loan IS NOT NULL AND NOT isnan(total_loan) AND total_loan >= 0
), bins AS (SELECT unnest(range(0, (SELECT max(b) FROM kept) + 1)) AS b WHERE (SELECT count(*) FROM kept) > 0)
SELECT CAST(bins.b * 1000 AS BIGINT) AS bin_lo, CAST(bins.b * 1000 + 1000 AS BIGINT) AS bin_hi,
       CAST(count(kept.b) AS BIGINT) AS n
FROM bins LEFT JOIN kept ON bins.b = kept.b GROUP BY bins.b
"""

EMPLOYER_SHARE_SQL = """
SELECT employer_type, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM loan_records)::DOUBLE AS share
FROM loan_records GROUP BY employer_type
"""

LOAN_INTEREST_SQL = """
SELECT user_id, year_of_loan * 12 * monthly_payment - total_loan AS total_money FROM loan_records
"""

LONG_TENURE_SQL = """
SELECT user_id, censor_status, work_year FROM loan_records
WHERE (CASE WHEN work_year = '< 1 year' THEN 0
            WHEN regexp_extract(work_year, '^([0-9]+)', 1) <> ''
            THEN TRY_CAST(regexp_extract(work_year, '^([0-9]+)', 1) AS INTEGER) END) > 5
"""

DEDUPLICATED_LOAN_RECORDS_SQL = """
SELECT DISTINCT * FROM loan_records
"""

STATISTICS_MAIN_RUN_SQL = f"""
SELECT 'loan_histogram' AS output_name, CAST(count(*) AS BIGINT) AS rows_written FROM ({LOAN_HISTOGRAM_SQL})
UNION ALL SELECT 'employer_share', CAST(count(*) AS BIGINT) FROM ({EMPLOYER_SHARE_SQL})
UNION ALL SELECT 'loan_interest', CAST(count(*) AS BIGINT) FROM loan_records
UNION ALL SELECT 'long_tenure', CAST(count(*) AS BIGINT) FROM ({LONG_TENURE_SQL})
"""

INDUSTRY_COUNT_MAIN_RUN_SQL = """
WITH counts AS (SELECT coalesce(industry, '') AS industry, count(*) AS n FROM loan_records GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, industry) AS INTEGER) AS position, industry, CAST(n AS BIGINT) AS n FROM counts
"""
