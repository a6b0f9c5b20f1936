"""Exploratory loan analysis: rankings, counts, shares, histograms, profiles and rates.

All jobs read the loan table as stored, every row counted (repeated deliveries included)
unless a job says it counts each loan once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import tenure_years, total_money
from loanlab.operators.dedup import deduplicate, repeated_records
from loanlab.operators.filters import drop_incomplete, tenure_filter
from loanlab.operators.profiling import (
    category_share,
    column_profile,
    frequency_ranking,
    grouped_share,
    histogram_edges,
    histogram_fixed_width,
    missing_counts,
    sorted_distinct,
    stacked_counts,
    string_edge_histogram,
)
from loanlab.schema import CATEGORY_COLUMNS, LABEL, LOAN_COLUMNS, NUMERIC_FEATURES
from loanlab.sources.tables import loan_records

# Bin edges of the custom loan-amount histogram.
LOAN_AMOUNT_EDGES = [0.0, 1000.0, 5000.0, 10000.0, 20000.0, 30000.0, 41000.0]

# Probabilities of the quartile and decile report.
QUANTILE_PROBABILITIES = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]

# Inputs a loan must have, none missing, before it is used for modelling.
MODEL_INPUTS = CATEGORY_COLUMNS + NUMERIC_FEATURES + [LABEL]


def industry_rank_from_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries ranked by loan count straight from the loan table; null is one value."""
    ranked = frequency_ranking(loan_records(spark, data_dir), "industry")
    return ranked.select(F.col("position").cast("int"), "industry", F.col("n").cast("long"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per value of each categorical column, in one shuffle for all six columns."""
    loans = loan_records(spark, data_dir).select(*CATEGORY_COLUMNS)
    return stacked_counts(loans, CATEGORY_COLUMNS).select(
        "column_name", "value", F.col("n").cast("long")
    )


def employer_types_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_distinct(loan_records(spark, data_dir), "employer_type").select(
        F.col("position").cast("int"), "employer_type"
    )


def loan_histogram_custom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_edges(loan_records(spark, data_dir), "total_loan", LOAN_AMOUNT_EDGES)


def employer_string_edge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer types binned on their own sorted distinct values as text edges."""
    return string_edge_histogram(loan_records(spark, data_dir), "employer_type")


def tenure_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage status among borrowers employed more than five years: counts and shares."""
    kept = tenure_filter(loan_records(spark, data_dir), 5)
    return category_share(kept, "censor_status").select(
        "censor_status", F.col("n").cast("long"), "share"
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_counts(loan_records(spark, data_dir)).select(
        "column_name", F.col("n_missing").cast("long")
    )


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(loan_records(spark, data_dir))


def repeated_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_records(loan_records(spark, data_dir), "loan_id")


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per value of each categorical column."""
    loans = loan_records(spark, data_dir).select(*CATEGORY_COLUMNS, LABEL)
    counts = stacked_counts(
        loans, CATEGORY_COLUMNS, [F.count_if(F.col(LABEL) == 1).alias("defaults")]
    )
    return counts.select(
        "column_name", "value", F.col("n").cast("long").alias("loans"),
        F.col("defaults").cast("long"), (F.col("defaults") / F.col("n")).alias("default_rate"),
    )


def default_rate_by_loan_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per loan-amount bin of 1,000; empty bins have a null rate."""
    hist = histogram_fixed_width(
        loan_records(spark, data_dir), "total_loan", 1000,
        extra_aggs=[F.count_if(F.col(LABEL) == 1).alias("defaults")],
        extra_fill={"defaults": 0},
    )
    return hist.select(
        F.col("bin_lo").cast("long"), F.col("bin_hi").cast("long"),
        F.col("n").cast("long").alias("loans"), F.col("defaults").cast("long"),
        F.try_divide(F.col("defaults").cast("double"), F.col("n")).alias("default_rate"),
    )


def user_interest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total interest per borrower over their distinct loans."""
    loans = deduplicate(
        loan_records(spark, data_dir).select(
            "loan_id", "user_id", "year_of_loan", "monthly_payment", "total_loan"
        ),
        "loan_id",
    ).select("user_id", total_money().alias("interest"))
    return loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("interest").alias("priced"),
        F.sum("interest").alias("total_money"),
    )


def industry_rank_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries ranked by loans within each issue year; the window per year holds one row
    per distinct industry of that year."""
    loans = loan_records(spark, data_dir).select(
        F.year("issue_date").alias("issue_year"), "industry"
    )
    counts = loans.groupBy("issue_year", "industry").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("issue_year").orderBy(F.col("n").desc(), F.col("industry").asc_nulls_last())
    return counts.select(
        F.col("issue_year").cast("int"), F.row_number().over(w).cast("int").alias("position"),
        "industry", F.col("n").cast("long"),
    )


def employer_share_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = loan_records(spark, data_dir).select("industry", "employer_type")
    return grouped_share(loans, ["industry"], "employer_type").select(
        "industry", "employer_type", F.col("n").cast("long"), "share"
    )


def tenure_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = loan_records(spark, data_dir).select(tenure_years().alias("tenure_years"))
    return category_share(loans, "tenure_years").select(
        "tenure_years", F.col("n").cast("long"), "share"
    )


def loan_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = histogram_fixed_width(loan_records(spark, data_dir), "total_loan", 1000, ["class"])
    return hist.select(
        "class", F.col("bin_lo").cast("long"), F.col("bin_hi").cast("long"),
        F.col("n").cast("long"),
    )


def complete_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with every model input present (no null, no NaN); repeated rows kept."""
    return drop_incomplete(loan_records(spark, data_dir), MODEL_INPUTS).select(
        "loan_id", "user_id", LABEL
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct borrowers per employer type with mergeable HLL sketches.

    Sketches are built per map task and merged, so no per-user state crosses the shuffle. At
    ``lgConfigK = 14`` the relative standard error is under 1%, and small groups are counted
    exactly while the sketch is still in its list mode.
    """
    loans = loan_records(spark, data_dir).select("employer_type", "user_id")
    return loans.groupBy("employer_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("long").alias("users")
    )


def approx_loan_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and deciles of loan amounts from one ``percentile_approx`` pass with rank
    error at most 1/10,000 of the kept count; null and NaN amounts are skipped. Without
    any other amount, the values are null."""
    amount = F.col("total_loan")
    kept = loan_records(spark, data_dir).filter(amount.isNotNull() & ~F.isnan(amount))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    values = kept.agg(F.percentile_approx(amount, probs, 10000).alias("v"))
    return values.select(F.posexplode(probs).alias("i", "p"), "v").select(
        "p", F.get("v", F.col("i")).cast("double").alias("value"))


# --- the same results stated in SQL (DuckDB) ----------------------------------------------------------------

_TENURE_SQL = """(CASE WHEN work_year = '< 1 year' THEN 0
            WHEN regexp_extract(work_year, '^([0-9]+)', 1) <> ''
            THEN TRY_CAST(regexp_extract(work_year, '^([0-9]+)', 1) AS INTEGER) END)"""

INDUSTRY_RANK_FROM_LOANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, industry NULLS LAST) AS INTEGER) AS position,
       industry, n
FROM (SELECT industry, CAST(count(*) AS BIGINT) AS n FROM loan_records GROUP BY industry)
"""

CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM loan_records GROUP BY \"{c}\""
    for c in CATEGORY_COLUMNS
)

EMPLOYER_TYPES_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY employer_type NULLS LAST) AS INTEGER) AS position,
       employer_type
FROM (SELECT DISTINCT employer_type FROM loan_records)
"""

LOAN_HISTOGRAM_CUSTOM_EDGES_SQL = """
WITH edges(i, lo, hi) AS (VALUES (0, 0.0, 1000.0), (1, 1000.0, 5000.0), (2, 5000.0, 10000.0),
  (3, 10000.0, 20000.0), (4, 20000.0, 30000.0), (5, 30000.0, 41000.0))
SELECT CAST(lo AS DOUBLE) AS bin_lo, CAST(hi AS DOUBLE) AS bin_hi,
       CAST(count(l.total_loan) AS BIGINT) AS n
FROM edges LEFT JOIN loan_records l
  ON l.total_loan >= lo AND (l.total_loan < hi OR (i = 5 AND l.total_loan <= hi))
     AND NOT isnan(l.total_loan)
GROUP BY i, lo, hi
"""

STRING_EDGE_HISTOGRAM_SQL = """
WITH e AS (SELECT employer_type AS v, row_number() OVER (ORDER BY employer_type) AS i
           FROM (SELECT DISTINCT employer_type FROM loan_records WHERE employer_type IS NOT NULL)),
k AS (SELECT max(i) AS k FROM e),
bins AS (SELECT a.i, a.v AS lo, b.v AS hi FROM e a JOIN e b ON b.i = a.i + 1)
SELECT lo AS bin_lo, hi AS bin_hi, CAST(count(l.employer_type) AS BIGINT) AS n
FROM bins CROSS JOIN k LEFT JOIN loan_records l
  ON l.employer_type >= lo AND (l.employer_type < hi OR (bins.i = k.k - 1 AND l.employer_type <= hi))
GROUP BY bins.i, lo, hi
"""

TENURE_STATUS_SHARE_SQL = f"""
WITH kept AS (SELECT censor_status FROM loan_records WHERE {_TENURE_SQL} > 5)
SELECT censor_status, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM kept)::DOUBLE AS share
FROM kept GROUP BY censor_status
"""

DEFAULT_RATE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS loans, "
    f"CAST(count(*) FILTER (WHERE is_default = 1) AS BIGINT) AS defaults, "
    f"count(*) FILTER (WHERE is_default = 1) / count(*)::DOUBLE AS default_rate "
    f"FROM loan_records GROUP BY \"{c}\""
    for c in CATEGORY_COLUMNS
)

DEFAULT_RATE_BY_LOAN_BIN_SQL = """
WITH kept AS (
  SELECT CAST(floor(total_loan / 1000) AS BIGINT) AS b, is_default FROM loan_records
  WHERE total_loan IS NOT NULL AND NOT isnan(total_loan) AND total_loan >= 0
), bins AS (SELECT unnest(range(0, (SELECT max(b) FROM kept) + 1)) AS b WHERE (SELECT count(*) FROM kept) > 0)
SELECT CAST(bins.b * 1000 AS BIGINT) AS bin_lo, CAST(bins.b * 1000 + 1000 AS BIGINT) AS bin_hi,
       CAST(count(kept.b) AS BIGINT) AS loans,
       CAST(count(kept.b) FILTER (WHERE kept.is_default = 1) AS BIGINT) AS defaults,
       CASE WHEN count(kept.b) > 0
            THEN count(kept.b) FILTER (WHERE kept.is_default = 1) / count(kept.b)::DOUBLE END
         AS default_rate
FROM bins LEFT JOIN kept ON bins.b = kept.b GROUP BY bins.b
"""

USER_INTEREST_TOTAL_SQL = """
WITH loans AS (SELECT DISTINCT ON (loan_id) loan_id, user_id,
                 year_of_loan * 12 * monthly_payment - total_loan AS interest FROM loan_records)
SELECT user_id, CAST(count(*) AS BIGINT) AS loans, CAST(count(interest) AS BIGINT) AS priced,
       sum(interest) AS total_money
FROM loans GROUP BY user_id
"""

INDUSTRY_RANK_BY_ISSUE_YEAR_SQL = """
SELECT CAST(issue_year AS INTEGER) AS issue_year,
       CAST(row_number() OVER (PARTITION BY issue_year ORDER BY n DESC, industry NULLS LAST)
            AS INTEGER) AS position, industry, n
FROM (SELECT year(issue_date) AS issue_year, industry, CAST(count(*) AS BIGINT) AS n
      FROM loan_records GROUP BY 1, 2)
"""

EMPLOYER_SHARE_BY_INDUSTRY_SQL = """
SELECT industry, employer_type, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY industry)::DOUBLE AS share
FROM loan_records GROUP BY industry, employer_type
"""

TENURE_YEAR_DISTRIBUTION_SQL = f"""
SELECT {_TENURE_SQL} AS tenure_years, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM loan_records)::DOUBLE AS share
FROM loan_records GROUP BY 1
"""

LOAN_HISTOGRAM_BY_CLASS_SQL = """
WITH kept AS (
  SELECT class, CAST(floor(total_loan / 1000) AS BIGINT) AS b FROM loan_records
  WHERE total_loan IS NOT NULL AND NOT isnan(total_loan) AND total_loan >= 0
), tops AS (SELECT class, max(b) AS top FROM kept GROUP BY class),
bins AS (SELECT class, unnest(range(0, top + 1)) AS b FROM tops)
SELECT bins.class, CAST(bins.b * 1000 AS BIGINT) AS bin_lo,
       CAST(bins.b * 1000 + 1000 AS BIGINT) AS bin_hi, CAST(count(kept.b) AS BIGINT) AS n
FROM bins LEFT JOIN kept ON bins.b = kept.b AND bins.class IS NOT DISTINCT FROM kept.class
GROUP BY bins.class, bins.b
"""

_COMPLETE_WHERE = " AND ".join(
    [f'"{c}" IS NOT NULL' for c in CATEGORY_COLUMNS]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in NUMERIC_FEATURES]
    + ["is_default IS NOT NULL"]
)

COMPLETE_LOAN_ROWS_SQL = f"""
SELECT loan_id, user_id, is_default FROM loan_records WHERE {_COMPLETE_WHERE}
"""

REPEATED_LOAN_RECORDS_SQL = """
SELECT loan_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT md5(CAST(r AS VARCHAR))) = 1 AS identical
FROM (SELECT loan_id, loan_records AS r FROM loan_records) GROUP BY loan_id HAVING count(*) >= 2
"""


def _missing_sql(name: str, sql_type: str) -> str:
    if sql_type == "double":
        return f'count(*) FILTER (WHERE "{name}" IS NULL OR isnan("{name}"))'
    return f'count(*) FILTER (WHERE "{name}" IS NULL)'


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST({_missing_sql(n, t)} AS BIGINT) AS n_missing "
    f"FROM loan_records"
    for n, t in LOAN_COLUMNS
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST({_missing_sql(n, t)} AS BIGINT) AS n_missing, "
    f"CAST(count(DISTINCT \"{n}\") FILTER (WHERE NOT {('isnan(\"' + n + '\")') if t == 'double' else 'false'})"
    f" AS BIGINT) AS n_distinct FROM loan_records"
    for n, t in LOAN_COLUMNS
)
