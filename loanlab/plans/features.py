"""Feature preparation and class rebalancing over the loan table.

* the category dictionary (frequency-ranked codes of the six categorical columns) and the coded
  table
* the 37-value feature vectors the models consume, and the repeatable train/test split
* the nearest defaulted neighbours of each defaulted loan (the SMOTE neighbour step)
* balanced exports for retraining: exact undersampling, SMOTE, and their fast approximations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators.dedup import deduplicate
from loanlab.operators.encoding import (
    apply_dictionary,
    assign_split,
    category_dictionary as fit_dictionary,
    feature_array,
)
from loanlab.operators.filters import drop_incomplete
from loanlab.operators.neighbours import approx_neighbours, exact_neighbours
from loanlab.operators.sampling import approx_undersample as sample_by_fraction
from loanlab.operators.sampling import exact_undersample
from loanlab.operators.smote import smote
from loanlab.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, LABEL, NUMERIC_FEATURES
from loanlab.session import fresh_output
from loanlab.sources import sinks
from loanlab.sources.tables import loan_records

SEED = 42
MODEL_INPUTS = CATEGORY_COLUMNS + NUMERIC_FEATURES + [LABEL]


# --- building blocks --------------------------------------------------------------------------

def coded(loans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``loans`` with the six ``<col>_index`` codes added; rows with a null or unknown label
    in any of the six columns are dropped."""
    return apply_dictionary(loans, dictionary, CATEGORY_COLUMNS)


def with_features(coded_loans: DataFrame) -> DataFrame:
    """Add ``features``: the 37 model inputs as ``array<double>`` in model order."""
    return coded_loans.withColumn("features", feature_array(FEATURE_COLUMNS))


def category_sizes(dictionary: DataFrame) -> dict[int, int]:
    """Number of codes of each category feature, by its position in ``features``."""
    return {FEATURE_COLUMNS.index(f"{r['column_name']}_index"): r["count"]
            for r in dictionary.groupBy("column_name").count().collect()}


def complete_vectors(loans: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """``loan_id, features, is_default`` for complete rows (repeats kept). Codes come from
    ``dictionary``, or from all rows of ``loans`` when none is given."""
    if dictionary is None:
        dictionary = fit_dictionary(loans, CATEGORY_COLUMNS)
    complete = drop_incomplete(loans, MODEL_INPUTS)
    return with_features(coded(complete, dictionary)).select("loan_id", "features", LABEL)


def stored_vectors(vectors: DataFrame, name: str) -> DataFrame:
    """``loan_id, features, is_default`` for jobs that read them many times: computed once and stored, with a
    column for each feature."""
    values = [F.get("features", i).alias(feature) for i, feature in enumerate(FEATURE_COLUMNS)]
    stored = sinks.stored(vectors.select("loan_id", *values, LABEL), name)
    return with_features(stored).select("loan_id", "features", LABEL)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each loan of ``vectors`` once, stored: SMOTE reads its points many times, and would look for repeats each time."""
    return stored_vectors(deduplicate(vectors, "loan_id"), "distinct_loans")


# --- jobs ---------------------------------------------------------------------------------

def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label of the six categorical columns with its code and row count."""
    return fit_dictionary(loan_records(spark, data_dir), CATEGORY_COLUMNS)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table with its six categories replaced by codes; rows missing one dropped."""
    loans = loan_records(spark, data_dir)
    dictionary = fit_dictionary(loans, CATEGORY_COLUMNS)
    return coded(loans, dictionary).select(
        "loan_id", *[f"{c}_index" for c in CATEGORY_COLUMNS]
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete loan as its 37-value feature vector with the default label."""
    return complete_vectors(loan_records(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``loan_id, split`` for every distinct complete loan, about 80% ``train``; decided by the
    loan id and the seed alone."""
    complete = drop_incomplete(loan_records(spark, data_dir), MODEL_INPUTS)
    return assign_split(complete.select("loan_id").distinct(), "loan_id", 0.8, seed)


def _minority_points(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = complete_vectors(loan_records(spark, data_dir))
    return deduplicate(vectors.filter(F.col(LABEL) == 1), "loan_id")


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each defaulted loan, its ``k`` nearest other defaulted loans by Euclidean distance
    over the 37 features (exact search), ties by neighbour id."""
    near = exact_neighbours(_minority_points(spark, data_dir), "loan_id", "features", k)
    return near.select(F.col("id").alias("loan_id"), "rank", "neighbour_id", "distance")


def approx_minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The same neighbour step searched only within slabs along a few principal axes."""
    near = approx_neighbours(_minority_points(spark, data_dir), "loan_id", "features", k)
    return near.select(F.col("id").alias("loan_id"), "rank", "neighbour_id", "distance")


def _smote_rows(spark: SparkSession, data_dir: str, k: int, seed: int, neighbours) -> DataFrame:
    vectors = distinct_vectors(complete_vectors(loan_records(spark, data_dir)))
    return smote(vectors, "loan_id", "features", LABEL, k, seed, neighbours)


def _feature_columns(balanced: DataFrame) -> DataFrame:
    return balanced.select(
        *[F.get(F.col("features"), i).alias(name) for i, name in enumerate(FEATURE_COLUMNS)],
        LABEL,
    )


def _exported(balanced: DataFrame, out: str) -> DataFrame:
    """Write the balanced rows as CSV to ``out`` and return them. They are made once."""
    written = sinks.stored(balanced, "balanced_rows")
    sinks.csv_sink(_feature_columns(written), out)
    return written


def smote_export(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED,
                 out_dir: str | None = None) -> DataFrame:
    """Balance complete loans by SMOTE (exact neighbours) and write the 37 named features and
    the label as CSV with a header. Returns the balanced rows with their provenance."""
    balanced = _smote_rows(spark, data_dir, k, seed, exact_neighbours)
    return _exported(balanced, out_dir or fresh_output(spark, "smote_export"))


def approx_smote_export(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """SMOTE with neighbours from the approximate search, for minority classes too large for the
    exact one."""
    balanced = _smote_rows(spark, data_dir, k, seed, approx_neighbours)
    return _exported(balanced, out_dir or fresh_output(spark, "approx_smote_export"))


def undersample_export(spark: SparkSession, data_dir: str, seed: int = SEED,
                       out_dir: str | None = None) -> DataFrame:
    """Keep every row of the smaller default class and exactly as many rows of the larger,
    chosen at random; write all loan columns as CSV with a header. Returns
    ``loan_id, is_default`` of the written rows."""
    loans = loan_records(spark, data_dir)
    balanced = exact_undersample(loans, LABEL, "loan_id", seed)
    out = out_dir or fresh_output(spark, "undersample_export")
    sinks.csv_sink(balanced, out)
    return spark.read.options(**sinks.CSV_OPTIONS).schema(loans.schema).csv(out).select(
        "loan_id", LABEL
    )


def approx_undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Keep every smaller-class row and each larger-class row with probability m / M."""
    loans = loan_records(spark, data_dir).select("loan_id", LABEL)
    return sample_by_fraction(loans, LABEL, seed)


# --- the same results stated in SQL (DuckDB, tables as views) for the exact jobs ---------------------------------

_DICTIONARY_CTE = "dictionary AS (SELECT column_name, label, CAST(row_number() OVER (" \
    "PARTITION BY column_name ORDER BY n DESC, label) - 1 AS INTEGER) AS code, " \
    "CAST(n AS BIGINT) AS n FROM (SELECT column_name, label, count(*) AS n FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS label FROM loan_records"
        for c in CATEGORY_COLUMNS
    ) + ") WHERE label IS NOT NULL GROUP BY column_name, label))"

_CODE_JOINS = " ".join(
    f"JOIN dictionary d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.label = l.\"{c}\""
    for c in CATEGORY_COLUMNS
)

CATEGORY_DICTIONARY_SQL = f"WITH {_DICTIONARY_CTE} SELECT * FROM dictionary"

CATEGORY_INDEX_SQL = f"""
WITH {_DICTIONARY_CTE}
SELECT l.loan_id, {", ".join(f"CAST(d_{c}.code AS DOUBLE) AS {c}_index" for c in CATEGORY_COLUMNS)}
FROM loan_records l {_CODE_JOINS}
"""

_COMPLETE = " AND ".join(
    [f'l."{c}" IS NOT NULL' for c in CATEGORY_COLUMNS]
    + [f"l.{c} IS NOT NULL AND NOT isnan(l.{c})" for c in NUMERIC_FEATURES]
    + ["l.is_default IS NOT NULL"]
)

_VECTOR = "[" + ", ".join(
    f"CAST(d_{c[:-len('_index')]}.code AS DOUBLE)" if c.endswith("_index") else f"CAST(l.{c} AS DOUBLE)"
    for c in FEATURE_COLUMNS
) + "]"

_VECTORS_CTE = f"""vectors AS (
  SELECT l.loan_id, {_VECTOR} AS features, l.is_default
  FROM loan_records l {_CODE_JOINS} WHERE {_COMPLETE})"""

FEATURE_VECTORS_SQL = f"WITH {_DICTIONARY_CTE}, {_VECTORS_CTE} SELECT * FROM vectors"

MINORITY_NEIGHBOURS_SQL = f"""
WITH {_DICTIONARY_CTE}, {_VECTORS_CTE},
points AS (SELECT loan_id, any_value(features) AS features FROM vectors WHERE is_default = 1
           GROUP BY loan_id),
pairs AS (SELECT a.loan_id, b.loan_id AS neighbour_id,
                 list_distance(a.features, b.features) AS distance
          FROM points a JOIN points b ON a.loan_id <> b.loan_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY distance, neighbour_id) AS rank
           FROM pairs)
SELECT loan_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM ranked WHERE rank <= 5
"""
