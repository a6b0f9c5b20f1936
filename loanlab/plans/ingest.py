"""Loading the loan CSV export files, and scoring the applications they carry.

The export lines are parsed with the declared 42-column schema (never inferred types): each
file's header is skipped, empty lines are skipped, malformed lines go to a quarantine table
with their file name, line number and text, and valid records are appended to a loan table.

Both tables are partitioned by export file and written with dynamic partition overwrite:
loading a file again replaces exactly that file's partitions, so a rerun after a stop never
adds a row twice, and other files already loaded stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators.drift import drift
from loanlab.operators.filters import drop_incomplete
from loanlab.operators.forest_reasons import with_reasons
from loanlab.plans.features import MODEL_INPUTS, SEED, category_sizes, coded, with_features
from loanlab.operators.encoding import category_dictionary as fit_dictionary
from loanlab.operators import models
from loanlab.plans.training import FOREST, _fit_forest, _fit_once, _key
from loanlab.schema import CATEGORY_COLUMNS, EXPORT_COLUMNS, FEATURE_COLUMNS, LABEL, NUMERIC_FEATURES
from loanlab.session import fresh_output
from loanlab.sources.export_csv import classify_lines, load_summary, quarantined_lines, valid_records
from loanlab.sources.sinks import stored
from loanlab.sources.tables import loan_csv_lines, loan_records

LOADED_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in [("file_name", "string"), ("line_no", "int"), *EXPORT_COLUMNS])
QUARANTINE_SCHEMA = "file_name string, line_no int, line string"
SCORED_SCHEMA = "file_name string, line_no int, loan_id bigint, score double, prediction int"


def write_by_file(df: DataFrame, path: str, files: DataFrame) -> None:
    """Write ``df`` as Parquet partitioned by ``file_name``, replacing the partitions of all ``files``.

    A file without rows in ``df`` gets one row of nulls, so nothing of an earlier load stays;
    :func:`read_by_file` leaves such rows out.
    """
    empty = files.select("file_name").distinct().join(df.select("file_name").distinct(), "file_name", "left_anti")
    (df.unionByName(empty, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("file_name").parquet(path))


def read_by_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path`` as written by :func:`write_by_file`; ``schema`` has a column ``line_no``."""
    return spark.read.schema(schema).parquet(path).where("line_no is not null").select(
        *(part.split()[0] for part in schema.split(", ")))


def load_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse ``file_name, line_no, line`` rows; append valid records to ``table_path`` and
    malformed lines to ``quarantine_path``, both idempotently per export file."""
    classified = lines.transform(classify_lines).persist()
    try:
        write_by_file(valid_records(classified), table_path, classified)
        write_by_file(quarantined_lines(classified), quarantine_path, classified)
    finally:
        classified.unpersist()


# --- jobs ---------------------------------------------------------------------------------

def csv_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, header check, and valid / quarantined / empty line counts."""
    return load_summary(classify_lines(loan_csv_lines(spark, data_dir))).select(
        "file_name", F.col("lines").cast("long"), "header_ok",
        F.col("valid").cast("long"), F.col("quarantined").cast("long"),
        F.col("empty").cast("long"),
    )


def loan_csv_load(spark: SparkSession, data_dir: str, table_path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Load the export lines into the loan table at ``table_path`` and return its rows."""
    table = table_path or fresh_output(spark, "loan_csv_load")
    quarantine = quarantine_path or fresh_output(spark, "loan_csv_quarantine")
    load_lines(loan_csv_lines(spark, data_dir), table, quarantine)
    return read_by_file(spark, table, LOADED_SCHEMA)


def full_table_forest(spark: SparkSession, data_dir: str, seed: int = SEED):
    """The forest of the holdout jobs fitted on every complete loan, with the dictionary
    fitted on the same rows. Returns ``(model, dictionary)``."""
    complete = drop_incomplete(loan_records(spark, data_dir), MODEL_INPUTS)
    dictionary = fit_dictionary(complete, CATEGORY_COLUMNS).persist()

    def fit():
        rows = with_features(coded(complete, dictionary)).select("loan_id", "features", LABEL)
        return _fit_forest(rows, seed, category_sizes(dictionary))
    return _fit_once(_key(spark, data_dir, seed, "forest", "all-rows", FOREST["num_trees"]), fit), dictionary


def application_vectors(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Loaded records complete in the model inputs whose category labels all occur in ``dictionary``,
    with their ``features``."""
    complete = drop_incomplete(records, [c for c in MODEL_INPUTS if c != LABEL])
    return with_features(coded(complete, dictionary))


def score_applications(records: DataFrame, model, dictionary: DataFrame) -> DataFrame:
    """``file_name, line_no, loan_id, score, prediction`` for the records that have
    :func:`application_vectors`."""
    scored = models.forest_scores(model, application_vectors(records, dictionary), ["file_name", "line_no", "loan_id"])
    return scored.select("file_name", "line_no", "loan_id", "score", "prediction")


def scoring_counts(records: DataFrame, scored: DataFrame) -> DataFrame:
    """Per export file: ``n_valid`` records, those skipped for ``missing_values`` and for ``unseen_labels``
    of a category, and ``n_scored``."""
    complete = drop_incomplete(records, [c for c in MODEL_INPUTS if c != LABEL])
    steps = {"valid": records, "complete": complete, "scored": scored}
    rows = [df.select("file_name", *[F.lit(int(name == step)).alias(name) for name in steps]) for step, df in steps.items()]
    return rows[0].union(rows[1]).union(rows[2]).groupBy("file_name").agg(
        F.sum("valid").alias("n_valid"), (F.sum("valid") - F.sum("complete")).alias("missing_values"),
        (F.sum("complete") - F.sum("scored")).alias("unseen_labels"), F.sum("scored").alias("n_scored"))


def _parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of the export lines, parsed once for scoring and counting."""
    return stored(valid_records(classify_lines(loan_csv_lines(spark, data_dir))), "application_records")


def score_new_applications(spark: SparkSession, data_dir: str, seed: int = SEED,
                           counts_path: str | None = None) -> DataFrame:
    """Score the valid, complete export records with the forest fitted on the loan table.

    The new folder ``counts_path`` gets the numbers of scored and skipped records of every export file.
    """
    model, dictionary = full_table_forest(spark, data_dir, seed)
    records = _parsed_records(spark, data_dir)
    scored = stored(score_applications(records, model, dictionary), "scored_applications")
    scoring_counts(records, scored).write.parquet(counts_path or fresh_output(spark, "scoring_counts"))
    return scored


def application_score_reasons(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """The scores of :func:`score_new_applications` with what each feature added to them or took away.

    The new folder ``out_dir`` gets the saved forest (``forest``) and the numbers of scored and skipped
    records of every export file (``counts``).
    """
    out = out_dir or fresh_output(spark, "score_reasons")
    model, dictionary = full_table_forest(spark, data_dir, seed)
    records = _parsed_records(spark, data_dir)
    scored = stored(models.forest_scores(model, application_vectors(records, dictionary), ["file_name", "line_no", "loan_id", "features"]),
                    "scored_applications")
    scoring_counts(records, scored).write.parquet(f"{out}/counts")
    names = [name.removesuffix("_index") for name in FEATURE_COLUMNS]
    return with_reasons(scored.drop("prediction"), model, f"{out}/forest", names)


def application_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the export files has moved from the loan table, before scoring them."""
    records = valid_records(classify_lines(loan_csv_lines(spark, data_dir)))
    moved = drift(loan_records(spark, data_dir), records, NUMERIC_FEATURES, CATEGORY_COLUMNS)
    return moved.withColumnRenamed("missing_old", "missing_table")
