"""Structured Streaming versions of the incremental loan jobs.

Sources are file streams: the loan table's Parquet files, the scored holdout files, or a
folder that export CSV files land in. Every query keeps its progress and state in a
checkpoint folder, so a stopped query restarts where it left off:

* running aggregates (industry counts, amount bins, employer counts, confusion counts) keep
  their counts in the state store and rewrite their small result table after every
  micro-batch (complete output, one row per key), which is idempotent if a batch is replayed;
* append jobs (interest, long tenure, distinct loans) use the file sink, whose commit log
  makes every row land exactly once;
* export-file ingestion writes each micro-batch with dynamic partition overwrite per export
  file, so a replayed batch replaces its files' partitions instead of adding rows twice.

Each ``run_*`` function starts its query with ``availableNow`` (process everything there is,
in as many micro-batches as the source limits allow, then stop) and returns the result
table; the ``start_*`` functions take any trigger for a long-running deployment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlab.functions.columns import total_money
from loanlab.operators.filters import tenure_filter
from loanlab.operators.ordering import attach_scalars
from loanlab.plans.ingest import LOADED_SCHEMA, read_by_file, score_applications, scoring_counts, write_by_file
from loanlab.session import checkpoint_dir, fresh_output
from loanlab.sources.export_csv import classify_lines, quarantined_lines, valid_records
from loanlab.sources.files import export_name, split_file_lines
from loanlab.sources.tables import table_path

# Bin width of the streamed loan-amount histogram.
BIN_WIDTH = 1000


# --- sources ------------------------------------------------------------------------------

def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of table ``name`` as a stream, with the table's own schema."""
    path = table_path(data_dir, name)
    folder, file = path.rsplit("/", 1)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob of this one name, so a table stored as one file streams as well as a folder of part files does.
    return reader.parquet(f"{folder}/{{{file}}}")


def export_file_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New export files under ``folder`` as ``file_name, line_no, line`` rows. Each file is
    read whole, so its lines keep their numbers; a file is processed once."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True).select(
        export_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("content"),
    )
    return split_file_lines(files)


# --- transformations ------------------------------------------------------------------------

def industry_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("industry").agg(F.count(F.lit(1)).alias("n"))


def amount_bin_counts(records: DataFrame, width: int = BIN_WIDTH) -> DataFrame:
    """Counts per amount bin; null, NaN and negative amounts are skipped."""
    amount = F.col("total_loan")
    kept = records.filter(amount.isNotNull() & ~F.isnan(amount) & (amount >= 0))
    return kept.groupBy(F.floor(amount / F.lit(width)).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def employer_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("employer_type").agg(F.count(F.lit(1)).alias("n"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    y, p = F.col("is_default"), F.col("prediction")
    return scored.groupBy("run_name").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def interest_rows(records: DataFrame) -> DataFrame:
    return records.select("loan_id", "user_id", total_money().alias("total_money"))


def long_tenure_rows(records: DataFrame, over_years: int = 5) -> DataFrame:
    return tenure_filter(records, over_years).select("loan_id", "user_id", "censor_status",
                                                     "work_year")


def distinct_loans(records: DataFrame) -> DataFrame:
    """First delivery of each loan id. The seen ids live in the state store, which needs no
    memory bound when the RocksDB provider is configured."""
    return records.dropDuplicates(["loan_id"])


def daily_receipts(records: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Records per capture day (``received_at``) in one-day event-time windows; a record
    arriving more than ``lateness`` behind the latest capture time seen is dropped."""
    stamped = records.withColumn("_at", F.col("received_at").cast("timestamp"))
    counted = stamped.withWatermark("_at", lateness).groupBy(
        F.window("_at", "1 day").alias("w")
    ).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("day_start"), F.col("w.end").alias("day_end"),
                          "n")


# --- sinks ------------------------------------------------------------------------------------

def _checkpoint(spark: SparkSession, checkpoint: str | None, name: str) -> str:
    if checkpoint:
        return checkpoint
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{fresh_output(spark, name).rsplit('/', 1)[1]}"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_table_rewrite(result: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out_path`` equal to the full aggregate after every micro-batch."""
    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)
    writer = result.writeStream.outputMode("complete").foreachBatch(rewrite).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_append(result: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append rows to the Parquet table at ``out_path`` exactly once (file sink)."""
    writer = result.writeStream.outputMode("append").format("parquet").option(
        "path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_per_file(lines: DataFrame, write: Callable[[DataFrame], None], checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch of export lines to ``write``, which must be idempotent per file."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write(batch)
    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


# --- jobs over the loan tables (each runs until the source is drained) --------------------------

def _run_rewrite(spark, records, transform, name, out, checkpoint):
    target = out or fresh_output(spark, name)
    _run(start_table_rewrite(transform(records), target, _checkpoint(spark, checkpoint, name)))
    return target


def run_industry_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Running loans per industry (null is one value)."""
    target = _run_rewrite(spark, table_stream(spark, data_dir, "loan_records"), industry_counts,
                          "stream_industry_counts", out, checkpoint)
    return spark.read.parquet(target).select("industry", F.col("n").cast("long"))


def histogram_from_bins(bins: DataFrame, width: int = BIN_WIDTH) -> DataFrame:
    """Expand ``bin, n`` counts to every bin from 0 to the largest, empty bins with n = 0.
    The bins span the amount range, so their number is bounded by max amount / width."""
    top = bins.agg(F.max("bin").alias("_top"))
    every = top.filter(F.col("_top").isNotNull()).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_top"))).alias("bin")
    )
    return every.join(bins, "bin", "left").select(
        (F.col("bin") * width).cast("long").alias("bin_lo"),
        ((F.col("bin") + 1) * width).cast("long").alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def run_loan_histogram(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Running loan-amount histogram in bins of 1,000, empty bins included."""
    target = _run_rewrite(spark, table_stream(spark, data_dir, "loan_records"), amount_bin_counts,
                          "stream_loan_histogram", out, checkpoint)
    return histogram_from_bins(spark.read.parquet(target))


def run_employer_share(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Running share of loans per employer type over all rows seen."""
    target = _run_rewrite(spark, table_stream(spark, data_dir, "loan_records"), employer_counts,
                          "stream_employer_share", out, checkpoint)
    counts = spark.read.parquet(target)
    total = counts.agg(F.sum("n").alias("_total"))
    return attach_scalars(counts, total).select(
        "employer_type", F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share")
    )


def run_holdout_confusion(spark: SparkSession, data_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Running confusion counts per model run over the scored holdout rows."""
    target = _run_rewrite(spark, table_stream(spark, data_dir, "holdout_scores"),
                          confusion_counts, "stream_holdout_confusion", out, checkpoint)
    return spark.read.parquet(target).select(
        "run_name", *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")]
    )


def _run_append(spark, rows, name, out, checkpoint):
    target = out or fresh_output(spark, name)
    _run(start_append(rows, target, _checkpoint(spark, checkpoint, name)))
    return spark.read.parquet(target)


def run_interest_append(spark: SparkSession, data_dir: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Append ``loan_id, user_id, total_money`` for every arriving loan row."""
    rows = interest_rows(table_stream(spark, data_dir, "loan_records"))
    return _run_append(spark, rows, "stream_interest_append", out, checkpoint)


def run_long_tenure_append(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Append arriving borrowers employed more than five years."""
    rows = long_tenure_rows(table_stream(spark, data_dir, "loan_records"))
    return _run_append(spark, rows, "stream_long_tenure_append", out, checkpoint)


def run_distinct_loans(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Write each loan once, dropping later deliveries of a seen loan id."""
    rows = distinct_loans(table_stream(spark, data_dir, "loan_records"))
    return _run_append(spark, rows, "stream_distinct_loans", out, checkpoint)


def run_daily_receipts(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None, lateness: str = "2 days") -> DataFrame:
    """Loan records per capture day; windows are written once the watermark passes them."""
    rows = daily_receipts(table_stream(spark, data_dir, "loan_records"), lateness)
    return _run_append(spark, rows, "stream_daily_receipts", out, checkpoint)


# --- jobs over arriving export files ----------------------------------------------------------

def start_csv_ingest(spark: SparkSession, folder: str, table: str, quarantine: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse arriving export files with the declared schema; valid rows go to ``table``,
    malformed lines to ``quarantine``, both replaced per export file."""
    def write(batch: DataFrame) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_by_file(valid_records(classified), table, classified)
            write_by_file(quarantined_lines(classified), quarantine, classified)
        finally:
            classified.unpersist()
    lines = export_file_stream(spark, folder, max_files_per_trigger)
    return start_per_file(lines, write, checkpoint, trigger)


def run_csv_ingest(spark: SparkSession, folder: str, table: str, quarantine: str,
                   checkpoint: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Ingest every export file now in ``folder`` not yet processed; return the loan table."""
    _run(start_csv_ingest(spark, folder, table, quarantine, checkpoint,
                          max_files_per_trigger=max_files_per_trigger))
    return read_by_file(spark, table, LOADED_SCHEMA)


def start_score_applications(spark: SparkSession, folder: str, model, dictionary: DataFrame,
                             scored_path: str, quarantine: str, checkpoint: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             counts_path: str | None = None) -> StreamingQuery:
    """Score arriving export files with a fixed, already trained forest and its dictionary.

    ``counts_path`` gets the numbers of scored and skipped records of every export file.
    """
    counts = counts_path or fresh_output(spark, "stream_scoring_counts")
    fixed = dictionary.persist()

    def write(batch: DataFrame) -> None:
        classified = classify_lines(batch).persist()
        try:
            records = valid_records(classified)
            scored = score_applications(records, model, fixed)
            write_by_file(scored, scored_path, classified)
            write_by_file(scoring_counts(records, scored), counts, classified)
            write_by_file(quarantined_lines(classified), quarantine, classified)
        finally:
            classified.unpersist()
    lines = export_file_stream(spark, folder, max_files_per_trigger)
    return start_per_file(lines, write, checkpoint, trigger)


# --- the same results stated in SQL (DuckDB, tables as views): the final state once every row is processed ------

INDUSTRY_COUNTS_SQL = """
SELECT industry, CAST(count(*) AS BIGINT) AS n FROM loan_records GROUP BY industry
"""

INTEREST_APPEND_SQL = """
SELECT loan_id, user_id, year_of_loan * 12 * monthly_payment - total_loan AS total_money
FROM loan_records
"""

LONG_TENURE_APPEND_SQL = """
SELECT loan_id, user_id, censor_status, work_year FROM loan_records
WHERE (CASE WHEN work_year = '< 1 year' THEN 0
            WHEN regexp_extract(work_year, '^([0-9]+)', 1) <> ''
            THEN TRY_CAST(regexp_extract(work_year, '^([0-9]+)', 1) AS INTEGER) END) > 5
"""

DISTINCT_LOANS_SQL = "SELECT DISTINCT * FROM loan_records"

HOLDOUT_CONFUSION_SQL = """
SELECT run_name,
  CAST(count(*) FILTER (WHERE is_default = 1 AND prediction = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE is_default = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE is_default = 1 AND prediction = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE is_default = 0 AND prediction = 0) AS BIGINT) AS tn
FROM holdout_scores GROUP BY run_name
"""
