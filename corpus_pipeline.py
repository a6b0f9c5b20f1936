"""Corpus preparation from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's documents. All stages but the last return the columns of ``docs``.

Stages that tell documents apart by ``doc_id`` first reduce repeated rows to one and give documents
without an id of their own a new one, which they keep from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.llm.benchmark_overlap import benchmark_matches
from loanlab.llm.document_ids import with_unique_ids
from loanlab.llm.line_quality import judge_lines
from loanlab.llm.near_duplicates import near_duplicates
from loanlab.llm.queries import pack_documents
from loanlab.llm.repeated_windows import remove_repeated
from loanlab.session import fresh_output


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The given columns with a new text and, where there is one, its length in ``n_chars``."""
    new = {"text": F.col(text)} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {})
    return docs.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines; documents that fail the quality rules go."""
    judged = judge_lines(docs, result="_judged").where("_judged.kept").withColumn("_clean", F.col("_judged.clean_text"))
    return _with_text(judged, docs.columns, "_clean")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    docs = with_unique_ids(docs)
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document; documents left without words go."""
    docs = with_unique_ids(docs)
    kept = remove_repeated(docs).where("n_words > n_removed").select("doc_id", F.col("kept_text").alias("_kept"))
    return _with_text(docs.join(kept, "doc_id"), docs.columns, "_kept")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    docs = with_unique_ids(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all remaining documents with their places in training sequences."""
    return pack_documents(with_unique_ids(docs))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs, out = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_output(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
