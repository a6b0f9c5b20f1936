"""The corpus jobs over a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.llm.benchmark_overlap import benchmark_matches
from loanlab.llm.host_reputation import filter_urls, host_reputation, url_parts
from loanlab.llm.language import fit_languages, predict_languages
from loanlab.llm.line_quality import judge_lines
from loanlab.llm.near_duplicates import near_duplicates
from loanlab.llm.packing import pack_pieces, tokenized_pieces
from loanlab.llm.personal_data import disclosing_terms, personal_spans
from loanlab.llm.prefix_trie import EMPTY_SHA256, conversation_paths, ending_digests, prefix_nodes
from loanlab.llm.repeated_bytes import remove_repeated_bytes
from loanlab.llm.repeated_windows import remove_repeated
from loanlab.llm.token_alignment import align_documents, correspondence_scores, correspondences
from loanlab.llm.token_counts import length_histogram, limit_totals
from loanlab.operators.ordering import checkpoint_frame

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = judge_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality.{name}" for name in names))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by path rules and the host's reputation.

    A page's path ends in the number of the document made from it, whose label is its outcome:
    good quality and not toxic.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    made = pages.select(host.alias("host"), F.regexp_extract(path, r"/(\d{1,18})(?:\.html|/)?$", 1)
                        .try_cast("long").alias("doc_id")).where("doc_id is not null")
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return filter_urls(pages, host_reputation(made.join(labels, "doc_id")), URL_RULES)


def _tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of a byte-level and a piece tokenizer's tokens in every document, measured against the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_documents(_table(spark, data_dir, "documents"), a.read(), b.read())
    aligned = checkpoint_frame(aligned)
    return correspondence_scores(aligned, correspondences(aligned))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with the corpus's tokens at every context limit and percentiles of length."""
    return limit_totals(length_histogram(_table(spark, data_dir, "documents"), _tokenizer()))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with a checksum of their ids and their places in sequences of 2,048 tokens.

    ``tokenizer_dir`` holds the tokenizer file; by default it is the folder in TOKENIZER_DIR.
    """
    return pack_pieces(tokenized_pieces(docs, _tokenizer(tokenizer_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; one document of each is kept."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every text after repeated passages are removed."""
    kept = remove_repeated(_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and the similarity."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what patterns find, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_spans(docs, disclosing_terms(docs))
    counts = (F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone"))
    by_pattern = F.filter("spans", lambda s: s.kind != "term")
    return found.select("doc_id", *counts, F.sha2(_written_spans(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        _written_spans(F.col("spans")).alias("spans"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of every text after repeated strings of 100 bytes are removed."""
    kept = remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` with a digest of the conversations that end at each."""
    paths = checkpoint_frame(conversation_paths(turns, conversations))
    return (prefix_nodes(paths).join(ending_digests(paths), "key", "left").drop("key")
            .withColumnRenamed("saved_chars", "saved_tokens").fillna(EMPTY_SHA256, "ends_sha256"))
