"""Token counts of a corpus at every context limit.

All documents are grouped by their encoded length. Sums over that histogram, from each length to
the longest, give the tokens that are left when documents are cut at any limit, so no limit needs
another pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.packing import WordIds
from loanlab.operators.ordering import checkpoint_frame, running_totals


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """Encoded words that a worker keeps for its next tasks."""
    return WordIds(tokenizer_json)


def length_histogram(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Documents of ``docs`` (``text``; a null text has no tokens) by length: ``n_tokens`` and ``n_docs``.

    Documents count at their whole length, without an end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = _word_ids(shared.value), Counter()
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            found.update(len(ids) // 4 for ids in words.texts([text or b"" for text in batch["text"].to_pylist()]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["n_tokens", "n_docs"])

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "n_tokens long, n_docs long")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit from 0 to the longest document of ``histogram`` (``n_tokens``, ``n_docs``).

    Returns per limit ``n_tokens``: ``n_docs`` of exactly this length, ``docs_longer`` and ``tokens_longer``
    (documents above the limit and all their tokens), ``truncated_tokens`` (tokens of all documents, each cut
    at the limit) and ``percentiles``: the whole percents p for which this is the smallest length that at
    least p percent of the documents do not exceed. The last row holds the totals of uncut documents.
    """
    histogram = checkpoint_frame(histogram)
    docs, tokens, longest = histogram.agg(
        F.sum("n_docs"), F.sum(F.col("n_tokens") * F.col("n_docs")), F.max("n_tokens")).first()
    limits = histogram.sparkSession.range(0 if longest is None else longest + 1).withColumnRenamed("id", "n_tokens")
    filled = limits.join(histogram, "n_tokens", "left").select(
        "n_tokens", F.coalesce("n_docs", F.lit(0)).alias("n_docs")).withColumn("tokens", F.expr("n_tokens * n_docs"))
    docs, tokens = F.lit(docs or 0), F.lit(tokens or 0)
    known = running_totals(filled, [], "n_tokens", ["n_docs", "tokens"]).withColumn("n_all", docs).withColumns({
        "docs_longer": docs - F.col("cum_n_docs"), "tokens_longer": tokens - F.col("cum_tokens"),
        "_from": F.expr("100 * (cum_n_docs - n_docs) div n_all + 1"), "_to": F.expr("100 * cum_n_docs div n_all")})
    return known.select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer",
        F.expr("cum_tokens + n_tokens * docs_longer").alias("truncated_tokens"),
        F.expr("if(_from <= _to, sequence(_from, _to), array())").alias("percentiles"))
