"""Near-duplicate documents by MinHash.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
least 0.75. Documents with equal sets form one class from the start, so thousands of exact
copies cost no more than one. Each class gets a signature of universal hash minima; classes
that agree on a whole band of it share a bucket. Inside a bucket, classes are first compared
with the bucket's smallest document only. What is still apart after the links found have been
followed is compared where two documents share one of their rarest shingles, as any similar
enough pair does; a passage common to thousands of documents brings no pairs then. Pairs whose
signatures agree enough are confirmed on their full shingle sets.

A document without words has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.llm.components import connected_components
from loanlab.llm.document_ids import with_unique_ids
from loanlab.llm.words import mix, shingle_set
from loanlab.session import checkpoint_dir

#: 32 bands of 4 minima miss a pair at similarity 0.75 once in 190,000 times.
BANDS, ROWS = 32, 4
#: Agreement of two 128-minima signatures below which a similarity of 0.75 is out of reach (5 deviations).
LEAST_AGREEMENT = 71
_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, (2, BANDS * ROWS), np.uint64)


def signatures(sets: list[np.ndarray], block: int = 1 << 15) -> np.ndarray:
    """One row of 64-bit hash minima for each non-empty set."""
    rows, at = np.empty((len(sets), BANDS * ROWS), np.uint64), 0
    while at < len(sets):
        to, size = at + 1, len(sets[at])
        while to < len(sets) and size + len(sets[to]) <= block:
            size += len(sets[to])
            to += 1
        values = np.concatenate(sets[at:to])
        starts = np.cumsum([0, *(len(s) for s in sets[at:to - 1])])
        hashed = np.empty_like(values)
        for k, (factor, shift) in enumerate(_FACTORS.T):
            np.multiply(values, factor * np.uint64(2) + np.uint64(1), out=hashed)
            np.add(hashed, shift, out=hashed)
            rows[at:to, k] = np.minimum.reduceat(hashed, starts)
        at = to
    return rows


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_shingles``, ``set_key`` (equal for equal sets),
    ``signature`` (32 bits of each minimum) and ``bands`` (a hash per band), both empty for empty sets."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.LongType()), T.StructField("signature", T.ArrayType(T.IntegerType())),
        T.StructField("bands", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(text.as_py() or b"") for text in batch["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                minima = signatures([sets[i] for i in full])
                bands = mix(minima.reshape(len(full), BANDS, ROWS))
                bands = mix((bands * np.array([1, 3, 5, 7], np.uint64)).sum(axis=2, dtype=np.uint64))
                keys = np.zeros(len(sets), np.uint64)
                keys[full] = [mix(s).sum(dtype=np.uint64) for s in (sets[i] for i in full)]
                empty = sizes == 0
                offsets = np.concatenate([[0], np.cumsum(~empty)]).astype(np.int32)

                def lists(values: np.ndarray, offsets: np.ndarray = offsets) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(offsets * values.shape[1]), pa.array(values.ravel()))

                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes), pa.array(keys.view(np.int64), mask=empty),
                     lists((minima >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     lists(bands.view(np.int64))], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(sketch, schema)


def _similar(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, least_pct: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    own = sketches.select("doc_id", "signature", "n_shingles")
    near = (pairs.join(own.toDF("a", "signature_a", "size_a"), "a").join(own.toDF("b", "signature_b", "size_b"), "b")
            .where(100 * F.least("size_a", "size_b") >= least_pct * F.greatest("size_a", "size_b"))
            .where(F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")),
                               F.lit(0), lambda n, x: n + x) >= LEAST_AGREEMENT)
            .select("a", "b"))
    texts = docs.select("doc_id", F.col("text").cast("binary"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if (a := a.as_py()) != last:
                    last, known = a, shingle_set(text_a.as_py())
                other = shingle_set(text_b.as_py())
                shared = len(np.intersect1d(known, other, assume_unique=True))
                kept.append(100 * shared >= least_pct * (len(known) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(confirm, near.schema))


def _rare_pairs(docs: DataFrame, least_pct: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``docs`` (``doc_id``, ``component``, ``text``) in different components that
    share a shingle among each one's rarest.

    Of n shingles, a similar enough document has at least ``least_pct`` percent, so it has one of the
    n - least_pct * n / 100 + 1 that come first in an order common to all. From the first shared one on,
    both must have enough shingles left to be similar.
    """
    schema = T.StructType([docs.schema["doc_id"], docs.schema["component"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], pa.array(sets, pa.list_(pa.int64()))], names=schema.names)

    rows = (docs.mapInArrow(split, schema).select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
            .checkpoint())
    common = rows.groupBy("shingle").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    # Shingles of one document alone come first and pair nothing.
    rare = (rows.join(common, "shingle")
            .withColumn("place", F.expr("row_number() over (partition by doc_id order by n_docs, shingle)"))
            .withColumn("place", F.expr("place + n - count(*) over (partition by doc_id)"))
            .where(f"place <= n - ceil({least_pct} * n / 100) + 1").select("doc_id", "component", "shingle", "place", "n"))
    return (rare.alias("x").join(rare.alias("y"), "shingle").where("x.doc_id < y.doc_id and x.component != y.component")
            .where(f"(1 + least(x.n - x.place, y.n - y.place)) * {100 + least_pct} >= {least_pct} * (x.n + y.n)")
            .selectExpr("x.doc_id as a", "y.doc_id as b").distinct())


def near_duplicates(docs: DataFrame, least_pct: int = 75) -> DataFrame:
    """Group the documents of ``docs`` (integer ``doc_id``, ``text``) by similarity.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document that
    links lead to, itself included) and ``kept`` (whether it is that document). Rows delivered repeatedly are
    one document; documents without an id of their own get the one that :func:`with_unique_ids` gives them.
    """
    checkpoint_dir(docs.sparkSession)
    docs = with_unique_ids(docs.select("doc_id", "text"))
    sketches = sketch_documents(docs).checkpoint()
    classes = sketches.where("set_key is not null").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    distinct = sketches.join(classes.select("doc_id"), "doc_id")

    rows = distinct.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("band", "bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = rows.join(shared, ["band", "bucket"]).checkpoint()
    stars = members.where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _similar(stars, distinct, docs, least_pct).checkpoint()
    found = connected_components(links)

    placed = (members.where("n > 2").join(found, members.doc_id == found.node, "left")
              .select("band", "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    apart = placed.groupBy("band", "bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    still = placed.join(apart.select("band", "bucket"), ["band", "bucket"]).select("doc_id", "component").distinct()
    left = (still.join(distinct.select("doc_id", "signature", "n_shingles"), "doc_id")
            .join(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id").checkpoint())
    more = _similar(_rare_pairs(left.select("doc_id", "component", "text"), least_pct), left, left, least_pct)
    found = connected_components(links.union(more))

    known = classes.join(found, classes.doc_id == found.node, "left").select(
        "set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return (sketches.select("doc_id", "set_key", "n_shingles").join(known, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))
