"""Remove passages that already occur in an earlier document.

A window of 13 words is repeated if its word sequence also starts in a document with a smaller
``doc_id``; every word of a repeated window goes. Most windows of a corpus occur once, so a
count-min sketch first finds those that may occur in several documents: each task counts its
windows in cells, and the counts are added up cell by cell. Cells shared by chance only add
windows to the second pass, which groups the windows exactly; none is lost.

Windows are compared by 64-bit hashes. The sketch has a fixed number of cells, so its final bits
(one per cell) have a fixed size and can go to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.llm.words import window_hashes, word_hashes, word_starts

#: The sketch: 2^30 cells in 256 slices, 128 MB as bits.
CELL_BITS, SLICE_BITS = 30, 22
#: Windows that a task gathers before it passes them on.
GATHERED = 3_000_000
_SHARED: dict[int, np.ndarray] = {}


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _gathered(batches: Iterator[pa.RecordBatch], size: int, find) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct window hashes of whole documents and their ``doc_id``, some millions at a time."""
    hashes, ids, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            own = find(np.unique(window_hashes(word_hashes(text.as_py() or b""), size)))
            if len(own):
                hashes.append(own)
                ids.append(np.full(len(own), doc_id.as_py()))
                held += len(own)
            if held >= GATHERED:
                yield np.concatenate(hashes), np.concatenate(ids)
                hashes, ids, held = [], [], 0
    if held:
        yield np.concatenate(hashes), np.concatenate(ids)


def count_windows(docs: DataFrame, size: int) -> Broadcast:
    """Bits of the sketch's cells that windows of two documents or more fall into, by slice."""
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in _gathered(batches, size, lambda x: x):
            cells = np.sort(_cells(hashes))
            # a cell counts up to two; each slice keeps 16 bits a cell and how many share the upper bits
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[:len(cells)]]
            groups = np.bincount(cells >> 16, minlength=1 << (CELL_BITS - 16)).astype(np.uint32).reshape(-1, 1 << (SLICE_BITS - 16))
            ends = np.cumsum(groups.sum(axis=1))
            low = np.split(cells.astype(np.uint16), ends[:-1])
            full = [k for k in range(len(low)) if len(low[k])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([groups[k].tobytes() + low[k].tobytes() for k in full], pa.binary())],
                names=["slice", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, once, twice = None, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([own], pa.int32()), pa.array([zlib.compress(np.packbits(twice).tobytes(), 1)], pa.binary())],
                names=["slice", "cells"])

        for batch in batches:
            for part, packed in zip(batch["slice"].to_pylist(), batch["cells"], strict=True):
                if part != own:
                    if own is not None:
                        yield done()
                    own = part
                    once[:] = twice[:] = False
                packed, header = packed.as_py(), 4 << (SLICE_BITS - 16)
                upper = np.repeat(np.arange(header // 4, dtype=np.uint32), np.frombuffer(packed[:header], np.uint32))
                cells = upper << 16 | np.frombuffer(packed[header:], np.uint16)
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                twice[cells[once[cells]]] = True
                once[cells] = True
        if own is not None:
            yield done()

    schema = "slice int, cells binary"
    merged = (docs.mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(add, schema))
    return spark.sparkContext.broadcast({r["slice"]: bytes(r["cells"]) for r in merged.collect()})


def _shared_bits(sketch: Broadcast) -> np.ndarray:
    key = id(sketch.value)
    if key not in _SHARED:
        _SHARED.clear()
        bits = np.zeros((1 << (CELL_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
        for part, packed in sketch.value.items():
            bits[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
        _SHARED[key] = bits.ravel()
    return _SHARED[key]


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Per document with repeated windows: ``doc_id`` and their hashes, ``single`` and ``packed``."""
    docs = docs.where("doc_id is not null")
    sketch = count_windows(docs, size)
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("hash", T.LongType()), T.StructField("doc_id", id_type),
                           T.StructField("packed", T.BinaryType())])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _shared_bits(sketch)

        def find(hashes: np.ndarray) -> np.ndarray:
            cells = _cells(hashes)
            return hashes[(bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)]

        for hashes, ids in _gathered(batches, size, find):
            order = np.lexsort((ids, hashes))
            hashes, ids = hashes[order], ids[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            # Only a window's smallest document among these has to be compared with other tasks'.
            for at in range(0, len(order), 100_000):
                rows = np.flatnonzero(first[at:at + 100_000]) + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[rows].view(np.int64)), pa.array(ids[rows], id_arrow),
                     pa.nulls(len(rows), pa.binary())], names=schema.names)
            order = np.argsort(ids[~first], kind="stable")
            ids, hashes = ids[~first][order], hashes[~first][order]
            owners, starts = np.unique(ids, return_index=True)
            if len(owners):
                packed = [x.tobytes() for x in np.split(hashes, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix_ids(owners)), pa.array(owners, id_arrow), pa.array(packed, pa.binary())],
                    names=schema.names)

    id_arrow = pa.int64() if id_type == T.LongType() else pa.int32()

    def mix_ids(ids: np.ndarray) -> np.ndarray:
        return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)

    return (docs.mapInArrow(candidates, schema)
            .selectExpr("*", "min(doc_id) over (partition by hash, packed is null) as first")
            .where("packed is not null or doc_id > first")
            .groupBy("doc_id").agg(F.collect_list(F.expr("if(packed is null, hash, null)")).alias("single"),
                                   F.collect_list("packed").alias("packed")))


def remove_repeated(docs: DataFrame, size: int = 13) -> DataFrame:
    """Texts of ``docs`` (integer ``doc_id``, ``text``) without repeated windows.

    Returns ``doc_id``, ``kept_text``, ``n_words`` and ``n_removed`` (words). What is kept keeps its white
    space; a text without repeated windows is unchanged, a null text stays null with no words. Rows that share a
    ``doc_id`` take nothing from each other, and a text without one is kept whole and takes nothing from others.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("kept_text", T.BinaryType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, single, packed in zip(batch["text"], batch["single"], batch["packed"], strict=True):
                text = text.as_py()
                starts = word_starts(text or b"")
                removed = np.zeros(len(starts), bool)
                if single.is_valid:
                    repeated = np.concatenate([
                        single.values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64),
                        *(np.frombuffer(x, np.uint64) for x in packed.as_py())])
                    at = np.flatnonzero(np.isin(window_hashes(word_hashes(text), size), repeated))
                    edges = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    removed = np.cumsum(edges[:-1]) > 0
                    lengths = np.diff(np.concatenate([[0], starts, [len(text)]]))
                    text = np.frombuffer(text, np.uint8)[np.repeat(np.concatenate([[True], ~removed]), lengths)].tobytes()
                kept.append(text)
                n_words.append(len(starts))
                n_removed.append(int(removed.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=schema.names)

    marked = texts.join(repeated_windows(texts, size), "doc_id", "left").select("doc_id", "text", "single", "packed")
    return marked.mapInArrow(cut, schema).withColumn("kept_text", F.col("kept_text").cast("string"))
