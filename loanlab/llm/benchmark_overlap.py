"""Find benchmark items inside documents.

Every window of a document gets a SimHash fingerprint of its words. Items of similar length share
a window size, that of the shortest passage still similar enough to one of them, so a document
that is an item with words missing has a window too. Each item has the fingerprints of its first,
middle and last window of that size. Lookup tables over four 16-bit blocks find every window within seven
bits of an item's: of seven differing bits, some block has at most one. Candidates are then
confirmed by the exact weighted similarity of five-word shingles with the item's whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.llm.words import window_hashes, word_hashes

RADIUS, SHINGLE = 7, 5
_NEIGHBOURS = np.array([0, *(1 << k for k in range(16))], np.uint16)


def bit_sums(words: np.ndarray, longest: int) -> np.ndarray:
    """Running sums of every bit, several counters to a 64-bit integer.

    A counter can overflow into the next, but differences over up to ``longest`` words come out right.
    """
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.uint8 if longest < 256 else np.uint32, copy=False)
    lanes = bits.view(np.uint64)
    sums = np.zeros((len(words) + 1, lanes.shape[1]), np.uint64)
    np.cumsum(lanes, axis=0, out=sums[1:])
    return sums


def fingerprints(words: np.ndarray, size: int, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit SimHash per window of ``size`` words: each bit is the majority of its words' bits."""
    sums = bit_sums(words, size) if sums is None else sums
    counts = (sums[size:] - sums[:-size]).view(np.uint8 if sums.shape[1] == 8 else np.uint32)
    return np.packbits(counts.ravel() > size // 2).view(np.uint64)


class ItemIndex:
    """Benchmark items (id, text) by window size.

    An item with fewer than five words has one shingle, all its words, so it matches documents of just these.
    """

    def __init__(self, items: list[tuple[int, bytes]], least: float):
        self.least = least
        hashed = sorted(((i, w) for i, text in items if len(w := word_hashes(text, lower=True))), key=lambda x: len(x[1]))
        self.ids = [i for i, w in hashed if len(w) >= SHINGLE]
        n_long, self.short = len(self.ids), {}
        for i, w in hashed[:len(hashed) - n_long]:
            self.short.setdefault(w.tobytes(), []).append(len(self.ids))
            self.ids.append(i)
        hashed = hashed[len(hashed) - n_long:]
        self.sizes = np.array([len(w) for _, w in hashed], np.int64)
        self.shingles = [np.unique(window_hashes(w, SHINGLE)) for _, w in hashed]
        # a shingle that many items share says less about each of them
        self.known, counts = np.unique(np.concatenate(self.shingles or [np.zeros(0, np.uint64)]), return_counts=True)
        self.weights = 1 / counts
        self.groups, at = [], 0
        while at < len(hashed):
            to = int(np.searchsorted(self.sizes, 1.45 * len(hashed[at][1]), "right"))
            size = min(self._shortest_passage(w) for _, w in hashed[at:to])
            own = [(k, at_word, fingerprints(hashed[k][1], size)[at_word])
                   for k in range(at, to) for at_word in {0, (len(hashed[k][1]) - size) // 2, len(hashed[k][1]) - size}]
            marks = np.array([x[2] for x in own], np.uint64)
            tables = np.zeros((4, 1 << 16), bool)
            for table, block in zip(tables, marks.view(np.uint16).reshape(-1, 4).T, strict=True):
                table[(block[:, None] ^ _NEIGHBOURS).ravel()] = True
            self.groups.append((size, np.array([x[0] for x in own]), np.array([x[1] for x in own]), marks, tables))
            at = to

    def _shortest_passage(self, words: np.ndarray) -> int:
        """Number of words in the shortest passage of an item that is similar enough to the whole."""
        sums = np.cumsum([0, *self.weights[np.searchsorted(self.known, window_hashes(words, SHINGLE))]])
        # a little less than needed, so that rounding never makes the passage longer
        ends = np.searchsorted(sums, sums[:-1] + self.least * sums[-1] - 1e-9)
        return int((ends - np.arange(len(ends)))[ends < len(sums)].min()) + SHINGLE - 1

    def _weight(self, shingles: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return float(np.where(self.known[at] == shingles, self.weights[at], 1.0).sum())

    def similarity(self, item: int, words: np.ndarray) -> float:
        window, own = np.unique(window_hashes(words, SHINGLE)), self.shingles[item]
        shared = self._weight(np.intersect1d(window, own, assume_unique=True))
        return shared / (self._weight(window) + self._weight(own) - shared)

    def search(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Matches in documents joined end to end: document number, item, start word, similarity."""
        sums, starts = bit_sums(words, max((g[0] for g in self.groups), default=1)), np.concatenate([[0], ends[:-1]])
        if self.short:
            for doc in np.flatnonzero((ends > starts) & (ends - starts < SHINGLE)).tolist():
                for item in self.short.get(words[starts[doc]:ends[doc]].tobytes(), ()):
                    yield doc, item, 0, 1.0
        for size, items, shifts, marks, tables in self.groups:
            if len(words) < size:
                continue
            found = fingerprints(words, size, sums)
            blocks = found.view(np.uint16).reshape(-1, 4)
            near = np.flatnonzero(tables[0][blocks[:, 0]] | tables[1][blocks[:, 1]] | tables[2][blocks[:, 2]] | tables[3][blocks[:, 3]])
            for part in np.array_split(near, len(near) * len(marks) // 2_000_000 + 1):
                window, mark = np.divmod(np.flatnonzero(np.bitwise_count(found[part][:, None] ^ marks) <= RADIUS), len(marks))
                at = part[window]
                doc = np.searchsorted(ends, at, "right")
                inside = at + size <= ends[np.minimum(doc, len(ends) - 1)]
                at, doc, mark = at[inside], doc[inside], mark[inside]
                # windows of one item that lead to the same place are compared once
                places = np.unique([doc, items[mark], np.maximum(at - shifts[mark], starts[doc])], axis=1)
                for doc, item, start in places.T.tolist():
                    own = words[start:min(start + int(self.sizes[item]), int(ends[doc]))]
                    if (score := self.similarity(item, own)) >= self.least:
                        yield doc, item, start - int(starts[doc]), score


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, block_items: int = 20_000) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold items of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document and item: ``doc_id``, ``item_id``, ``start_word`` and ``similarity`` of
    the best match. Null texts match nothing. A benchmark of more than ``block_items`` items is
    searched block by block, so that each task holds a bounded part of it.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(
        "item_id is not null and text is not null")
    blocks = -(-benchmark.count() // block_items) or 1
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType()),
                           T.StructField("start_word", T.LongType()), T.StructField("similarity", T.DoubleType())])
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], bytes(r["text"])) for r in own.collect()], least))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows, held = batch["doc_id"], [], []
                for k, text in enumerate(batch["text"]):
                    held.append(word_hashes(text.as_py() or b"", lower=True))
                    if k == len(batch) - 1 or sum(map(len, held[-200:])) > 16_000 or len(held) == 200:
                        ends = np.cumsum([len(w) for w in held])
                        first = k + 1 - len(held)
                        rows += [(first + doc, *rest) for doc, *rest in index.value.search(np.concatenate(held), ends)]
                        held = []
                best: dict[tuple[int, int], tuple[int, float]] = {}
                for doc, item, start, score in rows:
                    if score > best.get((doc, item), (0, 0.0))[1]:
                        best[doc, item] = start, score
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([doc for doc, _ in best], pa.int64())),
                     pa.array([index.value.ids[item] for _, item in best], pa.int64()),
                     pa.array([start for start, _ in best.values()], pa.int64()),
                     pa.array([score for _, score in best.values()], pa.float64())], names=schema.names)

        matches = texts.mapInArrow(search, schema)
        found = matches if found is None else found.union(matches)
    return found
