"""Remove long byte strings that already start earlier in the corpus.

Every string of ``size`` bytes belongs to the smallest of its 60-byte pieces, its anchor, so equal
strings have equal anchors. Neighbouring strings with one anchor form a stretch, and all stretches of an
anchor meet in one task. There they are compared as a whole first. Only where those of one anchor differ,
at the ends of copied passages, are the strings of the first of equal ones compared one by one.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.words import mix
from loanlab.operators.ordering import checkpoint_frame

GRAM = 60
#: Longer texts are read in overlapping parts of this many bytes.
PART = 1 << 20
#: Stretches or strings that a task gathers before it passes them on.
GATHERED = 1_000_000

_RANDOM = np.random.Generator(np.random.PCG64(40_961))
_BYTES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_POWERS: list[np.ndarray] = []


class Stretches(NamedTuple):
    """Stretches of one text part; ``sums`` are running sums from which any string's hash follows."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _hashes(self.sums, starts, lengths)


def _running_sums(text: bytes) -> np.ndarray:
    """Sums from which the hash of any string inside the text part follows."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            powers = np.full(PART + 1, base, np.uint64)
            powers[0] = 1
            _POWERS.append(np.cumprod(powers))
    raw = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _POWERS[0][:len(raw)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return mix((sums[starts + lengths] - sums[starts]) * _POWERS[1][starts] + np.asarray(lengths, np.uint64))


def string_hashes(text: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size``-byte strings of a text part that begin at ``starts``."""
    return _hashes(_running_sums(text), starts, size)


def stretches(text: bytes, size: int) -> Stretches:
    """Split the starts of all ``size``-byte strings of a text part into stretches with one anchor."""
    sums = _running_sums(text)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * _POWERS[1][:len(text) - GRAM + 1])
    # The place in the lower bits tells equal pieces apart, the first one counts.
    place_bits = np.uint64(PART.bit_length())
    least = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    width, want = 1, size - GRAM + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    places = (least[starts] & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    return Stretches(starts, np.diff(np.append(starts, len(least))), grams[places], sums)


def _parts(text: bytes | None, size: int) -> Iterator[tuple[int, bytes]]:
    for at in range(0, len(text or b"") - size + 1, PART - size + 1):
        yield at, text[at:at + PART]


def _packed(values: np.ndarray) -> bytes:
    """Ordered numbers as differences, which are small or alike and so compress well."""
    return np.diff(values, prepend=0).tobytes()


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_buffer(), np.int64).cumsum() for x in column)])


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid)])


def _by_document(ids: np.ndarray, spans: np.ndarray) -> list[tuple[int, bytes]]:
    order = np.lexsort((spans, ids))
    ids, spans = ids[order], spans[order]
    at = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    return [(int(own), _packed(x)) for own, x in zip(ids[np.append(0, at)], np.split(spans, at), strict=True)] if len(ids) else []


class Strings:
    """Hashed strings that a task gathers; it passes on the first of equal ones, by range of their keys.

    Further ones are repeats already. Strings of one key meet in one task; it is the hash itself unless
    another is given. Each string has a document and a span: ``size`` times the first start plus the
    number of starts, which is below ``size``.
    """

    NAMES = ("range", "hashes", "keys", "ids", "spans")
    SCHEMA = "range int, hashes binary, keys binary, ids binary, spans binary"

    def __init__(self, ranges: int):
        self.edges = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)
        self.items: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def add(self, hashes: np.ndarray, keys: np.ndarray, doc_id: int, spans: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(hashes):
            self.items.append((hashes, keys, np.full(len(hashes), doc_id, np.int64), spans))
            self.held += len(hashes)
            if self.held >= GATHERED:
                yield from self.rows()

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.items:
            return
        hashes, keys, ids, spans = (np.concatenate(x) for x in zip(*self.items, strict=True))
        self.items, self.held = [], 0
        order = np.lexsort((spans, ids, hashes))
        first = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
        # Repeats are spread by document; their range only says where they go.
        again = order[~first]
        found = [(int(mix(np.array([own], np.int64).view(np.uint64))[0] % np.uint64(len(self.edges) + 1)), None, None,
                  np.array([own]).tobytes(), packed) for own, packed in _by_document(ids[again], spans[again])]
        first = np.sort(order[first])  # as they came, by document and start
        part = np.searchsorted(self.edges, keys[first], "right").astype(np.int32)
        first = first[np.argsort(part, kind="stable")]
        own_keys = not np.array_equal(keys, hashes)
        at = np.append(0, np.cumsum(np.bincount(part, minlength=len(self.edges) + 1))).tolist()
        for number, (start, end) in enumerate(zip(at[:-1], at[1:], strict=True)):
            if end > start:
                own = first[start:end]
                found.append((number, hashes[own].tobytes(), keys[own].astype(np.uint32).tobytes() if own_keys else None,
                              _packed(ids[own]), _packed(spans[own])))
        for at in range(0, len(found), 1000):
            columns = zip(*found[at:at + 1000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "range" else pa.binary())
                                              for n, c in zip(self.NAMES, columns, strict=True)], names=self.NAMES)


def _compared(strings: DataFrame) -> DataFrame:
    """Compare the tasks' :class:`Strings`: ``doc_id``, ``spans`` that do not come first, and ``split``, first
    ones that share their key with different ones."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        known, firsts = rows.filter(pc.is_null(rows["hashes"])), rows.filter(pc.is_valid(rows["hashes"]))
        found = [(own, packed, None) for own, packed in zip(_numbers(known["ids"], np.int64).tolist(), known["spans"].to_pylist(), strict=True)]
        if len(firsts):
            hashes, keys = _numbers(firsts["hashes"], np.uint64), _numbers(firsts["keys"], np.uint32)
            ids, spans = _unpacked(firsts["ids"]), _unpacked(firsts["spans"])
            order = np.lexsort((spans, ids, hashes))
            first = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
            again, first = order[~first], order[first]
            found += [(own, packed, None) for own, packed in _by_document(ids[again], spans[again])]
            if len(keys):
                _, place, n = np.unique(keys[first], return_inverse=True, return_counts=True)
                split = first[n[place] > 1]
                found += [(own, None, packed) for own, packed in _by_document(ids[split], spans[split])]
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                          names=["doc_id", "spans", "split"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []
        for batch in batches:
            numbers = batch["range"].to_numpy()
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                if end > start and numbers[start] != own:
                    if held:
                        yield compare(pa.Table.from_batches(held))
                    own, held = numbers[start], []
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(pa.Table.from_batches(held))

    return (strings.repartition("range").sortWithinPartitions("range").mapInArrow(ranges, "doc_id long, spans binary, split binary")
            .groupBy("doc_id").agg(F.collect_list("spans").alias("spans"), F.collect_list("split").alias("split")))


def repeated_starts(texts: DataFrame, size: int) -> DataFrame:
    """Per document with repeated strings: ``doc_id`` and their starts as ``spans``, in packed lists (see :class:`Strings`)."""
    # Several ranges of keys go to a partition, so a task compares one range at a time.
    n = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = Strings(n)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                for offset, part in _parts(text.as_py(), size) if doc_id is not None else ():
                    found = stretches(part, size)
                    yield from strings.add(found.hashes(found.starts, found.counts + size - 1), found.anchors, doc_id,
                                           (found.starts + offset) * size + found.counts)
        yield from strings.rows()

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = Strings(n)
        for batch in batches:
            for doc_id, text, split in zip(batch["doc_id"].to_pylist(), batch["text"], batch["split"], strict=True):
                if not split.is_valid or not len(split.values):
                    continue
                starts, counts = np.divmod(np.sort(_unpacked(split.values)), size)
                for offset, part in _parts(text.as_py(), size):
                    inside = (starts >= offset) & (starts + counts + size - 1 <= offset + len(part))
                    own = counts[inside]
                    if len(own):
                        every = np.repeat(starts[inside] - np.cumsum(own) + own, own) + np.arange(own.sum())
                        hashes = string_hashes(part, every - offset, size)
                        yield from strings.add(hashes, hashes, doc_id, every * size + 1)
        yield from strings.rows()

    stretched = checkpoint_frame(_compared(texts.mapInArrow(whole, Strings.SCHEMA)))
    # A left join, as in the last step, so that both share one shuffle of the texts.
    split = texts.join(stretched.select("doc_id", "split"), "doc_id", "left").select("doc_id", "text", "split")
    singles = _compared(split.mapInArrow(single, Strings.SCHEMA))
    return (stretched.select("doc_id", "spans").unionByName(singles.select("doc_id", "spans"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """Remove each byte covered by a ``size``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (unique integers) or further left in the same
    one. Texts count as UTF-8; a null text is empty, and a text without a ``doc_id`` is kept whole. Returns ``doc_id``, ``kept`` (binary, as a cut can
    fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the runs of removed bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, packed in zip(batch["text"], batch["spans"], strict=True):
                text = text.as_py() or b""
                if packed.is_valid and len(packed.values):
                    starts, counts = np.divmod(_unpacked(packed.values), size)
                    edges = (np.bincount(starts, minlength=len(text) + 1)
                             - np.bincount(starts + counts + size - 1, minlength=len(text) + 1))
                    removed = np.cumsum(edges[:-1]) > 0
                    n_removed, n_spans = int(removed.sum()), int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                    rows.append((np.frombuffer(text, np.uint8)[~removed].tobytes(), len(text), n_removed, n_spans))
                else:
                    rows.append((text, len(text), 0, 0))
            kept, *counts = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in counts)],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = texts.join(repeated_starts(texts, size), "doc_id", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(cut, schema)
