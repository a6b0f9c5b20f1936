"""Pack tokenized documents into sequences of a fixed length.

The packing is planned on the histogram of piece lengths, not on the pieces: best-fit decreasing
places all pieces of one length at once, so the plan has a few slots per length however many
documents there are. Each piece then takes the slot that its rank among pieces of its length
points to.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from loanlab.session import checkpoint_dir

#: Encoded words that a worker keeps for its next tasks, by tokenizer.
_ENCODED: dict[int, WordIds] = {}


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, from the ids of their words.

    The tokenizer must split text at white space and between letters and other signs, ignore the
    white space and the case of letters, and mark each part's last token with ``</w>``; then a part
    has the same ids in any text. Up to twice ``most`` words are kept: a full table becomes the old
    one, from which words still in use come back.
    """

    #: All ASCII signs, and the first bytes of characters that may be other signs, as ``!``.
    SIGNS = bytes(33 if chr(b) in string.punctuation or b in (0xC2, *range(0xC4, 256)) else b for b in range(256))
    #: A character of several bytes that may be a sign, right before a sign; looked for after ``SIGNS``.
    LONG_SIGN = re.compile(rb"![\x80-\xBF]+!")

    def __init__(self, tokenizer_json: str, most: int = 450_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.known: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, those of letters alone in one go."""
        for word in [word for word in words if word in self.old]:
            self.known[word] = self.old[word]
            words.remove(word)
        plain = [word for word in words if word.decode("utf-8", "replace").isalpha()]
        joined = self.tokenizer.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids
        ids = np.array(joined, "<u4")
        ends = 4 * np.flatnonzero(self.ends[ids]) + 4
        if len(ends) == len(plain):  # one part for each word
            packed, at = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist(), strict=True):
                self.known[word], at = packed[at:end], end
            words.difference_update(plain)
        for word in words:
            self.known[word] = self._encode(word)

    def _words(self, text: bytes) -> list[bytes]:
        signs = text.translate(self.SIGNS)
        if b"!!" not in signs and b" !" not in signs and b"\xc3\x97" not in text and b"\xc3\xb7" not in text \
                and not self.LONG_SIGN.search(signs):
            # every sign stands alone behind a letter or digit, so it can be parted from it
            text = text.lower().replace(b".", b" . ").replace(b",", b" , ")
        return text.split()

    def texts(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.most:
            self.old, self.known = self.known, {}
        words = [self._words(text) for text in texts]
        found = [list(map(self.known.get, own)) for own in words]
        gaps = [[i for i, ids in enumerate(own) if ids is None] if None in own else [] for own in found]
        missing = {own[i] for own, at in zip(words, gaps, strict=True) for i in at}
        if missing:
            self._learn(missing)
        for own, ids, at in zip(words, found, gaps, strict=True):
            for i in at:
                ids[i] = self.known[own[i]]
        return [b"".join(ids) for ids in found]


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document (``doc_id``, ``text``; a null text is empty), cut where too long.

    A document is its ids and then ``end_id``. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids`` (binary, little-endian 32-bit), and ``part`` and ``part_rank``,
    the piece's number among pieces of its length in the task that made it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("part", T.IntegerType()),
        T.StructField("part_rank", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        words = _ENCODED.get(key) or _ENCODED.setdefault(key, WordIds(shared.value))
        end, seen = np.array([end_id], "<u4").tobytes(), [0] * (capacity + 1)
        part = TaskContext.get().partitionId()
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            rows: list[list] = [[] for _ in range(6)]
            texts = words.texts([text or b"" for text in batch["text"].to_pylist()])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    for column, value in zip(rows, (doc_id, piece, at // 4, length, own, seen[length]), strict=True):
                        column.append(value)
                    seen[length] += 1
            ids_of, piece, start, length, ids, rank = rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids_of, batch.schema.field("doc_id").type), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([part] * len(piece), pa.int32()), pa.array(rank, pa.int64())],
                names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def plan_slots(histogram: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Best-fit decreasing over counts.

    Returns for each length its slots in rank order: ``(first rank, pieces per sequence, first
    sequence, offset)``. Ranks from one slot's first to the next slot's go to consecutive
    sequences, so many to each, beginning at the offset.
    """
    space: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    opened, plan = 0, {}
    for length in sorted(histogram, reverse=True):
        left, rank, slots = histogram[length], 0, []
        while left:
            free = min((s for s in space if s >= length), default=0)
            if free:
                first, n = space[free].pop()
                if not space[free]:
                    del space[free]
            else:
                free, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = free // length
            full, rest = min(n, left // each), 0
            if full:
                slots.append((rank, each, first, capacity - free))
                space.setdefault(free - each * length, []).append((first, full))
            if full < n and (rest := left - full * each):
                slots.append((rank + full * each, rest, first + full, capacity - free))
                space.setdefault(free - rest * length, []).append((first + full, 1))
            if unused := n - full - bool(rest):
                space.setdefault(free, []).append((first + n - unused, unused))
            rank += full * each + rest
            left -= full * each + rest
        plan[length] = slots
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces (``length``, ``part``, ``part_rank`` and any other columns) into sequences.

    Returns the other columns and ``length`` with ``sequence_id`` and ``offset``. Pieces fill each
    sequence from 0 without gaps. The pieces are written to the checkpoint folder first, so their
    ranks hold even if tasks run again.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_slots(histogram, capacity)
    plan = {length: np.array(slots, np.int64).T for length, slots in plan.items()}

    before = counts.selectExpr(
        "part", "length", "sum(n) over (partition by length order by part) - n as before")
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("part_rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for own in np.unique(length):
            rows = length == own
            first, each, at, start = plan[own]
            k = np.searchsorted(first, rank[rows], "right") - 1
            row, column = np.divmod(rank[rows] - first[k], each[k])
            sequence[rows], offset[rows] = at[k] + row, start[k] + column * own
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [c for c in pieces.columns if c not in ("part", "part_rank")]
    return ranked.withColumn("slot", slot("length", "rank")).select(*kept, "slot.sequence_id", "slot.offset")
