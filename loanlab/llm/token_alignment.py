"""Align the tokens of two tokenizers and count which tokens stand for each other.

Both tokenizers split the same bytes. Wherever a token of each ends at the same byte, a group of
tokens ends; every token of one kind is linked with every token of the other kind in its group. How
many documents link a pair of ids tells how well the two ids correspond.

A text is aligned run by run. A run is a space and what follows it up to the next single space; both
tokenizers always part runs there, so a run has the same groups in any text and is aligned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlab.operators.ordering import checkpoint_frame

#: Pairs of ids that are sent to every task (13 bytes each); more are joined.
MOST_SENT = 4_000_000
#: Links that a task gathers before it counts them.
GATHERED = 2_000_000
RUN = re.compile(r"(?<=\S) (?=\S)")
SPACE_PIECE = "▁"
LINK = np.dtype([("pair", "<u4"), ("times", "<i8")])
#: Marks parts of texts that white space joins with their neighbours.
UNPARTED = object()
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves, the others follow from character 256 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligned(NamedTuple):
    """Runs of text with their tokens, groups and links; ``*_cuts`` say where each run's part begins."""

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]  #: where each group ends in the two id lists
    group_cuts: np.ndarray
    links: np.ndarray
    link_cuts: np.ndarray

    def measures(self) -> np.ndarray:
        """Per run: tokens of both kinds, groups and links."""
        sizes = [np.diff(ends, prepend=0) for ends in self.ends]
        per_group = np.stack([*sizes, np.ones(len(sizes[0]), np.int64), sizes[0] * sizes[1]], axis=1)
        return np.add.reduceat(per_group, self.group_cuts[:-1])


class TokenAligner:
    """Aligned runs of texts, remembered between texts.

    ``keep`` turns newly aligned runs into what is remembered of each. Up to twice ``most`` runs are
    kept: a full table becomes the old one, from which runs still in use come back.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes, keep: Callable[[Aligned], list], most: int = 250_000):
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.keep, self.most = keep, most
        self.known: dict[str, object] = {}
        self.old: dict[str, object] = {}
        decode, size = byte_level_bytes(), self.a.get_vocab_size()
        a_bytes = [bytes(decode.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(size)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_PIECE, " ").encode()
                   for i, piece in enumerate(pieces)]
        self.token_bytes = a_bytes, b_bytes
        self.lengths = tuple(np.array([len(x) for x in own], np.int64) for own in self.token_bytes)
        # A piece with a space inside could join two runs; then whole texts are aligned.
        self.parted = not any(re.search(f"[^{SPACE_PIECE}]{SPACE_PIECE}", piece) for piece in pieces)

    def _ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both tokenizers' ids of a text that begins with a space; nothing if its bytes are not theirs."""
        ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:], num_threads=1)
        raw = text.encode()
        return ids if all(b"".join(map(own.__getitem__, i)) == raw for own, i in zip(self.token_bytes, ids, strict=True)) else None

    def align(self, runs: list[str]) -> Aligned | None:
        """Align runs as one text. Groups end where the two lists of token ends meet."""
        found = self._ids("".join(runs))
        if found is None:
            return None
        ids = tuple(np.array(x, np.int64) for x in found)
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids, strict=True)]
        at_end = [dict(zip(own.tolist(), range(1, len(own) + 1), strict=True)) for own in ends]
        common = sorted(at_end[0].keys() & at_end[1].keys())
        cuts = tuple(np.fromiter(map(own.__getitem__, common), np.int64, len(common)) for own in at_end)
        run_ends = np.cumsum([len(run.encode()) for run in runs])
        group_cuts = np.concatenate([[0], np.searchsorted(np.array(common), run_ends) + 1])
        links, link_ends = _links(ids, cuts)
        return Aligned(ids, cuts, group_cuts, links, np.concatenate([[0], link_ends[group_cuts[1:] - 1]]))

    def _learn(self, runs: set[str]) -> None:
        for run in [run for run in runs if run in self.old]:
            self.known[run] = self.old[run]
            runs.remove(run)
        plain = [run for run in runs if run == run.strip() != "" and SPACE_PIECE not in run]
        aligned = self.align([" " + run for run in plain]) if plain else None
        if aligned is not None:
            self.known.update(zip(plain, self.keep(aligned), strict=True))
            runs.difference_update(plain)
        for run in runs:
            self.known[run] = self._alone(run) if run == run.strip() != "" else UNPARTED

    def _alone(self, text: str) -> object:
        aligned = self.align([" " + text])
        return None if aligned is None else self.keep(aligned)[0]

    def _unparted(self, text: str) -> list:
        """The runs of a text where white space meets a space; only other spaces part it."""
        found = []
        for run in RUN.split(text) if self.parted else [text]:
            key = " " + run  # other keys hold no space
            if key not in self.known:
                self.known[key] = self.old.get(key) or self._alone(run)
            found.append(self.known[key])
        return found

    def texts(self, texts: list[str | None]) -> Iterator[list | None]:
        """What is remembered of each text's runs in order; nothing for a text without tokens."""
        if len(self.known) > self.most:
            self.old, self.known = self.known, {}
        split = [text.split(" ") if text and self.parted else [""] for text in texts]
        found = [list(map(self.known.get, own)) for own in split]
        gaps = [[i for i, kept in enumerate(own) if kept is None] if None in own else [] for own in found]
        if missing := {own[i] for own, at in zip(split, gaps, strict=True) for i in at}:
            self._learn(missing)
        for text, own, kept, at in zip(texts, split, found, gaps, strict=True):
            for i in at:
                kept[i] = self.known[own[i]]
            if text and UNPARTED in kept:
                kept = self._unparted(text)
            yield kept if text and None not in kept else None


def _links(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids linked in each group with how often, and where each group's pairs end."""
    tokens, times, sizes = [], [], []
    for own, ends in zip(ids, cuts, strict=True):
        group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        keys, count = np.unique(group << 32 | own, return_counts=True)  # a long group repeats few ids
        tokens.append(keys & 0xFFFFFFFF)
        times.append(count)
        sizes.append(np.bincount(keys >> 32, minlength=len(ends)))
    pairs = sizes[0] * sizes[1]
    ends = np.cumsum(pairs)
    within = np.arange(pairs.sum()) - np.repeat(ends - pairs, pairs)
    firsts = [np.repeat(np.cumsum(size) - size, pairs) for size in sizes]
    a, b = (first + step for first, step in zip(firsts, np.divmod(within, np.repeat(sizes[1], pairs)), strict=True))
    links = np.empty(len(within), LINK)
    links["pair"], links["times"] = tokens[0][a] << 16 | tokens[1][b], times[0][a] * times[1][b]
    return links, ends


def _parts(batches: Iterator[pa.RecordBatch], most: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, most) for batch in batches for at in range(0, len(batch), most))


def align_documents(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """The token groups of every document (``doc_id`` of any kind, ``text``).

    ``byte_level_json`` is a byte-level tokenizer (ids ``a``), ``piece_model`` a piece tokenizer that puts a
    space in front (ids ``b``); both have at most 65,536 ids. Returns per row ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``), and the distinct linked pairs as ``pairs`` (unsigned 32-bit, ``a * 65536 + b``)
    with ``times``, how often each is linked (unsigned, of the width that the largest needs). Texts that are
    null, empty, or that a tokenizer does not give back byte for byte have no tokens: zeros and ''.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keep(x: Aligned) -> list[tuple[bytes, bytes, bytes]]:
            links = [x.links[i:j].tobytes() for i, j in zip(x.link_cuts[:-1], x.link_cuts[1:], strict=True)]
            return list(zip([row.tobytes() for row in x.measures()], written.groups(x), links, strict=True))

        aligner = TokenAligner(*shared.value, keep)
        written = WrittenGroups(*(len(own) for own in aligner.token_bytes))
        for batch in _parts(batches):
            measures, rows = [], []
            for found in aligner.texts(batch["text"].to_pylist()):
                if found is None:
                    measures.append(np.zeros(4, np.int64))
                    rows.append(("", b"", b""))
                    continue
                own, groups, linked = zip(*found, strict=True)
                measures.append(np.frombuffer(b"".join(own), np.int64).reshape(-1, 4).sum(axis=0))
                digest = hashlib.sha256(groups[0])
                for at in range(1, len(groups), 10_000):
                    digest.update(b";" + b";".join(groups[at:at + 10_000]))
                links = np.frombuffer(b"".join(linked), LINK)
                pairs, at = np.unique(links["pair"], return_inverse=True)
                times = np.zeros(len(pairs), np.int64)
                np.add.at(times, at, links["times"])
                rows.append((digest.hexdigest(), pairs.tobytes(), times.astype(np.min_scalar_type(times.max())).tobytes()))
            digests, pairs, times = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, np.stack(measures, axis=1)), pa.array(digests, pa.string()),
                 pa.array(pairs, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", *MEASURES, "groups_sha256", "pairs", "times"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{m} long' for m in MEASURES)}, "
              "groups_sha256 string, pairs binary, times binary")
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def correspondences(aligned: DataFrame) -> DataFrame:
    """Pairs of token ids linked by the documents of :func:`align_documents`.

    Returns ``a``, ``b``, ``n_docs`` (documents that hold the pair linked) and ``best``, whether no other
    ``b`` has more documents for this ``a``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_docs = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        held: list[np.ndarray] = []
        n_held = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([pairs, *held]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n_docs, np.ones(n_held, np.int64)]), len(keys)).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(pairs), 100_000):
                own = pairs[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((own >> 16).astype(np.int32)), pa.array((own & 0xFFFF).astype(np.int32)),
                     pa.array(n_docs[at:at + 100_000])], names=["a", "b", "n_docs"])

        for batch in batches:
            for own in batch["pairs"]:
                held.append(np.frombuffer(own.as_buffer(), np.uint32))
                n_held += len(held[-1])
                if n_held >= GATHERED:
                    pairs, n_docs = merged()
                    held, n_held = [], 0
            if len(pairs) >= GATHERED:
                yield from rows()
                pairs, n_docs = pairs[:0], n_docs[:0]
        pairs, n_docs = merged()
        yield from rows()

    counts = (aligned.select("pairs").mapInArrow(count, "a int, b int, n_docs long")
              .groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs")))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def _times(pairs: pa.Scalar, times: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    keys, raw = np.frombuffer(pairs.as_buffer(), np.uint32), times.as_buffer()
    return keys, np.frombuffer(raw, f"u{len(raw) // len(keys) if len(keys) else 1}").astype(np.int64)


def correspondence_scores(aligned: DataFrame, pairs: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Measure the documents of :func:`align_documents` against the corpus's :func:`correspondences`.

    Replaces their pairs by ``n_best`` (links whose pair is the best for its ``a``) and ``count_sum`` (the
    documents of each link's pair, summed). Up to ``most_sent`` pairs are sent to every task; more are
    joined with each document's links.
    """
    pairs = checkpoint_frame(pairs)
    rest = [c for c in aligned.columns if c not in ("pairs", "times")]
    if pairs.count() > most_sent:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, own, times in zip(batch["_row"], batch["pairs"], batch["times"], strict=True):
                    keys, n = _times(own, times)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), row.as_py())), pa.array((keys >> 16).astype(np.int32)),
                         pa.array((keys & 0xFFFF).astype(np.int32)), pa.array(n)], names=["_row", "a", "b", "n"])

        aligned = checkpoint_frame(aligned.withColumn("_row", F.monotonically_increasing_id()))
        links = aligned.select("_row", "pairs", "times").mapInArrow(unpack, "_row long, a int, b int, n long")
        scores = links.join(pairs, ["a", "b"]).groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n_docs") * F.col("n")).alias("count_sum"))
        return aligned.select("_row", *rest).join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])

    table = pairs.select((F.col("a").cast("long") * 65536 + F.col("b")).alias("pair"), "n_docs", "best").toArrow()
    keys, n_docs, best = (column.to_numpy() for column in table.columns)
    order = np.argsort(keys)
    sent = aligned.sparkSession.sparkContext.broadcast((keys[order].astype(np.uint32), n_docs[order], best[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs, best = sent.value
        for batch in batches:
            found = np.zeros((len(batch), 2), np.int64)
            for row, (own, times) in enumerate(zip(batch["pairs"], batch["times"], strict=True)):
                own, times = _times(own, times)
                at = np.searchsorted(keys, own)
                found[row] = times[best[at]].sum(), (n_docs[at] * times).sum()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *map(pa.array, found.T.copy())],
                                             names=[*rest, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*rest).schema)
    return aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long")


class WrittenGroups:
    """Groups as text: ids in order, ``,`` between ids of a kind, ``|`` before the second kind, ``;`` between groups."""

    def __init__(self, n_a: int, n_b: int):
        self.second = 2 * n_a
        self.texts = [f"{i}{mark}".encode() for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks]

    def groups(self, x: Aligned) -> list[bytes]:
        """The groups of each run, without a ``;`` at the end."""
        (a, b), (a_ends, b_ends) = x.ids, x.ends
        out = np.empty(len(a) + len(b), np.int64)
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        a_codes, b_codes = 2 * a, 2 * b + self.second
        a_codes[a_ends - 1] += 1
        b_codes[b_ends - 1] += 1
        out[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_codes
        out[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_codes
        texts = list(map(self.texts.__getitem__, out.tolist()))
        ends = (a_ends + b_ends)[x.group_cuts[1:] - 1].tolist()
        return [b"".join(texts[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends, strict=True)]
