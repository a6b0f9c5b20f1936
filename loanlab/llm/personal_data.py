"""Find personal data in texts, also by the words that give it away.

Addresses, card and phone numbers have patterns. What stands near one of them again and again says as
much: a word that hardly occurs without a certain number reveals it. Co-occurrence over the corpus measures
this: the information that a term gives about an entity, as a share of all the information that the
entity holds. Terms above a threshold are generalised, those close to certainty are removed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.operators.ordering import checkpoint_frame

#: Kinds of spans in the order in which they count where two begin alike.
KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9.]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
NO_DIGITS = {ord(c): None for c in " -().+"}
#: Cells of the table by which tasks pass over words that are no term; terms that meet in one are told apart later.
CELLS = 1 << 22
#: Terms that a task counts before it passes them on.
GATHERED = 500_000


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits: every second digit from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Addresses and numbers in a text: start, number of the kind, end; in order. Time grows with the text's length only."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for run in NUMBERS.finditer(text):
        if run[0].count(".") >= 3:
            found += [(run.start() + m.start(), 1, run.start() + m.end()) for m in ADDRESS.finditer(run[0])
                      if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].translate(NO_DIGITS)) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(m[0].translate(NO_DIGITS)) <= 15]
    return sorted(found)


def _near(text: str, start: int, end: int, reach: int) -> set[str]:
    """Words that lie wholly within ``reach`` characters before ``start`` or after ``end``."""
    before, after = text[max(0, start - reach - 1):start], text[end:end + reach + 1]
    words = [m[0] for m in WORD.finditer(before) if m.start() > 0 or start <= reach]
    words += [m[0] for m in WORD.finditer(after) if m.end() <= reach]
    return {word.lower() for word in words if len(word) > 2}


def _evidence(texts: DataFrame, reach: int) -> DataFrame:
    """Documents per ``entity``, ``term`` near it and ``sketch`` of the text; without a term, all that hold the entity."""

    def rows(counts: Counter) -> pa.RecordBatch:
        entities, terms, sketches = zip(*counts, strict=True) if counts else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(entities, pa.string()), pa.array(terms, pa.string()), pa.array(sketches, pa.int64()),
             pa.array(counts.values(), pa.int64())], names=["entity", "term", "sketch", "n"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                near: dict[str, set[str]] = {}
                for start, kind, end in pattern_spans(text) if text else []:
                    value = text[start:end].lower() if kind < 2 else text[start:end].translate(NO_DIGITS)
                    near.setdefault(f"{KINDS[kind]}:{value}", set()).update(_near(text, start, end, reach))
                if near:
                    sketch = min((zlib.crc32(word.encode()) for word in set(WORD.findall(text))), default=0)
                    counts.update((entity, None, 0) for entity in near)
                    counts.update((entity, term, sketch) for entity, terms in near.items() for term in terms)
                if len(counts) >= GATHERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (texts.mapInArrow(find, "entity string, term string, sketch long, n long")
            .groupBy("entity", "term", "sketch").agg(F.sum("n").alias("n")))


def _cell(term: Column) -> Column:
    return F.crc32(F.encode(term, "UTF-8")) % CELLS


def _table(terms: DataFrame) -> Broadcast:
    """A table of fixed size with a mark in each term's cell."""
    marks = np.zeros(CELLS, np.uint8)
    marks[terms.select(_cell(F.col("term")).alias("cell")).distinct().toArrow()["cell"].to_numpy()] = 1
    return terms.sparkSession.sparkContext.broadcast(marks.tobytes())


def _documents_per_term(texts: DataFrame, terms: DataFrame) -> DataFrame:
    table = _table(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, counts = table.value, Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(word for word in set(map(str.lower, WORD.findall(text or ""))) if marks[zlib.crc32(word.encode()) % CELLS])
            if len(counts) >= GATHERED:
                yield rows()
                counts.clear()
        yield rows()

    return texts.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, least_texts: float = 5.0,
                     reach: int = 120) -> DataFrame:
    """Terms that reveal an address, card or phone number in ``docs`` (``text``).

    A term is a word of three or more letters or digits, in lower case, within ``reach`` characters of the
    entity. It reveals ``ln(p(t, e) / (p(t) p(e)))`` of the entity's ``-ln p(e)``; the share is
    ``disclosure``, 1 for a term that never occurs without the entity. At least ``least_texts`` different texts
    must hold both: copies and near copies, which agree in a sketch of their words, hardly add to that number.
    Returns ``term``, ``entity`` (its most revealed one), ``disclosure`` and ``action``: ``generalise`` or,
    from ``remove_at`` on, ``remove``.
    """
    texts = docs.select("text")
    evidence = checkpoint_frame(_evidence(texts, reach))
    entities = evidence.where("term is null").select("entity", F.col("n").alias("n_entity"))
    pairs = checkpoint_frame(
        evidence.where("term is not null").groupBy("entity", "term").agg(
            F.sum("n").alias("n_both"), F.sum(F.col("n").cast("double") * F.col("n")).alias("_squares"))
        .where(F.col("n_both").cast("double") * F.col("n_both") >= least_texts * F.col("_squares")).drop("_squares"))
    known = pairs.join(entities, "entity").join(_documents_per_term(texts, pairs.select("term")), "term")
    n = F.lit(float(texts.count()))
    share = F.ln(F.col("n_both") * n / F.col("n_term") / F.col("n_entity")) / F.ln(n / F.col("n_entity"))
    return (known.where(F.col("n_entity") < n).withColumn("disclosure", share).where(F.col("disclosure") >= generalise_at)
            .groupBy("term").agg(F.max(F.struct("disclosure", "entity")).alias("most"))
            .select("term", "most.entity", "most.disclosure",
                    F.when(F.col("most.disclosure") >= remove_at, "remove").otherwise("generalise").alias("action")))


def personal_spans(docs: DataFrame, terms: DataFrame, keep_text: bool = False) -> DataFrame:
    """All personal data in ``docs`` (``doc_id`` of any kind, ``text``), by patterns and by ``terms``.

    Returns per row ``doc_id``, with ``keep_text`` also ``text``, and ``spans``: ``start``, ``kind`` (see
    ``KINDS``), ``end`` and ``action`` (``generalise`` or ``remove``), in code points and in order. Occurrences
    of :func:`disclosing_terms` inside an address or number are part of that. A null text has no spans.
    """
    terms = checkpoint_frame(terms.select("term", "action"))
    table = _table(terms)
    span = "start long, kind int, end long"

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = table.value
        struct = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        named = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("term", pa.string())])
        any_term = 1 in marks
        for batch in batches:
            spans, hits = [], []
            for text in batch["text"].to_pylist():
                found = pattern_spans(text) if text else []
                spans.append([{"start": start, "kind": kind, "end": end} for start, kind, end in found])
                own, taken = [], iter([*found, (len(text or ""), 0, len(text or ""))])
                start, _, end = next(taken)
                for m in WORD.finditer(text) if text and any_term else ():
                    while end <= m.start():
                        start, _, end = next(taken)
                    if m.end() <= start and marks[zlib.crc32((word := m[0].lower()).encode()) % CELLS]:
                        own.append({"start": m.start(), "end": m.end(), "term": word})
                hits.append(own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, pa.list_(struct)), pa.array(hits, pa.list_(named))],
                names=[*batch.schema.names, "found", "hits"])

    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, found array<struct<{span}>>, hits array<struct<start long, end long, term string>>"
    marked = docs.mapInArrow(mark, schema)
    marked = checkpoint_frame((marked if keep_text else marked.drop("text")).withColumn("_row", F.monotonically_increasing_id()))
    by_term = (marked.select("_row", F.inline("hits")).join(terms, "term").groupBy("_row").agg(F.collect_list(
        F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "action")).alias("terms")))
    every = F.expr("array_sort(concat(transform(found, s -> struct(s.start, s.kind, s.end, 'generalise' as action)), coalesce(terms, array())))")
    kinds = F.array(*map(F.lit, KINDS))
    return marked.join(by_term, "_row", "left").withColumn("spans", F.transform(every, lambda s: F.struct(
        s.start.alias("start"), F.get(kinds, s.kind).alias("kind"), s.end.alias("end"), s.action.alias("action")))
    ).drop("_row", "found", "hits", "terms")


def sanitised_texts(found: DataFrame) -> DataFrame:
    """Texts of :func:`personal_spans` (with ``keep_text``) with each span replaced by its kind in brackets, or removed."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [text[at:span["start"]], f"[{span['kind']}]" if span["action"] == "generalise" else ""]
                    at = max(at, span["end"])
                texts.append(text if text is None else "".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return found.select("doc_id", "text", "spans").mapInArrow(write, found.select("doc_id", "text").schema)
