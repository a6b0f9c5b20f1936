"""Format conversations for chat training and read the result back.

The format is a template (see :mod:`loanlab.llm.templates`). Texts may hold the format's own
control strings, so they are escaped reversibly. Conversations of any length pass through as
a stream of turns: no step holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role|escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% end %}"
    "{% else %}{{ turn.text|escape }}{% end %}<|im_end|>\n{% end %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Break up control strings (``<|``); :func:`unescape` restores the text exactly."""
    return text.replace("&", "&amp;").replace("<|", "&lt;|")


def escape_line(text: str) -> str:
    return escape(text).replace("\n", "&#10;")


def unescape(text: str) -> str:
    return text.replace("&#10;", "\n").replace("&lt;|", "<|").replace("&amp;", "&")


FILTERS = {"escape": escape, "escape_line": escape_line}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in chain(rows, [None]):
        if held and (row is None or len(held) == most):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
        if row is not None:
            held.append(row)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the formatted text in parts, one row per turn in order: ``conv_id``, ``part`` (from 0),
    ``formatted`` and ``learnt``, the spans ``[start, end)`` of that part under the loss mask. Null
    roles and texts are empty. Turns with equal numbers are ordered by role, then text; repeated
    rows count each time. Rows of one conversation stay together and in order for a next step.
    """
    conv_type = turns.schema["conv_id"].dataType
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = T.StructType([
        T.StructField("conv_id", conv_type), T.StructField("part", T.LongType()),
        T.StructField("formatted", T.StringType()),
        T.StructField("learnt", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        arrow = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learnt", spans)])

        def parts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
                number, texts, learnt, at = 0, [], [], 0
                for piece in chain(write({"turns": rows}), [None]):
                    if piece is None:
                        if texts:
                            yield conv_id, number, "".join(texts), learnt
                            number, texts, learnt, at = number + 1, [], [], 0
                        continue
                    text, masked = piece
                    if masked and text:
                        learnt.append({"start": at, "end": at + len(text)})
                    texts.append(text)
                    at += len(text)

        yield from _batches(parts(), arrow)

    return ordered.mapInArrow(render, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from the output of :func:`format_conversations`.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline
    per turn), ``loss_chars``, ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    arrow = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                rest = ""
                for part in parts:
                    chars += len(part["formatted"])
                    for span in part["learnt"]:
                        said = unescape(part["formatted"][span["start"]:span["end"]])
                        loss.update(said.encode())
                        loss_chars += len(said)
                    rest, at = rest + part["formatted"], 0
                    for m in TURN.finditer(rest):
                        turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                        n_turns, at = n_turns + 1, m.end()
                    rest = rest[at:]
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batches(digests(), arrow)

    return formatted.mapInArrow(read, schema)
