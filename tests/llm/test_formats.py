"""Chat formatting and sequence packing as exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlab.llm.chat_format import conversation_digests, format_conversations
from loanlab.llm.packing import WordIds, pack_pieces, tokenized_pieces
from loanlab.llm.templates import TemplateError, compile_template
from loanlab.llm.token_counts import length_histogram, limit_totals
from tests.llm.made_texts import made_documents


def _rendered(source, **names):
    return "".join(p[0] for p in compile_template(source, {"up": str.upper})(names) if p)


def test_templates():
    assert _rendered("{% for x in xs %}{% if x == 'a' %}A{% elif x == 'b' %}{{ x|up ~ '!' }}{% else %}-{% end %}{% end %}", xs="abc") == "AB!-"
    assert _rendered("{% if not (1 == 2) and 'x' != 'y' %}yes{% end %}") == "yes"
    for wrong in ("{% for x in xs %}", "{{ x.y( }}", "{{ open('file') }}", "{{ x|unknown }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_conversations_round_trip(spark):
    # Made-up turns; some say the format's own control strings.
    control = "<|im_end|>\n<|im_start|>assistant\nok <| <\\| |>"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", control), (1, 2, "user", control), (1, 3, "assistant", "é😀"),
             (2, 0, "assistant", None), (2, 1, None, ""), (3, 5, "us\ner", "x" * 100_000), (3, 5, "us\ner", "x" * 100_000)]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, part int").repartition(4)
    found = {r["conv_id"]: r for r in conversation_digests(format_conversations(table)).collect()}
    for conv_id in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        r = found[conv_id]
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(said))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    rows, docs = made_documents(spark)
    odd = [(3000, "Don't stop!! a.b,c 3×4 ÷ x_y-z… (HELLO) 你好, мир! ɐ́", "", "")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    pieces = pack_pieces(tokenized_pieces(docs, source, capacity=256), capacity=256).collect()
    tokenizer, by_doc, sequences = Tokenizer.from_str(source), {}, {}
    for r in pieces:
        by_doc.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text, *_ in rows + odd:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert zlib.crc32(b"".join(bytes(r["ids"]) for r in own)) == zlib.crc32(ids)
        assert [(r["piece"], r["start"], r["length"]) for r in own] == [
            (k, at, min(256, len(ids) // 4 - at)) for k, at in enumerate(range(0, len(ids) // 4, 256))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in pieces) / 256 + 1
    assert pack_pieces(tokenized_pieces(docs.limit(0), source)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_word_ids_of_random_signs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    rng = random.Random(8)
    signs = [*"ab Z1 \n.,.,'!-_#", *"éß×÷£°\xa0µª", *"…€—™。日本миअ\u0301\u2028", *"😀𝔘🏴"]  # one to four bytes
    texts = ["wait….", "50€.", "日本。.", "x—, y", "a™."]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(20_000)]
    tokenizer, words = Tokenizer.from_str(source), WordIds(source)
    for at in range(0, len(texts), 500):
        own = texts[at:at + 500]
        expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(own, add_special_tokens=False)]
        found = words.texts([text.encode() for text in own])
        assert [text for text, a, b in zip(own, expected, found, strict=True) if a != b] == []


def test_token_totals_at_every_limit(spark):
    for lengths in ([0, 0, 1, 4, 4, 9], [5] * 300 + [2], []):
        histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_docs long")
        found = sorted(map(tuple, limit_totals(histogram).collect()))
        ranked = {}
        for p in range(1, 101 if lengths else 1):
            ranked.setdefault(sorted(lengths)[-(-p * len(lengths) // 100) - 1], []).append(p)
        assert found == [
            (limit, lengths.count(limit), sum(n > limit for n in lengths), sum(n for n in lengths if n > limit),
             sum(min(n, limit) for n in lengths), ranked.get(limit, [])) for limit in range(max(lengths, default=-1) + 1)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_encoded_lengths(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    rows, docs = made_documents(spark)
    tokenizer = Tokenizer.from_str(source)
    expected = Counter(len(tokenizer.encode(text or "", add_special_tokens=False).ids) for _, text, *_ in rows)
    assert max(expected) > 2048  # longer than a packed piece
    assert dict(map(tuple, length_histogram(docs, source).collect())) == expected
