"""Token groups and links compared with a token-by-token version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlab.llm.token_alignment import align_documents, byte_level_bytes, correspondence_scores, correspondences
from tests.llm.made_texts import made_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _groups(text, a, b):
    """Both tokenizers' ids in groups, found by walking along the tokens."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    decode = byte_level_bytes()
    raw = ([bytes(decode[c] for c in a.id_to_token(i)) for i in ids[0]],
           [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
    if not b"".join(raw[0]) == b"".join(raw[1]) == (" " + text).encode():
        return []
    groups, own, ends, at = [], ([], []), [0, 0], [0, 0]
    while at != [len(ids[0]), len(ids[1])]:
        side = int(ends[0] > ends[1] or at[0] == len(ids[0]))
        own[side].append(ids[side][at[side]])
        ends[side] += len(raw[side][at[side]])
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def _expected(rows, models):
    a, b = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    groups = {doc_id: _groups(text, a, b) if text else [] for doc_id, text in rows}
    links = {doc_id: [pair for group in own for pair in product(*group)] for doc_id, own in groups.items()}
    n_docs = Counter(pair for own in links.values() for pair in set(own))
    best = {}
    for (i, _), n in n_docs.items():
        best[i] = max(n, best.get(i, 0))
    for doc_id, own in groups.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        yield (doc_id, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links[doc_id]),
               hashlib.sha256(written.encode()).hexdigest() if own else "",
               sum(n_docs[p] == best[p[0]] for p in links[doc_id]), sum(n_docs[p] for p in links[doc_id]))


def _found(docs, models, **options):
    aligned = align_documents(docs, *models)
    return sorted(map(tuple, correspondence_scores(aligned, correspondences(aligned), **options).collect()), key=str)


def test_alignment(spark, models):
    rng = random.Random(5)
    # Made-up texts: random signs, odd white space, control strings, long runs that share few token ends.
    signs = "ab cd  \n\t.,!?'-=é日本😀▁\xa0　\x85\x1c1234ABC"
    rows = [(i, text) for i, text, *_ in made_documents(spark)[0]]
    rows += [(2000 + i, "".join(rng.choices(signs, k=rng.randint(0, 60)))) for i in range(500)]
    rows += [(3000, "=" * 3000 + " x"), (3001, "<|endoftext|> <s> don't  stop"), (3002, " " * 50), (3003, "\x00")]
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id long, text string, n_a int, pair int").repartition(4)
    expected = sorted(_expected(rows, models), key=str)
    assert _found(docs, models) == expected
    # More pairs than may be sent to every task are joined instead.
    assert _found(docs, models, most_sent=10) == expected


def test_repeated_rows_and_no_rows(spark, models):
    docs = spark.createDataFrame([(1, "some text")] * 2 + [(None, "some text")], "doc_id int, text string")
    for most_sent in (0, 100):
        found = _found(docs, models, most_sent=most_sent)
        assert [r[0] for r in found] == [1, 1, None] and len({r[1:] for r in found}) == 1
        assert found[0][-1] == 3 * found[0][4]
    assert _found(docs.limit(0), models) == []
