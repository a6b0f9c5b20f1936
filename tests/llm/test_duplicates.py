"""Duplicate removal compared with plain brute-force versions."""

from __future__ import annotations

from itertools import combinations

import pytest

from loanlab.llm.components import connected_components
from loanlab.llm.near_duplicates import near_duplicates
from loanlab.llm.repeated_bytes import remove_repeated_bytes
from loanlab.llm.repeated_windows import remove_repeated
from tests.llm.made_texts import SCHEMA, WORD, made_documents


def _components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def _shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 55), (7, 7), (60, 50), (70, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {55: 50, 60: 50}


def test_near_duplicates(spark):
    rows, docs = made_documents(spark)
    sets = {r[0]: _shingles(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = _components(sets, links)
    assert len(links) > 3
    found = sorted(map(tuple, near_duplicates(docs).collect()))
    assert found == sorted((i, len(sets[i]), least[i], least[i] == i) for i in sets)


def test_near_duplicates_apart_from_the_first_of_a_bucket(spark):
    # Many texts share a long passage, so they meet in buckets without being similar; some are alike in pairs.
    common = [f"c{i}" for i in range(60)]
    rows = [(i, " ".join([*common, *(f"p{i // 2}x{k}" for k in range(40)), f"end{i}"])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(40)}


def test_repeated_windows(spark):
    rows, docs = made_documents(spark)
    expected, first = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, covered = WORD.findall(text or ""), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                covered.update(range(at, at + 13))
        expected[i] = len(words), len(covered), [w for at, w in enumerate(words) if at not in covered]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], WORD.findall(r["kept_text"] or "")) for r in remove_repeated(docs).collect()}
    assert sum(e[1] for e in expected.values()) > 100
    assert found == expected


def test_repeated_bytes(spark):
    rows, docs = made_documents(spark)
    expected, seen = {}, set()
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        removed = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                removed[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        spans = sum(1 for run in bytes(removed).split(b"\0") if run)
        expected[i] = len(raw), sum(removed), spans, bytes(c for c, r in zip(raw, removed, strict=True) if not r)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_bytes(docs).collect()}
    assert found == expected


def test_repeated_bytes_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "a b c " * 50), (None, "a b c " * 50), (2, "a b c " * 50)], "doc_id int, text string")
    found = sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeated_bytes(docs).collect())
    assert found == [("1", 294), ("2", 300), ("None", 0)]


def test_repeated_windows_without_an_id_stay(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeated(docs).collect())
    assert found == [("1", 0), ("1", 0), ("2", 20), ("None", 0)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "another text"), (4, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in found if r["n_shingles"] == 2)[0] == (1, 1, True)
    assert sorted((r["component_id"], r["kept"]) for r in found if r["n_shingles"] == 2) == [(1, False), (1, True)]
    assert len(found) == len({r["doc_id"] for r in found}) == 4 and sum(r["kept"] for r in found) == 3


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated, remove_repeated_bytes])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
