"""The stages of corpus preparation on a few documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SENTENCES = [f"Traveller number {i} crossed bridge {i * 7} at dawn, wrote letter {i * 13} about town {i * 29}." for i in range(400)]


def _text(first: int, n: int = 12) -> str:
    return "\n".join(SENTENCES[first:first + n])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_stages(spark, tmp_path):
    passage = _text(300, 6)
    texts = [_text(0), _text(0), _text(20), f"{_text(40)}\n{passage}", f"{_text(60)}\n{passage}", _text(80), None, "", "Home | News | About"]
    rows = [(i, text, "en", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, SENTENCES[85] + " " + SENTENCES[86])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name.replace(" ", "-")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "-")))
        assert docs.columns == columns
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 2, 3, 4]]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert SENTENCES[302] in kept[3]["text"] and SENTENCES[302] not in kept[4]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r["doc_id"] for r in packed.collect()}) == left[-1]


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    texts = [_text(20 * k) for k in range(6)]
    item = " ".join(texts[5].split()[:30])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (None, texts[5])]
    table = spark.createDataFrame([(i, text, None, len(text)) for i, text in rows], "doc_id long, text string, lang string, n_chars int")
    table.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    for stage, left in ((corpus_pipeline.drop_near_duplicates, texts), (corpus_pipeline.drop_repeated_passages, texts),
                        (corpus_pipeline.drop_contaminated, texts[:5])):
        found = stage(spark, docs, str(tmp_path)).collect()
        assert sorted(r["text"] for r in found) == sorted(left)
        assert len({r["doc_id"] for r in found} - {None}) == len(left)
        assert {r["doc_id"] for r in found if r["text"] == texts[0]} == {1}


def test_clean_lines_leaves_a_column_named_quality(spark, tmp_path):
    docs = spark.createDataFrame([(1, _text(0), 1)], "doc_id long, text string, quality int")
    found = corpus_pipeline.clean_lines(spark, docs, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, _text(0), 1)]
