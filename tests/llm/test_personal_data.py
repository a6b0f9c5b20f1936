"""Personal data by patterns against plain regular expressions, and terms that reveal it."""

from __future__ import annotations

import math
import random
import re

from loanlab.llm.personal_data import disclosing_terms, passes_luhn, pattern_spans, personal_spans, sanitised_texts

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == 2 and not (14 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == 3 and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")  # a public test number
    rng, found = random.Random(2), 0
    pieces = ["a@b.c", "@", ".", "1", "25", "256", "192.168.0.1", "+", " ", "-", "(", ")", "x.y", "_", "é", "4111 1111-1111 1111", "555 0100", "000"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        expected = _expected(text)
        found += len(expected)
        assert pattern_spans(text) == expected, text
    assert found > 10_000


def test_long_texts_take_little_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 2_000_000, "1." * 1_000_000, "+1" * 1_000_000, "+1" + "(" * 2_000_000):
        assert all(kind == 1 for _, kind, _ in pattern_spans(text))


def _made_texts():
    # Made up for the test: a person and a company number that keep meeting, in texts that otherwise differ.
    rng = random.Random(3)
    filler = [f"word{i}" for i in range(400)]

    def words(n):
        return " ".join(rng.choices(filler, k=n))

    texts = [f"{words(40)} ask Zubrowska at +1 (555) 555-0100 {words(40)}" for _ in range(12)]
    texts += [f"{words(60)} Zubrowska {words(5)}", None, "", "Zubrowska@example.org"]
    copied = f"{words(30)} Quillfeather wrote from 10.1.2.3 {words(30)}"
    texts += [copied + f" copy{i}" for i in range(40)] + [words(60) for _ in range(150)]
    return texts


def test_terms_that_reveal(spark):
    texts = _made_texts()
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], "doc_id int, text string, term string, spans string").repartition(4)
    found = {r["term"]: r for r in disclosing_terms(docs).collect()}
    n, both, term, entity = len(texts), 12, 14, 12
    assert set(found) == {"zubrowska", "ask"}  # not what only copies of one text say
    assert math.isclose(found["zubrowska"]["disclosure"], math.log(both * n / term / entity) / math.log(n / entity))
    assert found["zubrowska"]["entity"] == "phone:15555550100"
    assert (found["zubrowska"]["action"], found["ask"]["action"]) == ("generalise", "remove")

    spans = personal_spans(docs, disclosing_terms(docs), keep_text=True)
    clean = {r["doc_id"]: r["text"] for r in sanitised_texts(spans).collect()}
    assert len(clean) == len(texts) and clean[13] is None and clean[14] == ""
    assert clean[15] == "[email]" and " [term] word" in clean[12]
    assert "  [term] at [phone] word" in clean[0] and clean[100] == texts[100]
    assert "Quillfeather wrote from [ip] " in clean[16]


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "me@example.org")] * 2 + [(None, "me@example.org")], "doc_id long, text string")
    rows = personal_spans(docs, disclosing_terms(docs)).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"]
    assert all([tuple(s) for s in r["spans"]] == [(0, "email", 14, "generalise")] for r in rows)
    assert personal_spans(docs.limit(0), disclosing_terms(docs.limit(0))).count() == 0
