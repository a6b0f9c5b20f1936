"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component string, n_words string"


def made_documents(spark, seed: int = 3):
    """Passages dealt at random over documents, with repeats, near copies and odd texts.

    Two extra columns have names that operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([5, 20, 40]))] for _ in range(12)]
    texts: list[str | None] = []
    for _ in range(40):
        words = [w for _ in range(rng.randint(1, 4)) for w in rng.choice([rng.choice(passages), rng.choices(vocabulary, k=15)])]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    near = texts[0].split()
    texts += [texts[0], texts[0].upper(), " ".join([*near[:-1], "changed"]), None, "", " \n ", "one", "one", "é ü ß " * 60,
              "again and " * 3000, "a" * 5000]
    ids = rng.sample(range(-20, 1000), len(texts))
    rows = [(i, text, "x", None) for i, text in zip(ids, texts, strict=True)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)
