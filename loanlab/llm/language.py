"""Language identification: known words first, character n-grams for the rest.

A model holds how often each word and each n-gram of one to five characters occurs per
language. A text's score for a language is the sum of its words' log frequencies. A word that
the model doesn't know is scored by its longest known n-grams, going to shorter ones only
where longer ones are unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word, for fitting and prediction alike: letters with their combining marks.
WORD = r"[\p{L}\p{M}]+"
LONGEST = 5


class LanguageModel:
    """Log frequencies by language; ``languages`` gives their order."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.grams = {gram: k for k, gram in enumerate(grams, 1)}
        self.gram_logs = np.concatenate([np.zeros((1, len(languages))), self._logs(grams)])
        self.fixed = len(words)
        self.known = {word: k for k, word in enumerate(words)}
        self.logs = self._logs(words)

    def _logs(self, table: dict[str, np.ndarray]) -> np.ndarray:
        counts = np.array(list(table.values()), float).reshape(len(table), len(self.languages)) + 0.1
        return np.log(counts / counts.sum(axis=0))

    def _back_off(self, words: list[str]) -> np.ndarray:
        """Mean log frequencies of the longest known n-gram at each place of unknown words."""
        found, longest, grams = [], {}, self.grams
        for word in words:
            padded = f" {word} "
            for at in range(len(padded)):
                piece = padded[at:at + LONGEST]
                gram = longest.get(piece)
                if gram is None:
                    gram = longest[piece] = next((grams[piece[:n]] for n in range(len(piece), 0, -1) if piece[:n] in grams), 0)
                found.append(gram)
        grams = np.array(found)
        starts = np.cumsum([0, *(len(word) + 2 for word in words[:-1])])
        return np.add.reduceat(self.gram_logs[grams], starts) / np.maximum(np.add.reduceat(grams > 0, starts, dtype=int), 1)[:, None]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [("und", 0.0)] * len(texts)
        if len(self.known) > self.fixed + 400_000:  # forget the unknown words met so far
            self.known = dict(islice(self.known.items(), self.fixed))
            self.logs = self.logs[:self.fixed]
        words = [regex.findall(WORD, (text or "").lower()) for text in texts]
        new = list({word for own in words for word in own if word not in self.known})
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.logs = np.concatenate([self.logs, self._back_off(new)])
        found = []
        for own in words:
            if not any(c.isalpha() for word in own for c in word):
                found.append(("und", 0.0))
                continue
            total = self.logs[list(map(self.known.__getitem__, own))].sum(axis=0)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            found.append((self.languages[best], float(odds[best] / odds.sum())))
        return found


def fit_languages(labelled: DataFrame, docs_per_language: int = 4000) -> LanguageModel:
    """Fit a model on ``labelled`` (``text``, ``lang``; rows with a null are ignored).

    About ``docs_per_language`` texts of each language are used, picked by a hash of the text. All their words
    and n-grams are kept, so this bound keeps the model small enough for every task, whatever the size of the input.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang]))),
                         F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = (picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("item"))
             .groupBy("lang", "item").agg(F.count("*").alias("n")).persist())
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST)), lambda size: F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - size + 1)),
            lambda at: F.substring(padded, at, size))))).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))

    def frequencies(counts: DataFrame) -> dict[str, np.ndarray]:
        by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
        items, *columns = counts.groupBy("item").agg(*by_language).toArrow().columns
        return dict(zip(items.to_pylist(), np.column_stack([c.to_numpy() for c in columns]), strict=True))

    model = LanguageModel(languages, frequencies(words), frequencies(grams))
    words.unpersist()
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from nothing but the column ``text``.

    A text that is null or has no letter gets ``und`` and 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, len(whole), 2000)):
            found = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=schema.names)

    return docs.mapInArrow(predict, schema)
