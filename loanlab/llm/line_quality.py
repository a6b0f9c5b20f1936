"""Line-first quality rules, wholly in built-in column expressions.

Every line of a text is judged on its own: does it end like a sentence, is it a row of
navigation links, is it boilerplate, is it noise. Failing lines are removed, and a document
that loses too much of its text this way is rejected. Two plain measures of the whole text
(too few words, too much repetition inside the text) reject a document beforehand.

A null text counts as a text without words: it is rejected and stays null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

# Phrases, in lower case, that mark a line as boilerplate rather than content.
BOILERPLATE = (
    "accept cookies", "cookie policy", "enable javascript", "privacy policy",
    "subscribe to our newsletter", "terms of service", "terms of use",
)
# Notices of rights. They are removed too, but say nothing against the text around them.
NOTICES = (
    "all rights reserved", "licensed under the", "permission is hereby granted",
    "released under the", "spdx-license-identifier",
)
# A sentence ends with one of these, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
LINK_SEPARATOR = r"[|»›•]"
NOISE = r"[#*$%&|<>]|!!"


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``withColumns`` for costly expressions.

    Spark copies the expressions of ordinary columns into later filters and projections, so that
    texts would be taken apart again for each use. The output of a generator is never copied.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def total_length(texts: Column) -> Column:
    """Characters in an array of texts."""
    return F.aggregate(texts, F.lit(0).cast("long"), lambda n, x: n + F.length(x))


def window_hashes(words: Column, n_words: Column) -> Column:
    """A 64-bit hash of each run of ``WINDOW`` words."""
    last = n_words - WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)),
    )).otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column) -> Column:
    """Words lying in windows that occur twice or more, from the hashes of all windows.

    Sorting brings equal windows together, so the work stays near-linear in the text's length.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.arrays_zip(
        F.slice(ordered, 1, F.size(ordered) - 1).alias("a"),
        F.slice(ordered, 2, F.size(ordered) - 1).alias("b"))
    equal = F.filter(pairs, lambda p: p.a.h == p.b.h)
    starts = F.array_sort(F.flatten(F.transform(equal, lambda p: F.array(p.a.i, p.b.i))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        starts, nothing,
        lambda seen, i: F.struct(
            (i + WINDOW).alias("end"),
            (seen.n + i + WINDOW - F.greatest(seen.end, i)).alias("n")),
        lambda seen: seen.n)


def mentions(text: Column, phrases: Sequence[str]) -> Column:
    """Whether a lower-cased text holds any of the phrases."""
    return reduce(Column.__or__, (text.contains(phrase) for phrase in phrases))


def line_passes(line: Column) -> Column:
    """Whether a line with words is content: not navigation, noise or a fragment."""
    few_words = F.regexp_count(line, F.lit(WORD)) < 10
    navigation = F.regexp_count(line, F.lit(LINK_SEPARATOR)) >= 2
    noise = line.rlike(NOISE) & (F.regexp_count(line, F.lit(NOISE)) * 5 > F.regexp_count(line, F.lit(WORD)))
    fragment = ~line.rlike(SENTENCE_END) & few_words
    return ~(fragment | noise | navigation)


def judge_lines(docs: DataFrame, text: str = "text", max_lost_share: float = 0.5,
                min_words: int = 10, max_repeat_pct: int = 20, result: str = "quality") -> DataFrame:
    """Add the struct ``result`` to every document, in place of a column of that name; others stay as they are.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``lost_chars`` (characters of removed lines but notices), ``kept`` and
    ``clean_text`` (the lines that pass, in order; null for a null text). A document is kept if it
    passes the base measures, has a line that passes and loses at most ``max_lost_share`` of its
    characters, notices left aside.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = ("words", "lines", "phrases", "content", "hashes", "good", "repeated", "n_words", "content_chars", "lost_chars")
    own = {name: f"_quality_{name}" for name in names}
    words, lines, phrases, content, hashes, good, repeated, n_words, content_chars, lost_chars = (
        F.col(c) for c in own.values())
    judged = computed_once(docs.drop(result), {
        own["words"]: F.regexp_extract_all(source, F.lit(WORD), F.lit(0)),
        own["lines"]: F.filter(F.split(source, "\n"), lambda x: x.rlike(WORD)),
        # most texts hold no such phrase at all, so their lines needn't be searched one by one
        own["phrases"]: F.transform(F.array(F.lower(source)), lambda x: mentions(x, NOTICES + BOILERPLATE))[0]})
    judged = computed_once(judged, {
        own["n_words"]: F.size(words).cast("long"),
        own["hashes"]: window_hashes(words, F.size(words)),
        own["content"]: F.when(phrases, F.filter(lines, lambda x: ~mentions(F.lower(x), NOTICES))).otherwise(lines)})
    judged = computed_once(judged, {
        own["repeated"]: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated_words(hashes))
        .otherwise(0).cast("long"),
        own["content_chars"]: total_length(content),
        own["good"]: F.filter(content, lambda x: ~(phrases & mentions(F.lower(x), BOILERPLATE)) & line_passes(x))})
    judged = computed_once(judged, {own["lost_chars"]: content_chars - total_length(good)})
    failed = (n_words < min_words) | (repeated * 100 > n_words * max_repeat_pct)
    return computed_once(judged, {result: F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(source, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), lost_chars.alias("lost_chars"), failed.alias("base_failed"),
        (~failed & (F.size(good) > 0) & (lost_chars <= content_chars * max_lost_share)).alias("kept"),
        F.when(F.col(f"`{text}`").isNotNull(), F.array_join(good, "\n")).alias("clean_text"),
    )}).drop(*own.values())
