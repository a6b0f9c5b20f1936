"""Line rules, url verdicts, language identification and benchmark matches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loanlab.llm.benchmark_overlap import benchmark_matches
from loanlab.llm.host_reputation import filter_urls, host_reputation
from loanlab.llm.language import fit_languages, predict_languages
from loanlab.llm.line_quality import judge_lines
from tests.llm.made_texts import SCHEMA, WORD, made_documents


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_line_measures(spark):
    rows, docs = made_documents(spark)
    extra = [(2000, "# a | b\n# a | b\nx <y> 100% $5 & *", "", ""), (2001, "😀 é 😀\n\n😀 é 😀", "", "")]
    judged = judge_lines(docs.union(spark.createDataFrame(extra, SCHEMA)))
    assert judged.columns == [*docs.columns, "quality"]
    for r in judged.collect():
        q = r["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == _measures(r["text"])
        assert not (q.kept and q.base_failed)


def test_failing_lines_are_removed(spark):
    prose = "The harbour was quiet that morning, and only two boats had left before the rain began."
    more = "Nobody on the pier could say when the ferry would come back from the islands."
    rows = [(1, f"Home | News | About | Contact\n{prose}\nPlease accept cookies to go on reading this page now.\n{more}", "", ""),
            (2, "Home | News | About | Contact\nShop | Cart | Help | Terms of use\nLog in » Sign up » More\n" + prose[:40], "", ""),
            (3, None, "", "")]
    found = {r["doc_id"]: r["quality"] for r in judge_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].kept and found[1].clean_text == f"{prose}\n{more}"
    assert not found[2].kept
    assert not found[3].kept and found[3].clean_text is None
    assert judge_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_column_named_like_the_result(spark):
    docs = spark.createDataFrame([(1, "one two", 7)], "doc_id long, text string, quality int")
    assert judge_lines(docs).select("quality.n_words").first()[0] == 2
    other = judge_lines(docs, result="lines")
    assert other.columns == [*docs.columns, "lines"] and other.first()["quality"] == 7


def test_hosts_by_suffix_port_and_address(spark):
    # Made-up hosts: one bad shop under co.in says nothing about others there.
    outcomes = [(f"s{i}.shop.co.in:80{i}", False) for i in range(20)] * 5 + [(f"www.d{i}.co.in", True) for i in range(20)] * 5
    outcomes += [("10.1.2.3", False), ("10.1.2.3:8080", False)] * 20 + [("10.9.2.3", True)] * 40
    reputation = host_reputation(spark.createDataFrame(outcomes, "host string, good boolean"))
    hosts = {"new.shop.co.in": "block", "s1.shop.co.in:9": "block", "new.co.in": "allow", "www.other.co.in": "allow", "10.1.2.3:1": "block",
             "10.9.2.3": "allow", "10.7.2.3": "allow"}
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(hosts)], "page_id long, url string")
    assert {r["host"]: r["verdict"] for r in filter_urls(pages, reputation, ()).collect()} == hosts


def test_url_rules_and_reputation(spark):
    good = [("fine.net", True)] * 30 + [("sub.bad.net", False)] * 30 + [("new.bad.net", True)] + [("fine.net", None)]
    reputation = host_reputation(spark.createDataFrame(good, "host string, good boolean"))
    rules = (("org/", "allow"), ("a.org/x/", "block"), ("net/ok/", "allow"))
    urls = [(1, "https://A.org/x/1?q#f", "a.org", "/x/1", "a.org/x/", "block"), (2, "http://www.a.org/y", "www.a.org", "/y", "org/", "allow"),
            (3, "http://sub.bad.net/p", "sub.bad.net", "/p", None, "block"), (4, "http://sub.bad.net/ok/", "sub.bad.net", "/ok/", "net/ok/", "allow"),
            (5, "http://fine.net", "fine.net", "", None, "allow"), (6, None, "", "", None, "allow"), (7, "nothing", "", "", None, "allow"),
            (8, "http://xorg/", "xorg", "/", None, "allow"), (9, "http://b.com?u=http://c.org/", "b.com", "", None, "allow")]
    pages = spark.createDataFrame([u[:2] for u in urls], "page_id long, url string").withColumn("host", F.lit("clash"))
    found = filter_urls(pages, reputation, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == [(u[0], *u[2:]) for u in urls]
    # A host with one good page is held back by its domain's record.
    rates = {r["host"]: r["rate"] for r in reputation.collect()}
    assert rates["sub.bad.net"] < rates["new.bad.net"] < rates["fine.net"]


def test_languages_of_unseen_texts(spark):
    labelled = [("the cat and the dog are in the house with the children", "en"), ("a house and the garden with their flowers", "en"),
                ("der hund und die katze sind mit den kindern in dem haus", "de"), ("ein haus und der garten mit ihren blumen", "de"),
                (None, "en"), ("no label here", None)]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(1, "the dogs with flowers", "en"), (2, "die hunde mit blume", "de"), (3, None, "und"), (4, "12 34 !?", "und"), (5, "", "und"),
            (6, "und der gärten " * 3000, "de")]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double")
    found = {r["doc_id"]: r for r in predict_languages(docs, model).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: lang for i, _, lang in rows}
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_words_keep_their_combining_marks(spark):
    hindi = "\u0939\u093f\u0928\u094d\u0926\u0940 \u092e\u0947\u0902"  # two words with vowel signs
    model = fit_languages(spark.createDataFrame([(hindi, "hi"), ("in english", "en")], "text string, lang string"))
    assert set(model.known) == {*hindi.split(), "in", "english"}
    assert model.predict([hindi])[0][0] == "hi" and set(model.known) == {*hindi.split(), "in", "english"}


def test_benchmark_matches(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q29", "other")
    other = " ".join(f"r{i}" for i in range(200))
    docs = spark.createDataFrame([(1, f"{other} {item.upper()} {other}", 0), (2, changed, 0), (3, other, 0), (4, None, 0), (5, "", 0),
                                  (6, " ".join(item.split()[:12]), 0), (7, item, 0), (7, item, 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (None, other)], "item_id long, text string")
    for most in (20_000, 1):
        found = benchmark_matches(docs, benchmark, block_items=most).collect()
        assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found if r["doc_id"] != 7) == [(1, 10, 200), (2, 10, 0)]
        assert {r["doc_id"] for r in found} == {1, 2, 7}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_shortened_benchmark_items(spark):
    items = [[f"{name}{i}" for i in range(n)] for name, n in (("a", 15), ("b", 20), ("c", 45), ("d", 59))]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    docs = []
    for i, words in enumerate(items):
        spare = (len(words) - 4) // 4  # so many of its five-word shingles may be missing
        docs += [(i, words[:-1]), (i, words[:-spare]), (i, words[spare:]), (i, words[1:1 - spare]), (None, words[:-2 * spare])]
    table = spark.createDataFrame([(k, " ".join(words)) for k, (_, words) in enumerate(docs)], "doc_id long, text string")
    found = {r["doc_id"]: r["item_id"] for r in benchmark_matches(table, benchmark).collect()}
    assert found == {k: i for k, (i, _) in enumerate(docs) if i is not None}


def test_benchmark_items_of_few_words(spark):
    benchmark = spark.createDataFrame([(1, "Name the capital"), (2, "why"), (3, " "), (4, "why"), (5, "one two three four five")],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, "name  the\nCapital"), (2, "name the capital city"), (3, "Why"), (4, ""), (5, "one two three four five"),
                                  (6, "and why not")], "doc_id long, text string")
    for own, expected in ((benchmark, [(1, 1), (3, 2), (3, 4), (5, 5)]), (benchmark.where("item_id < 5"), [(1, 1), (3, 2), (3, 4)])):
        found = benchmark_matches(docs, own).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected
        assert all((r["start_word"], r["similarity"]) == (0, 1.0) for r in found)


def test_hosts_without_labelled_pages(spark):
    outcomes = [(f"s{i}.bad.net", False) for i in range(20) for _ in range(5)] + [(f"s{i}.mixed.net", i % 2 == 0) for i in range(20) for _ in range(5)]
    outcomes += [(f"www.d{i}.zip", False) for i in range(20) for _ in range(5)] + [("www.fine.org", True)] * 200
    reputation = host_reputation(spark.createDataFrame(outcomes, "host string, good boolean"))
    hosts = {"new.bad.net": "block", "bad.net": "block", "new.mixed.net": "allow", "www.other.net": "allow", "www.other.zip": "block",
             "new.fine.org": "allow", "www.unknown.com": "allow"}
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(hosts)], "page_id long, url string")
    found = {r["host"]: r for r in filter_urls(pages, reputation, ()).collect()}
    assert {host: r["verdict"] for host, r in found.items()} == hosts
    assert [host for host, r in found.items() if r["rate"] is None] == ["www.unknown.com"]
