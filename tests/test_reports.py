"""Written reports read back line by line, and jobs whose answers are approximate or inferred."""

from __future__ import annotations

import bisect
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from loanlab.operators.profiling import histogram_fixed_width
from loanlab.plans import analysis, evaluation, reports
from loanlab.sources.tables import loan_records


def _lines(folder):
    """Lines of the part files in name order, the order in which they were written."""
    found = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as f:
                found += f.read().split("\n")[:-1]
    return found


def _ranked(counts):
    return [f"{label}\t{n}" for label, n in sorted(counts.items(), key=lambda item: (-item[1], item[0]))]


def test_ranking_lines(spark, data_dir, tmp_path):
    out = str(tmp_path / "run")
    found = reports.industry_count_main_run(spark, data_dir, out)
    industries = [r[0] or "" for r in loan_records(spark, data_dir).select("industry").collect()]
    assert Counter(_lines(f"{out}/industries")) == Counter(industries)
    assert _lines(f"{out}/ranking") == _ranked(Counter(industries))
    assert [f"{r['industry']}\t{r['n']}" for r in found.orderBy("position").collect()] == _lines(f"{out}/ranking")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        reports.rank_text_folder(spark, f"{out}/industries", f"{out}/ranking")


def test_any_text_can_be_ranked(spark, tmp_path):
    # Made-up text: three kinds of line ends, an empty line, spaces and commas that count.
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_bytes("b, c\r\nB\rb, c\n\n b\n".encode())
    (tmp_path / "text" / "b.txt").write_bytes("é\nb, c".encode())
    found = reports.rank_text_folder(spark, str(tmp_path / "text"), str(tmp_path / "out")).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, "b, c", 3), (2, "", 1), (3, " b", 1), (4, "B", 1), (5, "é", 1)]


def test_histogram_and_share_lines(spark, data_dir, tmp_path):
    amounts = [r[0] for r in loan_records(spark, data_dir).select("total_loan").collect()]
    bins = Counter(int(a // 1000) for a in amounts if a is not None and a >= 0)
    reports.loan_amount_histogram_report(spark, data_dir, str(tmp_path / "histogram"))
    assert _lines(tmp_path / "histogram") == [f"(({1000 * i},{1000 * i + 1000}),{bins[i]})" for i in range(max(bins) + 1)]

    types = Counter(r[0] or "" for r in loan_records(spark, data_dir).select("employer_type").collect())
    reports.employer_share_report(spark, data_dir, str(tmp_path / "shares"))
    shares = dict(line.rsplit(", ", 1) for line in _lines(tmp_path / "shares"))
    assert {key: float(share) for key, share in shares.items()} == {key: n / types.total() for key, n in types.items()}


def test_one_huge_amount_makes_many_bins(spark):
    # Made-up amounts; the largest alone makes three million bins.
    loans = spark.createDataFrame([(5.0, "a"), (3e9, "a"), (1500.0, None)], "total_loan double, class string")
    found = histogram_fixed_width(loans, "total_loan")
    assert found.count() == 3_000_001
    assert sorted(map(tuple, found.where("n > 0").collect())) == [(0, 1000, 1), (1000, 2000, 1), (3 * 10**9, 3 * 10**9 + 1000, 1)]
    assert histogram_fixed_width(loans, "total_loan", group_cols=["class"]).where("class is null").count() == 2


def test_approximate_answers(spark, data_dir):
    rows = loan_records(spark, data_dir).select("employer_type", "user_id", "total_loan").collect()
    users = {}
    for r in rows:
        users.setdefault(r["employer_type"], set()).add(r["user_id"])
    found = dict(map(tuple, analysis.approx_distinct_users(spark, data_dir).collect()))
    assert found.keys() == users.keys()
    assert all(abs(n - len(users[key])) <= (0.05 * len(users[key]) if len(users[key]) >= 100 else 0) for key, n in found.items())

    amounts = sorted(r["total_loan"] for r in rows if r["total_loan"] is not None)
    for p, value in analysis.approx_loan_amount_quantiles(spark, data_dir).collect():
        low, high = bisect.bisect_left(amounts, value), bisect.bisect_right(amounts, value)
        assert low < high and low - 0.001 * len(amounts) - 1 <= p * len(amounts) <= high + 0.001 * len(amounts) + 1

    exact = dict(map(tuple, evaluation.roc_auc_by_run(spark, data_dir).collect()))
    binned = dict(map(tuple, evaluation.binned_roc_auc(spark, data_dir).collect()))
    assert binned.keys() == exact.keys() and all(binned[run] == pytest.approx(exact[run], rel=0.01) for run in exact)
