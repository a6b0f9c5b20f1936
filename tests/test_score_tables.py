"""Reasons for scores, calibrated probabilities and the repayment schedule."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanlab.operators.calibration import calibrated_scores
from loanlab.operators.forest_rules import forest_rules
from loanlab.plans import evaluation, ingest, repayments
from loanlab.schema import FEATURE_COLUMNS
from loanlab.sources.export_csv import classify_lines, valid_records
from loanlab.sources.tables import loan_csv_lines
from tests.conftest import data_root, duck

NAMES = [name.removesuffix("_index") for name in FEATURE_COLUMNS]


def test_reasons_follow_the_trees(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    found = {(r["file_name"], r["line_no"]): r for r in
             ingest.application_score_reasons(spark, folder, out_dir=str(tmp_path / "out")).collect()}
    scores = {(r["file_name"], r["line_no"]): r["score"] for r in ingest.score_new_applications(spark, folder).collect()}
    assert len(found) > 1000 and found.keys() == scores.keys()
    for key, r in found.items():
        assert r["score"] == scores[key] == pytest.approx(r["base"] + sum(r["contributions"]), abs=1e-9)
        raised = sorted((-x, at) for at, x in enumerate(r["contributions"]) if x > 0)
        assert r["reasons"] == [NAMES[at] for _, at in raised]
        assert r["contributions"][NAMES.index("policy_code")] == 0  # the same for all loans
    assert sum(r["n_scored"] for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()) == len(found)

    model, dictionary = ingest.full_table_forest(spark, folder)
    labels = {}
    for row in dictionary.orderBy("column_name", "code").collect():
        labels.setdefault(row["column_name"], []).append(row["label"])
    trees = {}
    for r in forest_rules(spark, model, str(tmp_path / "forest"), NAMES, labels).collect():
        trees.setdefault(r["tree"], {})[r["node"]] = r
    records = valid_records(classify_lines(loan_csv_lines(spark, folder))).where("line_no % 20 = 3").collect()
    known = [r for r in records if (r["file_name"], r["line_no"]) in found]
    assert len(known) > 50
    for record in known:
        changes = dict.fromkeys(NAMES, 0.0)
        for tree in trees.values():
            node = tree[0]
            while name := node["feature"]:
                left = record[name] in node["left_labels"] if node["left_labels"] is not None else record[name] <= node["threshold"]
                child = tree[node["left_node" if left else "right_node"]]
                changes[name] += (child["p_default"] - node["p_default"]) / len(trees)
                node = child
        assert found[record["file_name"], record["line_no"]]["contributions"] == pytest.approx([changes[n] for n in NAMES], abs=1e-9)


def _best_fit(rows, share):
    """Each score's probability as the highest least mean over all runs of scores around it."""
    hits, misses = sum(y for _, y in rows), sum(1 - y for _, y in rows)
    weights = {}
    for s, y in rows:
        hit, all_ = weights.get(s, (0, 0))
        weight = share / hits if y else (1 - share) / misses
        weights[s] = hit + y * weight, all_ + weight
    scores = sorted(weights)

    def mean(a, b):
        return sum(weights[s][0] for s in scores[a:b]) / sum(weights[s][1] for s in scores[a:b])

    n = len(scores)
    return {s: max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_best_rising_fit(spark):
    draw = random.Random(4)
    runs = {"mixed": [(round(draw.gauss(y, 1.5), 1), y) for y in draw.choices([0, 1], k=300)],
            "falling": [(-x / 10, int(x > 20)) for x in range(40)], "told apart": [(x / 10, int(x > 20)) for x in range(40)],
            "one score": [(0.5, 1), (0.5, 0), (0.5, 0)]}
    rows = [(run, s, y) for run, own in runs.items() for s, y in own]
    odd = [("mixed", None, 1), ("mixed", float("nan"), 0), ("no defaults", 0.1, 0), ("no defaults", 0.2, 0), ("no scores", None, 1)]
    scored = spark.createDataFrame(rows + odd, "run string, score double, label int")
    share = spark.range(1).select(F.lit(0.2))
    found = {}
    for r in calibrated_scores(scored, share, "run").collect():
        found.setdefault(r["run"], {})[r["score"]] = r["probability"]
        assert r["n"] == sum(run == r["run"] and s == r["score"] for run, s, _ in rows + odd)
    assert found.pop("no defaults") == {0.1: None, 0.2: None}
    assert found.keys() == runs.keys()
    for run, own in runs.items():
        assert found[run] == pytest.approx(_best_fit(own, 0.2), abs=1e-12)
    assert calibrated_scores(scored.limit(0), share, "run").collect() == []


def test_schedule_of_single_loans(spark):
    # Made-up loans: one without interest, one with 12 percent, and some without a usable amount.
    loans = spark.createDataFrame(
        [(date(2020, 1, 31), 1, 1200.0, 100.0, 0.0), (date(2020, 11, 1), 1, 1000.0, 100.0, 12.0), (date(2020, 1, 1), 1, None, 1.0, 1.0),
         (date(2020, 1, 1), 1, -5.0, 1.0, 1.0), (date(2020, 1, 1), 1, 5.0, float("nan"), 1.0), (date(2020, 1, 1), 0, 5.0, 1.0, 1.0)],
        "issue_date date, year_of_loan int, total_loan double, monthly_payment double, interest double")
    found = {r["month"]: tuple(r)[1:] for r in repayments.repayment_schedule(loans).collect()}
    assert len(found) == 22 and found[date(2020, 2, 1)] == (1, 1200, 100, 0, 100)
    assert found[date(2020, 12, 1)] == pytest.approx((2, 200 + 1000, 200, 10, 190))
    assert found[date(2021, 1, 1)] == pytest.approx((2, 100 + 910, 200, 9.1, 190.9))
    assert found[date(2021, 2, 1)] == pytest.approx((1, 819.1, 100, 8.191, 91.809))


@pytest.mark.parametrize("job,sql", [
    (repayments.repayments_by_month, repayments.REPAYMENTS_BY_MONTH_SQL),
    (evaluation.calibrated_default_probability, evaluation.CALIBRATED_DEFAULT_PROBABILITY_SQL)], ids=["repayments", "calibration"])
def test_tables_match_sql(spark, data_dir, job, sql):
    found, expected = sorted(map(tuple, job(spark, data_dir).collect())), sorted(duck(data_dir).execute(sql).fetchall())
    assert len(found) == len(expected) > 0
    for row, want in zip(found, expected, strict=True):
        exact = [x for x in row if not isinstance(x, float)]
        assert exact == [x for x in want if not isinstance(x, float)]
        assert [x for x in row if isinstance(x, float)] == pytest.approx([x for x in want if isinstance(x, float)], rel=1e-9, abs=1e-6)
