"""Drift between two tables compared with sorted copies of their columns."""

from __future__ import annotations

import math
from collections import Counter

from loanlab.operators.drift import drift
from loanlab.plans import ingest
from loanlab.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES
from loanlab.sources.export_csv import classify_lines, valid_records
from loanlab.sources.tables import loan_csv_lines, loan_records


def _missing(v):
    return v is None or isinstance(v, float) and math.isnan(v)


def _expected(old, new, name, numeric):
    columns = [[r[name] for r in rows] for rows in (old, new)]
    present = [Counter(v for v in column if not _missing(v)) for column in columns]
    shares = [sum(map(_missing, column)) / len(column) if column else None for column in columns]
    if not all(present):
        return (*shares, None)
    sizes = [counts.total() for counts in present]
    values = sorted(present[0].keys() | present[1].keys())
    if not numeric:
        return (*shares, sum(abs(present[0][v] / sizes[0] - present[1][v] / sizes[1]) for v in values) / 2)
    below, largest = [0, 0], 0.0
    for v in values:
        below = [n + counts[v] for n, counts in zip(below, present)]
        largest = max(largest, abs(below[0] / sizes[0] - below[1] / sizes[1]))
    return (*shares, largest)


def _check(found, old, new, numeric, labels):
    found = {r["feature"]: tuple(r)[1:] for r in found.collect()}
    assert set(found) == {*numeric, *labels}
    for name, got in found.items():
        want = _expected(old, new, name, name in numeric)
        assert all(a == b or a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, want, strict=True)), name


def test_made_tables(spark):
    # Made-up rows: ties, negative zero, NaN, a column without values on one side, labels that differ by a space.
    schema = "x double, k int, only_new double, label string"
    old = [(0.0, 1, None, "a"), (-0.0, 1, None, "a "), (2.5, None, math.nan, None), (math.nan, 3, None, "b")]
    new = [(0.0, 3, 1.0, "a"), (9.0, 3, None, "c"), (2.5, 4, 2.0, "a")] * 2
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new, [])]
    rows = [df.collect() for df in frames]
    numeric, labels = ["x", "k", "only_new"], ["label"]
    for a, b in ((0, 1), (1, 0), (0, 2), (2, 2)):
        _check(drift(frames[a], frames[b], numeric, labels), rows[a], rows[b], numeric, labels)


def test_applications(spark, data_dir):
    old = loan_records(spark, data_dir).collect()
    new = valid_records(classify_lines(loan_csv_lines(spark, data_dir))).collect()
    found = ingest.application_drift_report(spark, data_dir)
    assert found.columns == ["feature", "missing_table", "missing_new", "distance"]
    _check(found, old, new, NUMERIC_FEATURES, CATEGORY_COLUMNS)
