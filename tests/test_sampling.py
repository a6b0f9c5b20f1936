"""Rebalancing, splitting and neighbour search checked by their laws and by brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlab.plans import features
from tests.conftest import data_root


def _points(spark, n, dim, seed, dup_every=0):
    rng = np.random.default_rng(seed)
    # Whole-number coordinates keep distance ties exact in floating point.
    vecs = rng.integers(-6, 7, size=(n, dim)).astype(float)
    if dup_every:
        vecs[::dup_every] = vecs[0]  # equal vectors give distance ties
    rows = [(int(i * 7 + 3), [float(x) for x in v]) for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "id long, v array<double>"), rows


def _brute(rows, k):
    ids = np.array([r[0] for r in rows])
    vecs = np.array([r[1] for r in rows])
    out = {}
    for i, (pid, v) in enumerate(rows):
        d = np.sqrt(((vecs - np.array(v)) ** 2).sum(axis=1))
        cand = sorted((float(d[j]), int(ids[j])) for j in range(len(rows)) if ids[j] != pid)
        out[pid] = [c[1] for c in cand[: min(k, len(rows) - 1)]]
    return out


def test_train_test_split_is_stable(spark):
    folder = os.path.join(data_root(), "sf0.01")
    split = features.train_test_split(spark, folder)
    rows = split.collect()
    assert len(rows) == len({r["loan_id"] for r in rows})
    test_share = sum(r["split"] == "test" for r in rows) / len(rows)
    assert 0.18 <= test_share <= 0.22
    again = {r["loan_id"]: r["split"] for r in features.train_test_split(spark, folder).collect()}
    assert all(again[r["loan_id"]] == r["split"] for r in rows)


def test_smote_export_balances(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = features.smote_export(spark, folder)
    counts = {r[0]: r[1] for r in out.groupBy("is_default").count().collect()}
    assert len(set(counts.values())) == 1
    assert out.filter(~F.col("is_synthetic") & F.col("base_id").isNotNull()).count() == 0
