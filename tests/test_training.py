"""Model jobs on the smallest tables: shapes, laws and the disjoint holdout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from loanlab.plans import ingest
from tests.conftest import data_root


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_skipped_applications_are_counted(spark, tmp_path):
    scored = ingest.score_new_applications(spark, folder(), counts_path=str(tmp_path / "counts"))
    counts = spark.read.parquet(str(tmp_path / "counts"))
    total = counts.agg(*[F.sum(c).alias(c) for c in counts.columns if c != "file_name"]).first()
    assert total["n_scored"] == scored.count() > 0
    assert total["n_valid"] == total["n_scored"] + total["missing_values"] + total["unseen_labels"]


def test_applications_are_parsed_and_scored_once(spark):
    for job in (ingest.score_new_applications, ingest.application_score_reasons):
        files = job(spark, folder()).inputFiles()
        assert files and all("scored_applications" in file for file in files)
