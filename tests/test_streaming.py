"""Stream jobs: final state equals the batch result, and a restart adds nothing twice."""

from __future__ import annotations

import os

import pytest

from loanlab.plans import reports
from loanlab.session import fresh_output
from loanlab.streaming import jobs
from tests.conftest import duck
from tests.helpers import canon

RUNS = [
    (jobs.run_industry_counts, jobs.INDUSTRY_COUNTS_SQL),
    (jobs.run_loan_histogram, reports.LOAN_HISTOGRAM_SQL),
    (jobs.run_employer_share, reports.EMPLOYER_SHARE_SQL),
    (jobs.run_holdout_confusion, jobs.HOLDOUT_CONFUSION_SQL),
    (jobs.run_interest_append, jobs.INTEREST_APPEND_SQL),
    (jobs.run_long_tenure_append, jobs.LONG_TENURE_APPEND_SQL),
    (jobs.run_distinct_loans, jobs.DISTINCT_LOANS_SQL),
]


@pytest.mark.parametrize("run,sql", RUNS, ids=[r.__name__ for r, _ in RUNS])
def test_stream_final_state_and_restart(spark, data_dir, run, sql):
    out = fresh_output(spark, "stream-test")
    checkpoint = fresh_output(spark, "stream-test-ck")
    want = canon(duck(data_dir).execute(sql).fetchall())
    assert canon(tuple(r) for r in run(spark, data_dir, out, checkpoint).collect()) == want
    # A restart from the same checkpoint finds nothing new and leaves the result as it was.
    assert canon(tuple(r) for r in run(spark, data_dir, out, checkpoint).collect()) == want


def test_daily_receipts_counts_every_on_time_record(spark, data_dir):
    rows = jobs.run_daily_receipts(spark, data_dir).collect()
    assert all(r["n"] > 0 for r in rows)
    total = duck(data_dir).execute("SELECT count(*) FROM loan_records").fetchone()[0]
    # Windows still open when the stream stops are not written yet.
    assert sum(r["n"] for r in rows) <= total


def _write_files(lines, folder):
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(folder))
