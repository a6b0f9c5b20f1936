"""Every job with an exact result matches its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from loanlab.plans import analysis, evaluation, features, history, reports
from tests.conftest import duck
from tests.helpers import canon

JOBS = [
    (analysis.industry_rank_from_loans, analysis.INDUSTRY_RANK_FROM_LOANS_SQL),
    (analysis.category_counts, analysis.CATEGORY_COUNTS_SQL),
    (analysis.employer_types_sorted, analysis.EMPLOYER_TYPES_SORTED_SQL),
    (analysis.loan_histogram_custom_edges, analysis.LOAN_HISTOGRAM_CUSTOM_EDGES_SQL),
    (analysis.employer_string_edge_histogram, analysis.STRING_EDGE_HISTOGRAM_SQL),
    (analysis.tenure_status_share, analysis.TENURE_STATUS_SHARE_SQL),
    (analysis.default_rate_by_category, analysis.DEFAULT_RATE_BY_CATEGORY_SQL),
    (analysis.default_rate_by_loan_bin, analysis.DEFAULT_RATE_BY_LOAN_BIN_SQL),
    (analysis.user_interest_total, analysis.USER_INTEREST_TOTAL_SQL),
    (analysis.industry_rank_by_issue_year, analysis.INDUSTRY_RANK_BY_ISSUE_YEAR_SQL),
    (analysis.employer_share_by_industry, analysis.EMPLOYER_SHARE_BY_INDUSTRY_SQL),
    (analysis.tenure_year_distribution, analysis.TENURE_YEAR_DISTRIBUTION_SQL),
    (analysis.loan_histogram_by_class, analysis.LOAN_HISTOGRAM_BY_CLASS_SQL),
    (analysis.complete_loan_rows, analysis.COMPLETE_LOAN_ROWS_SQL),
    (analysis.repeated_loan_records, analysis.REPEATED_LOAN_RECORDS_SQL),
    (analysis.missing_value_counts, analysis.MISSING_VALUE_COUNTS_SQL),
    (analysis.loan_column_profile, analysis.COLUMN_PROFILE_SQL),
    (evaluation.positive_score, evaluation.POSITIVE_SCORE_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.accuracy_by_run, evaluation.ACCURACY_BY_RUN_SQL),
    (evaluation.precision_by_run, evaluation.PRECISION_BY_RUN_SQL),
    (evaluation.recall_by_run, evaluation.RECALL_BY_RUN_SQL),
    (evaluation.f1_by_run, evaluation.F1_BY_RUN_SQL),
    (evaluation.roc_auc_by_run, evaluation.ROC_AUC_BY_RUN_SQL),
    (evaluation.roc_curve_points, evaluation.ROC_CURVE_POINTS_SQL),
    (evaluation.holdout_metrics_by_run, evaluation.HOLDOUT_METRICS_BY_RUN_SQL),
    (evaluation.svm_true_positives, evaluation.MATCHING_ROWS_FILTER_SQL),
    (evaluation.best_threshold_by_run, evaluation.BEST_THRESHOLD_BY_RUN_SQL),
    (evaluation.holdout_money_by_outcome, evaluation.HOLDOUT_MONEY_BY_OUTCOME_SQL),
    (reports.industry_count_main_run, reports.INDUSTRY_COUNT_MAIN_RUN_SQL),
    (history.borrower_history, history.BORROWER_HISTORY_SQL),
    (features.category_dictionary, features.CATEGORY_DICTIONARY_SQL),
    (features.category_index, features.CATEGORY_INDEX_SQL),
    (features.feature_vectors, features.FEATURE_VECTORS_SQL),
    (features.minority_neighbours, features.MINORITY_NEIGHBOURS_SQL),
    (reports.industry_rank_report, reports.INDUSTRY_RANK_SQL),
    (reports.industry_lines_export, reports.INDUSTRY_LINES_EXPORT_SQL),
    (reports.loan_amount_histogram_report, reports.LOAN_HISTOGRAM_SQL),
    (reports.employer_share_report, reports.EMPLOYER_SHARE_SQL),
    (reports.loan_interest_report, reports.LOAN_INTEREST_SQL),
    (reports.long_tenure_report, reports.LONG_TENURE_SQL),
    (reports.deduplicated_loan_records, reports.DEDUPLICATED_LOAN_RECORDS_SQL),
    (reports.statistics_main_run, reports.STATISTICS_MAIN_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql):
    got = canon(tuple(r) for r in job(spark, data_dir).collect())
    want = canon(duck(data_dir).execute(sql).fetchall())
    assert got == want
