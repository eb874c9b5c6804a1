"""Each job whose result plain SQL can state is compared with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from rareclass.plans import evaluate, explore, feed, merchants, prepare, requests
from tests.helpers import assert_same_rows, duck

CASES = [
    (prepare.project_columns, prepare.PROJECTED_COLUMNS_SQL),
    (prepare.label_flag, prepare.FLAGGED_ROWS_SQL),
    (prepare.drop_incomplete_rows, prepare.COMPLETE_ROWS_SQL),
    (prepare.filter_by_class, prepare.FRAUD_ROWS_SQL),
    (prepare.union_all, prepare.BOTH_CLASSES_SQL),
    (prepare.parquet_scan, prepare.STORED_ROWS_SQL),
    (prepare.parquet_sink, prepare.FLAGGED_ROWS_SQL),
    (prepare.order_rows, prepare.TIME_ORDER_SQL),
    (prepare.preview_rows, prepare.FIRST_ROWS_SQL),
    (prepare.random_split, prepare.RANDOM_SIDES_SQL),
    (prepare.stratified_split, prepare.STRATIFIED_SIDES_SQL),
    (prepare.stratified_split_exact, prepare.EXACT_SIDES_SQL),
    (prepare.split_balance, prepare.SPLIT_BALANCE_SQL),
    (prepare.assemble_features, prepare.COMPLETE_FEATURE_ROWS_SQL),
    (prepare.feature_table_sink, prepare.FEATURE_TABLE_SQL),
    (evaluate.misclassified_rows, evaluate.FIXED_SCORE_ERRORS_SQL),
    (evaluate.misclassified_count, evaluate.FIXED_SCORE_ERROR_COUNT_SQL),
    (evaluate.scored_table_sink, evaluate.FIXED_SCORE_TABLE_SQL),
    (evaluate.roc_curve, evaluate.FIXED_SCORE_ROC_SQL),
    (evaluate.pr_curve, evaluate.FIXED_SCORE_PR_SQL),
    (evaluate.area_under_roc, evaluate.FIXED_SCORE_AUROC_SQL),
    (evaluate.area_under_pr, evaluate.FIXED_SCORE_AUPR_SQL),
    (explore.class_counts, explore.CLASS_COUNTS_SQL),
    (explore.class_rollup, explore.CLASS_ROLLUP_SQL),
    (explore.null_audit, explore.NULL_AUDIT_SQL),
    (explore.class_trend, explore.CLASS_TREND_SQL),
    (explore.class_scatter_grid, explore.CLASS_SCATTER_SQL),
    (explore.class_histogram, explore.CLASS_HISTOGRAM_SQL),
    (explore.feature_separation, explore.FEATURE_SEPARATION_SQL),
    (explore.describe_columns, explore.COLUMN_SUMMARY_SQL),
    (explore.quartile_summary, explore.QUARTILES_SQL),
    (explore.trend_band, explore.TREND_BAND_SQL),
    (explore.marginal_histogram, explore.MARGINAL_HISTOGRAM_SQL),
    (prepare.split_describe, prepare.SPLIT_SUMMARY_SQL),
    (requests.request_error_summary, requests.REQUEST_OUTCOMES_SQL),
    (feed.feed_validate_quarantine, feed.QUARANTINE_SQL),
    (feed.csv_scan_declared, feed.DECLARED_ROWS_SQL),
    (feed.explore_and_label, feed.LABELLED_ROWS_SQL),
    (feed.csv_folder_scan, feed.DECLARED_ROWS_SQL),
    (merchants.merchant_velocity, merchants.MERCHANT_VELOCITY_SQL),
    (explore.correlation_matrix, explore.CORRELATIONS_SQL),
    (requests.feature_drift, requests.FEATURE_DRIFT_SQL),
]

# order-dependent sums (trend moments, areas) agree to rounding, not bit for bit
LOOSE = {"class_trend": 1e-7, "trend_band": 1e-7, "marginal_histogram": 1e-9, "describe_columns": 1e-9, "quartile_summary": 1e-9,
         "split_describe": 1e-9, "area_under_roc": 1e-9, "area_under_pr": 1e-9, "feature_separation": 1e-9,
         "correlation_matrix": 1e-7, "feature_drift": 1e-9, "merchant_velocity": 1e-9, "class_rollup": 1e-9, "class_histogram": 1e-9, "pr_curve": 1e-9, "roc_curve": 1e-9}


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    assert_same_rows(got, want, rel=LOOSE.get(job.__name__, 1e-12))
