"""Plan checks: jobs stay in the JVM (no Python UDFs) and scans read only the columns they use."""

from __future__ import annotations

import pytest

from rareclass.plans import evaluate, explore, feed, prepare, requests

LAZY_JOBS = [
    prepare.project_columns, prepare.label_flag, prepare.drop_incomplete_rows, prepare.filter_by_class,
    prepare.union_all, prepare.random_split, prepare.stratified_split, prepare.split_balance, prepare.split_describe,
    prepare.assemble_features, explore.describe_columns, explore.null_audit, explore.class_rollup,
    explore.class_counts, explore.class_trend, explore.trend_band, explore.feature_separation,
    explore.class_histogram, explore.class_density, evaluate.misclassified_rows, evaluate.misclassified_count,
    feed.csv_scan_declared, requests.parse_requests, requests.request_error_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_projection_and_filter_reach_the_scan(spark, sf001):
    plan = _plan(evaluate.misclassified_count(spark, sf001))
    assert "ReadSchema: struct<V14:double,Class:int>" in plan
    assert "PushedFilters: [In(Class, [0,1]), IsNotNull(V14)]" in plan
