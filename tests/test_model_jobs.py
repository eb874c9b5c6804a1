"""Model jobs end to end: evaluation, tuning, publishing and loading, each against an independent calculation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rareclass.operators import models as MD
from rareclass.operators.distribution import feature_separation
from rareclass.operators.profile import describe
from rareclass.plans import evaluate, feed, forest, logistic
from rareclass.plans.common import model_input, train_test
from rareclass.schema import KEY, LABEL, PROFILE_COLUMNS, SELECTED_FEATURES
from tests.helpers import close


def plain_areas(p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """ROC and trapezoid PR area from counts above every distinct score."""
    cuts = np.unique(p)[::-1]
    tp = np.array([(y[p >= c] == 1).sum() for c in cuts])
    fp = np.array([(y[p >= c] == 0).sum() for c in cuts])
    precision, recall = tp / (tp + fp), tp / tp[-1]
    roc = np.trapezoid(np.r_[0, recall], np.r_[0, fp / fp[-1]])
    return roc, np.trapezoid(np.r_[precision[0], precision], np.r_[0, recall])


def test_evaluation_equals_an_independent_fit(spark, sf001):
    rows = model_input(spark, sf001).select(LABEL, *SELECTED_FEATURES).toPandas()
    y = rows.pop(LABEL).to_numpy(dtype=float)
    x = np.c_[np.ones(len(rows)), rows.to_numpy()]
    beta = np.zeros(x.shape[1])
    for _ in range(60):  # damped Newton steps from zero
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-12 * np.eye(len(beta)), x.T @ (y - p))
        beta += step * min(1, 5 / np.abs(step).max())
    p = 1 / (1 + np.exp(-x @ beta))
    roc, pr = plain_areas(p, y)
    got = logistic.evaluate_model(spark, sf001).first()
    wrong = (p > 0.5) != y
    assert tuple(got)[:5] == (len(y), y.sum(), wrong.sum(), (wrong & (y == 0)).sum(), (wrong & (y == 1)).sum())
    assert close(got["auroc"], roc, rel=1e-4) and close(got["aupr"], pr, rel=1e-4)


def test_best_candidate_is_refitted_and_saved(spark, sf001):
    grid = forest.forest_hypertune_and_save(spark, sf001).collect()
    best = next(r for r in grid if r["is_best"])
    assert [r["num_trees"] for r in grid] == [5, 10, 20, 30]
    assert best["validation_aupr"] == max(r["validation_aupr"] for r in grid)
    got = forest.best_model_refit(spark, sf001).first()
    _, test = train_test(spark, sf001)
    scored = MD.score(MD.load_model(forest.model_path(spark, sf001)), test.select(LABEL, *SELECTED_FEATURES)).toPandas()
    y = scored[LABEL].to_numpy()
    roc, pr = plain_areas(scored["probability"].to_numpy(), y)
    assert (got["num_trees"], got["test_rows"], got["test_positives"]) == (best["num_trees"], len(y), (y == 1).sum())
    assert close(got["test_auroc"], roc) and close(got["test_aupr"], pr)
    assert got["errors"] == ((scored["probability"] > 0.5) != (y == 1)).sum()
    assert close(best["test_aupr"], pr)


def test_loaded_models_score_alike(spark, sf001):
    got = forest.model_load(spark, sf001).toPandas()
    stored = MD.load_model(forest.model_path(spark, sf001))
    rows = forest._complete_rows(spark, sf001)
    bare = MD.score_forest(MD.forest_stage(stored), rows, SELECTED_FEATURES).select(KEY, "probability", "prediction").toPandas()
    by = [KEY, "probability"]
    assert got.sort_values(by).reset_index(drop=True).equals(bare.sort_values(by).reset_index(drop=True))


def test_published_test_rows(spark, sf001):
    got = forest.forest_train_and_publish(spark, sf001).toPandas()
    _, test = train_test(spark, sf001)
    assert sorted(got[KEY]) == sorted(r[0] for r in test.select(KEY).collect())
    assert ((got["probability"] > 0.5) == (got["prediction"] == 1)).all()
    assert np.allclose(got["raw_1"] / (got["raw_0"] + got["raw_1"]), got["probability"])


def test_binned_areas_are_near_the_exact_ones(spark, sf001):
    binned, roc = evaluate.binned_curve_metrics(spark, sf001).first(), evaluate.area_under_roc(spark, sf001).first()
    assert (binned["n"], binned["positives"]) == (roc["n"], roc["positives"])
    assert abs(binned["auroc"] - roc["auroc"]) < 0.002
    assert abs(binned["aupr"] - evaluate.area_under_pr(spark, sf001).first()["aupr"]) < 0.05


@pytest.fixture()
def copied(spark, sf001, scratch_dir):
    """The history and other run requests in a new folder."""
    spark.read.parquet(f"{sf001}/card_txns.parquet").write.parquet(f"{scratch_dir}/card_txns.parquet")
    return scratch_dir


def test_changed_experiment_is_logged_anew(spark, copied):
    def logged(trees: str) -> dict:
        runs = spark.createDataFrame([(1, trees, 5), (2, "2", 5)], "run_id long, num_trees_arg string, seed long")
        runs.selectExpr("run_id", "timestamp'2026-03-06' as requested_at", "num_trees_arg", "seed").write.mode("overwrite").parquet(
            os.path.join(copied, "run_requests.parquet"))
        log = forest.experiment_log(spark, copied).collect()
        assert len(log) == 4
        return {(r["run_id"], r["metric"]): (r["num_trees"], r["value"]) for r in log}

    first, changed = logged("3"), logged("2")
    assert first[1, "aupr"][0] == 3 and changed[1, "aupr"] == changed[2, "aupr"] == first[2, "aupr"]
    assert logged("3") == first


def test_every_column_has_a_row_without_data(spark, sf001):
    none = spark.read.parquet(f"{sf001}/card_txns.parquet").limit(0)
    assert {tuple(r) for r in describe(none).collect()} == {(c, 0, None, None, None, None) for c in PROFILE_COLUMNS}
    assert [tuple(r) for r in feature_separation(none).orderBy("rank").limit(2).collect()] == [("V1", None, 1, True), ("V2", None, 2, True)]
    lines = [("f", 1, '"a","b"'), ("f", 2, "1,"), ("f", 3, "2")]
    assert [r["type"] for r in feed.FD.infer_types(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()] == ["int", "string"]
