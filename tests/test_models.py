"""Models: logistic fit against Newton's method, forest laws, storage, publishing, tuning."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.operators import models as MD
from rareclass.operators.tuning import holdout_grid_search, run_experiments
from rareclass.plans import evaluate, forest, logistic
from rareclass.plans.common import model_input, train_test
from rareclass.schema import SELECTED_FEATURES
from rareclass.sources.tables import publish_table


def _newton(X, y):
    X = np.c_[np.ones(len(X)), X]
    b = np.zeros(X.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p))
    return b


def test_logistic_fit_is_the_exact_optimum(spark, sf001):
    rows = model_input(spark, sf001).select(*SELECTED_FEATURES, "Class").toPandas()
    want = _newton(rows[SELECTED_FEATURES].to_numpy(), rows["Class"].to_numpy().astype(float))
    got = [r["coefficient"] for r in logistic.logistic_fit(spark, sf001).orderBy("position").collect()]
    for g, w in zip(got, want):
        assert abs(g - w) <= max(1e-4 * abs(w), 1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_polished_fit_on_train_sides(spark, request, folder):
    # the train side of the odd tables is where the optimiser's own stopping rule falls short
    d = request.getfixturevalue(folder)
    train, _ = train_test(spark, d)
    rows = train.select(*SELECTED_FEATURES, "Class").toPandas()
    want = _newton(rows[SELECTED_FEATURES].to_numpy(), rows["Class"].to_numpy().astype(float))
    fit = MD.fit_logistic(train)
    for g, w in zip([fit.intercept, *fit.coefficients], want):
        assert abs(g - w) <= max(1e-6 * abs(w), 1e-8)


def test_logistic_history_laws(spark, sf001):
    h = [r["objective"] for r in logistic.logistic_history(spark, sf001).orderBy("iteration").collect()]
    assert 2 <= len(h) <= 101
    assert all(b <= a * (1 + 1e-9) for a, b in zip(h, h[1:]))


def test_logistic_score_threshold(spark, sf001):
    rows = logistic.logistic_score(spark, sf001).collect()
    for r in rows[:200]:
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-r["margin"])), rel=1e-12)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_forest_laws(spark, sf001):
    trees = forest.forest_fit(spark, sf001).collect()
    assert len(trees) == 10 and all(t["depth"] <= 5 and t["nodes"] % 2 == 1 and t["nodes"] <= 63 for t in trees)
    again = forest.forest_fit(spark, sf001).collect()
    assert [tuple(t) for t in trees] == [tuple(t) for t in again]


def test_forest_fit_depends_on_seed_and_rows_only(spark, sf001):
    rows = model_input(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    for partitions, setting in ((3, "4"), (11, "7")):
        spark.conf.set("spark.sql.shuffle.partitions", setting)
        model = MD.fit_forest(rows.repartition(partitions), 10)
        scores.append(sorted(MD.score(model, rows).select("txn_id", "probability").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]


def _counted(spark, rows):
    """``rows``, and an accumulator of how many of them were read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def test_forest_fit_reads_its_rows_twice(spark, sf0001):
    rows = model_input(spark, sf0001).select("txn_id", "Class", *SELECTED_FEATURES)
    counted, read = _counted(spark, rows)
    MD.fit_forest(counted, 3)
    assert read.value == 2 * rows.count()  # to count the classes and to lay the rows out


def test_experiments_share_their_training_rows(spark, sf001):
    train, test = (side.select("txn_id", "Class", *SELECTED_FEATURES) for side in train_test(spark, sf001))
    counted, read = _counted(spark, train)
    runs = spark.createDataFrame([(1, "2", 1), (2, "3", 1), (3, "3", 5)], "run_id bigint, num_trees_arg string, seed bigint")
    rows = run_experiments(spark, runs, counted, test).collect()
    assert len(rows) == 3 and all(r["auroc"] is not None for r in rows)
    assert read.value == 2 * train.count()


def test_experiment_runs_lay_rows_out_once(spark, sf0001, scratch_dir, monkeypatch):
    runs = spark.createDataFrame([(1, "2", 1), (2, "3", 1), (3, "none", 1)], "run_id bigint, num_trees_arg string, seed bigint")
    runs.write.parquet(f"{scratch_dir}/run_requests.parquet")
    spark.read.parquet(os.path.join(sf0001, "card_txns.parquet")).write.parquet(f"{scratch_dir}/card_txns.parquet")
    layouts, lay_out = [], MD._fixed_layout
    monkeypatch.setattr(MD, "_fixed_layout", lambda *args: layouts.append(args) or lay_out(*args))
    found = {r["run_id"]: r["status"] for r in forest.forest_experiment_runs(spark, scratch_dir).collect()}
    assert found == {1: "ok", 2: "ok", 3: "bad_num_trees"} and len(layouts) == 1


def test_experiments_follow_their_data_and_are_logged_once(spark, sf0001, sf001, scratch_dir):
    runs = spark.read.parquet(os.path.join(sf0001, "run_requests.parquet")).where("num_trees_arg in ('5', '10')")
    runs.write.parquet(f"{scratch_dir}/run_requests.parquet")
    found = []
    for folder in (sf0001, sf0001, sf001):
        spark.read.parquet(os.path.join(folder, "card_txns.parquet")).write.mode("overwrite").parquet(f"{scratch_dir}/card_txns.parquet")
        log = forest.experiment_log(spark, scratch_dir).collect()
        assert len({(r["run_id"], r["metric"]) for r in log}) == len(log) > 0
        found.append(sorted(tuple(r) for r in log))
    assert found[0] == found[1] != found[2]


def test_forest_scores(spark, sf001):
    rows = forest.forest_score(spark, sf001).collect()
    for r in rows[:300]:
        assert r["raw_0"] + r["raw_1"] == pytest.approx(10.0, abs=1e-9)
        assert r["probability"] == pytest.approx(r["raw_1"] / 10, abs=1e-12)
        assert r["prediction"] == (1.0 if r["raw_1"] > r["raw_0"] else 0.0)


def test_model_save_and_bare_forest(spark, sf001, scratch_dir):
    r = forest.model_save(spark, sf001).first()
    assert r["rows"] == r["equal"] > 0
    model = MD.fit_forest(model_input(spark, sf001), 5)
    path = os.path.join(scratch_dir, "m")
    MD.save_model(model, path)
    MD.save_model(model, path)  # replaces, does not merge
    bare_path = os.path.join(scratch_dir, "bare")
    MD.forest_stage(model).write().overwrite().save(bare_path)
    rows = model_input(spark, sf001).select("txn_id", *SELECTED_FEATURES)
    a = MD.score(MD.load_model(path), rows).select("txn_id", "probability", "prediction")
    b = MD.score_forest(MD.load_bare_forest(bare_path), rows, SELECTED_FEATURES).select("txn_id", "probability", "prediction")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_twice_also_after_catalog_forgets(spark, sf001, scratch_dir):
    rows = evaluate.fixed_score_rows(spark, sf001)
    path = os.path.join(scratch_dir, "tbl")
    publish_table(rows, "t_published", path)
    publish_table(rows, "t_published", path)
    spark.sql("DROP TABLE t_published")  # the catalog forgets; the files stay
    publish_table(rows, "t_published", path)
    assert spark.table("t_published").count() == rows.count()


def test_grid_search_marks_first_best(spark, sf001):
    train, _ = train_test(spark, sf001)
    rows, best = holdout_grid_search(train, grid=(5, 10))
    assert sum(r[2] for r in rows) == 1
    top = max(r[1] for r in rows)
    assert [r for r in rows if r[2]][0][0] == best == [r[0] for r in rows if r[1] == top][0]


def test_grid_search_fails_without_validation_positives(spark):
    rows = [(i, 0, *[float(i % 5)] * 13) for i in range(40)]
    df = spark.createDataFrame(rows, "txn_id bigint, Class int, " + ", ".join(f"{c} double" for c in SELECTED_FEATURES))
    with pytest.raises(ValueError, match="validation"):
        holdout_grid_search(df, grid=(5,))


def test_compare_models_laws(spark, sf001):
    rows = {r["model"]: r for r in forest.compare_models(spark, sf001).collect()}
    assert rows["logistic"]["test_rows"] == rows["forest"]["test_rows"]
    assert all(0 <= r["auroc"] <= 1 and 0 <= r["aupr"] <= 1 for r in rows.values())
    assert rows["logistic"]["auroc"] >= 0.75


def test_train_and_evaluate_sums(spark, sf001):
    rows = {r["split"]: r for r in logistic.logistic_train_and_evaluate(spark, sf001).collect()}
    total = model_input(spark, sf001).agg(F.count(F.lit(1)).alias("n"), F.sum("Class").alias("p")).first()
    assert rows["train"]["n"] + rows["test"]["n"] == total["n"]
    assert rows["train"]["positives"] + rows["test"]["positives"] == total["p"]


def test_feature_selection_uses_train_only(spark, sf001):
    rows = logistic.feature_selection_then_fit(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 14))
