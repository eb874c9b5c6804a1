"""Jobs that judge fitted models, against numpy and plain calculations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.operators import costs, importance
from rareclass.operators import models as MD
from rareclass.operators.metrics import areas
from rareclass.operators.undersampling import corrected, undersample
from rareclass.plans import decisions, forest
from rareclass.plans.common import train_test
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    train, test = train_test(spark, sf001)
    return train, test, MD.fit_forest(train, 5)


def test_shuffling_moves_each_value_once(spark):
    rows = spark.createDataFrame([(i, i % 2, float(i), float(-i)) for i in range(200)], "txn_id long, Class int, a double, b double")
    one, again = (importance.shuffled_rows(rows.repartition(n), ["a", "b"], seed=3).toPandas() for n in (1, 6))
    assert sorted(r["a"] for r in one["other"]) == sorted(one["a"])
    assert all(r["a"] != a and r["a"] == -r["b"] for r, a in zip(one["other"], one["a"]))
    assert dict(zip(one["a"], (r["a"] for r in one["other"]))) == dict(zip(again["a"], (r["a"] for r in again["other"])))
    other_seed = importance.shuffled_rows(rows, ["a", "b"], seed=4).toPandas()
    assert dict(zip(one["a"], (r["a"] for r in one["other"]))) != dict(zip(other_seed["a"], (r["a"] for r in other_seed["other"])))
    assert importance.shuffled_rows(rows.limit(1), ["a"], seed=3).first()["other"]["a"] == rows.first()["a"]


def test_importance_of_each_feature(fitted):
    _, test, model = fitted
    got = importance.permutation_importance(model, test).toPandas()
    assert sorted(got["rank"]) == [*range(1, 14)] and set(got["feature"]) == set(SELECTED_FEATURES)
    base = areas(MD.score(model, test.select(LABEL, *SELECTED_FEATURES)), "probability").first()["aupr"]
    assert np.allclose(got["base_aupr"], base) and np.allclose(got["importance"], base - got["shuffled_aupr"])
    unused = {f for f, v in zip(SELECTED_FEATURES, MD.forest_stage(model).featureImportances.toArray()) if v == 0}
    assert all(got.set_index("feature").loc[f, "importance"] == 0 for f in unused)
    assert got.sort_values("rank")["importance"].is_monotonic_decreasing


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_threshold_equals_trying_all(spark, seed):
    draw = np.random.default_rng(seed)
    rows = [(float(draw.integers(0, 12)) / 12, int(draw.random() < 0.2), float(draw.integers(0, 3000)) / 100) for _ in range(80)]
    table = spark.createDataFrame(rows, "probability double, Class int, Amount double")
    p, y, amount = (np.array(c) for c in zip(*rows))
    cents = np.round(amount * 100).astype(int) * y

    def cost(t: float) -> int:
        return 500 * int((p >= t).sum()) + int(cents[p < t].sum())

    best = min(set(p), key=lambda t: (cost(t), -t))
    wanted = best if cost(best) < cents.sum() else None
    assert costs.cheapest_threshold(table, 5) == wanted
    row = costs.threshold_costs(table.withColumn("split", F.lit("x")), wanted, 5).first()
    assert row["cost"] == (cost(wanted) if wanted is not None else cents.sum()) / 100
    assert row["flagged"] == (0 if wanted is None else (p >= wanted).sum())


def test_flagging_nothing_is_cheapest_without_frauds(spark):
    table = spark.createDataFrame([(0.9, 0, 10.0)], "probability double, Class int, Amount double")
    assert costs.cheapest_threshold(table, 5) is None
    assert costs.cheapest_threshold(table.limit(0), 5) is None


def test_threshold_job_keeps_its_promises(spark, sf001):
    got = {r["split"]: r for r in decisions.cost_based_threshold(spark, sf001).collect()}
    assert set(got) == {"train", "test"} and got["train"]["threshold"] == got["test"]["threshold"]
    assert got["train"]["cost"] <= min(got["train"]["cost_at_half"], got["train"]["cost_unflagged"])


def test_undersampling_and_its_correction(spark, sf001, fitted):
    train, _, _ = fitted
    part, chance = undersample(train, seed=1)
    n = {r[LABEL]: r["count"] for r in part.groupBy(LABEL).count().collect()}
    ones = train.where("Class = 1").count()
    assert n[1] == ones and chance == ones / train.where("Class = 0").count()
    assert abs(n[0] - ones) <= 5 * ones ** 0.5 + 5
    halves = spark.range(1).select(corrected(F.lit(0.5), 0.01), corrected(F.lit(0.3), 1.0)).first()
    assert np.allclose(halves, (0.01 / 1.01, 0.3))

    rows = {r["model"]: r for r in decisions.undersample_and_calibrate(spark, sf001).collect()}
    assert len({(r["n"], r["positives"]) for r in rows.values()}) == 1
    assert rows["corrected"]["auroc"] == rows["undersampled"]["auroc"] and rows["corrected"]["aupr"] == rows["undersampled"]["aupr"]
    assert rows["corrected"]["mean_probability"] <= rows["undersampled"]["mean_probability"]
    assert rows["corrected"]["brier"] < rows["undersampled"]["brier"]


def test_next_day_is_scored_once_per_transaction(spark, sf001):
    got = forest.score_next_day(spark, sf001).toPandas()
    assert got[KEY].is_unique and len(got)
    assert (got["probability"].isna() == got["prediction"].isna()).all()
    scored = got.dropna(subset=["probability"])
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1)).all()
    assert len(forest.score_next_day(spark, sf001).toPandas()) == len(got)
