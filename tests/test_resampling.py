"""Areas of resampled tables, against plain calculations in numpy."""

from __future__ import annotations

import numpy as np

from rareclass.operators.metrics import areas_by
from rareclass.operators.resampling import block_draws, resampled_aupr
from rareclass.plans import decisions

SCHEMA = "txn_id long, Class int, one double, two double"


def plain_aupr(score: np.ndarray, label: np.ndarray) -> float:
    """Trapezoid area under recall and precision at every distinct score."""
    area = recall = 0.0
    before = None
    for s in sorted(set(score), reverse=True):
        taken = label[score >= s]
        precision, now = taken.mean(), taken.sum() / label.sum()
        area += (now - recall) * (precision + (precision if before is None else before)) / 2
        before, recall = precision, now
    return area


def test_blocks_share_all_draws():
    parts = [block_draws(i, 1003, 500, seed=5, size=100) for i in range(11)]
    drawn = np.hstack(parts)
    assert drawn.shape == (500, 1003) and (drawn.sum(axis=1) == 1003).all()
    assert abs(drawn.mean(axis=0) - 1).max() < 0.25 and abs(drawn.var() - 1) < 0.02
    totals = np.array([p.sum(axis=1) for p in parts])
    assert abs(totals[:10].var(axis=1).mean() / 90 - 1) < 0.15  # binomial: 100 draws with a tenth as chance


def test_areas_equal_those_of_expanded_resamples(spark):
    draw = np.random.default_rng(3)
    n = 2500  # more than one block
    label = (draw.random(n) < 0.01).astype(int)
    one, two = np.round(draw.random(n) + label * 0.4, 2), np.round(draw.random(n) * 5) / 5
    copies = np.where(np.arange(n) % 50 == 7, 3, 1)
    rows = [(i, int(label[i]), float(one[i]), float(two[i])) for i in range(n) for _ in range(copies[i])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = resampled_aupr(table, ["one", "two"], resamples=70, seed=9).toPandas().set_index(["model", "resample"])["aupr"]
    assert len(got) == 2 * 71
    drawn = np.hstack([block_draws(i, n, 70, seed=9) for i in range(2)])
    for model, score in (("one", one), ("two", two)):
        for i in (0, 1, 2, 69, 70):
            times = copies * (drawn[i - 1] if i else 1)
            assert np.isclose(got[model, i], plain_aupr(np.repeat(score, times), np.repeat(label, times)))


def test_tables_without_positives_have_no_areas(spark):
    table = spark.createDataFrame([(1, 0, 0.5, 0.5), (2, 0, 0.1, 0.7)], SCHEMA)
    assert resampled_aupr(table, ["one", "two"], resamples=5).count() == 0
    assert resampled_aupr(table.limit(0), ["one", "two"], resamples=5).count() == 0
    only = resampled_aupr(spark.createDataFrame([(1, 1, 0.5, 0.5)], SCHEMA), ["one"], resamples=5).toPandas()
    assert len(only) == 6 and (only["aupr"] == 1).all()


def test_confidence_job(spark, sf001):
    got = decisions.aupr_confidence(spark, sf001).toPandas().set_index("model")
    assert list(got.index) == ["logistic", "forest", "difference"] and got["test_positives"].nunique() == 1
    assert np.isclose(got.loc["difference", "aupr"], got.loc["forest", "aupr"] - got.loc["logistic", "aupr"])
    assert (got["lower"] <= got["upper"]).all() and got.loc[["logistic", "forest"], ["lower", "upper"]].stack().between(0, 1).all()


def test_untouched_table_has_its_exact_area(spark):
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.random() < 0.1), float(draw.integers(0, 40)), float(draw.random())) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = resampled_aupr(table, ["one"], resamples=1).where("resample = 0").first()["aupr"]
    exact = areas_by(table.selectExpr("'one' as model", "one", "Class"), "model", "one").first()["aupr"]
    assert np.isclose(got, exact)
