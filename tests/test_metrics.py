"""Exact curves and areas: hand cases, laws, and MLlib's exact evaluator."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rareclass.operators import metrics as M
from rareclass.operators.ranking import exact_quantiles, number_rows
from rareclass.plans import evaluate

TIED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 0), (0.4, 1), (0.2, 0)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "score double, Class int")


def test_tied_scores_hand_case(spark):
    r = M.areas(_df(spark, TIED)).first()
    assert r["auroc"] == pytest.approx(13 / 18, abs=1e-15)
    assert r["aupr"] == pytest.approx(143 / 180, abs=1e-15)
    roc = M.roc_curve(_df(spark, TIED)).collect()
    assert len(roc) == 6  # start plus five distinct scores
    pr = sorted(M.pr_curve(_df(spark, TIED)).collect(), key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0)))
    assert pr[0]["threshold"] is None and pr[0]["recall"] == 0 and pr[0]["precision"] == 1.0


def test_one_class_gives_null(spark):
    r = M.areas(_df(spark, [(0.1, 0), (0.5, 0)])).first()
    assert r["auroc"] is None and r["aupr"] is None and r["n"] == 2
    assert M.roc_curve(_df(spark, [(0.1, 0), (0.5, 0)])).count() == 0


def _brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None, None
    auc = Fraction(0)
    for p in pos:
        for n in neg:
            auc += 1 if p > n else Fraction(1, 2) if p == n else 0
    auc /= len(pos) * len(neg)
    pts = []
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        pts.append((Fraction(tp, len(pos)), Fraction(tp, tp + fp)))
    area, prev = Fraction(0), (Fraction(0), pts[0][1])
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return float(auc), float(area)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6).map(lambda x: x / 4), st.integers(0, 1)), min_size=1, max_size=30))
def test_areas_match_brute_force(spark, rows):
    rows = [(float(s), y) for s, y in rows]
    want = _brute(rows)
    r = M.areas(_df(spark, rows)).first()
    if want[0] is None:
        assert r["auroc"] is None
    else:
        assert r["auroc"] == pytest.approx(want[0], abs=1e-12)
        assert r["aupr"] == pytest.approx(want[1], abs=1e-12)


def test_fixed_score_areas_equal_mllib_exact(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = evaluate.fixed_score_rows(spark, sf001)
    ours = M.areas(rows).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="Class", numBins=0)
    assert ours["auroc"] == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(rows), abs=1e-12)
    assert ours["aupr"] == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(rows), abs=1e-12)


def test_increasing_transform_keeps_areas(spark, sf001):
    from pyspark.sql import functions as F

    rows = evaluate.fixed_score_rows(spark, sf001)
    a = M.areas(rows).first()
    b = M.areas(rows.withColumn("score", F.exp(F.col("score") / 10) * 3 + 1)).first()
    assert a["auroc"] == pytest.approx(b["auroc"], abs=1e-12) and a["aupr"] == pytest.approx(b["aupr"], abs=1e-12)


def test_curves_are_monotone_and_end_at_one(spark, sf001):
    roc = sorted(evaluate.roc_curve(spark, sf001).collect(), key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0)))
    assert roc[0]["tpr"] == 0 and roc[-1]["tpr"] == 1 and roc[-1]["fpr"] == 1
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(roc, roc[1:]))


def test_running_totals_survive_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 97 as double) as v").repartition(37)
    got = number_rows(df, ["v", "id"]).orderBy("position").collect()
    want = sorted(((r["v"], r["id"]) for r in df.collect()))
    assert [(r["v"], r["id"]) for r in got] == want and got[-1]["position"] == 5000


def test_exact_quantiles_with_a_hot_value(spark):
    # a value holding a third of all rows must not change the answer
    import numpy as np

    vals = [7.0] * 1000 + [float(i) for i in range(2000)]
    df = spark.createDataFrame([(0, v) for v in vals], "g int, value double").repartition(16)
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, ["g"], "value", [0.1, 0.5, 0.9]).collect()}
    for q in (0.1, 0.5, 0.9):
        assert got[q] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


def test_threshold_errors(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (0.0, 1), (0.0, 0)], "prediction double, Class int")
    r = M.threshold_errors(df).first()
    assert (r["n"], r["errors"], r["false_pos"], r["false_neg"]) == (4, 2, 1, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_refine_narrow_brackets(spark, seed):
    # small final bracket and coarse sketches force several refinement passes
    import numpy as np

    rng = np.random.default_rng(seed)
    vals = np.concatenate([np.round(rng.standard_t(3, 6000), 3), np.full(3000, 0.25)])
    groups = [(int(i % 3), float(x)) for i, x in enumerate(vals)]
    df = spark.createDataFrame(groups, "g int, value double").repartition(7)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["g"], r["q"]): r["quantile"]
           for r in exact_quantiles(df, ["g"], "value", qs, accuracy=50, grid=8, final_rows=40).collect()}
    for g in range(3):
        v = np.array([x for k, x in groups if k == g])
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(v, q)), abs=1e-12), (g, q)
