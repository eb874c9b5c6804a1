"""Suspicious merchants and transactions, backtests and explained requests against plain calculations."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pytest

from rareclass.functions.binomial import at_least
from rareclass.operators.suspicion import merchant_risk, outlier_scores
from rareclass.plans import forest, merchants, requests
from rareclass.plans.common import model_input
from rareclass.schema import PCA_FEATURES, SELECTED_FEATURES
from tests.reference_parsing import request_error


def test_binomial_tail_equals_exact_fractions():
    for n, p in ((1, 0.5), (10, 0.0025), (60, 0.3), (400, 0.01), (400, 0.9)):
        exact = Fraction(p)
        terms = [comb(n, i) * exact ** i * (1 - exact) ** (n - i) for i in range(n + 1)]
        for k in range(0, n + 1, max(1, n // 25)):
            wanted = float(sum(terms[k:]))
            assert at_least(k, n, p) == pytest.approx(wanted, rel=1e-11, abs=1e-14)
    assert at_least(10, 10, 1.0) == 1 and at_least(1, 10, 0.0) == 0
    assert at_least(2_500_000, 10 ** 9, 0.0025) == pytest.approx(0.5, abs=1e-3)


def test_riskiest_merchants_come_first(spark, sf001):
    got = merchants.merchant_risk(spark, sf001).toPandas().sort_values("rank")
    rows = spark.read.parquet(f"{sf001}/card_txns.parquet").dropDuplicates(["txn_id"]).where("Class in (0, 1) and merchant_id is not null").toPandas()
    assert got["rank"].tolist() == [*range(1, rows["merchant_id"].nunique() + 1)]
    share = (rows["Class"] == 1).mean()
    for m, own in list(rows.groupby("merchant_id"))[:200]:
        r, frauds = got[got["merchant_id"] == m].iloc[0], own[own["Class"] == 1]
        assert (r["transactions"], r["frauds"]) == (len(own), len(frauds))
        assert r["fraud_amount"] == pytest.approx(frauds["Amount"].sum())
        assert r["chance"] == pytest.approx(at_least(len(frauds), len(own), share))
    assert got["chance"].is_monotonic_increasing
    assert merchant_risk(spark.read.parquet(f"{sf001}/card_txns.parquet").limit(0)).count() == 0


def test_distances_equal_numpy(spark, sf001):
    got = merchants.outlier_scores(spark, sf001).toPandas().set_index("txn_id")["distance"]
    table = spark.read.parquet(f"{sf001}/card_txns.parquet")
    rows = table.dropDuplicates(["txn_id"]).toPandas().set_index("txn_id")[PCA_FEATURES]
    x = rows[np.isfinite(rows).all(axis=1)]
    centred = x - x.mean()
    wanted = np.sqrt((centred.to_numpy() @ np.linalg.inv(np.cov(x.T)) * centred.to_numpy()).sum(axis=1))
    assert len(got) == len(rows) and got.notna().sum() == len(x)
    assert np.allclose(got[x.index], wanted)
    flat = outlier_scores(table.selectExpr("txn_id", "V1", "V1 * 0 + 3 as V2"), ["V1", "V2"])
    assert flat.where("distance is not null").count() == 0


def test_backtests_only_look_back(spark, sf001):
    got = forest.walk_forward_backtest(spark, sf001).collect()
    times = model_input(spark, sf001).where("Time is not null and not isnan(Time)").select("Time", "Class").toPandas()
    ends = [r["cutoff"] for r in got][1:] + [np.inf]
    for r, end in zip(got, ends):
        before, after = times[times["Time"] < r["cutoff"]], times[(times["Time"] >= r["cutoff"]) & (times["Time"] < end)]
        assert tuple(r)[1:5] == (len(before), before["Class"].sum(), len(after), after["Class"].sum())
        assert r["auroc"] is None or 0 <= r["auroc"] <= 1


def test_only_a_better_model_is_promoted(spark, sf001):
    got = {r["model"]: r for r in forest.retrain_and_promote(spark, sf001).collect()}
    better = (got["retrained"]["aupr"] or 0) > (got["current"]["aupr"] or 0)
    assert (got["retrained"]["promoted"], got["current"]["promoted"]) == (better, not better)
    assert got["current"]["test_rows"] == got["retrained"]["test_rows"] > 0
    assert [tuple(r) for r in forest.retrain_and_promote(spark, sf001).collect()] == [tuple(got["current"]), tuple(got["retrained"])]


def test_contributions_add_up(spark, sf001):
    got = requests.explain_requests(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/score_requests.parquet").select("request_id", "feature").distinct().collect()
    values = {r["request_id"]: v for r in table for error, v in [request_error(r["feature"])] if error is None}
    assert set(got["request_id"]) == set(values) and len(got) == 13 * len(values)
    odds = np.log(got["probability"] / (1 - got["probability"])).groupby(got["request_id"]).first()
    rest = odds - got.groupby("request_id")["contribution"].sum()
    assert np.allclose(rest, rest.iloc[0], atol=1e-5)
    for request, own in list(got.sort_values("rank").groupby("request_id"))[:50]:
        assert own["rank"].tolist() == [*range(1, 14)] and own["contribution"].is_monotonic_decreasing
        assert own.set_index("feature").loc[SELECTED_FEATURES, "value"].tolist() == values[request]
