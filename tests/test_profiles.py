"""Profiles and distributions against numpy/pandas computations on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from rareclass.operators import distribution as D
from rareclass.operators import profile as PR
from rareclass.plans import explore, prepare
from rareclass.schema import PROFILE_COLUMNS
from tests.helpers import assert_same_rows, close

FOLDERS = ["sf001", "odd"]


def _pdf(d):
    return pd.read_parquet(os.path.join(d, "card_txns.parquet"))


def _present(s: pd.Series) -> np.ndarray:
    a = s.astype("float64").to_numpy()
    return a[~np.isnan(a)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_columns(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for c in PROFILE_COLUMNS:
        vals = pq_values(d, c)
        n = len(vals)
        has_nan = any(math.isnan(v) for v in vals)
        finite = [v for v in vals if not math.isnan(v)]
        mean = float("nan") if has_nan else (float(np.mean(finite)) if n else None)
        std = None if n < 2 else (float("nan") if has_nan else float(np.std(finite, ddof=1)))
        mn = (min(finite) if finite else float("nan")) if n else None
        mx = (float("nan") if has_nan else max(finite)) if n else None
        want.append((c, n, mean, std, mn, mx))
    got = [tuple(r) for r in explore.describe_columns(spark, d).collect()]
    assert_same_rows(got, want, rel=1e-9)


def pq_values(d, c):
    """Non-null values of a column, NaN kept (pandas would merge NaN into null)."""
    import pyarrow.parquet as pq

    col = pq.read_table(os.path.join(d, "card_txns.parquet"), columns=[c]).column(c)
    return [float(v) for v in col.to_pylist() if v is not None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_quartiles(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["column"]: r for r in explore.quartile_summary(spark, d).collect()}
    for c in PROFILE_COLUMNS:
        v = np.sort(np.array([x for x in pq_values(d, c) if not math.isnan(x)]))
        r = got[c]
        assert r["count"] == len(v)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert close(r[name], float(np.quantile(v, q)), rel=1e-12), (c, name)
        assert close(r["std"], float(np.std(v, ddof=1)), rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    for r in explore.quartile_summary_approx(spark, d).collect():
        v = np.sort(np.array([x for x in pq_values(d, r["column"]) if not math.isnan(x)]))
        n = len(v)
        assert r["count"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            x = r[name]
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            assert lo <= hi, "reported value must occur in the column"
            target = q * n
            assert min(abs(k - target) for k in (lo, hi)) <= 0.001 * n + 1 or lo <= target <= hi


def test_quartile_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "x double")
    r = PR.quartile_summary(df, ["x"]).first()
    assert (r["count"], r["p25"], r["p50"], r["p75"]) == (4, 1.75, 2.5, 3.25)


@pytest.mark.parametrize("folder", FOLDERS)
def test_density_within_one_percent_of_exact(spark, request, folder):
    d = request.getfixturevalue(folder)
    pdf = _pdf(d)
    got = pd.DataFrame([r.asDict() for r in explore.class_density(spark, d).collect()])
    for (feat, cls), g in got.groupby(["feature", "Class"]):
        v = _present(pdf.loc[pdf["Class"] == cls, feat])
        m, s = len(v), np.std(v, ddof=1)
        h = s * m ** (-0.2)
        assert close(g["h"].iloc[0], h, rel=1e-12)
        x = v.min() - 3 * h + np.arange(100) * ((v.max() + 3 * h) - (v.min() - 3 * h)) / 99
        exact = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (m * h * math.sqrt(2 * math.pi))
        g = g.sort_values("point")
        assert np.allclose(g["x"].to_numpy(), x, rtol=1e-12, atol=1e-12)
        assert np.max(np.abs(g["density"].to_numpy() - exact)) <= 0.01 * exact.max()


@pytest.mark.parametrize("folder", FOLDERS)
def test_marginal_histogram(spark, request, folder):
    d = request.getfixturevalue(folder)
    pdf = _pdf(d)
    got = [r.asDict() for r in explore.marginal_histogram(spark, d).collect()]
    for feat in ("Time", "Amount"):
        for cls in (0, 1):
            v = _present(pdf.loc[pdf["Class"] == cls, feat])
            m = len(v)
            rows = sorted([r for r in got if r["feature"] == feat and r["Class"] == cls], key=lambda r: r["bin"])
            if m == 0:
                assert not rows
                continue
            iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
            w = 2 * iqr * m ** (-1 / 3)
            k = 1 if m < 2 else (math.floor(math.sqrt(m)) if w == 0 else math.ceil((v.max() - v.min()) / w))
            k = max(1, min(k, 50))
            assert rows[0]["bins"] == k
            assert sum(r["n"] for r in rows) == m
            lo, hi = v.min(), v.max()
            if hi > lo:
                idx = np.minimum(np.floor((v - lo) / (hi - lo) * k), k - 1).astype(int)
                assert [r["n"] for r in rows] == np.bincount(idx, minlength=k).tolist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_trend_band(spark, request, folder):
    d = request.getfixturevalue(folder)
    pdf = _pdf(d)
    got = [r.asDict() for r in explore.trend_band(spark, d).collect()]
    for cls in (0, 1):
        sub = pdf[(pdf["Class"] == cls)]
        t, a = sub["Time"].astype(float).to_numpy(), sub["Amount"].astype(float).to_numpy()
        ok = ~np.isnan(t) & ~np.isnan(a)
        t, a = t[ok], a[ok]
        n = len(t)
        rows = sorted([r for r in got if r["Class"] == cls], key=lambda r: r["point"])
        sxx = ((t - t.mean()) ** 2).sum()
        if n < 3 or sxx == 0:
            assert not rows
            continue
        slope, icpt = np.polyfit(t, a, 1)
        sxy = ((t - t.mean()) * (a - a.mean())).sum()
        syy = ((a - a.mean()) ** 2).sum()
        s = math.sqrt((syy - sxy * sxy / sxx) / (n - 2))
        x = t.min() + np.arange(100) * (t.max() - t.min()) / 99
        fit = icpt + slope * x
        half = 1.96 * s * np.sqrt(1 / n + (x - t.mean()) ** 2 / sxx)
        assert np.allclose([r["fit"] for r in rows], fit, rtol=1e-6)
        assert np.allclose([r["upper"] for r in rows], fit + half, rtol=1e-6)


def test_trend_constant_column_gives_nulls(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (0, 1.0, 6.0), (0, 1.0, 7.0), (1, 2.0, 3.0)],
                               "Class int, Time double, Amount double")
    got = {r["Class"]: r for r in D.class_trend(df).collect()}
    assert got[0]["slope"] is None and got[0]["r"] is None and got[0]["n"] == 3
    assert got[1]["slope"] is None and got[1]["intercept"] is None


def test_histogram_maximum_goes_to_last_bin(spark):
    df = spark.createDataFrame([(0, float(x)) for x in range(11)] + [(1, 4.0)], "Class int, V1 double")
    rows = D.class_histogram(df, ["V1"], bins=5).collect()
    zero = sorted([r for r in rows if r["Class"] == 0], key=lambda r: r["bin"])
    assert [r["n"] for r in zero] == [2, 2, 2, 2, 3]  # 10, the maximum, joins 8 and 9
    assert sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in zero) == pytest.approx(1.0)
    one = [r for r in rows if r["Class"] == 1]
    assert len(one) == 1 and one[0]["n"] == 1 and one[0]["density"] is None


def test_rollup_null_label_and_total(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (1, float("nan")), (None, 4.0)], "Class int, V1 double")
    rows = PR.class_rollup(df, ["V1"]).collect()
    assert len(rows) == 4
    tot = [r for r in rows if r["is_total"]]
    assert len(tot) == 1 and tot[0]["Class"] is None and tot[0]["n"] == 4 and math.isnan(tot[0]["mean"])
    nul = [r for r in rows if r["Class"] is None and not r["is_total"]][0]
    assert nul["n"] == 1 and nul["mean"] == 4.0


def test_drop_incomplete_keeps_two(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    assert sorted(r["x"] for r in prepare.P.drop_incomplete(df).collect()) == [1.0, 3.0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_describe(spark, request, folder):
    d = request.getfixturevalue(folder)
    sides = {(r["txn_id"], r["Class"]): r["split"] for r in prepare.stratified_split(spark, d).collect()}
    pdf = _pdf(d)
    pdf = pdf[pdf["Class"].isin([0, 1])]
    got = {(r["split"], r["column"]): r for r in prepare.split_describe(spark, d).collect()}
    for side in ("train", "test"):
        part = pdf[[sides[(t, c)] == side for t, c in zip(pdf["txn_id"], pdf["Class"])]]
        for col in ("V1", "Class"):
            vals = part[col].astype(float)
            r = got[(side, col)]
            assert r["n"] == int(part[col].notna().sum())
            if not vals.isna().any():
                assert close(r["mean"], float(vals.mean()), rel=1e-9)


def test_separation_picks_planted_shift(spark):
    rows = [(0, float(i % 7), float(i % 5)) for i in range(70)] + [(1, 10.0 + i % 3, float(i % 5)) for i in range(9)]
    df = spark.createDataFrame(rows, "Class int, V1 double, V2 double")
    got = {r["feature"]: r for r in D.feature_separation(df, ["V1", "V2"], top=1).collect()}
    assert got["V1"]["rank"] == 1 and got["V1"]["selected"] and not got["V2"]["selected"]
