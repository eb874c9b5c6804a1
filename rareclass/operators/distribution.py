"""How features are distributed in each class: the numbers behind the exploratory plots.

Each plot of the exploration is computed as a Spark aggregation whose output size
depends on bins, grid points and features, never on rows: per-group statistics come
first (a table with one row per feature and class, safe to broadcast), then every row
is mapped to its bin and counted with partial aggregation.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.operators.profile import _values_long
from rareclass.operators.ranking import exact_quantiles
from rareclass.operators.small import bounded
from rareclass.schema import AMOUNT, FLAG, LABEL, PCA_FEATURES, TIME

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _long(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(label, feature, value) for rows with label 0 or 1; null and NaN values skipped."""
    rows = df.where(F.col(label).isin(0, 1))
    return _values_long(rows, features, extra=[label]).withColumnRenamed("column", "feature")


def _bin_index(v: Column, lo: Column, hi: Column, k: Column) -> Column:
    """floor((v - lo) / (hi - lo) * k), the maximum in the last bin, everything in bin 0 when hi = lo."""
    raw = F.floor((v - lo) / (hi - lo) * k).cast("int")
    return F.when(hi > lo, F.least(raw, (k - 1).cast("int"))).otherwise(F.lit(0))


def _binned(long: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per bin, with a row for every bin (empty ones n = 0) and the density.

    ``stats`` has the keys, m (values), lo, hi and k (bins) per group.
    """
    st = F.broadcast(stats)
    idx = _bin_index(F.col("value"), F.col("lo"), F.col("hi"), F.col("k"))
    counts = long.join(st, list(keys)).groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    last = F.when(F.col("hi") > F.col("lo"), F.col("k") - 1).otherwise(F.lit(0))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    span = F.col("hi") - F.col("lo")
    bin_lo = F.col("lo") + F.col("bin") * span / F.col("k")
    bin_hi = F.col("lo") + (F.col("bin") + 1) * span / F.col("k")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    width = bin_hi - bin_lo
    density = F.when(width > 0, n / (F.col("m") * width))
    return out.select(*keys, "k", "bin", bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"), n.alias("n"),
                      density.alias("density"))


def class_histogram(df: DataFrame, features: Sequence[str] = PCA_FEATURES, label: str = LABEL,
                    bins: int = 50, shared_edges: bool = False) -> DataFrame:
    """Density histogram of each feature per class; each class on its own range, so the
    rare class stays visible (``shared_edges`` uses one range per feature)."""
    long = _long(df, features, label)
    stats = long.groupBy("feature", label).agg(F.count(F.lit(1)).alias("m"), F.min("value").alias("lo"),
                                               F.max("value").alias("hi"))
    if shared_edges:
        w = Window.partitionBy("feature")  # over the small stats table only
        stats = stats.select("feature", label, "m", F.min("lo").over(w).alias("lo"), F.max("hi").over(w).alias("hi"))
    stats = bounded(stats.withColumn("k", F.lit(bins)), 4 * len(features), "per-feature statistics")
    return _binned(long, stats, ["feature", label]).drop("k")


def marginal_histogram(df: DataFrame, columns: Sequence[str] = (TIME, AMOUNT), label: str = LABEL,
                       max_bins: int = 50) -> DataFrame:
    """Histograms with a data-chosen bin count (Freedman-Diaconis, at most ``max_bins``).

    k = ceil((max - min) / (2 * IQR * m^(-1/3))) with exact interpolated quartiles;
    floor(sqrt(m)) when the IQR is 0; 1 when m < 2.
    """
    long = _long(df, columns, label)
    stats = long.groupBy("feature", label).agg(F.count(F.lit(1)).alias("m"), F.min("value").alias("lo"),
                                               F.max("value").alias("hi"))
    qs = exact_quantiles(long, ["feature", label], "value", [0.25, 0.75])
    iqr = qs.groupBy("feature", label).agg(
        (F.max(F.when(F.col("q") == 0.75, F.col("quantile"))) - F.max(F.when(F.col("q") == 0.25, F.col("quantile")))).alias("iqr"))
    st = stats.join(iqr, ["feature", label], "left")
    w = 2 * F.col("iqr") * F.pow(F.col("m").cast("double"), F.lit(-1.0 / 3.0))
    k = (F.when(F.col("m") < 2, F.lit(1))
         .when(w == 0, F.floor(F.sqrt(F.col("m").cast("double"))))
         .otherwise(F.ceil((F.col("hi") - F.col("lo")) / w)))
    k = F.greatest(F.lit(1), F.least(k.cast("bigint"), F.lit(max_bins))).cast("int")
    st = bounded(st.select("feature", label, "m", "lo", "hi", k.alias("k")), 4 * len(columns), "per-column statistics")
    out = _binned(long, st, ["feature", label])
    return out.select("feature", label, F.col("k").alias("bins"), "bin", "bin_lo", "bin_hi", "n", "density")


def class_density(df: DataFrame, features: Sequence[str] = PCA_FEATURES, label: str = LABEL,
                  points: int = 100, fine_per_h: int = 10, reach: float = 8.0) -> DataFrame:
    """Gaussian kernel density of each feature per class on ``points`` grid points.

    Bandwidth h = s * m^(-1/5) (s the sample deviation), grid from min - 3h to max + 3h.
    Values are first counted in fine bins of width h / ``fine_per_h`` (count and mean
    per bin); each occupied bin then adds its mass to the grid points within ``reach``
    bandwidths. The cost is bins times nearby points, not rows times grid points, and
    the error stays far below 1% of the curve's peak.
    """
    long = _long(df, features, label)
    keys = ["feature", label]
    stats = (long.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"), F.stddev_samp("value").alias("s"),
                                     F.min("value").alias("vmin"), F.max("value").alias("vmax"))
             .where((F.col("m") >= 2) & (F.col("s") > 0)))
    h = F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h)
    stats = (stats.withColumn("a", F.col("vmin") - 3 * F.col("h")).withColumn("b", F.col("vmax") + 3 * F.col("h"))
             .withColumn("step", (F.col("b") - F.col("a")) / F.lit(points - 1)))
    stats = bounded(stats, 4 * len(features), "per-feature statistics")
    st = F.broadcast(stats)

    fine = (long.join(st, keys)
            .groupBy(*keys, F.floor((F.col("value") - F.col("vmin")) / (F.col("h") / fine_per_h)).alias("fb"))
            .agg(F.count(F.lit(1)).alias("c"), F.avg("value").alias("mu")))
    fine = fine.join(st, keys)
    j0 = F.greatest(F.lit(0), F.ceil((F.col("mu") - reach * F.col("h") - F.col("a")) / F.col("step"))).cast("int")
    j1 = F.least(F.lit(points - 1), F.floor((F.col("mu") + reach * F.col("h") - F.col("a")) / F.col("step"))).cast("int")
    near = F.when(j0 <= j1, F.sequence(j0, j1)).otherwise(F.array().cast("array<int>"))
    x = F.col("a") + F.col("point") * (F.col("b") - F.col("a")) / F.lit(points - 1)
    z = (x - F.col("mu")) / F.col("h")
    contrib = (fine.select(*keys, "c", "mu", "h", "a", "b", F.explode(near).alias("point"))
               .groupBy(*keys, "point").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("mass")))

    grid = stats.select(*keys, "m", "h", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(contrib, [*keys, "point"], "left")
    dens = F.coalesce(F.col("mass"), F.lit(0.0)) * _INV_SQRT_2PI / (F.col("m") * F.col("h"))
    return out.select(*keys, "point", x.alias("x"), "h", dens.alias("density"))


def _trend_stats(df: DataFrame, x: str, y: str, label: str) -> DataFrame:
    rows = df.where(F.col(label).isin(0, 1) & F.col(x).isNotNull() & ~F.isnan(x)
                    & F.col(y).isNotNull() & ~F.isnan(y))
    return rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("xbar"), F.avg(y).alias("ybar"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"), F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"), F.min(x).alias("xmin"), F.max(x).alias("xmax"))


def class_trend(df: DataFrame, x: str = TIME, y: str = AMOUNT, label: str = LABEL) -> DataFrame:
    """Least-squares line y = intercept + slope * x and Pearson's r per class.

    A column without spread gives nulls rather than an error; all are null when n < 2.
    """
    st = _trend_stats(df, x, y, label)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.when(ok, F.col("ybar") - F.col("sxy") / F.col("sxx") * F.col("xbar"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return st.select(label, "n", slope.alias("slope"), intercept.alias("intercept"), r.alias("r"))


def trend_band(df: DataFrame, x: str = TIME, y: str = AMOUNT, label: str = LABEL, points: int = 100,
               z: float = 1.96) -> DataFrame:
    """The 95% confidence band of each class's line on ``points`` evenly spaced x values.

    Closed form under constant spread: half width z * s * sqrt(1/n + (x - mean)^2 / Sxx)
    with s^2 = (Syy - Sxy^2 / Sxx) / (n - 2). Classes with n < 3 or no spread in x give no rows.
    """
    st = _trend_stats(df, x, y, label).where((F.col("n") >= 3) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    st = st.select("*", slope.alias("slope"), (F.col("ybar") - slope * F.col("xbar")).alias("icpt"),
                   F.sqrt(F.greatest(F.lit(0.0), (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
                                     / (F.col("n") - 2))).alias("s"))
    g = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xv = F.col("xmin") + F.col("point") * (F.col("xmax") - F.col("xmin")) / F.lit(points - 1)
    g = g.withColumn("x", xv)
    fit = F.col("icpt") + F.col("slope") * F.col("x")
    half = z * F.col("s") * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx"))
    return g.select(label, "point", "x", fit.alias("fit"), (fit - half).alias("lower"), (fit + half).alias("upper"))


def class_scatter_grid(df: DataFrame, x: str = TIME, y: str = AMOUNT, label: str = LABEL,
                       cells: int = 50, flag: str = FLAG) -> DataFrame:
    """Row counts per (flag, x cell, y cell) on axes shared by both classes."""
    rows = df.where(F.col(label).isNotNull() & F.col(x).isNotNull() & ~F.isnan(x)
                    & F.col(y).isNotNull() & ~F.isnan(y))
    lim = rows.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if lim["x0"] is None:
        return df.sparkSession.createDataFrame([], f"{flag} boolean, x_cell int, y_cell int, n bigint")
    k = F.lit(cells)
    xc = _bin_index(F.col(x), F.lit(lim["x0"]), F.lit(lim["x1"]), k)
    yc = _bin_index(F.col(y), F.lit(lim["y0"]), F.lit(lim["y1"]), k)
    return (rows.groupBy((F.col(label) == 1).alias(flag), xc.alias("x_cell"), yc.alias("y_cell"))
            .agg(F.count(F.lit(1)).alias("n")))


def feature_separation(df: DataFrame, features: Sequence[str] = PCA_FEATURES, label: str = LABEL,
                       top: int = 13) -> DataFrame:
    """Rank features by |m1 - m0| / sqrt((v1 + v0) / 2) and mark the top ``top`` as selected.

    Means and sample variances per class skip null and NaN; the score is null when a
    class has fewer than 2 values or both variances are 0. Nulls rank last; ties go to
    the feature listed first. The features are unpivoted in the stream and aggregated
    per feature in one pass.
    """
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("ord"),
                                        F.col(c).cast("double").alias("value")) for i, c in enumerate(features)]))
    rows = df.where(F.col(label).isin(0, 1)).select(label, stack)
    v = F.when(~F.isnan("value"), F.col("value"))
    aggs = []
    for k in (0, 1):
        vk = F.when(F.col(label) == k, v)
        aggs += [F.count(vk).alias(f"n{k}"), F.avg(vk).alias(f"m{k}"), F.var_samp(vk).alias(f"v{k}")]
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(features)], "feature string, ord int")
    long = names.join(rows.groupBy("feature", "ord").agg(*aggs), ["feature", "ord"], "left")  # a row for every feature
    sep = F.when((F.col("n0") >= 2) & (F.col("n1") >= 2) & ((F.col("v0") + F.col("v1")) > 0),
                 F.abs(F.col("m1") - F.col("m0")) / F.sqrt((F.col("v1") + F.col("v0")) / 2))
    long = long.select("feature", "ord", sep.alias("separation"))
    w = Window.orderBy(F.col("separation").desc_nulls_last(), F.col("ord"))  # one row per feature
    ranked = long.withColumn("rank", F.row_number().over(w))
    return ranked.select("feature", "separation", F.col("rank").cast("int").alias("rank"),
                         (F.col("rank") <= top).alias("selected"))
