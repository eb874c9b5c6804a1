"""Exploration jobs: profiles of the history and the per-class distributions behind the plots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rareclass.operators import correlation
from rareclass.operators import distribution as D
from rareclass.operators import profile as PR
from rareclass.plans.common import history, sql_present
from rareclass.schema import PCA_FEATURES, PROFILE_COLUMNS, TXN_COLUMNS

_V = PCA_FEATURES

CLASS_COUNTS_SQL = """
SELECT Class, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(count(*) FILTER (WHERE Class = 1)) OVER () AS DOUBLE)
         / NULLIF(sum(count(*) FILTER (WHERE Class IN (0, 1))) OVER (), 0) AS positive_share
FROM card_txns GROUP BY Class
"""

_PAIR = "isfinite({a}) AND isfinite({b})"
CORRELATIONS_SQL = """
WITH k AS (SELECT unnest([0, 1]) AS Class),
r AS (SELECT Class, unnest([{pairs}], recursive := true) FROM card_txns WHERE Class IN (0, 1) GROUP BY Class),
p AS (SELECT unnest([{names}], recursive := true))
SELECT CAST(k.Class AS INTEGER) AS Class, p.column_a, p.column_b, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN n >= 2 AND varied THEN r.correlation END AS correlation
FROM k CROSS JOIN p LEFT JOIN r ON r.Class = k.Class AND r.column_a = p.column_a AND r.column_b = p.column_b
""".format(
    pairs=", ".join(
        f"{{'column_a': '{a}', 'column_b': '{b}', 'n': count(*) FILTER ({_PAIR.format(a=a, b=b)}), "
        f"'correlation': corr({a}, {b}) FILTER ({_PAIR.format(a=a, b=b)}), "
        f"'varied': min({a}) FILTER ({_PAIR.format(a=a, b=b)}) < max({a}) FILTER ({_PAIR.format(a=a, b=b)}) "
        f"AND min({b}) FILTER ({_PAIR.format(a=a, b=b)}) < max({b}) FILTER ({_PAIR.format(a=a, b=b)})}}"
        for a, b in combinations(["Time", *_V, "Amount"], 2)),
    names=", ".join(f"{{'column_a': '{a}', 'column_b': '{b}'}}" for a, b in combinations(["Time", *_V, "Amount"], 2)))

CLASS_ROLLUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, Class, false AS is_total, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean "
    f"FROM card_txns GROUP BY Class\nUNION ALL\n"
    f"SELECT '{c}', NULL, true, CAST(count({c}) AS BIGINT), avg({c}) FROM card_txns HAVING count(*) > 0"
    for c in _V)

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE NOT {sql_present(c)}) AS BIGINT)" if c not in ("txn_id", "merchant_id", "Class")
       else "CAST(0 AS BIGINT)")
    + " AS nans, CAST(count(*) FILTER (WHERE "
    + " AND ".join(f"{x} IS NOT NULL" if x in ("txn_id", "merchant_id", "Class") else sql_present(x) for x in TXN_COLUMNS)
    + ") AS BIGINT) AS complete_rows FROM card_txns"
    for c in TXN_COLUMNS)

CLASS_TREND_SQL = """
SELECT Class, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND regr_sxx(Amount, Time) > 0 THEN regr_sxy(Amount, Time) / regr_sxx(Amount, Time) END AS slope,
  CASE WHEN count(*) >= 2 AND regr_sxx(Amount, Time) > 0
       THEN avg(Amount) - regr_sxy(Amount, Time) / regr_sxx(Amount, Time) * avg(Time) END AS intercept,
  CASE WHEN count(*) >= 2 AND regr_sxx(Amount, Time) > 0 AND regr_syy(Amount, Time) > 0
       THEN regr_sxy(Amount, Time) / sqrt(regr_sxx(Amount, Time) * regr_syy(Amount, Time)) END AS r
FROM card_txns
WHERE Class IN (0, 1) AND """ + sql_present("Time") + " AND " + sql_present("Amount") + """
GROUP BY Class
"""

CLASS_SCATTER_SQL = """
WITH r AS (SELECT * FROM card_txns WHERE Class IS NOT NULL AND """ + sql_present("Time") + " AND " + sql_present("Amount") + """),
l AS (SELECT min(Time) x0, max(Time) x1, min(Amount) y0, max(Amount) y1 FROM r)
SELECT Class = 1 AS Fraud,
  CAST(CASE WHEN x1 > x0 THEN least(floor((Time - x0) / (x1 - x0) * 50), 49) ELSE 0 END AS INTEGER) AS x_cell,
  CAST(CASE WHEN y1 > y0 THEN least(floor((Amount - y0) / (y1 - y0) * 50), 49) ELSE 0 END AS INTEGER) AS y_cell,
  CAST(count(*) AS BIGINT) AS n
FROM r, l GROUP BY ALL
"""

CLASS_HISTOGRAM_SQL = """
WITH v AS (
  SELECT Class, f.feature, f.value FROM card_txns,
  LATERAL (SELECT unnest(['""" + "', '".join(_V) + """']) AS feature,
                  unnest([""" + ", ".join(_V) + """]) AS value) f
  WHERE Class IN (0, 1) AND """ + sql_present("f.value") + """),
s AS (SELECT feature, Class, count(*) AS m, min(value) AS lo, max(value) AS hi FROM v GROUP BY ALL),
b AS (SELECT v.feature, v.Class,
        CASE WHEN s.hi > s.lo THEN least(CAST(floor((v.value - s.lo) / (s.hi - s.lo) * 50) AS INTEGER), 49) ELSE 0 END AS bin,
        count(*) AS n
      FROM v JOIN s USING (feature, Class) GROUP BY ALL),
g AS (SELECT feature, Class, m, lo, hi, unnest(range(0, CASE WHEN hi > lo THEN 50 ELSE 1 END)) AS bin FROM s)
SELECT g.feature, g.Class, CAST(g.bin AS INTEGER) AS bin,
  g.lo + g.bin * (g.hi - g.lo) / 50 AS bin_lo, g.lo + (g.bin + 1) * (g.hi - g.lo) / 50 AS bin_hi,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n,
  CASE WHEN (g.lo + (g.bin + 1) * (g.hi - g.lo) / 50) - (g.lo + g.bin * (g.hi - g.lo) / 50) > 0
       THEN coalesce(b.n, 0) / (g.m * ((g.lo + (g.bin + 1) * (g.hi - g.lo) / 50) - (g.lo + g.bin * (g.hi - g.lo) / 50))) END AS density
FROM g LEFT JOIN b ON g.feature = b.feature AND g.Class = b.Class AND g.bin = b.bin
"""

MARGINAL_HISTOGRAM_SQL = """
WITH v AS (
  SELECT Class, f.feature, f.value FROM card_txns,
  LATERAL (SELECT unnest(['Time', 'Amount']) AS feature, unnest([Time, Amount]) AS value) f
  WHERE Class IN (0, 1) AND """ + sql_present("f.value") + """),
s AS (SELECT feature, Class, count(*) AS m, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v GROUP BY ALL),
k AS (SELECT *, CAST(greatest(1, least(50,
        CASE WHEN m < 2 THEN 1
             WHEN 2 * iqr * pow(m, -1.0 / 3) = 0 THEN floor(sqrt(m))
             ELSE ceil((hi - lo) / (2 * iqr * pow(m, -1.0 / 3))) END)) AS INTEGER) AS k FROM s),
b AS (SELECT v.feature, v.Class,
        CASE WHEN k.hi > k.lo THEN least(CAST(floor((v.value - k.lo) / (k.hi - k.lo) * k.k) AS INTEGER), k.k - 1) ELSE 0 END AS bin,
        count(*) AS n
      FROM v JOIN k USING (feature, Class) GROUP BY ALL),
g AS (SELECT feature, Class, m, lo, hi, k, unnest(range(0, CASE WHEN hi > lo THEN k ELSE 1 END)) AS bin FROM k)
SELECT g.feature, g.Class, g.k AS bins, CAST(g.bin AS INTEGER) AS bin,
  g.lo + g.bin * (g.hi - g.lo) / g.k AS bin_lo, g.lo + (g.bin + 1) * (g.hi - g.lo) / g.k AS bin_hi,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n,
  CASE WHEN (g.lo + (g.bin + 1) * (g.hi - g.lo) / g.k) - (g.lo + g.bin * (g.hi - g.lo) / g.k) > 0
       THEN coalesce(b.n, 0) / (g.m * ((g.lo + (g.bin + 1) * (g.hi - g.lo) / g.k) - (g.lo + g.bin * (g.hi - g.lo) / g.k))) END AS density
FROM g LEFT JOIN b ON g.feature = b.feature AND g.Class = b.Class AND g.bin = b.bin
"""

FEATURE_SEPARATION_SQL = """
WITH v AS (
  SELECT Class, f.feature, f.ord, f.value FROM card_txns,
  LATERAL (SELECT unnest(['""" + "', '".join(_V) + """']) AS feature, unnest(range(0, 28)) AS ord,
                  unnest([""" + ", ".join(_V) + """]) AS value) f
  WHERE Class IN (0, 1) AND """ + sql_present("f.value") + """),
s AS (SELECT feature, ord,
        count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1,
        avg(value) FILTER (WHERE Class = 0) AS m0, avg(value) FILTER (WHERE Class = 1) AS m1,
        var_samp(value) FILTER (WHERE Class = 0) AS v0, var_samp(value) FILTER (WHERE Class = 1) AS v1
      FROM v GROUP BY ALL),
a AS (SELECT feature, ord, CASE WHEN n0 >= 2 AND n1 >= 2 AND v0 + v1 > 0 THEN abs(m1 - m0) / sqrt((v1 + v0) / 2) END AS separation FROM s)
SELECT feature, separation, CAST(row_number() OVER (ORDER BY separation DESC NULLS LAST, ord) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY separation DESC NULLS LAST, ord) <= 13 AS selected
FROM a
"""


COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM card_txns)"
    for c in PROFILE_COLUMNS)

QUARTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM card_txns) WHERE {sql_present('x')}"
    for c in PROFILE_COLUMNS)

TREND_BAND_SQL = """
WITH s AS (
  SELECT Class, count(*) AS n, avg(Time) AS xbar, min(Time) AS xmin, max(Time) AS xmax,
         regr_sxx(Amount, Time) AS sxx, regr_syy(Amount, Time) AS syy, regr_sxy(Amount, Time) AS sxy, avg(Amount) AS ybar
  FROM card_txns WHERE Class IN (0, 1) AND """ + sql_present("Time") + " AND " + sql_present("Amount") + """
  GROUP BY Class),
f AS (SELECT *, sxy / sxx AS slope, ybar - sxy / sxx * xbar AS icpt,
             sqrt(greatest(0.0, (syy - sxy * sxy / sxx) / (n - 2))) AS sd
      FROM s WHERE n >= 3 AND sxx > 0),
g AS (SELECT f.*, CAST(j AS INTEGER) AS point, xmin + j * (xmax - xmin) / 99 AS x FROM f, range(0, 100) t(j))
SELECT Class, point, x, icpt + slope * x AS fit,
       icpt + slope * x - 1.96 * sd * sqrt(1.0 / n + (x - xbar) * (x - xbar) / sxx) AS lower,
       icpt + slope * x + 1.96 * sd * sqrt(1.0 / n + (x - xbar) * (x - xbar) / sxx) AS upper
FROM g
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the 31 transaction columns."""
    return PR.describe(history(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and the rows left after dropping incomplete rows."""
    return PR.null_audit(history(spark, data_dir))


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric column."""
    return PR.quartile_summary(history(spark, data_dir))


def quartile_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and approximate quartiles (rank error below 0.1% of the count)."""
    return PR.quartile_summary_approx(history(spark, data_dir), accuracy=10000)


def class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of V1..V28 per label value plus a total per feature."""
    return PR.class_rollup(history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of Time, V1..V28 and Amount within each class."""
    return correlation.correlation_matrix(history(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value and the fraud share among labelled rows."""
    return PR.class_counts(history(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin density histograms of V1..V28 per class."""
    return D.class_histogram(history(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of V1..V28 per class on 100 points."""
    return D.class_density(history(spark, data_dir))


def class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of Amount on Time per class."""
    return D.class_trend(history(spark, data_dir))


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence band of each class's Amount-on-Time line on 100 times."""
    return D.trend_band(history(spark, data_dir))


def marginal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of Time and Amount per class with data-chosen bin counts."""
    return D.marginal_histogram(history(spark, data_dir))


def class_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-by-Amount cell counts for fraud and non-fraud on shared axes."""
    return D.class_scatter_grid(history(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """V1..V28 ranked by class separation, top 13 marked as selected."""
    return D.feature_separation(history(spark, data_dir))
