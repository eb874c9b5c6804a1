"""Request jobs: parse the scoring requests, summarise their errors, score them in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import requests as RQ
from rareclass.operators.drift import population_stability
from rareclass.operators.models import fit_logistic, load_model, score_logistic
from rareclass.plans.common import REQUESTS, history, model_input
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES
from rareclass.sources.tables import read_table


# A request field is valid when, trimmed, it is a finite plain decimal number.
_FIELD_OK_SQL = ("coalesce(regexp_full_match(trim(x), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                 "AND isfinite(TRY_CAST(trim(x) AS DOUBLE)), false)")
REQUEST_OUTCOMES_SQL = f"""
WITH d AS (SELECT DISTINCT request_id, feature FROM score_requests),
e AS (SELECT request_id,
        CASE WHEN feature IS NULL THEN 'null_request'
             WHEN len(string_split(feature, ',')) < 13 THEN 'too_few_fields'
             WHEN NOT list_bool_and(list_transform(string_split(feature, ',')[1:13], lambda x: {_FIELD_OK_SQL})) THEN 'bad_number'
             ELSE 'ok' END AS outcome
      FROM d)
SELECT outcome, CAST(count(*) AS BIGINT) AS requests, count(*) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY outcome
"""

_DRIFT_FEATURES = ", ".join(f"{{'feature': '{c}', 'value': {c}}}" for c in SELECTED_FEATURES)
_REQUEST_VALUES = ", ".join(f"{{'feature': '{c}', 'value': TRY_CAST(trim(f[{i + 1}]) AS DOUBLE)}}" for i, c in enumerate(SELECTED_FEATURES))
FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
h AS (SELECT feature, value FROM (SELECT unnest([{_DRIFT_FEATURES}], recursive := true) FROM t) WHERE isfinite(value) OR isinf(value)),
q AS (SELECT DISTINCT request_id, string_split(feature, ',') AS f FROM score_requests WHERE feature IS NOT NULL),
r AS (SELECT unnest([{_REQUEST_VALUES}], recursive := true) FROM q
      WHERE len(f) >= 13 AND list_bool_and(list_transform(f[1:13], lambda x: {_FIELD_OK_SQL}))),
ranked AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS i, count(*) OVER (PARTITION BY feature) AS n FROM h),
edges AS (SELECT feature, k, min(value) AS edge FROM ranked, range(1, 10) AS ks(k) WHERE i * 10 >= k * n GROUP BY ALL),
lists AS (SELECT feature, list(edge) AS edges FROM edges GROUP BY feature),
names AS (SELECT feature, bin FROM (SELECT unnest({SELECTED_FEATURES}) AS feature), range(0, 10) AS bins(bin)),
binned AS (SELECT feature, len(list_filter(edges, lambda e: e < value)) AS bin, side
           FROM (SELECT *, 'h' AS side FROM h UNION ALL SELECT *, 'r' FROM r) JOIN lists USING (feature)),
cells AS (SELECT feature, bin, count(*) FILTER (side = 'h') AS h, count(*) FILTER (side = 'r') AS r FROM names LEFT JOIN binned USING (feature, bin) GROUP BY ALL),
shares AS (SELECT *, sum(h) OVER w AS hn, sum(r) OVER w AS rn, (h + 0.5) / (sum(h) OVER w + 5) AS hs, (r + 0.5) / (sum(r) OVER w + 5) AS rs
           FROM cells WINDOW w AS (PARTITION BY feature))
SELECT feature, CAST(any_value(hn) AS BIGINT) AS history_n, CAST(any_value(rn) AS BIGINT) AS request_n,
       CASE WHEN any_value(hn) > 0 AND any_value(rn) > 0 THEN CAST(sum((rs - hs) * ln(rs / hs)) AS DOUBLE) END AS psi
FROM shares GROUP BY feature
"""


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's 13 named feature values, or an error reason."""
    return RQ.parse_requests(requests_table(spark, data_dir), keep=["request_id", "sent_at"])


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per parse outcome and their share."""
    parsed = RQ.parse_requests(requests_table(spark, data_dir), keep=["request_id"])
    return RQ.error_summary(parsed)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (or an error) for every distinct request, with the tuned forest.

    The model is loaded once for the job and embedded in the scoring plan.
    """
    from rareclass.plans.forest import ensure_tuned_model

    model = load_model(ensure_tuned_model(spark, data_dir))
    return RQ.score_requests(model, requests_table(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each model feature in the requests against the labelled history."""
    old = history(spark, data_dir).select(KEY, *SELECTED_FEATURES).dropDuplicates([KEY])
    new = RQ.parse_requests(requests_table(spark, data_dir), keep=["request_id"]).where("error is null").dropDuplicates(["request_id"])
    return population_stability(old, new, SELECTED_FEATURES)


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature value of every request adds to the log-odds of fraud, the largest first.

    A contribution is the logistic coefficient times the distance from the feature's mean
    over genuine transactions.
    """
    rows = model_input(spark, data_dir)
    model = fit_logistic(rows)
    means = rows.where(F.col(LABEL) == 0).agg(*[F.avg(c) for c in SELECTED_FEATURES]).first()
    parsed = RQ.parse_requests(requests_table(spark, data_dir), keep=["request_id"]).where("error is null").dropDuplicates(["request_id"])
    parts = F.array(*[F.struct((F.lit(-b) * (F.col(c) - F.lit(m))).alias("less"), F.lit(i).alias("i"), F.lit(c).alias("feature"), F.col(c).alias("value"))
                      for i, (c, b, m) in enumerate(zip(SELECTED_FEATURES, model.coefficients, means))])
    return (score_logistic(model, parsed).select("request_id", "probability", F.posexplode(F.array_sort(parts)).alias("place", "part"))
            .select("request_id", "part.feature", "part.value", (-F.col("part.less")).alias("contribution"),
                    (F.col("place") + 1).alias("rank"), "probability"))
