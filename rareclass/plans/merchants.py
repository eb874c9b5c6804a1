"""Jobs that look for suspicious merchants and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rareclass.operators import suspicion, velocity
from rareclass.plans.common import history

MERCHANT_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT txn_id, merchant_id, Time, Amount FROM card_txns),
k AS (SELECT * FROM t WHERE merchant_id IS NOT NULL AND isfinite(Time)),
w AS (SELECT txn_id, Time,
        count(*) OVER hour AS n, coalesce(sum(CASE WHEN isfinite(Amount) THEN Amount END) OVER hour, 0) AS amount, max(Time) OVER ever AS latest
      FROM k
      WINDOW hour AS (PARTITION BY merchant_id ORDER BY Time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW EXCLUDE GROUP),
             ever AS (PARTITION BY merchant_id ORDER BY Time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))
SELECT txn_id, CAST(n AS BIGINT) AS prior_count, CAST(amount AS DOUBLE) AS prior_amount, Time - latest AS seconds_since_last FROM w
UNION ALL
SELECT txn_id, NULL, NULL, NULL FROM t WHERE NOT coalesce(merchant_id IS NOT NULL AND isfinite(Time), false)
"""


def merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every transaction, what its merchant did in the hour before."""
    return velocity.merchant_velocity(history(spark, data_dir))


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how unlikely their number of frauds is to be mere chance."""
    return suspicion.merchant_risk(history(spark, data_dir))


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each transaction lies from all others, whatever its label."""
    return suspicion.outlier_scores(history(spark, data_dir))
