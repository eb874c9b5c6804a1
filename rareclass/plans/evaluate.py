"""Evaluation jobs on a fixed score, -V14, whose results SQL can state exactly.

They exercise the curve, area and error-count operators that the model jobs use on
model probabilities. A fixed threshold of 1.5 on the score gives the predicted class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import metrics as M
from rareclass.plans.common import history, sql_present
from rareclass.schema import KEY, LABEL
from rareclass.sources.tables import publish_table
from rareclass.workspace import job_dir

SCORE_FEATURE = "V14"
THRESHOLD = 1.5
SCORED_TABLE = "scored_fixed_score"

_ROWS = f"FROM card_txns WHERE Class IN (0, 1) AND {sql_present('V14')}"
FIXED_SCORE_ERRORS_SQL = f"""
SELECT txn_id, Class, -V14 AS score, CAST(CASE WHEN -V14 > 1.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction {_ROWS}
  AND (CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END) <> Class
"""
FIXED_SCORE_ERROR_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE (CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END) <> Class) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE -V14 > 1.5 AND Class = 0) AS BIGINT) AS false_pos,
  CAST(count(*) FILTER (WHERE NOT (-V14 > 1.5) AND Class = 1) AS BIGINT) AS false_neg {_ROWS}
"""
FIXED_SCORE_TABLE_SQL = f"SELECT txn_id, Class, -V14 AS score, CAST(CASE WHEN -V14 > 1.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction {_ROWS}"
_POINTS = f"""
WITH c AS (SELECT -V14 AS s, count(*) FILTER (WHERE Class = 1) AS p, count(*) FILTER (WHERE Class = 0) AS n {_ROWS} GROUP BY 1),
t AS (SELECT s, p, n, sum(p) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS fp,
             sum(p) OVER () AS pos_total, sum(n) OVER () AS neg_total FROM c)
"""
FIXED_SCORE_ROC_SQL = _POINTS + """
SELECT CAST(NULL AS DOUBLE) AS threshold, CAST(0 AS BIGINT) AS tp, CAST(0 AS BIGINT) AS fp, 0.0::DOUBLE AS tpr, 0.0::DOUBLE AS fpr
FROM (SELECT 1) WHERE (SELECT min(pos_total) > 0 AND min(neg_total) > 0 FROM t)
UNION ALL
SELECT s, CAST(tp AS BIGINT), CAST(fp AS BIGINT), tp / pos_total, fp / neg_total FROM t WHERE pos_total > 0 AND neg_total > 0
"""
FIXED_SCORE_PR_SQL = _POINTS + """
SELECT CAST(NULL AS DOUBLE) AS threshold, CAST(0 AS BIGINT) AS tp, CAST(0 AS BIGINT) AS fp, 0.0::DOUBLE AS recall,
       (SELECT tp / (tp + fp) FROM t ORDER BY s DESC LIMIT 1) AS precision
FROM (SELECT 1) WHERE (SELECT min(pos_total) > 0 AND min(neg_total) > 0 FROM t)
UNION ALL
SELECT s, CAST(tp AS BIGINT), CAST(fp AS BIGINT), tp / pos_total, tp / (tp + fp) FROM t WHERE pos_total > 0 AND neg_total > 0
"""
FIXED_SCORE_AUROC_SQL = _POINTS + """
SELECT CAST(coalesce(max(pos_total), 0) + coalesce(max(neg_total), 0) AS BIGINT) AS n, CAST(coalesce(max(pos_total), 0) AS BIGINT) AS positives,
  CASE WHEN max(pos_total) > 0 AND max(neg_total) > 0 THEN sum(n * (2 * tp - p)) / (2.0 * max(pos_total) * max(neg_total)) END AS auroc FROM t
"""
FIXED_SCORE_AUPR_SQL = _POINTS + """
SELECT CAST(coalesce(max(pos_total), 0) + coalesce(max(neg_total), 0) AS BIGINT) AS n, CAST(coalesce(max(pos_total), 0) AS BIGINT) AS positives,
  CASE WHEN max(pos_total) > 0 AND max(neg_total) > 0 THEN
    sum(p / pos_total * (tp / (tp + fp) + CASE WHEN tp - p + fp - n > 0 THEN (tp - p) / (tp - p + fp - n) ELSE tp / (tp + fp) END) / 2) END AS aupr
FROM t
"""


def fixed_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a V14 value: txn_id, Class, score = -V14, prediction (score > 1.5)."""
    h = history(spark, data_dir)
    rows = h.where(F.col(LABEL).isin(0, 1) & F.col(SCORE_FEATURE).isNotNull() & ~F.isnan(SCORE_FEATURE))
    score = -F.col(SCORE_FEATURE)
    return rows.select(KEY, LABEL, score.alias("score"),
                       F.when(score > THRESHOLD, 1.0).otherwise(0.0).alias("prediction"))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose thresholded fixed score disagrees with the label."""
    return M.misclassified(fixed_score_rows(spark, data_dir))


def misclassified_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the thresholded fixed score, split into false positives and negatives."""
    return M.threshold_errors(fixed_score_rows(spark, data_dir))


def scored_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fixed-score rows as a catalog table at an explicit path; read it back by name."""
    path = job_dir(spark, data_dir, "tables", SCORED_TABLE)
    publish_table(fixed_score_rows(spark, data_dir), SCORED_TABLE, path)
    return spark.table(SCORED_TABLE)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the fixed score."""
    return M.roc_curve(fixed_score_rows(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve of the fixed score."""
    return M.pr_curve(fixed_score_rows(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the fixed score (ties count half)."""
    return M.areas(fixed_score_rows(spark, data_dir)).select("n", "positives", "auroc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid AUPR of the fixed score."""
    return M.areas(fixed_score_rows(spark, data_dir)).select("n", "positives", "aupr")


def binned_curve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC and AUPR of the fixed score on about 1,000 score bins."""
    return M.binned_areas(fixed_score_rows(spark, data_dir), num_bins=1000)
