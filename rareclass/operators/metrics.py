"""Exact ROC and precision-recall curves and areas, and threshold error counts.

Rows are first counted per distinct score (so tied scores form one step and a score
shared by millions of rows is a single row), then running totals from the highest
score down give every threshold's true and false positives (``operators.ranking``).
The areas are sums over those thresholds:

* AUROC = sum(n_i * (2 * tp_i - p_i)) / (2 * P * N)
* AUPR  = sum(p_i / P * (precision_i + precision_before_i) / 2), where the point before
  the first threshold is (recall 0, first threshold's precision). This is the
  trapezoid area, not average precision.

``p_i`` and ``n_i`` are the positives and negatives at score i, and the previous
point's counts are ``tp_i - p_i`` and ``fp_i - n_i``, so no ordered ``lag`` is needed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.operators.ranking import running_totals
from rareclass.schema import LABEL


def _score_counts(df: DataFrame, score, label: str) -> DataFrame:
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label)
    return (df.select(s.cast("double").alias("threshold"), y.alias("_y"))
            .groupBy("threshold")
            .agg(F.count_if(F.col("_y") == 1).alias("p"), F.count_if(F.col("_y") == 0).alias("n")))


def threshold_counts(df: DataFrame, score="score", label: str = LABEL) -> DataFrame:
    """One row per distinct score: ``threshold``, positives ``p`` and negatives ``n`` at it,
    ``tp``/``fp`` (positives and negatives scoring at or above it) and the totals
    ``pos_total``/``neg_total``.

    ``df`` must hold only labels 0 and 1 and no null or NaN score.
    """
    counts = _score_counts(df, score, label)
    ranked = running_totals(counts, [F.col("threshold").desc()], ["p", "n"], totals=True)
    return ranked.select("threshold", "p", "n", F.col("cum_p").alias("tp"), F.col("cum_n").alias("fp"),
                         F.col("tot_p").alias("pos_total"), F.col("tot_n").alias("neg_total"))


def roc_curve(df: DataFrame, score="score", label: str = LABEL) -> DataFrame:
    """threshold, tp, fp, tpr, fpr per distinct score, plus the (0, 0) start with a null
    threshold. No rows when either class is absent."""
    return roc_from_points(threshold_counts(df, score, label))


def roc_from_points(points: DataFrame) -> DataFrame:
    """The ROC curve from ``threshold_counts`` rows."""
    pts = points.where((F.col("pos_total") > 0) & (F.col("neg_total") > 0))
    curve = pts.select("threshold", "tp", "fp", (F.col("tp") / F.col("pos_total")).alias("tpr"),
                       (F.col("fp") / F.col("neg_total")).alias("fpr"))
    start = pts.limit(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
                                F.lit(0).cast("bigint").alias("fp"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return start.unionByName(curve)


def pr_curve(df: DataFrame, score="score", label: str = LABEL) -> DataFrame:
    """threshold, tp, fp, recall, precision per distinct score, plus a start at recall 0
    with the first threshold's precision. No rows when P is 0 or every row is positive."""
    pts = threshold_counts(df, score, label).where((F.col("pos_total") > 0) & (F.col("neg_total") > 0))
    curve = pts.select("threshold", "tp", "fp", (F.col("tp") / F.col("pos_total")).alias("recall"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))
    first = curve.orderBy(F.col("threshold").desc()).limit(1)  # top-1, no global sort
    start = first.select(F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
                         F.lit(0).cast("bigint").alias("fp"), F.lit(0.0).alias("recall"), "precision")
    return start.unionByName(curve)


def area_terms() -> dict[str, Column]:
    """Aggregate expressions for the exact areas over ``threshold_counts`` rows."""
    tp, fp, p, n = (F.col(c) for c in ("tp", "fp", "p", "n"))
    P, N = F.col("pos_total"), F.col("neg_total")
    prec = tp / (tp + fp)
    prev_tp, prev_fp = tp - p, fp - n
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    ok = (F.max(P) > 0) & (F.max(N) > 0)
    return {
        "auroc": F.when(ok, F.try_divide(F.sum(n * (2 * tp - p)), F.lit(2.0) * F.max(P) * F.max(N))),
        "aupr": F.when(ok, F.sum(F.try_divide(p, P) * (prec + prev_prec) / 2)),
    }


def areas(df: DataFrame, score="score", label: str = LABEL) -> DataFrame:
    """One row: n, positives, exact auroc and aupr (null when a class is absent).

    ``df`` must hold only labels 0 and 1 and no null or NaN score.
    """
    return areas_from_points(threshold_counts(df, score, label))


def areas_by(df: DataFrame, by: str, score="score", label: str = LABEL) -> DataFrame:
    """``by``, n, positives, exact auroc and aupr for every value of ``by`` (a few: models or variants)."""
    counts = (df.select(by, F.col(score).cast("double").alias("threshold"), label).groupBy(by, "threshold")
              .agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")))
    points = running_totals(counts, [F.col("threshold").desc()], ["p", "n"], [by], totals=True).withColumnsRenamed(
        {"cum_p": "tp", "cum_n": "fp", "tot_p": "pos_total", "tot_n": "neg_total"})
    terms = area_terms()
    return points.groupBy(by).agg(F.max(F.col("pos_total") + F.col("neg_total")).alias("n"), F.max("pos_total").alias("positives"),
                                  terms["auroc"].alias("auroc"), terms["aupr"].alias("aupr"))


def areas_from_points(points: DataFrame) -> DataFrame:
    """n, positives, auroc and aupr from ``threshold_counts`` rows."""
    terms = area_terms()
    return (points
            .agg(F.coalesce(F.max(F.col("pos_total") + F.col("neg_total")), F.lit(0)).cast("bigint").alias("n"),
                 F.coalesce(F.max("pos_total"), F.lit(0)).cast("bigint").alias("positives"),
                 terms["auroc"].alias("auroc"), terms["aupr"].alias("aupr")))


def area_values(df: DataFrame, score="score", label: str = LABEL) -> tuple[float | None, float | None]:
    """(auroc, aupr) as Python floats."""
    row = areas(df, score, label).first()
    return row["auroc"], row["aupr"]


def threshold_errors(df: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """One row: n compared rows, errors, false_pos and false_neg of a 0/1 prediction."""
    pred, y = F.col(prediction), F.col(label)
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(pred != y).alias("errors"),
                  F.count_if((pred == 1) & (y == 0)).alias("false_pos"),
                  F.count_if((pred == 0) & (y == 1)).alias("false_neg"))


def misclassified(df: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """Rows whose prediction differs from the label."""
    return df.where(F.col(label) != F.col(prediction))


def binned_areas(df: DataFrame, score="score", label: str = LABEL, num_bins: int = 1000) -> DataFrame:
    """n, positives and the ROC and PR areas of the score cut into about ``num_bins`` bins of equally many rows.

    One aggregate sketches the bins' edges and a second counts the classes in each, so
    nothing is sorted or shuffled by score: cheaper than the exact areas on very large
    scored tables.
    """
    s = F.col(score) if isinstance(score, str) else score
    scored = df.select(s.cast("double").alias("_score"), F.col(label).alias("_label"))
    shares = [i / num_bins for i in range(1, num_bins)]
    edges = scored.agg(F.percentile_approx("_score", shares, 10 * num_bins)).first()[0] or [0.0]
    cut = Bucketizer(splits=[float("-inf"), *sorted(set(edges)), float("inf")], inputCol="_score", outputCol="_bin")
    counts = cut.transform(scored).groupBy("_bin").agg(F.count_if(F.col("_label") == 1).alias("p"), F.count_if(F.col("_label") == 0).alias("n"))
    down, all_bins = Window.orderBy(F.col("_bin").desc()), Window.partitionBy()  # one row for each bin
    points = counts.select("p", "n", F.sum("p").over(down).alias("tp"), F.sum("n").over(down).alias("fp"),
                           F.sum("p").over(all_bins).alias("pos_total"), F.sum("n").over(all_bins).alias("neg_total"))
    return areas_from_points(points).withColumn("num_bins", F.lit(num_bins))
