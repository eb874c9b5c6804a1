"""Logistic regression jobs: fit, history, scoring, evaluation and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import metrics as M
from rareclass.operators import models as MD
from rareclass.operators.distribution import feature_separation as separation
from rareclass.operators.prepare import drop_incomplete, features_array
from rareclass.operators.split import SPLIT_SEED, random_split
from rareclass.plans.common import history, model_input, split_model_input
from rareclass.schema import KEY, LABEL, PCA_FEATURES, SELECTED_FEATURES, TIME
from rareclass.sources.tables import write_stage
from rareclass.workspace import job_dir


def evaluate_scored(scored: DataFrame, label: str = LABEL, score: str = "probability",
                    roc_path: str | None = None) -> dict:
    """n, positives, exact auroc and aupr of ``score``, and threshold errors of ``prediction``.

    The per-threshold counts are computed once and checkpointed; with ``roc_path`` the
    ROC curve is written from them too.
    """
    scored = scored.select(score, "prediction", label).cache()
    try:
        errs = M.threshold_errors(scored, "prediction", label).first()
        points = M.threshold_counts(scored, score, label).checkpoint(eager=True)
        area = M.areas_from_points(points).first()
        if roc_path:
            write_stage(M.roc_from_points(points), roc_path)
    finally:
        scored.unpersist()
    return dict(n=int(area["n"]), positives=int(area["positives"]), auroc=area["auroc"], aupr=area["aupr"],
                errors=int(errs["errors"]), false_pos=int(errs["false_pos"]), false_neg=int(errs["false_neg"]))


def _fit_all(spark: SparkSession, data_dir: str):
    rows = model_input(spark, data_dir)
    return rows, MD.fit_logistic(rows)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and the 13 coefficients of the unpenalised fit on all model rows."""
    return MD.logistic_terms(_fit_all(spark, data_dir)[1])


def logistic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit's objective (mean negative log-likelihood) at each iteration."""
    return MD.logistic_history(MD.fit_logistic(model_input(spark, data_dir), polish=False))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and predicted class for every row with complete features."""
    model = _fit_all(spark, data_dir)[1]
    rows = drop_incomplete(history(spark, data_dir), SELECTED_FEATURES).select(KEY, LABEL, *SELECTED_FEATURES)
    return MD.score_logistic(model, rows).select(KEY, LABEL, "margin", "probability", "prediction")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold errors and exact areas of the fit, evaluated on its own rows."""
    rows, model = _fit_all(spark, data_dir)
    m = evaluate_scored(MD.score(model, rows.select(LABEL, *SELECTED_FEATURES)))
    return spark.createDataFrame([(m["n"], m["positives"], m["errors"], m["false_pos"], m["false_neg"], m["auroc"], m["aupr"])],
                                 "n bigint, positives bigint, errors bigint, false_pos bigint, false_neg bigint, "
                                 "auroc double, aupr double")


def logistic_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class 70/30, fit on train, report train and test metrics.

    Also stores, under the job folder: the feature table with its 13-value array, the
    objective per iteration, the ROC curve of each side and the misclassified test rows.
    """
    parts = split_model_input(spark, data_dir)
    out = job_dir(spark, data_dir, "logistic")
    write_stage(features_array(parts.select(KEY, TIME, *SELECTED_FEATURES, LABEL, "split"), output="Features"),
                f"{out}/features")
    parts = spark.read.parquet(f"{out}/features")  # later steps read the stored stage
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model = MD.fit_logistic(train)
    write_stage(MD.logistic_history(model), f"{out}/objective_history")
    rows = []
    for side, data in (("train", train), ("test", test)):
        scored = MD.score(model, data.select(KEY, LABEL, *SELECTED_FEATURES))
        if side == "test":
            write_stage(M.misclassified(scored), f"{out}/misclassified_test")
        m = evaluate_scored(scored, roc_path=f"{out}/roc_{side}")
        rows.append((side, m["n"], m["positives"], m["auroc"], m["aupr"], m["false_pos"], m["false_neg"]))
    return spark.createDataFrame(rows, "split string, n bigint, positives bigint, auroc double, aupr double, "
                                       "false_pos bigint, false_neg bigint")


def feature_selection_then_fit(spark: SparkSession, data_dir: str, top: int = 13) -> DataFrame:
    """Rank V1..V28 by class separation on train only, fit on the top ``top``.

    No test row influences the ranking or the fit.
    """
    labelled = history(spark, data_dir).where(F.col(LABEL).isin(0, 1)).select(KEY, LABEL, *PCA_FEATURES)
    train = random_split(labelled, 0.7, SPLIT_SEED).where(F.col("split") == "train").drop("split").cache()
    try:
        ranked = separation(train, PCA_FEATURES, LABEL, top).where(F.col("selected"))
        chosen = ranked.orderBy("rank").collect()  # at most ``top`` rows
        feats = [r["feature"] for r in chosen]
        model = MD.fit_logistic(drop_incomplete(train, feats), feats)
    finally:
        train.unpersist()
    coef = dict(zip(model.features, model.coefficients))
    return spark.createDataFrame([(int(r["rank"]), r["feature"], r["separation"], float(coef[r["feature"]])) for r in chosen],
                                 "rank int, feature string, separation double, coefficient double")
