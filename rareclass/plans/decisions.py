"""Jobs that help to decide with a fitted model: what it relies on, where to flag, how far to trust its probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import costs, importance
from rareclass.operators import metrics as M
from rareclass.operators import models as MD
from rareclass.operators.prepare import model_rows
from rareclass.operators.resampling import resampled_aupr
from rareclass.operators.split import SPLIT_SEED, stratified_split
from rareclass.operators.undersampling import corrected, undersample
from rareclass.plans.common import history, train_test
from rareclass.schema import AMOUNT, KEY, LABEL, SELECTED_FEATURES

NUM_TREES = 10
FLAG_COST = 5
UNDERSAMPLING_SEED = 2024


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUPR that the forest loses when each feature's values are shuffled."""
    train, test = train_test(spark, data_dir)
    return importance.permutation_importance(MD.fit_forest(train, NUM_TREES), test)


def cost_based_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic probability above which flagging is cheapest on train, and its cost on both sides."""
    rows = model_rows(history(spark, data_dir), [AMOUNT, *SELECTED_FEATURES]).select(KEY, LABEL, AMOUNT, *SELECTED_FEATURES)
    parts = stratified_split(rows, 0.7, SPLIT_SEED)
    model = MD.fit_logistic(parts.where("split = 'train'"))
    scored = MD.score(model, parts).select("split", LABEL, AMOUNT, "probability").checkpoint()
    threshold = costs.cheapest_threshold(scored.where("split = 'train'"), FLAG_COST)
    return costs.threshold_costs(scored, threshold, FLAG_COST)


def undersample_and_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of a forest fitted on all of train, one fitted on an undersampled part, and that one corrected."""
    train, test = train_test(spark, data_dir)
    test = test.select(LABEL, *SELECTED_FEATURES)
    part, chance = undersample(train, UNDERSAMPLING_SEED)
    p, y = F.col("probability"), F.col(LABEL)
    out = []
    for name, rows in (("full", train), ("undersampled", part)):
        scored = MD.score(MD.fit_forest(rows, NUM_TREES), test).select("probability", LABEL).checkpoint()
        area = M.areas(scored, "probability").first()
        versions = {name: p} if name == "full" else {name: p, "corrected": corrected(p, chance)}
        fit = scored.agg(*[F.struct(F.avg(q), F.avg((q - y) ** 2)) for q in versions.values()]).first()
        # the correction keeps the order of the rows, and with it both areas
        out += [(version, *area, *values) for version, values in zip(versions, fit)]
    return spark.createDataFrame(out, "model string, n bigint, positives bigint, auroc double, aupr double, "
                                      "mean_probability double, brier double")


def aupr_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUPR of logistic regression, of the forest and their difference, each with a 95% interval from resamples."""
    train, test = train_test(spark, data_dir)
    scored = (MD.score(MD.fit_logistic(train), test.select(KEY, LABEL, *SELECTED_FEATURES)).drop("prediction")
              .withColumnRenamed("probability", "logistic"))
    scored = (MD.score(MD.fit_forest(train, NUM_TREES), scored)
              .select(KEY, LABEL, "logistic", F.col("probability").alias("forest")).checkpoint())
    positives = scored.where(F.col(LABEL) == 1).count()
    areas = resampled_aupr(scored, ["logistic", "forest"]).toPandas()  # one row for each model and resample
    areas = areas.pivot(index="resample", columns="model", values="aupr").reindex(columns=["logistic", "forest"])
    areas["difference"] = areas["forest"] - areas["logistic"]
    drawn = areas.drop(index=0, errors="ignore")
    out = [(name, positives, *(map(float, (areas.loc[0, name], *drawn[name].quantile([0.025, 0.975]))) if positives else [None] * 3))
           for name in areas.columns]
    return spark.createDataFrame(out, "model string, test_positives bigint, aupr double, lower double, upper double")
