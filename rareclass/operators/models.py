"""Logistic regression and random forest models as MLlib pipelines.

Every model is a ``PipelineModel`` of the feature assembler and the classifier, so a
stored model carries its feature order. Scored tables expose plain columns (margins,
votes, probability, prediction) rather than vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Sequence

import numpy as np

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.schema import KEY, LABEL, SELECTED_FEATURES

FEATURES_VEC = "features"
DEFAULT_FOREST_SEED = 42

# Forest settings shared by every job: depth 5, 32 bins, Gini, bootstrap rows,
# 4 of 13 features tried per node (the square root rule, rounded up).
FOREST_PARAMS = dict(maxDepth=5, maxBins=32, impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt")


def _check_classes(df: DataFrame, label: str) -> int:
    """Number of training rows; raises ValueError unless both classes are among them."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not row["p"] or not row["n"]:
        raise ValueError(f"training rows need both classes; got {row['p'] or 0} positives and {row['n'] or 0} negatives")
    return row["p"] + row["n"]


def _fixed_layout(df: DataFrame, rows: int, rows_per_partition: int) -> DataFrame:
    """``df`` in partitions and an order that depend on its rows alone.

    Seeded sampling goes by partition and position, so this makes a fit repeatable on any
    cluster. Equal rows are counted first and dealt out again in chunks, which spreads the
    copies of one row over several partitions.
    """
    cols, chunk = df.columns, 1000
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk))))
    left = F.least(F.lit(chunk), F.col("_copies") - F.col("_chunk") * chunk)
    return (chunks.repartition(max(8, -(-rows // rows_per_partition)), *cols, "_chunk")
            .sortWithinPartitions(*cols, "_chunk")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), left))).select(*cols))


class LogisticFit:
    """A fitted logistic regression: the MLlib pipeline (with its training summary) and
    the intercept and coefficients after Newton polishing, on the features' own scale."""

    def __init__(self, pipeline: PipelineModel, features: Sequence[str], intercept: float, coefficients: list[float]):
        self.pipeline = pipeline
        self.features = list(features)
        self.intercept = float(intercept)
        self.coefficients = [float(c) for c in coefficients]

    def margin(self) -> Column:
        """intercept + sum(coefficient * feature) as a column expression."""
        terms = [F.lit(c) * F.col(f) for c, f in zip(self.coefficients, self.features)]
        return reduce(lambda a, b: a + b, terms, F.lit(self.intercept))


def _newton_pass(df: DataFrame, features: Sequence[str], label: str, beta: np.ndarray):
    """Mean loss, gradient and Hessian of the logistic log-likelihood at ``beta``.

    Each task reduces its rows with numpy to one vector (count, loss, gradient, Hessian;
    (k+1)^2 + k + 3 numbers) and Spark sums the per-task vectors. The coefficients travel
    with the function, so repeated passes reuse the same plan instead of generating and
    compiling new code for every new set of coefficients.
    """
    cols, y_col, b = list(features), label, np.asarray(beta, dtype=float).copy()
    k = len(cols) + 1

    def reduce_part(batches):
        import numpy as np_
        import pandas as pd_

        tot = np_.zeros(2 + k + k * k)
        for pdf in batches:
            x = np_.c_[np_.ones(len(pdf)), pdf[cols].to_numpy(dtype=float)]
            y = pdf[y_col].to_numpy(dtype=float)
            m = x @ b
            p = 1.0 / (1.0 + np_.exp(-m))
            loss = np_.sum(np_.maximum(m, 0.0) + np_.log1p(np_.exp(-np_.abs(m))) - y * m)
            hess = (x * (p * (1.0 - p))[:, None]).T @ x
            tot += np_.r_[len(pdf), loss, x.T @ (y - p), hess.ravel()]
        yield pd_.DataFrame({"v": [tot.tolist()]})

    parts = df.select(*cols, F.col(label).cast("double").alias(label)).mapInPandas(reduce_part, "v array<double>")
    total = parts.select(array_to_vector("v").alias("v")).agg(Summarizer.sum(F.col("v")).alias("s")).first()["s"]
    t = total.toArray()
    n, loss, g, h = t[0], t[1], t[2:2 + k], t[2 + k:].reshape(k, k)
    return loss / n, g, h


def polish_logistic(df: DataFrame, features: Sequence[str], label: str, beta: np.ndarray, steps: int = 2) -> np.ndarray:
    """Newton steps from ``beta`` towards the exact unpenalised optimum.

    Each step is one distributed aggregate of the gradient and Hessian (a (k+1)^2 table,
    small whatever the row count); a step that does not lower the loss is discarded.
    """
    data = df.select(*features, label)
    loss, g, h = _newton_pass(data, features, label, beta)
    for _ in range(steps):
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h, g, rcond=None)[0]
        cand = beta + step
        c_loss, c_g, c_h = _newton_pass(data, features, label, cand)
        if not np.isfinite(c_loss) or c_loss > loss:
            break
        beta, loss, g, h = cand, c_loss, c_g, c_h
    return beta


def fit_logistic(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL,
                 max_iter: int = 100, tol: float = 1e-6, reg_param: float = 0.0, polish: bool = True) -> LogisticFit:
    """Binomial logistic regression with MLlib's defaults: no penalty, intercept,
    standardised optimisation, coefficients on the features' own scale.

    MLlib stops when the loss changes by less than ``tol``; on badly conditioned data
    that can leave coefficients short of the optimum, so unpenalised fits are polished
    with Newton steps (``polish_logistic``) unless ``polish`` is off.
    """
    _check_classes(df, label)
    lr = LogisticRegression(featuresCol=FEATURES_VEC, labelCol=label, family="binomial",
                            maxIter=max_iter, tol=tol, regParam=reg_param, elasticNetParam=0.0,
                            fitIntercept=True, standardization=True, threshold=0.5)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC), lr])
    data = df.select(*features, F.col(label).cast("double").alias(label))
    model = pipe.fit(data)
    stage = model.stages[-1]
    beta = np.r_[stage.intercept, stage.coefficients.toArray()]
    if polish and reg_param == 0.0:
        beta = polish_logistic(data, features, label, beta)
    return LogisticFit(model, features, beta[0], beta[1:].tolist())


def logistic_stage(model) -> LogisticRegressionModel:
    pipe = model.pipeline if isinstance(model, LogisticFit) else model
    return pipe.stages[-1]


def logistic_terms(model: LogisticFit) -> DataFrame:
    """position, term, coefficient: 0 is the intercept, then the features in vector order."""
    from pyspark.sql import SparkSession

    rows = [(0, "intercept", model.intercept)] + [
        (i + 1, n, c) for i, (n, c) in enumerate(zip(model.features, model.coefficients))]
    return SparkSession.getActiveSession().createDataFrame(rows, "position int, term string, coefficient double")


def logistic_history(model) -> DataFrame:
    """iteration (0 is the starting point) and objective, the mean negative log-likelihood."""
    from pyspark.sql import SparkSession

    hist = logistic_stage(model).summary.objectiveHistory
    return SparkSession.getActiveSession().createDataFrame(
        [(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double")


def score_logistic(model: LogisticFit, df: DataFrame) -> DataFrame:
    """Input columns plus margin, probability (of class 1) and prediction (1.0 above 0.5),
    computed with built-in expressions from the polished coefficients."""
    scored = df.select("*", model.margin().alias("margin"))
    scored = scored.select("*", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


@contextmanager
def forest_rows(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL,
                key: str | None = KEY, rows_per_partition: int = 50_000) -> Iterator[DataFrame]:
    """Training rows for ``fit_laid_out``, in partitions of about ``rows_per_partition``.

    A fit reads its rows several times. They are shuffled into their fixed layout once and
    kept, in memory or on disk, until the block ends, however many forests are fitted.
    """
    rows = _check_classes(df, label)
    cols = ([key] if key and key in df.columns else []) + list(features)
    data = df.select(*cols, F.col(label).cast("double").alias(label))
    laid_out = _fixed_layout(data, rows, rows_per_partition).persist()
    try:
        laid_out.count()  # fits that run side by side find the rows ready
        yield laid_out
    finally:
        laid_out.unpersist()


def fit_laid_out(rows: DataFrame, num_trees: int = 10, seed: int = DEFAULT_FOREST_SEED,
                 features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL, **params) -> PipelineModel:
    """``fit_forest`` on rows from ``forest_rows``."""
    settings = dict(FOREST_PARAMS, **params)
    rf = RandomForestClassifier(featuresCol=FEATURES_VEC, labelCol=label, numTrees=int(num_trees),
                                seed=int(seed), **settings)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC), rf]).fit(rows)


def fit_forest(df: DataFrame, num_trees: int = 10, seed: int = DEFAULT_FOREST_SEED,
               features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL,
               key: str | None = KEY, rows_per_partition: int = 50_000, **params) -> PipelineModel:
    """Random forest classifier (depth 5, 32 bins, Gini, bootstrap, sqrt features) with a fixed seed.

    The same seed and rows give the same trees, whatever the input's files, the cluster's
    size and the session's settings: the rows are first laid out in a fixed way.
    """
    with forest_rows(df, features, label, key, rows_per_partition) as rows:
        return fit_laid_out(rows, num_trees, seed, features, label, **params)


def forest_stage(model) -> RandomForestClassificationModel:
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def forest_trees(model) -> DataFrame:
    """tree, depth, nodes for every tree of the forest."""
    from pyspark.sql import SparkSession

    rf = forest_stage(model)
    return SparkSession.getActiveSession().createDataFrame(
        [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(rf.trees)], "tree int, depth int, nodes int")


def score_forest(model, df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Input columns plus raw_0, raw_1 (summed leaf class proportions over the trees),
    probability (of class 1) and prediction.

    ``model`` is a pipeline with its assembler, or a bare forest with ``features``.
    """
    if isinstance(model, PipelineModel):
        out = model.transform(df)
    else:
        if features is None:
            raise ValueError("a bare forest needs the feature list it was trained on")
        vec = VectorAssembler(inputCols=list(features), outputCol=model.getFeaturesCol()).transform(df)
        out = model.transform(vec)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return out.select(*df.columns, raw[0].alias("raw_0"), raw[1].alias("raw_1"),
                      prob[1].alias("probability"), F.col("prediction").alias("prediction"))


def score(model, df: DataFrame) -> DataFrame:
    """Input columns plus probability and prediction, for either model type."""
    if isinstance(model, LogisticFit):
        return score_logistic(model, df).drop("margin")
    out = model.transform(df)
    return out.select(*df.columns, vector_to_array(F.col("probability"))[1].alias("probability"),
                      F.col("prediction").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> None:
    """Store the model at ``path``, replacing (not merging with) what the folder held."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_bare_forest(path: str) -> RandomForestClassificationModel:
    """A forest saved on its own (without assembler)."""
    return RandomForestClassificationModel.load(path)
