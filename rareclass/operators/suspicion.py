"""What looks suspicious: merchants with too many frauds, and transactions unlike all others."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.binomial import at_least
from rareclass.functions.missing import missing_to_null
from rareclass.functions.numbers import is_finite
from rareclass.operators.ranking import number_rows
from rareclass.schema import AMOUNT, KEY, LABEL, PCA_FEATURES


def merchant_risk(df: DataFrame, merchant: str = "merchant_id", key: str = KEY, label: str = LABEL, amount: str = AMOUNT) -> DataFrame:
    """``merchant``, transactions, frauds, fraud_amount, chance and rank for every merchant.

    ``chance`` is the probability of at least as many frauds if each transaction were one
    with the overall share of frauds, whoever the merchant. The least likely merchant has
    rank 1; ties go to more frauds, then to the lower id. Copies of a row count once.
    """
    money = F.coalesce(missing_to_null(F.col(amount)), F.lit(0.0))
    rows = df.where(F.col(label).isin(0, 1) & F.col(merchant).isNotNull()).select(key, merchant, label, money.alias("money")).dropDuplicates([key])
    is_fraud = F.col(label) == 1
    merchants = rows.groupBy(merchant).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(is_fraud).alias("frauds"),
                                           F.sum(F.when(is_fraud, F.col("money")).otherwise(0.0)).alias("fraud_amount")).checkpoint()
    share = merchants.agg(F.try_divide(F.sum("frauds"), F.sum("transactions"))).first()[0] or 0.0

    @F.pandas_udf("double")
    def chance(frauds: pd.Series, transactions: pd.Series) -> pd.Series:
        return pd.Series([at_least(int(k), int(n), share) for k, n in zip(frauds, transactions)], dtype=float)

    rated = merchants.withColumn("chance", chance("frauds", "transactions"))
    ranked = number_rows(rated, [F.col("chance"), F.col("frauds").desc(), F.col(merchant)], "rank")
    return ranked.select(merchant, "transactions", "frauds", "fraud_amount", "chance", "rank")


def _scatter(rows: DataFrame, names: Sequence[str], centre: np.ndarray) -> np.ndarray:
    """Sums of products of the columns around ``centre``, added up over all tasks."""
    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            x = batch.to_numpy(dtype=float) - centre
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    out = np.zeros((len(names), len(names)))
    for r in rows.mapInPandas(reduce_rows, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        out[r["i"], r["j"]] = r["s"]  # one number for each pair of columns
    return out


def outlier_scores(df: DataFrame, features: Sequence[str] = PCA_FEATURES, key: str = KEY) -> DataFrame:
    """``key`` and ``distance``, the Mahalanobis distance from the mean of all complete rows.

    Rows with a null, NaN or infinite feature have no distance, and none has one if the
    features' covariance matrix has no inverse. Copies of a row count once.
    """
    names = list(features)
    rows = df.select(key, *names).dropDuplicates([key]).checkpoint()
    whole = F.forall(F.array(*names), lambda x: F.coalesce(is_finite(x), F.lit(False)))
    complete = rows.where(whole).select(names)
    n, *means = complete.agg(F.count(F.lit(1)), *[F.avg(c) for c in names]).first()
    inverse, centre = None, np.array([m or 0.0 for m in means])
    if n > len(names):
        covariance = _scatter(complete, names, centre) / (n - 1)
        spread = np.sqrt(np.diag(covariance))
        if (spread > 1e-12 * np.maximum(np.abs(centre), 1e-300)).all():
            alike = covariance / np.outer(spread, spread)  # ranks don't depend on the columns' units
            if np.linalg.matrix_rank(alike, hermitian=True) == len(names):
                inverse = np.linalg.inv(alike) / np.outer(spread, spread)
    if inverse is None:
        return rows.select(key, F.lit(None).cast("double").alias("distance"))

    @F.pandas_udf("double")
    def distance(values: pd.Series) -> pd.Series:
        x = np.stack(values.to_numpy()) - centre if len(values) else np.zeros((0, len(names)))
        return pd.Series(np.sqrt(np.einsum("ij,jk,ik->i", x, inverse, x, optimize=True)))

    filled = F.when(whole, F.array(*names)).otherwise(F.array(*[F.lit(0.0)] * len(names)))
    return rows.select(key, whole.alias("whole"), distance(filled).alias("distance")).select(
        key, F.when(F.col("whole"), F.col("distance")).alias("distance"))
