"""Pearson correlation of every pair of columns within each class, each pair on its own complete rows.

Each task reduces its rows to a few sums for each class and pair, which Spark adds up; one
pass finds the class means first, so that the sums stay small and exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.missing import missing_to_null
from rareclass.schema import AMOUNT, LABEL, PCA_FEATURES, TIME

SUMS = ["n", "x", "y", "xx", "yy", "xy"]
LIMITS = ["x_low", "x_high", "y_low", "y_high"]


def pair_sums(values: np.ndarray) -> np.ndarray:
    """``SUMS`` and ``LIMITS`` of each pair of columns over the rows where both are present, one row each."""
    here = ~np.isnan(values)
    x, m = np.where(here, values, 0.0), here.astype(float)
    first, second = np.triu_indices(values.shape[1], 1)
    n, of_one, squares, products = m.T @ m, x.T @ m, (x * x).T @ m, x.T @ x
    whole = here.all(axis=1)
    low, high = np.full_like(n, np.inf), np.full_like(n, -np.inf)
    if whole.any():
        low[:], high[:] = values[whole].min(axis=0)[:, None], values[whole].max(axis=0)[:, None]
    some, part = values[~whole], here[~whole]
    if len(some):
        for other in range(values.shape[1]):
            both = part & part[:, [other]]
            low[:, other] = np.minimum(low[:, other], np.where(both, some, np.inf).min(axis=0))
            high[:, other] = np.maximum(high[:, other], np.where(both, some, -np.inf).max(axis=0))
    return np.stack([n[first, second], of_one[first, second], of_one[second, first], squares[first, second], squares[second, first],
                     products[first, second], low[first, second], high[first, second], low[second, first], high[second, first]], axis=1)


def correlation_matrix(df: DataFrame, columns: Sequence[str] = (TIME, *PCA_FEATURES, AMOUNT), label: str = LABEL,
                       classes: Sequence[int] = (0, 1)) -> DataFrame:
    """``label``, ``column_a``, ``column_b``, ``n`` and ``correlation`` for every class and pair of columns.

    ``n`` counts the class's rows with a value in both columns. The correlation is null
    for fewer than two such rows and where a column has a single value in them. Classes
    without rows have all their pairs too.
    """
    spark, names = df.sparkSession, list(columns)
    rows = df.where(F.col(label).isin(*classes)).select(F.col(label).cast("int").alias("k"), *[
        missing_to_null(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(names)])
    means = {r[0]: np.array([m or 0.0 for m in r[1:]]) for r in
             rows.groupBy("k").agg(*[F.avg(f"c{i}") for i in range(len(names))]).collect()}  # one row for each class

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, own in batch.groupby("k"):
                sums = pair_sums(own.iloc[:, 1:].to_numpy(dtype=float) - means[k])
                if k in held:
                    before, done = held[k], len(SUMS)
                    sums[:, :done] += before[:, :done]
                    sums[:, [6, 8]] = np.minimum(sums[:, [6, 8]], before[:, [6, 8]])
                    sums[:, [7, 9]] = np.maximum(sums[:, [7, 9]], before[:, [7, 9]])
                held[k] = sums
        for k, sums in held.items():
            out = pd.DataFrame(sums, columns=[*SUMS, *LIMITS])
            out.insert(0, "k", k)
            out.insert(1, "pair", np.arange(len(sums)))
            yield out

    parts = rows.mapInPandas(reduce_rows, "k int, pair int, " + ", ".join(f"{c} double" for c in [*SUMS, *LIMITS]))
    total = parts.groupBy("k", "pair").agg(*[F.sum(c).alias(c) for c in SUMS], *[
        (F.min if c.endswith("low") else F.max)(c).alias(c) for c in LIMITS])
    pairs = spark.createDataFrame([(k, i, a, b) for k in classes for i, (a, b) in enumerate(combinations(names, 2))],
                                  "k int, pair int, column_a string, column_b string")
    n = F.col("n")
    spread = F.sqrt((F.col("xx") - F.col("x") * F.col("x") / n) * (F.col("yy") - F.col("y") * F.col("y") / n))
    value = (F.col("xy") - F.col("x") * F.col("y") / n) / spread
    varied = (n >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    return pairs.join(total, ["k", "pair"], "left").select(
        F.col("k").alias(label), "column_a", "column_b", F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"))
