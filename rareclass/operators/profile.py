"""Descriptive profiles of a labelled table, each computed in one pass over the data."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.missing import missing_to_null
from rareclass.operators.prepare import complete_condition
from rareclass.schema import LABEL, PCA_FEATURES, PROFILE_COLUMNS


def _long(df_wide: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Reshape one wide row of ``<field>__<i>`` columns into one row per name (small inputs only)."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    keep = [c for c in df_wide.columns if "__" not in c]
    return df_wide.select(*keep, F.inline(F.array(*structs)))


def describe(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, optionally per group.

    Columns are taken as double. ``n`` counts non-null values (NaN included); NaN ranks
    above every number, so it makes mean, stddev and max NaN, while min skips it unless
    every value is NaN. The table is unpivoted in the stream and aggregated per column:
    one pass, a handful of aggregates that stay in whole-stage code generation, and a
    shuffle of one partial row per column and task. Without groups, every column has a row
    whatever the table holds.
    """
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                               for c in columns]))
    out = df.select(*by, stack).groupBy(*by, "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    if not by:
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
        out = names.join(out, "column", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    return out.select(*by, "column", "n", "mean", "stddev", "min", "max")


def null_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: table rows, nulls, NaNs, and rows with nothing missing anywhere."""
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(complete_condition(df, cols)).alias("complete_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{i}"))
        nan = F.count_if(F.isnan(c)) if dict(df.dtypes)[c] in ("double", "float") else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"nans__{i}"))
    wide = df.agg(*aggs)
    return _long(wide, cols, ["nulls", "nans"], "column").select("column", "rows", "nulls", "nans", "complete_rows")


def class_rollup(df: DataFrame, features: Sequence[str] = PCA_FEATURES, label: str = LABEL) -> DataFrame:
    """Non-null count and mean of each feature per label value, plus a total over all rows.

    One ``ROLLUP`` over the label computes every feature at once; ``grouping()`` tells
    the total row apart from a null label. Empty input gives no rows.
    """
    aggs = [F.grouping(label).alias("g")]
    for i, c in enumerate(features):
        aggs += [F.count(c).alias(f"n__{i}"), F.avg(c).alias(f"mean__{i}")]
    wide = df.rollup(label).agg(*aggs).withColumn("is_total", F.col("g") == 1).drop("g")
    return _long(wide, features, ["n", "mean"], "feature").select(
        "feature", F.col(label).alias(label), "is_total", "n", "mean")


def class_counts(df: DataFrame, label: str = LABEL, positive: int = 1) -> DataFrame:
    """Rows per label value (null included) and the positive share among labelled rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # one row per label value: the window below runs over that tiny table, not over rows
    everything = Window.partitionBy()
    pos = F.sum(F.when(F.col(label) == positive, F.col("rows"))).over(everything)
    lab = F.sum(F.when(F.col(label).isin(0, 1), F.col("rows"))).over(everything)
    share = F.try_divide(F.coalesce(pos, F.lit(0)).cast("double"), lab.cast("double"))
    return counts.select(label, "rows", share.alias("positive_share"))


def quartile_summary(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max, skipping null and NaN.

    Quartiles come from ``operators.ranking.exact_quantiles``, which finds the order
    statistics with distributed running counts, so no task holds a whole column.
    """
    from rareclass.operators.ranking import exact_quantiles

    long = _values_long(df, columns)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    piv = qs.groupBy("column").agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n)
                                     for q, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(stats, "column", "left").join(piv, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
                    "p25", "p50", "p75", "max"))


def quartile_summary_approx(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS,
                            accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error at most count / ``accuracy``).

    Each quartile is a value that occurs in the column. One aggregate, bounded memory
    per column, for tables too large to rank exactly.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = missing_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"count__{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"p__{i}")]
    wide = df.agg(*aggs)
    out = _long(wide, columns, ["count", "p"], "column")
    return out.select("column", "count", *[F.col("p")[j].alias(n) for j, n in enumerate(["p25", "p50", "p75"])])


def _values_long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with the value as double; null and NaN values dropped."""
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                               for c in columns]))
    return df.select(*extra, stack).where(F.col("value").isNotNull() & ~F.isnan("value"))
