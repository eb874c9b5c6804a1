"""Row preparation: projection, flags, missing values, class subsets, ordering, vectors."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.missing import is_missing
from rareclass.operators.ranking import number_rows
from rareclass.schema import FLAG, KEY, LABEL, SELECTED_FEATURES, TIME


def project_columns(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES,
                    key: str = KEY, time: str = TIME, label: str = LABEL) -> DataFrame:
    """Keep the key, time, the chosen features and the label, in that order."""
    return df.select(key, time, *features, label)


def with_flag(df: DataFrame, label: str = LABEL, flag: str = FLAG, positive: int = 1) -> DataFrame:
    """Add a boolean that is true when the label equals ``positive``; a null label gives null."""
    return df.withColumn(flag, F.col(label) == F.lit(positive))


def complete_condition(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is null or NaN."""
    cols = list(columns) if columns is not None else df.columns
    return reduce(lambda a, b: a & b, [~is_missing(df, c) for c in cols], F.lit(True))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating-point column, among ``columns`` (default: all)."""
    return df.where(complete_condition(df, columns))


def filter_by_class(df: DataFrame, k: int, label: str = LABEL) -> DataFrame:
    """Rows whose label equals ``k``; null and other labels fall out."""
    return df.where(F.col(label) == F.lit(k))


def labelled(df: DataFrame, label: str = LABEL, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows whose label is one of ``classes`` (0 or 1 by default)."""
    return df.where(F.col(label).isin(*classes))


def model_rows(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows a model can learn from: label 0 or 1 and no missing feature."""
    return drop_incomplete(labelled(df, label), features)


def union_classes(parts: Sequence[DataFrame]) -> DataFrame:
    """Recombine subsets by column name, keeping every row and repeat."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def order_rows(df: DataFrame, time: str = TIME, key: str = KEY,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Sort by time ascending (nulls first, NaN last) then key, numbered from 1 as ``position``.

    The numbering is a distributed running count (see ``operators.ranking``), not a
    window over a single partition. Copies of a row are told apart by their place in the
    input, so that the sort can spread a row with very many copies over several tasks.
    """
    cols = list(columns) if columns is not None else df.columns
    rows = df.select(*cols, F.monotonically_increasing_id().alias("_copy"))
    return number_rows(rows, [F.col(time).asc_nulls_first(), F.col(key).asc(), F.col("_copy")], "position").drop("_copy")


def preview_rows(df: DataFrame, n: int = 5, time: str = TIME, key: str = KEY) -> DataFrame:
    """The first ``n`` rows by time (nulls first) then key, with ``position`` 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps n rows), so nothing sorts
    the whole table.
    """
    top = df.orderBy(F.col(time).asc_nulls_first(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(time).asc_nulls_first(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("position"), *df.columns)


def assemble(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES, output: str = "features") -> DataFrame:
    """Append an MLlib vector of ``features`` in list order (rows must be complete)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def features_array(df: DataFrame, features: Sequence[str] = SELECTED_FEATURES, output: str = "features") -> DataFrame:
    """Append the features as a plain ``array<double>`` in list order, for storage and other readers."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in features]))


def vector_as_array(c: str) -> Column:
    """An MLlib vector column as ``array<double>``."""
    return vector_to_array(F.col(c), "float64")
