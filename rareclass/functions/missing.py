"""Missing-value helpers: null everywhere, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the column is null, or NaN for a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_to_null(c) -> Column:
    """The value with NaN replaced by null (for statistics that skip missing values)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
