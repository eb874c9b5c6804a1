"""Strict text-to-number parsing with built-in expressions.

Spark's casts are lenient (they accept ``NaN``, ``Infinity``, ``1d`` and surrounding
spaces), so each parser first checks the text against a plain-number pattern and only
then casts. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed ASCII digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal with optional fraction and exponent: 1, -1.5, .5, 1., 1e-05, +2.0E3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_field(c) -> Column:
    """Trim surrounding spaces and one pair of surrounding double quotes, then spaces again."""
    trimmed = F.trim(_col(c))
    unquoted = F.regexp_replace(trimmed, r'^"(.*)"\z', "$1")
    return F.trim(unquoted)


def parse_whole(c, type_: str = "bigint") -> Column:
    """Whole number of the given integral type, or null when the text is not one (or overflows)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast(type_))


def parse_decimal(c) -> Column:
    """Decimal number as a double, or null when the text is not a plain decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
