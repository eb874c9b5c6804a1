"""Column expressions shared by the operators."""

from rareclass.functions.numbers import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    is_finite,
    parse_decimal,
    parse_whole,
    strip_field,
)
from rareclass.functions.draws import seeded_hash32, seeded_unit
from rareclass.functions.missing import is_missing, missing_to_null

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_PATTERN",
    "is_finite",
    "parse_decimal",
    "parse_whole",
    "strip_field",
    "seeded_hash32",
    "seeded_unit",
    "is_missing",
    "missing_to_null",
]
