"""Scoring requests: comma-separated feature text in, a predicted class or a reason out.

Parsing is all built-in expressions, so a table of requests is parsed and scored in
one pass with the model embedded in the plan; every request gets exactly one row. A
request that cannot be parsed is scored on a placeholder vector and its result then
nulled, so one bad request never fails the batch.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.numbers import DECIMAL_PATTERN, is_finite
from rareclass.schema import SELECTED_FEATURES

NULL_REQUEST = "null_request"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

# Space, tab, line breaks and other white space at either end of a field.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def _field_value(text: Column) -> Column:
    """A trimmed field as a finite double, or null when it is not a plain decimal number."""
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(v), v)


def parse_requests(df: DataFrame, payload: str = "feature",
                   features: Sequence[str] = SELECTED_FEATURES, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the named feature values parsed from ``payload`` and an ``error`` reason.

    Fields past the last feature are ignored whatever they hold. ``error`` is
    ``null_request`` (no payload), ``too_few_fields`` (an empty string has one field) or
    ``bad_number`` (a field among the first ones is not a finite plain decimal:
    ``nan``, ``inf``, ``1_0``, ``1d`` and a Unicode minus are rejected); all values are
    null when ``error`` is set.
    """
    k = len(features)
    keep = list(keep) if keep is not None else [c for c in df.columns if c != payload]
    fields = F.split(F.col(payload), ",", -1)
    vals = [_field_value(F.get(fields, i)) for i in range(k)]
    staged = df.select(*keep, F.col(payload).isNull().alias("_null"), F.size(fields).alias("_nf"),
                       *[v.alias(f"_v{i}") for i, v in enumerate(vals)])
    any_bad = reduce(lambda a, b: a | b, [F.col(f"_v{i}").isNull() for i in range(k)])
    error = (F.when(F.col("_null"), F.lit(NULL_REQUEST))
             .when(F.col("_nf") < k, F.lit(TOO_FEW_FIELDS))
             .when(any_bad, F.lit(BAD_NUMBER)))
    staged = staged.withColumn("error", error)
    return staged.select(*keep, *[F.when(F.col("error").isNull(), F.col(f"_v{i}")).alias(name)
                                  for i, name in enumerate(features)], "error")


def error_summary(parsed: DataFrame, key: str = "request_id") -> DataFrame:
    """outcome ('ok' or the error), requests (distinct keys) and share of all distinct keys."""
    per_key = parsed.groupBy(key).agg(F.first("error").alias("error"))  # copies are identical
    counts = per_key.groupBy(F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"))
    from pyspark.sql import Window

    total = F.sum("requests").over(Window.partitionBy())  # a handful of outcome rows
    return counts.select("outcome", "requests", (F.col("requests") / total).alias("share"))


def score_parsed(model, parsed: DataFrame, features: Sequence[str] = SELECTED_FEATURES,
                 keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """``keep`` columns, ``result`` (predicted class, null on error) and ``error``."""
    placeholder = parsed.select(*keep, "error", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features])
    out = model.transform(placeholder)
    return out.select(*keep, F.when(F.col("error").isNull(), F.col("prediction")).alias("result"), "error")


def score_requests(model, requests: DataFrame, payload: str = "feature", key: str = "request_id",
                   features: Sequence[str] = SELECTED_FEATURES) -> DataFrame:
    """One row per distinct ``key``: key, result, error. Copies of a request are identical, so
    one of their answers is kept; the requests' text is never shuffled."""
    answers = score_parsed(model, parse_requests(requests, payload, features, keep=[key]), features, keep=[key])
    return answers.groupBy(key).agg(F.min(F.struct("result", "error")).alias("answer")).select(key, "answer.result", "answer.error")
