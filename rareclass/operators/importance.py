"""How much a model relies on each feature, by what it loses when the feature's values are shuffled."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.draws import seeded_hash32
from rareclass.operators.metrics import areas_by
from rareclass.operators.models import score
from rareclass.operators.ranking import number_rows
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES


def shuffled_rows(df: DataFrame, features: Sequence[str], seed: int, key: str = KEY) -> DataFrame:
    """``df`` with ``other``: the features of another row, each row lending its own to exactly one.

    Rows stand in a seeded random order, numbered across all partitions, and take the
    features from a random number of places further on. Copies of a row are alike, so the
    result does not depend on their order.
    """
    numbered = number_rows(df, [seeded_hash32(key, seed), F.col(key), *map(F.col, features)], "place").checkpoint()
    n = numbered.count()
    ahead = random.Random(seed).randrange(1, n) if n > 1 else 0
    lent = numbered.select((F.pmod(F.col("place") - 1 - ahead, F.lit(max(n, 1))) + 1).alias("place"), F.struct(*features).alias("other"))
    return numbered.join(lent, "place").drop("place")


def permutation_importance(model, rows: DataFrame, features: Sequence[str] = SELECTED_FEATURES, label: str = LABEL,
                           key: str = KEY, seed: int = 97) -> DataFrame:
    """``feature``, ``base_aupr``, ``shuffled_aupr``, ``importance`` and ``rank`` for every feature.

    All variants of a row, untouched and with one feature taken from another row, are
    scored in one pass. Ties in importance go to the feature named first.
    """
    def variant(name: str) -> Column:
        return F.struct(F.lit(name).alias("variant"), *[F.col(f"other.{c}" if c == name else c).alias(c) for c in features])

    shuffled = shuffled_rows(rows.select(key, label, *features), features, seed, key)
    variants = shuffled.select(label, F.inline(F.array(*[variant(v) for v in ("", *features)])))
    found = {r["variant"]: r["aupr"] for r in areas_by(score(model, variants), "variant", "probability", label).collect()}  # one row a variant
    base = found.get("")
    gone = {f: None if base is None else base - found[f] for f in features}
    order = sorted(features, key=lambda f: -(gone[f] or 0.0))
    return rows.sparkSession.createDataFrame([(f, base, found.get(f), gone[f], order.index(f) + 1) for f in features],
                                             "feature string, base_aupr double, shuffled_aupr double, importance double, rank int")
