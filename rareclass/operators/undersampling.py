"""Training on all rare rows and a share of the common ones, and correcting the probabilities for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.draws import seeded_unit
from rareclass.schema import KEY, LABEL


def undersample(train: DataFrame, seed: int, key: str = KEY, label: str = LABEL) -> tuple[DataFrame, float]:
    """All rows of class 1, and each of class 0 with a chance that makes both about equally many; and that chance.

    The draw depends on the key and the seed, so copies of a row stay or go together.
    """
    n = train.agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")).first()
    chance = min(1.0, n["ones"] / n["zeros"]) if n["zeros"] else 1.0
    return train.where((F.col(label) == 1) | (seeded_unit(key, seed) < chance)), chance


def corrected(probability: Column, chance: float) -> Column:
    """A probability learnt from undersampled rows as it stands for all rows."""
    kept = F.lit(chance) * probability
    return kept / (kept - probability + 1)
