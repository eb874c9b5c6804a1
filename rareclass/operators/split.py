"""Reproducible train/test splits keyed on a record id.

The side of a row is a seeded function of its key alone (``functions.draws``), so
exact copies of a record land on the same side and no partitioning, row order or
rerun changes the split. Drawing 70% of every class with the same draw is a stratified
split in expectation; ``exact_stratified_split`` makes the per-class share exact.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.draws import seeded_hash32, seeded_unit
from rareclass.operators.ranking import running_totals
from rareclass.operators.small import bounded
from rareclass.schema import KEY, LABEL

SPLIT_SEED = 12345


def row_key(df: DataFrame):
    """A key for tables without one: a digest of all the row's values, so exact copies of a
    row share it (and therefore share a side of any split)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def random_split(df: DataFrame, train: float = 0.7, seed: int = SPLIT_SEED, key: str | None = KEY,
                 name: str = "split", sides: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add ``split``: the first side when the seeded draw of ``key`` is below ``train``.

    With ``key=None`` the draw uses a digest of the whole row (``row_key``).
    """
    k = row_key(df) if key is None else F.col(key)
    return df.withColumn(name, F.when(seeded_unit(k, seed) < F.lit(train), sides[0]).otherwise(sides[1]))


def stratified_split(df: DataFrame, train: float = 0.7, seed: int = SPLIT_SEED, key: str = KEY,
                     label: str = LABEL, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows of the given classes with a ``split`` column, each class drawn separately at ``train``."""
    return random_split(df.where(F.col(label).isin(*classes)), train, seed, key)


def exact_stratified_split(df: DataFrame, train: float = 0.7, seed: int = SPLIT_SEED, key: str = KEY,
                           label: str = LABEL, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Exactly round(train * d) of each class's d distinct keys go to train (halves round up).

    Keys are ordered by their seeded draw, ties by key; a distributed running count
    finds, per class, the last key that goes to train. Every row is then compared with
    its class's boundary key (a table of one row per class), so rows never join back to
    a per-key table and copies of a key, however many, share a side.
    """
    rows = df.where(F.col(label).isin(*classes))
    keys = (rows.select(label, key).distinct()
            .withColumn("_draw", seeded_hash32(key, seed)).withColumn("_one", F.lit(1)))
    ranked = running_totals(keys, [F.col("_draw").asc(), F.col(key).asc()], ["_one"], [label], totals=True)
    # exact decimal arithmetic: 0.7 * 5 must round to 4, not to 3 through binary fractions
    share = F.lit(Decimal(str(train))).cast("decimal(12,10)")
    cut = F.floor(F.col("tot__one").cast("decimal(20,0)") * share + F.lit(Decimal("0.5")))
    bounds = ranked.where(F.col("cum__one") == cut).select(
        F.col(label).alias("_bl"), F.struct(F.col("_draw"), F.col(key)).alias("_last"))
    bounds = bounded(bounds, len(classes), "per-class split boundaries")
    place = F.struct(seeded_hash32(key, seed).alias("_draw"), F.col(key).alias(key))
    joined = rows.join(F.broadcast(bounds), rows[label] == bounds["_bl"], "left")
    side = F.when(F.col("_last").isNotNull() & (place <= F.col("_last")), "train").otherwise("test")
    return joined.select(*rows.columns, side.alias("split"))
