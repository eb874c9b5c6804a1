"""Comparing the rows of a group with each other when groups can be of any size.

``deal_pairs`` deals the rows of each group into cells of bounded size so that every two
rows of a group meet in a cell. ``by_cell`` hands whole cells to a function in batches.
``linked`` and ``connected_components`` turn links into groups, inside a task and over
the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["group_key", "low_part", "high_part"]


def deal_pairs(rows: DataFrame, limit: int, spread_by: str) -> DataFrame:
    """Deal rows with a long ``group_key`` into cells of about ``limit`` rows.

    A group of up to ``limit`` rows is one cell. A larger one is cut into parts of half
    that size by a hash of ``spread_by``, and each two parts share a cell. Adds
    ``own_part``, ``low_part`` and ``high_part``; in a cell of two parts only rows of
    different parts are still to be compared.
    """
    large = (rows.groupBy("group_key").count().where(F.col("count") > limit)
             .select("group_key", F.ceil(F.col("count") * 2 / limit).cast("int").alias("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (rows.join(large, "group_key", "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own_part", F.pmod(F.xxhash64(spread_by), F.col("parts")).cast("int"))
            .withColumn("other_part", other)
            .withColumn("low_part", F.least("own_part", "other_part"))
            .withColumn("high_part", F.greatest("own_part", "other_part"))
            .drop("parts", "other_part"))


def by_cell(rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to batches that hold whole cells, sorted by cell; memory stays near one batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            key = batch[CELL].to_numpy()
            last = np.flatnonzero((key != key[-1]).any(axis=1))
            begin = int(last[-1]) + 1 if len(last) else 0  # where the batch's last cell begins
            if held and (begin or (held[0][CELL].iloc[0].to_numpy() != key[0]).any()):
                same = (key == held[0][CELL].iloc[0].to_numpy()).all(axis=1)
                done = int(same.sum())
                yield function(pd.concat([*held, batch.iloc[:done]], ignore_index=True))
                held, batch, begin = [], batch.iloc[done:], begin - done
            if begin > 0:
                yield function(batch.iloc[:begin].reset_index(drop=True))
                batch = batch.iloc[begin:]
            held.append(batch)
        if held:
            yield function(pd.concat(held, ignore_index=True))

    return rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(run, schema)


def linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links ``left[i]``-``right[i]``."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(above := root[root], root):
            root = above
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it reaches, for every linked node.

    ``links`` has long columns ``a`` and ``b``. Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest of them; it ends when the links
    are stars around the smallest nodes. Each round is written to the shared checkpoint
    folder. So are the smallest neighbours before they are joined: both sides of the join
    are then shuffled for it alone, and Spark can split a node with very many links.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = summary(stars)
    while seen[0]:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = hung.checkpoint()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        stars = (hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
        now = summary(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
