"""Near-duplicate vectors by lattice hashing.

Several random projections take each vector to eight dimensions, where the nearest point of
the E8 lattice is its cell. E8 packs space more tightly than a grid, so that close vectors
share a cell more often. A vector also enters the neighbouring cells that it is closest
to. Only short sign sketches travel to the cells; they tell which vectors may have a
partner there, and those are then compared by cosine. Two vectors that meet in several
cells are counted in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.llm.groups import CELL, by_cell, connected_components, deal_pairs, linked
from rareclass.llm.spreading import stored

# So many that hardly any pair with a cosine of 0.9 shares no cell.
TABLES = 12
NEIGHBOURS = 3
# Projected vectors are shrunk by this before they are rounded: the smaller, the wider the cells.
SCALE = 0.8
CELL_ROWS = 2048
SKETCH_WORDS = 2  # of 64 signs each


def lattice_roots() -> np.ndarray:
    """The steps from an E8 point to its nearest neighbours, in halves."""
    pairs = [[2 * s if k == i else 2 * t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(pairs + halves, dtype=np.int64)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 point closest to each row of ``x``, in halves."""
    def even(y: np.ndarray) -> np.ndarray:
        """Closest integers with an even sum: if it is odd, the worst rounding goes the other way."""
        whole = np.rint(y)
        off = y - whole
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        whole[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        return whole

    one, two = even(x), even(x - 0.5) + 0.5
    closer = ((x - one) ** 2).sum(axis=1) <= ((x - two) ** 2).sum(axis=1)
    return np.rint(2 * np.where(closer[:, None], one, two)).astype(np.int64)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to norm one in double precision."""
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cells(x: np.ndarray, tables: int, neighbours: int) -> np.ndarray:
    """Keys of the cells that each unit vector enters, ``neighbours + 1`` in each table."""
    roots, found = lattice_roots(), []
    draw = np.random.default_rng(x.shape[1])
    factors = np.random.default_rng([x.shape[1], 2]).integers(-1 << 63, 1 << 63, (tables, 9))
    for table in range(tables):
        at = x @ draw.standard_normal((x.shape[1], 8)) * SCALE
        own = nearest_points(at)
        nearest = np.argpartition(-((at - own / 2) @ roots.T), neighbours, axis=1)[:, :neighbours]
        for points in (own, *(own + roots[nearest[:, i]] for i in range(neighbours))):
            found.append(points @ factors[table, :8] + factors[table, 8])  # wraps around
    return np.stack(found, axis=1)


def sketches(x: np.ndarray) -> np.ndarray:
    """On which side of random planes each vector lies, in ``SKETCH_WORDS`` numbers of 64 bits."""
    planes = np.random.default_rng([x.shape[1], 1]).standard_normal((x.shape[1], 64 * SKETCH_WORDS))
    return np.packbits(x @ planes > 0, axis=1).view(np.int64)


def most_different_signs(least: float) -> int:
    """Signs that may differ at a cosine of ``least``: six standard deviations above the mean."""
    signs, share = 64 * SKETCH_WORDS, np.arccos(np.clip(least, -1, 1)) / np.pi
    return int(np.ceil(signs * share + 6 * np.sqrt(signs * share * (1 - share))))


def _enter(tables: int, neighbours: int):
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, same in rows.groupby(rows["vector"].map(len)):
                for i in range(0, len(same), CELL_ROWS):
                    some = same.iloc[i:i + CELL_ROWS]
                    x = unit_vectors(some["vector"])
                    keys, signs = cells(x, tables, neighbours), sketches(x)
                    entries = {"node": np.repeat(some["node"].to_numpy(), keys.shape[1]), "group_key": keys.ravel()}
                    entries |= {f"signs_{i}": np.repeat(signs[:, i], keys.shape[1]) for i in range(SKETCH_WORDS)}
                    yield pd.DataFrame(entries).drop_duplicates(["node", "group_key"])

    return enter


def _meet(most: int):
    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows whose sketch differs in ``most`` signs or fewer from another one in their cell.

        Each row is compared with the next one, then the one after that, and so on to the end of its cell.
        """
        signs = rows[[f"signs_{i}" for i in range(SKETCH_WORDS)]].to_numpy().astype(np.uint64)
        cell = rows[CELL].to_numpy()
        ends = np.flatnonzero(np.append((cell[1:] != cell[:-1]).any(axis=1), True)) + 1
        end = np.repeat(ends, np.diff(ends, prepend=0))
        close, left, step = np.zeros(len(rows), dtype=bool), np.arange(len(rows)), 1
        while len(left := left[left + step < end[left]]):
            alike = left[np.bitwise_count(signs[left] ^ signs[left + step]).sum(axis=1) <= most]
            close[alike] = close[alike + step] = True
            step += 1
        return rows.loc[close, ["node", "own_part", *CELL]]

    return meet


def _compare(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector in its cells, and the smallest vector they reach there."""
        found = []
        for (key, low, high), cell in rows.groupby(["group_key", "low_part", "high_part"], sort=False):
            if len(cell) < 2:
                continue
            x, node, copies = unit_vectors(cell["vector"]), cell["node"].to_numpy(), cell["copies"].to_numpy()
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            if low != high:
                part = cell["own_part"].to_numpy()
                near &= part[:, None] != part[None, :]
            if not near.any():
                continue
            owner = np.repeat(np.arange(len(cell)), cell["keys"].map(len))
            keys = np.concatenate(cell["keys"].to_list())
            before = keys < key
            if before.any():  # pairs that also meet in a cell with a smaller key are counted there
                names, column = np.unique(keys[before], return_inverse=True)
                for i in range(0, len(names), CELL_ROWS):
                    here = (column >= i) & (column < i + CELL_ROWS)
                    member = np.zeros((len(cell), min(CELL_ROWS, len(names) - i)), dtype=np.float32)
                    member[owner[before][here], column[here] - i] = 1
                    near &= member @ member.T == 0
            order = np.argsort(node, kind="stable")
            left, right = np.nonzero(near[np.ix_(order, order)])
            reached = np.empty(len(cell), dtype=np.int64)
            reached[order] = node[order][linked(len(cell), left, right)]
            some = near.any(axis=1)
            found.append(pd.DataFrame({"a": node, "b": reached, "links": near @ copies})[some])
        return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("a", "b", "links")})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9, tables: int = TABLES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors (column ``embedding``) with a cosine of ``least`` or more are linked; with the
    default ``tables`` the search finds nearly all pairs from 0.9 on. ``component_id`` is the
    smallest id that links reach; ``kept`` marks the row that has it. A vector that is null,
    empty, zero or holds null or non-finite components, one without an id, and vectors of
    different length have no links. Repeated rows are vectors of their own that link with
    each other; different vectors under one id share their links. Other columns are not read.
    """
    def finite(v):
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))
             & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False)))
    same = [F.xxhash64("embedding").alias("code"), F.hash("embedding").alias("check")]
    distinct = (vectors.where(sound).groupBy(F.col("embedding").alias("vector"))
                .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")).checkpoint())

    columns = "node long, group_key long, " + ", ".join(f"signs_{i} long" for i in range(SKETCH_WORDS))
    entered = stored(distinct.select("node", "vector").mapInPandas(_enter(tables, neighbours), columns))
    meeting = stored(by_cell(deal_pairs(entered, CELL_ROWS, "node"), _meet(most_different_signs(least)),
                             "node long, own_part int, group_key long, low_part int, high_part int"))
    keys = meeting.groupBy("node").agg(F.sort_array(F.collect_set("group_key")).alias("keys"))
    links = by_cell(meeting.join(distinct.join(keys, "node"), "node"), _compare(least), "a long, b long, links long").checkpoint()

    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = (distinct.join(counted, "node", "left").join(connected_components(links.select("a", "b")), "node", "left")
              .select(F.xxhash64("vector").alias("code"), F.hash("vector").alias("check"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component_id", "node").alias("component_id")))
    return (vectors.select("vec_id", F.when(sound, same[0]).alias("code"), F.when(sound, same[1]).alias("check"))
            .join(groups, ["code", "check"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
