"""Packing documents into training sequences with a grouping genetic algorithm.

A document becomes pieces of at most ``capacity`` tokens. Packing them is a bin problem:
pieces are dealt into regions of bounded size, and on every region several islands evolve
packings. A child takes over well-filled bins of one parent whole, loses the other bins
that hold the same pieces, and places what was displaced by best fit. Between epochs the
best packing of each island migrates to the next one. Regions' poorly filled bins are
opened again and packed together in the following pass.
"""

from __future__ import annotations

import functools
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rareclass.llm.bpe import PIECES, MergeTable, byte_alphabet

REGION_PIECES = 2048
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
PASSES = 2


class TokenIds:
    """Ids of whole texts as little-endian bytes, equal to those of the ``tokenizers`` file ``vocabulary``.

    The merges are handed to ``tiktoken``, which takes half the time. Each token has to be
    made by one merge; other vocabularies raise ValueError.
    """

    def __init__(self, vocabulary: str):
        merges = [left + right for left, right in MergeTable.from_json(vocabulary).ranks]
        self.tokenizer = Tokenizer.from_str(vocabulary)
        alphabet = byte_alphabet()
        known = {bytes(alphabet[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if alphabet.keys() >= set(token)}
        tokens = [*(bytes([b]) for b in range(256)), *merges]
        if len(set(tokens)) < len(tokens):
            raise ValueError("several merges make the same token")
        self.ids = np.array([known[t] for t in tokens], dtype="<u4")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                                          special_tokens={})
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})" if special else r"((?!))")

    def _by_tokenizer(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        try:
            return self.ids[self.encoding.encode_to_numpy(text, disallowed_special=())].tobytes()
        except ValueError:  # more white space in a row than its pattern search can hold
            return self._by_tokenizer(text)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, special tokens inside it included."""
        parts = enumerate(self.special.split(text))
        return b"".join(self._by_tokenizer(p) if i % 2 else self._plain(p) for i, p in parts if p)


@functools.lru_cache(maxsize=1)
def token_ids(vocabulary: str) -> TokenIds:
    """The encoder that a worker keeps from task to task."""
    return TokenIds(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece.

    Each document ends with ``end_id``. Longer ones are cut so that all pieces but the
    first are full.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = token_ids(vocabulary)
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"].astype(object), rows["text"], strict=True):
                ids = memoryview(known.encode(text or "") + end)
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                found += [(doc_id, i, s, e - s, zlib.crc32(ids[4 * s:4 * e]))
                          for i, (s, e) in enumerate(zip(edges, edges[1:], strict=False))]
            made = pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(bins: list[list[int]], pieces: list[int], length: list[int], capacity: int) -> None:
    """Put each piece, longest first, into the fullest bin that has room, else into a new one."""
    room = sorted((capacity - sum(length[p] for p in b), i) for i, b in enumerate(bins))
    for p in sorted(pieces, key=lambda p: -length[p]):
        at = bisect_left(room, (length[p], -1))
        if at == len(room):
            bins.append([])
            free, i = capacity, len(bins) - 1
        else:
            free, i = room.pop(at)
        bins[i].append(p)
        insort(room, (free - length[p], i))


def quality(bins: list[list[int]], length: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, full bins beside empty ones are better than half-full ones."""
    return -len(bins), sum((sum(length[p] for p in b) / capacity) ** 2 for b in bins)


def crossover(one: list[list[int]], two: list[list[int]], length: list[int], capacity: int,
              draw: np.random.Generator) -> list[list[int]]:
    """``two`` with some of the well-filled bins of ``one``; displaced pieces are best-fitted."""
    fill = np.array([sum(length[p] for p in b) for b in one]) / capacity
    taken = [one[i] for i in np.flatnonzero(draw.random(len(one)) < 0.5 * fill ** 8)]
    held = {p for b in taken for p in b}
    kept, displaced = [], []
    for b in two:
        if held.isdisjoint(b):
            kept.append(b[:])
        else:
            displaced += [p for p in b if p not in held]
    emptiest = sorted(range(len(kept)), key=lambda i: sum(length[p] for p in kept[i]))[:2 + len(kept) // 50]
    displaced += [p for i in emptiest for p in kept[i]]  # mutation: the emptiest bins are opened
    child = [b[:] for b in taken] + [b for i, b in enumerate(kept) if i not in set(emptiest)]
    best_fit(child, displaced, length, capacity)
    return child


def evolve(length: list[int], capacity: int, guests: list[list[list[int]]], seed: int) -> list[list[int]]:
    """The best packing that a population finds; ``guests`` are packings that join it."""
    draw = np.random.default_rng(seed)
    least = -(-sum(length) // capacity)
    people = list(guests)
    while len(people) < POPULATION:
        start: list[list[int]] = []
        if people:  # all but the first begin with some pieces placed at random
            first = draw.permutation(len(length))[:len(length) // 8].tolist()
            for p in first:
                if start and sum(length[q] for q in start[-1]) + length[p] <= capacity:
                    start[-1].append(p)
                else:
                    start.append([p])
        placed = {p for b in start for p in b}
        best_fit(start, [p for p in range(len(length)) if p not in placed], length, capacity)
        people.append(start)
    people.sort(key=lambda b: quality(b, length, capacity), reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0]) <= least:
            break
        one, two = draw.choice(len(people), 2, replace=False)
        people[-1] = crossover(people[one], people[two], length, capacity, draw)
        people.sort(key=lambda b: quality(b, length, capacity), reverse=True)
    return people[0]


def _island(capacity: int, epoch: int):
    def island(rows: pd.DataFrame) -> pd.DataFrame:
        """One epoch on one island: the bin of every piece, numbered by its first piece."""
        rows = rows.sort_values("piece_no", ignore_index=True)
        length = rows["length"].tolist()
        guests = [[g.tolist() for g in rows.groupby(c).indices.values()] for c in ("own_bin", "guest_bin")
                  if rows[c].notna().all()]
        bins = evolve(length, capacity, guests, seed=int(rows["region"].iloc[0]) * 1009 + int(rows["island"].iloc[0]) * 31 + epoch)
        number = np.empty(len(rows), dtype=np.int64)
        numbers = rows["piece_no"].to_numpy()
        for b in bins:
            number[b] = numbers[min(b)]
        n_bins, fill = quality(bins, length, capacity)
        return rows[["region", "island", "piece_no", "length"]].assign(bin=number, bins=-n_bins, fill=fill)

    return island


def _pack_regions(pieces: DataFrame, capacity: int, seed: int) -> DataFrame:
    """``piece_no``, ``length`` and ``bin`` of each piece after one pass of islands over all regions."""
    regions = max(1, -(-pieces.count() // REGION_PIECES))
    state = (pieces.withColumn("region", F.pmod(F.xxhash64("piece_no", F.lit(seed)), F.lit(regions)))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
             .withColumns({"own_bin": F.lit(None).cast("long"), "guest_bin": F.lit(None).cast("long")}))
    schema = "region long, island int, piece_no long, length long, bin long, bins int, fill double"
    for epoch in range(EPOCHS):
        packed = state.groupBy("region", "island").applyInPandas(_island(capacity, epoch), schema).checkpoint()
        migrants = packed.select("piece_no", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"),
                                 F.col("bin").alias("guest_bin"))
        state = packed.withColumnRenamed("bin", "own_bin").join(migrants, ["piece_no", "island"])
    rank = F.row_number().over(Window.partitionBy("piece_no").orderBy("bins", F.desc("fill"), "island"))
    return packed.withColumn("place", rank).where("place = 1").select("piece_no", "length", "bin")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. Null and empty texts are the end token alone. Repeated rows and rows
    without an id are packed like any other; an empty table gives an empty result.
    """
    pieces = (cut_documents(docs, vocabulary, end_id, capacity)
              .withColumn("piece_no", F.monotonically_increasing_id()).checkpoint())
    open_pieces = pieces.where(F.col("length") < capacity).select("piece_no", "length")
    placed = []
    for seed in range(PASSES):
        packed = _pack_regions(open_pieces, capacity, seed).checkpoint()
        if seed == PASSES - 1:
            placed.append(packed)
            break
        fill = packed.groupBy("bin").agg(F.sum("length").alias("filled"))
        packed = packed.join(fill, "bin").checkpoint()
        placed.append(packed.where(F.col("filled") == capacity).select("piece_no", "length", "bin"))
        open_pieces = packed.where(F.col("filled") < capacity).select("piece_no", "length")
    bins = functools.reduce(DataFrame.union, placed)
    up_to_here = Window.partitionBy("bin").orderBy("piece_no").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("length").over(up_to_here) - F.col("length")
    offsets = bins.select("piece_no", F.col("bin").alias("sequence_id"), before.alias("offset"))
    return (pieces.join(offsets, "piece_no", "left")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    F.coalesce("sequence_id", "piece_no").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset")))
