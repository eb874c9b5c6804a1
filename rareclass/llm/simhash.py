"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked.

Every text gets a 64-bit fingerprint of its word shingles. Distinct fingerprints are cut
into blocks of bits; two that differ in at most ``max_bits`` places agree in all but that
many blocks, so they meet in a group that shares the others. In each group the
fingerprints form a binary trie that is joined with itself: pairs of nodes are followed
downwards together, their differing bits add up, and a pair is dropped once it has more
than allowed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.groups import by_cell, connected_components, deal_pairs, linked

# Fingerprints that are compared in one piece of work, and node pairs held at once.
CELL_ROWS = 2048
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Bits set in over half the XXH64 hashes (seed 42) of the text's word shingles; 0 without words.

    ASCII letters are lower-cased, words end at ASCII white space, repeats count.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    line, k = b" ".join(words), min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e - 1], 42) for s, e in zip(starts, ends[k:], strict=False)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a long; a null text counts as empty."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        made = np.array([fingerprint((s or "").encode("utf-8"), shingle_words) for s in texts], dtype=np.uint64)
        return pd.Series(made.view(np.int64))

    return prints(text)


def close_pairs(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints at most ``max_bits`` apart, by a self-join of their binary trie.

    ``prints`` (uint64) is sorted inside each run; ``starts`` holds for every wanted node
    pair the runs (low_a, high_a, low_b, high_b), the same run twice for a self-join.
    """
    nodes, differing = starts, np.zeros(len(starts), dtype=np.int8)
    found: list[np.ndarray] = []
    for bit in range(63, -1, -1):
        if not len(nodes):
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        la, ha, lb, hb = nodes.T
        ma, mb = ha - (ones[ha] - ones[la]), hb - (ones[hb] - ones[lb])
        apart = la != lb  # the lower half of a node joined with itself is its upper half again
        nodes = np.concatenate([np.stack([la, ma, lb, mb], 1), np.stack([ma, ha, mb, hb], 1),
                                np.stack([la, ma, mb, hb], 1), np.stack([ma, ha, lb, mb], 1)[apart]])
        differing = np.concatenate([differing, differing, differing + 1, differing[apart] + 1])
        la, ha, lb, hb = nodes.T
        alive = (differing <= max_bits) & (ha > la) & (hb > lb)
        single = (ha - la == 1) & (hb - lb == 1)
        ends = nodes[alive & single]
        ends = ends[ends[:, 0] != ends[:, 2]]
        near = np.bitwise_count(prints[ends[:, 0]] ^ prints[ends[:, 2]]) <= max_bits
        found.append(ends[near][:, [0, 2]])
        nodes, differing = nodes[alive & ~single], differing[alive & ~single]
    pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
    return pairs[:, 0], pairs[:, 1]


def _links(max_bits: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """A spanning set of links among the fingerprints of each cell."""
        prints = rows["print"].to_numpy().view(np.uint64)
        cell = rows.groupby(["group_key", "low_part", "high_part"], sort=False).ngroup().to_numpy()
        part = rows["own_part"].to_numpy()
        order = np.lexsort((prints, part, cell))
        prints, cell, part, ids = prints[order], cell[order], part[order], rows["node"].to_numpy()[order]
        edge = np.flatnonzero(np.diff(cell) | np.diff(part)) + 1
        low, high = np.concatenate([[0], edge]), np.concatenate([edge, [len(cell)]])
        whole = rows["low_part"].to_numpy()[order][low] == rows["high_part"].to_numpy()[order][low]
        two = np.flatnonzero(cell[low[:-1]] == cell[low[1:]])
        starts = np.concatenate([np.stack([low, high, low, high], 1)[whole & (high - low > 1)],
                                 np.stack([low[two], high[two], low[two + 1], high[two + 1]], 1)])
        if not len(starts):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        work = np.cumsum((starts[:, 1] - starts[:, 0]) * (starts[:, 3] - starts[:, 2])) // PAIRS_AT_ONCE
        root = np.arange(len(ids))
        for batch in np.split(starts, np.flatnonzero(np.diff(work)) + 1):
            left, right = close_pairs(prints, batch, max_bits)
            root = linked(len(ids), root[left], root[right])[root]
        tied = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    return links


def near_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct longs ``print`` and their ``node``. Links that others imply are
    left out.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in kept) for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = prints.select("node", "print", F.explode(keys).alias("group_key"))
    return by_cell(deal_pairs(rows, CELL_ROWS, "print"), _links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Null and empty texts have
    fingerprint zero and are linked like others. Rows that repeat an id are all returned.
    A row without an id gets the component of the documents that share its fingerprint, null
    if there is none. Other columns are not read.
    """
    prints = docs.select("doc_id", simhash("text", shingle_words).alias("print")).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(near_prints(distinct, max_bits))
    groups = (distinct.join(components, "node", "left")
              .select("print", F.coalesce("component_id", "node").alias("component_id")))
    return (prints.join(groups, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
