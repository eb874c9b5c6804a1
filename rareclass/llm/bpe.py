"""Token counts of byte-level byte-pair encodings, without producing token ids.

A text is split into pieces by the encoding's pattern. The bytes of a piece start as one
symbol each, chained in a linked list; a heap holds the neighbouring pairs that the
vocabulary can merge. The pair with the lowest rank is merged until none is left, so a
piece has as many tokens as it had bytes, minus the merges. Words repeat, so each worker
remembers the counts of pieces it has met.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split text: contractions, words, numbers, other signs, white space.
PIECES = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class MergeTable:
    """Merge ranks by pair of byte strings, and texts that always make one token."""

    ranks: dict[tuple[bytes, bytes], int]
    whole: tuple[str, ...]

    @classmethod
    def from_json(cls, text: str) -> MergeTable:
        """Read a ``tokenizers`` file with a byte-level BPE model; other models raise ValueError."""
        spec = json.loads(text)
        splitter = spec.get("pre_tokenizer") or {}
        if (spec["model"].get("type") != "BPE" or splitter.get("type") != "ByteLevel" or spec.get("normalizer")
                or splitter.get("add_prefix_space") or spec["model"].get("ignore_merges")):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        alphabet = byte_alphabet()
        ranks = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks[bytes(alphabet[c] for c in left), bytes(alphabet[c] for c in right)] = rank
        return cls(ranks, tuple(t["content"] for t in spec.get("added_tokens", ())))


def merged_length(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of ``piece`` after all merges, lowest rank first, leftmost among equals."""
    symbols: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    end = len(piece)
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j == end or symbols[j] != right:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = left + right, None
        after[i] = k = after[j]
        merges += 1
        if k != end:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        h = before[i]
        if h >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, *pair))
    return len(piece) - merges


class PieceCounts(dict):
    """Token count by piece, worked out when a piece is first asked for."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table

    def __missing__(self, piece: str) -> int:
        n = self[piece] = merged_length(piece.encode("utf-8"), self.table.ranks)
        return n


@functools.lru_cache(maxsize=1)
def piece_counts(vocabulary: str) -> PieceCounts:
    """The counts that a worker keeps from task to task."""
    return PieceCounts(MergeTable.from_json(vocabulary))


def token_count(vocabulary: str, text: Column | str) -> Column:
    """Tokens of each text under the ``tokenizers`` file whose content is ``vocabulary``.

    Special tokens inside a text count as one token each; none are added at the ends.
    A null or empty text has no tokens.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = piece_counts(vocabulary)
        pieces = regex.compile(PIECES).findall
        whole = re.compile("|".join(map(re.escape, sorted(counts.table.whole, key=len, reverse=True))) or r"(?!)")
        for texts in batches:
            totals = []
            for s in texts:
                parts = whole.split(s) if s else []
                totals.append(max(0, len(parts) - 1) + sum(sum(map(counts.__getitem__, pieces(p))) for p in parts))
                if len(counts) > REMEMBERED_PIECES:
                    counts.clear()
            yield pd.Series(totals, dtype="int64")

    return F.coalesce(count(text), F.lit(0).cast("long"))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Null texts count as empty. Repeated rows and null ids are counted like any other row;
    further columns of ``docs`` are not read. An empty table gives an empty result.
    """
    return (docs.select("doc_id", "text")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count(vocabulary, "text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
