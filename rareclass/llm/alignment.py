"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same
byte, the text can be cut: the ends that both sides have slice their id lists into groups.
Inside a group, tokens whose bytes overlap are linked. From one end of either side to the
next lie the bytes that one such pair shares, so the ends of both sides together list all
links. How often each pair of ids is linked in the whole corpus tells
which tokens of one vocabulary stand for which of the other.

Documents are taken in blocks. A block keeps the id pairs of its links once, so that the
corpus-wide counts travel to blocks instead of to documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.llm.bpe import PIECES, byte_alphabet

# Characters of text that share one list of linked id pairs.
BLOCK_CHARS = 8_000_000


@dataclass(frozen=True)
class Tokenizer:
    """Cuts a text into ids; ``tokens`` holds the bytes of each id, ``lengths`` their number.

    ``written`` holds each id as it stands in a digest twice: inside a group's ids, and as their last.
    """

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    lengths: np.ndarray
    written: np.ndarray


def _tokenizer(encode: Callable[[str], list[int]], tokens: list[bytes], last: str) -> Tokenizer:
    written = [f"{i}{mark}" for i in range(len(tokens)) for mark in (",", last)]
    return Tokenizer(encode, tokens, np.array([*map(len, tokens)]), np.array(written, dtype=object))


def byte_level(spec: str) -> Tokenizer:
    """A byte-level BPE tokenizer from the content of its ``tokenizers`` file; special tokens are plain text."""
    content, alphabet = json.loads(spec), byte_alphabet()
    special = {t["content"] for t in content.get("added_tokens", ())}
    ids = {bytes(alphabet[c] for c in k): i for k, i in content["model"]["vocab"].items() if k not in special}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})
    return _tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens, "|")


def piece_level(model: bytes) -> Tokenizer:
    """A ``sentencepiece`` tokenizer from the content of its model file; it adds the leading blank itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    tokens = [content(i) for i in range(pieces.get_piece_size())]
    return _tokenizer(lambda text: pieces.encode(text, num_threads=1), tokens, ";")


@functools.lru_cache(maxsize=1)
def tokenizers(spec: str, model: bytes) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers, kept by a worker from task to task."""
    return byte_level(spec), piece_level(model)


def align(a: np.ndarray, b: np.ndarray, first: Tokenizer, second: Tokenizer) -> tuple[int, str, np.ndarray, np.ndarray]:
    """Number and text of the groups of two id lists over the same bytes, and the two ids of every link.

    A group is written as the ids of the first side, ``|``, and those of the second.
    """
    a_ends, b_ends = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    ends = np.union1d(a_ends, b_ends)
    i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    shared = (a_ends[i] == ends) & (b_ends[j] == ends)
    a_last, b_last = np.zeros(len(a), dtype=int), np.zeros(len(b), dtype=int)
    a_last[i[shared]] = b_last[j[shared]] = 1
    # a group's ids of the first side stand after the second side's of all groups before, and the other way round
    a_stops, b_stops = i[shared] + 1, np.concatenate([[0], j[shared] + 1])
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + b_stops[np.cumsum(a_last) - a_last]] = first.written[2 * a + a_last]
    written[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = second.written[2 * b + b_last]
    return len(a_stops), "".join(written.tolist())[:-1], a[i], b[j]


class Block:
    """Aligned documents and the distinct id pairs of their links."""

    def __init__(self, number: int):
        self.number = number
        self.ids: list[pa.Array] = []
        self.counts: list[tuple[int, int, int, int]] = []
        self.digests: list[str] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.chars = 0

    def add(self, text: str | None, first: Tokenizer, second: Tokenizer) -> None:
        text = text or ""
        raw = b" " + text.encode()
        a, b = (first.encode(text), second.encode(text)) if text else ([], [])
        # a byte-level vocabulary spells every text
        if b"".join(map(second.tokens.__getitem__, b)) != raw:
            a, b = [], []
        groups, written, left, right = align(np.array(a, dtype="int64"), np.array(b, dtype="int64"), first, second)
        pairs, times = np.unique(left << 32 | right, return_counts=True)
        self.counts.append((len(a), len(b), groups, len(left)))
        self.digests.append(hashlib.sha256(written.encode()).hexdigest() if groups else "")
        self.pairs.append(pairs)
        self.times.append(times)
        self.chars += len(text)

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        """One row for each document, with its pairs as places in the block's list, and one row with that list."""
        flat = np.concatenate(self.pairs)
        pairs, places = np.unique(flat, return_inverse=True)
        times = np.concatenate(self.times)
        links = np.zeros(len(pairs), dtype="int64")
        np.add.at(links, places, times)
        n = len(self.pairs)
        ends = np.cumsum([0, *map(len, self.pairs)])

        def lists(of_documents: np.ndarray | None, of_block: np.ndarray | None, kind: pa.DataType) -> pa.Array:
            if of_documents is None:
                return pa.concat_arrays([pa.nulls(n, pa.list_(kind)), pa.ListArray.from_arrays([0, len(of_block)], pa.array(of_block, kind))])
            return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(of_documents, kind)), pa.nulls(1, pa.list_(kind))])

        ids = pa.concat_arrays([*self.ids, pa.nulls(1, self.ids[0].type)])
        columns = [pa.array([self.number] * (n + 1), "int64"), pa.array([False] * n + [True]), ids]
        columns += [pa.array([*c, None], "int64") for c in zip(*self.counts)] + [pa.array([*self.digests, None], "string")]
        columns += [lists(places, None, pa.int32()), lists(times, None, pa.int32()), lists(None, pairs >> 32, pa.int32()),
                    lists(None, pairs & 0xFFFFFFFF, pa.int32()), lists(None, links, pa.int64())]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], names=schema.names)


def _aligned_blocks(docs: DataFrame, spec: str, model: bytes, block_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers(spec, model)
        numbers = count(TaskContext.get().partitionId() << 32)
        block, schema = Block(next(numbers)), None
        for batch in batches:
            begin = 0
            ids, texts = batch.column(0), batch.column(1)
            schema = pa.schema([("block", pa.int64()), ("is_list", pa.bool_()), ("doc_id", ids.type),
                                *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
                                *[(c, pa.list_(pa.int32())) for c in ("places", "times", "a", "b")], ("links", pa.list_(pa.int64()))])
            for i in range(len(texts)):
                block.add(texts[i].as_py(), first, second)
                if block.chars >= block_chars:
                    block.ids.append(ids.slice(begin, i + 1 - begin))
                    yield block.rows(schema)
                    block, begin = Block(next(numbers)), i + 1
            if begin < len(texts):
                block.ids.append(ids.slice(begin))
        if block.counts:
            yield block.rows(schema)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"block long, is_list boolean, doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "places array<int>, times array<int>, a array<int>, b array<int>, links array<long>"))


def _scored_block(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Documents of a block with the corpus-wide counts of their links."""
    total = np.zeros(len(pairs), dtype="int64")
    best = np.zeros(len(pairs), dtype="int64")
    place = pairs["place"].to_numpy()
    total[place], best[place] = pairs["total"].to_numpy(), pairs["is_best"].to_numpy()
    places, times = docs["places"].combine_chunks(), docs["times"].combine_chunks()
    each, often = places.flatten().to_numpy(), times.flatten().to_numpy().astype("int64")
    ends = np.cumsum([0, *places.value_lengths().to_pylist()])

    def sums(values: np.ndarray) -> pa.Array:
        running = np.concatenate([[0], np.cumsum(values[each] * often)])
        return pa.array(running[ends[1:]] - running[ends[:-1]], "int64")

    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", sums(best)).append_column("count_sum", sums(total))
            .append_column("groups_sha256", docs["groups_sha256"]))


def align_tokenizers(docs: DataFrame, spec: str, model: bytes, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Align a byte-level BPE (``spec``) with a sentencepiece tokenizer (``model``) over every row of ``docs``.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of each; ``n_groups``; ``n_links``;
    ``n_best``, the links whose id pair is linked at least as often in the corpus as any
    other pair of its second id; ``count_sum``, the corpus-wide counts of the document's
    links added up; and ``groups_sha256``, a digest of the groups' ids.

    A text has no tokens, only zeros and an empty digest, if it is null, empty, or not
    what the tokens of both sides spell. Repeated rows count each time and null ids are
    kept; further columns are not read. An empty table gives an empty result.
    """
    blocks = _aligned_blocks(docs, spec, model, block_chars).checkpoint()
    pairs = (blocks.where("is_list").select(F.col("block").alias("list"), F.posexplode(F.arrays_zip("a", "b", "links")).alias("place", "pair"))
             .select("list", "place", "pair.*"))
    totals = pairs.groupBy("a", "b").agg(F.sum("links").alias("total"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # at most one row for each id of the vocabulary
    known = totals.join(F.broadcast(most), "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("is_best"))
    counted = pairs.join(known, ["a", "b"]).select("list", "place", "total", F.col("is_best").cast("int").alias("is_best"))
    texts = blocks.where("not is_list").drop("is_list", "a", "b", "links")
    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(counted.groupBy("list")).applyInArrow(_scored_block, (
        f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
