"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

An item leaks into a document that holds most of its word shingles, however long the
document is. Each item is known by a MinHash sketch, the smallest hashes of its shingles.
Items are partitioned by size, and each partition has its own sketch length: so long that a
document which holds enough of an item always holds a part of its sketch. Documents that
hit a sketch are candidates; their shingles are then compared with the item's word by word.

The benchmark stays a table. Every task gets only two bit tables of fixed size, which tell
which shingles of a document may occur in a sketch or an item; the others are never shuffled.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.spreading import spread_join, stored

NOT_WORD = re.compile(r"[\W_]+")
# Kana and Chinese characters: their scripts put no spaces between words.
UNSPACED = re.compile(r"[぀-ヿ㐀-䶿一-鿿豈-﫿]")
SHINGLES = "array<struct<shingle:string,code:long,sketch:boolean>>"
# Bits in each table of hashes; more hashes only let more shingles through that are then dropped in the joins.
BITS = 1 << 25
BITS_IN_ROW = 1 << 15  # what Spark's bitmap functions hold in one row


def words_of(text: str | None) -> list[str]:
    """Lower-case words, and single characters of scripts without spaces; signs and white space only separate them."""
    text = (text or "").lower()
    return NOT_WORD.sub(" ", text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def word_codes(words: list[str]) -> np.ndarray:
    """A hash of each word."""
    return np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words], dtype=np.uint64)


def shingle_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    hashes = np.full(max(0, len(codes) - size + 1), size, dtype=np.uint64)
    for i in range(size):
        hashes = (hashes ^ codes[i:i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def item_shingles(text: str | None, size: int, least: float) -> list[dict]:
    """The distinct shingles of an item, and which of them make up its sketch.

    An item of fewer than ``size`` words is one shingle.
    """
    words = words_of(text)
    size = min(size, len(words))
    if not size:
        return []
    codes = shingle_codes(word_codes(words), size).tolist()
    found = {" ".join(words[i:i + size]): code for i, code in enumerate(codes)}
    # The partition holds items of 2^p to 2^(p+1) - 1 shingles; its largest sets the sketch length.
    largest = (1 << len(found).bit_length()) - 1
    length = largest - math.ceil(least * largest - 1e-9) + 1
    return [{"shingle": s, "code": c, "sketch": i < length}
            for i, (s, c) in enumerate(sorted(found.items(), key=lambda x: (x[1], x[0])))]


def indexed_items(benchmark: DataFrame, size: int, least: float) -> DataFrame:
    """One row for each shingle of each distinct item, with the item's number and how many shingles it has."""
    @F.pandas_udf(SHINGLES)
    def parts(texts: pd.Series) -> pd.Series:
        return pd.Series([item_shingles(t, size, least) for t in texts], dtype=object)

    items = stored(benchmark.select("item_id", "text").distinct()
                   .select("item_id", F.monotonically_increasing_id().alias("item"), parts("text").alias("parts")))
    return items.select("item_id", "item", F.size("parts").alias("shingles"), F.inline("parts"))


def bit_table(codes: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits in which those of every ``code`` are set."""
    place = F.pmod("code", F.lit(BITS))
    rows = (codes.groupBy(F.floor(place / BITS_IN_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(place % BITS_IN_ROW).alias("bits")))
    table = np.zeros((BITS // BITS_IN_ROW, BITS_IN_ROW // 8), dtype=np.uint8)
    for row in rows.toLocalIterator():
        table[row["row"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def known_shingles(text: Column | str, items: DataFrame, size: int) -> Column:
    """The distinct shingles of each text that may occur in ``items``; none if it hits no sketch."""
    lengths = sorted({size, *(r[0] for r in items.where("shingles = 1").select(F.size(F.split("shingle", " "))).distinct().collect())})
    sketches, parts = bit_table(items.where("sketch")), bit_table(items)

    def are_set(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
        place = codes & (BITS - 1)
        return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def search(text: str | None) -> list[dict]:
        words = words_of(text)
        single = word_codes(words)
        found, hit = {}, False
        for length in lengths:
            codes = shingle_codes(single, length)
            at = np.flatnonzero(are_set(parts, codes))
            sketched = are_set(sketches, codes[at])
            hit = hit or bool(sketched.any())
            for i, code, sketch in zip(at.tolist(), codes[at].tolist(), sketched.tolist(), strict=True):
                found[" ".join(words[i:i + length])] = (code, sketch)
        return [{"shingle": s, "code": c, "sketch": k} for s, (c, k) in found.items()] if hit else []

    @F.pandas_udf(SHINGLES)
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([search(t) for t in texts], dtype=object)

    return known(text)


def contained(rows: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """``row``, ``item``, ``shared`` and ``shingles`` for each item of which a row's ``known`` shingles hold enough."""
    own = rows.select("row", F.inline("known"))
    candidates = spread_join(own.where("sketch").select("row", "code"), items.where("sketch").select("code", "item"),
                             "code", "row").select("row", "item").distinct()
    wanted = spread_join(candidates, items.select("item", "shingle", "shingles"), "item", "row")
    return (wanted.join(own.select("row", "shingle"), ["row", "shingle"])
            .groupBy("row", "item", "shingles").agg(F.count("*").cast("int").alias("shared"))
            .where(F.col("shared") >= least * F.col("shingles") - 1e-9))


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` and ``containment`` for each benchmark item inside a document.

    An item is inside if the document holds at least ``least`` of its distinct shingles of
    ``size`` words. An item of fewer words is one shingle, and inside wherever these words
    stand in a row. Null and empty texts match nothing, and empty tables give no rows.
    Repeated documents are all reported, repeated items once. Other columns are not read.
    """
    items = indexed_items(benchmark, size, least)
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              known_shingles("text", items, size).alias("known")).where(F.size("known") > 0))
    names = items.select("item", "item_id").distinct()
    return (contained(rows, items, least).join(rows.select("row", "doc_id"), "row").join(names, "item")
            .select("doc_id", "item_id", "shared", (F.col("shared") / F.col("shingles")).alias("containment")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, by the rules of ``leaks``, with all their columns."""
    items = indexed_items(benchmark, size, least)
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              known_shingles("text", items, size).alias("known")))
    suspects = rows.where(F.size("known") > 0)
    clean = suspects.join(contained(suspects, items, least).select("row").distinct(), "row", "left_anti")
    return rows.where(F.size("known") == 0).select("doc.*").union(clean.select("doc.*"))
