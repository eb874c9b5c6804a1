"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes ratios.

The presence of an n-gram counts with the logarithm of how much commoner it is in toxic
than in clean documents. Logistic regression then learns a weight for each scaled n-gram.
N-grams cross word ends, so the start of a word is a feature of its own. They are hashed
into a fixed number of slots, so a model has the same size for any corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (4, 5, 6)
SLOT_BITS = 20
BLOCK = 4096
CHARS_AT_ONCE = 1_000_000
NOT_WORD = re.compile(r"[\W_]+")


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Slots of all n-grams of a text, lower-cased, with one blank for what stands between words."""
    folded = f" {NOT_WORD.sub(' ', (text or '').lower()).strip()} "
    for i in range(0, len(folded), CHARS_AT_ONCE):
        part = folded[i:i + CHARS_AT_ONCE + max(SIZES) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        rolling = np.zeros(len(chars), dtype=np.uint32)
        for n in range(1, min(max(SIZES), len(chars)) + 1):
            rolling = rolling[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(1)
            if n in SIZES:
                mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
                yield (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Intercept, and weight (regression weight times log-count ratio) of each slot in use."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Probability that each text is toxic; null counts as empty and gets the score of no n-grams."""
        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weight = np.zeros(1 << SLOT_BITS)
            weight[self.slots] = self.weights
            used = weight != 0
            for texts in batches:
                margins = []
                for s in texts:
                    hits = [slots[used[slots]] for slots in ngram_slots(s)]
                    margins.append(self.intercept + weight[np.unique(np.concatenate(hits))].sum() if hits else self.intercept)
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -500, 500))))

        return scores(text)


def _slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents with each slot, one row for each block of slots."""
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
    for rows in batches:
        for text, label in zip(rows["text"], rows["label"], strict=True):
            for slots in ngram_slots(text):
                counts[int(label), np.unique(slots)] += 1
    blocks = counts.reshape(2, -1, BLOCK)
    full = np.flatnonzero(blocks.any(axis=(0, 2)))
    yield pd.DataFrame({"block": full, "clean": [blocks[0, b].tobytes() for b in full],
                        "toxic": [blocks[1, b].tobytes() for b in full]})


def _ratios(n_toxic: int, n_clean: int):
    def ratios(rows: pd.DataFrame) -> pd.DataFrame:
        """Log-count ratio of each slot, and how surely it tells the classes apart (chi-squared)."""
        clean, toxic = (sum(np.frombuffer(b, dtype=np.int32).astype(float) for b in rows[c]) for c in ("clean", "toxic"))
        ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
        both, n = toxic + clean, n_toxic + n_clean
        spread = np.maximum(both * np.maximum(n - both, 1) * n_toxic * n_clean, 1)
        strength = n * (toxic * (n_clean - clean) - clean * (n_toxic - toxic)) ** 2 / spread
        slot = rows["block"].iloc[0] * BLOCK + np.arange(BLOCK)
        return pd.DataFrame({"slot": slot, "ratio": ratio, "strength": strength})[strength > 0]

    return ratios


def _features(slots: np.ndarray, ratios: np.ndarray) -> Column:
    order = np.argsort(slots)
    known, values = slots[order], ratios[order]
    used = np.zeros(1 << SLOT_BITS, dtype=bool)
    used[known] = True

    @F.udf(VectorUDT())
    def features(text):
        found = np.unique(np.concatenate([np.zeros(0, np.int64), *(s[used[s]] for s in ngram_slots(text))]))
        at = np.searchsorted(known, found)
        return SparseVector(len(known), at, values[at])

    return features("text")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, features: int = 4096,
                 penalty: float = 1.0) -> ToxicityModel:
    """Learn from documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id;
    their labels are small enough to broadcast. Of all slots the ``features`` that tell the
    classes apart best are kept. Null labels and ids are ignored. Without examples of both
    classes the model scores every text with the smoothed share of toxic labels.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint()
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n_clean, n_toxic = size.get(0, 0), size.get(1, 0)
    prior = float(np.log((n_toxic + 1) / (n_clean + 1)))
    none = np.zeros(0, dtype=np.int64)
    if not n_clean or not n_toxic:
        return ToxicityModel(prior, none, none.astype(float))
    best = (rows.mapInPandas(_slot_counts, "block long, clean binary, toxic binary")
            .groupBy("block").applyInPandas(_ratios(n_toxic, n_clean), "slot long, ratio double, strength double")
            .orderBy(F.desc("strength"), "slot").limit(features).toPandas())
    slots, ratios = best["slot"].to_numpy(), best["ratio"].to_numpy()
    if not len(slots):
        return ToxicityModel(prior, none, none.astype(float))
    order = np.argsort(slots)
    slots, ratios = slots[order], ratios[order]
    fitted = LogisticRegression(regParam=penalty / (n_clean + n_toxic), standardization=False, maxIter=100).fit(
        rows.select(_features(slots, ratios).alias("features"), "label"))
    return ToxicityModel(float(fitted.intercept), slots, fitted.coefficients.toArray() * ratios)


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept for testing: every ``folds``-th by CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
