"""Document quality by co-training a classifier of the text with one of the page's metadata.

The two views start from the same labelled documents. In each round both are fitted, and
each labels those documents without a label that it is sure of, for the other to learn
from. At the end each view's score is calibrated on labelled documents that neither has
seen, and the calibrated views are added up.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.spreading import stored

SLOTS = 4096
# A word form and its slots are remembered by each worker, up to this many.
REMEMBERED_WORDS = 200_000


def word_slots(word: str) -> tuple[int, int]:
    """Slots of a word and of its form, where letters, digits and repeated signs are folded."""
    form = []
    for c in word:
        kind = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        if not form or form[-1] != kind:
            form.append(kind)
    return (zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % (SLOTS // 2),
            SLOTS // 2 + zlib.crc32("".join(form).encode("utf-8", "surrogatepass")) % (SLOTS // 2))


class WordSlots(dict):
    """Both slots of each word in one number, worked out when a word is first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        own, form = word_slots(word)
        slots = self[word] = own * SLOTS + form
        return slots


@functools.lru_cache(maxsize=1)
def remembered_slots() -> WordSlots:
    """The slots that a worker keeps from task to task."""
    return WordSlots()


def text_features(text: str | None, known: WordSlots) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's words and word forms, with the square root of each one's share."""
    words = (text or "").split()
    both = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
    counts = np.bincount(np.concatenate(np.divmod(both, SLOTS)), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, np.sqrt(counts[slots] / max(1, len(words)))


def metadata_features(values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One slot for each column's value; a null is a value of its own."""
    slots = np.unique([zlib.crc32(f"{i}={v}".encode("utf-8", "surrogatepass")) % SLOTS for i, v in enumerate(values)])
    return slots, np.ones(len(slots))


def _vector(features: tuple[np.ndarray, np.ndarray]) -> SparseVector:
    return Vectors.sparse(SLOTS, *features)


@dataclass(frozen=True)
class View:
    """A linear classifier, and the line that turns its margin into calibrated log-odds."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, features: tuple[np.ndarray, np.ndarray]) -> float:
        """Calibrated log-odds of one document."""
        slots, values = features
        margin = self.intercept + self.weights[slots] @ values
        return self.slope * margin + self.offset


@dataclass(frozen=True)
class QualityModel:
    """Both views, the log-odds of a good document among all, and the metadata columns."""

    text: View | None
    metadata: View | None
    prior: float
    columns: tuple[str, ...]

    def score(self, docs: DataFrame) -> Column:
        """Probability that each document is good; the views count as independent."""
        @F.pandas_udf("double")
        def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            known = remembered_slots()
            for texts, values in batches:
                odds = [self.prior if self.text is None else
                        self.text.log_odds(text_features(t, known)) + self.metadata.log_odds(metadata_features(v)) - self.prior
                        for t, v in zip(texts, values, strict=True)]
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -500, 500))))

        return scores(docs["text"], _metadata(self.columns))


def _metadata(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in columns]) if columns else F.array(F.lit(""))


def _fit(rows: DataFrame, features: str, label: str, penalty: float) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=penalty, standardization=False, maxIter=50,
                              rawPredictionCol=f"{features}_odds", probabilityCol="", predictionCol="",
                              ).fit(rows.where(F.col(label).isNotNull()))


def _view(fitted: LogisticRegressionModel) -> View:
    if not np.isfinite(fitted.intercept):  # one class only
        return View(np.zeros(SLOTS), float(np.clip(fitted.intercept, -5, 5)))
    return View(fitted.coefficients.toArray(), float(fitted.intercept))


def _margin(view: View, features: str) -> Column:
    @F.udf("double")
    def margin(v):
        return float(view.intercept + view.weights[v.indices] @ v.values)

    return margin(features)


def fit_quality(docs: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ("source", "lang"), rounds: int = 3,
                sure: float = 0.95, max_rows: int = 20_000, penalty: float = 1e-4) -> QualityModel:
    """Co-train on documents whose ``doc_id`` has a ``label`` of 0 or 1, and on all others.

    About ``max_rows`` labels are used, chosen by a hash of their id; documents of the rest
    count as having none. A view labels a document for the other if its probability for one
    class is ``sure`` or more. A fifth of the labelled documents is kept for calibration.
    Null labels are ignored, documents without an id have none, and null and empty texts are
    told by their metadata alone. Without examples of both classes every document gets the
    smoothed share of good labels.
    """
    labels = (labels.where("doc_id is not null and label in (0, 1)")
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))

    good, known = labels.agg(F.sum("label"), F.count("*")).first()
    prior = float(np.log(((good or 0) + 1) / (known - (good or 0) + 1)))
    if not known or good in (0, known):
        return QualityModel(None, None, prior, columns)

    words = F.udf(lambda text: _vector(text_features(text, remembered_slots())), VectorUDT())
    page = F.udf(lambda values: _vector(metadata_features(values)), VectorUDT())
    fields = ["doc_id", words("text").alias("text_view"), page(_metadata(columns)).alias("page_view")]
    used = labels.where(draw < min(1.0, max_rows / known) * (1 << 20))
    rows = stored(docs.select("doc_id", "text", *columns).select(*fields).join(F.broadcast(used), "doc_id", "left")
                  .withColumn("kept_back", F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)))

    limit = float(np.log(sure / (1 - sure)))

    def surely(features: str) -> Column:
        margin = vector_to_array(f"{features}_odds")[1]
        return F.when(margin >= limit, 1.0).when(margin <= -limit, 0.0)

    taught = rows.where("not kept_back")
    learning = taught.withColumns({"text_label": F.col("label"), "page_label": F.col("label")})
    for left in range(rounds - 1, -1, -1):
        text, page_view = (_fit(learning, f, y, penalty) for f, y in (("text_view", "text_label"), ("page_view", "page_label")))
        if left:
            learning = text.transform(page_view.transform(taught)).withColumns({
                "text_label": F.coalesce("label", surely("page_view")),
                "page_label": F.coalesce("label", surely("text_view"))}).drop("text_view_odds", "page_view_odds")

    def calibrated(view: View, features: str) -> View:
        one = F.udf(lambda m: Vectors.dense([m]), VectorUDT())
        held = rows.where("kept_back").select(one(_margin(view, features)).alias("margin"), "label")
        if held.select("label").distinct().count() < 2:
            return view
        line = LogisticRegression(featuresCol="margin", labelCol="label", regParam=1e-3).fit(held)
        return View(view.weights, view.intercept, float(line.coefficients[0]), float(line.intercept))

    return QualityModel(calibrated(_view(text), "text_view"), calibrated(_view(page_view), "page_view"), prior, columns)
