"""Mixing sources to target weights by entropy balancing.

Each source has a number of words that the mix should take from it. How often a document
is taken, its rate, should stay as near to once as that allows: among all rates that meet
the target, entropy balancing takes those with the least relative entropy to one copy
each. Their form is an exponential tilt by length, so one number for each source, the
solution of a convex problem, fixes the rates of all its documents. Newton's method finds
these numbers for all sources together, from the documents' number by source and size.

The tilt grows with ``size / (size + the source's mean size)``: long documents change more
than short ones, but none is tilted beyond a factor that its source's tilt bounds.

Rates become whole copies in cells of a few hundred documents of one source. Copies are
drawn first, then a few are changed until the cell's words are right to within a short
document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.draws import seeded_unit
from rareclass.llm.spreading import spread_join

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source whose copies are settled together.
CELL_DOCS = 500


def water_level(sources: DataFrame) -> tuple[float, float]:
    """Words for each unit of weight when sources stop at ``room``, and the words of all sources.

    What a full source leaves is shared by weight among the others, until none is above its room.
    """
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weights if weights else 0.0
    while level:
        over = F.col("weight") * level > F.col("room")
        full, open_weight = sources.agg(F.coalesce(F.sum(F.when(over, F.col("room"))), F.lit(0)),
                                        F.sum(F.when(~over, F.col("weight")))).first()
        higher = (total - full) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return level, total


def _pull(size: str = "size") -> Column:
    return F.col(size) / (F.col(size) + F.col("mean_size"))


def balance(classes: DataFrame, sources: DataFrame, most_copies: int, tolerance: float = 1e-7, max_steps: int = 60) -> DataFrame:
    """``sources`` with the ``tilt`` at which their documents' rates meet ``target``.

    Newton steps on the dual, one for all sources at a time. A step that leaves the
    interval known to hold a source's solution is replaced by the interval's middle.
    """
    full = math.log(most_copies) * (1 + F.col("mean_size"))  # every document is taken most often
    state = (sources.withColumn("low", F.lit(None).cast("double")).withColumn("high", full)
             .withColumn("tilt", F.when(F.col("target") <= 0, F.lit(float("-inf")))
                         .when(F.col("target") >= F.col("room"), F.col("high")).otherwise(F.lit(0.0)))
             .withColumn("settled", (F.col("target") <= 0) | (F.col("target") >= F.col("room"))).checkpoint())
    for _ in range(max_steps):
        if not state.where("not settled").limit(1).count():
            break
        rate = F.exp(F.col("tilt") * _pull())
        words = F.col("docs") * F.col("size")
        sums = (classes.join(state.where("not settled").select("key", "tilt", "mean_size"), "key").groupBy("key")
                .agg(F.sum(words * F.least(rate, F.lit(float(most_copies)))).alias("words"),
                     F.sum(F.when(rate < most_copies, words * _pull() * rate)).alias("slope")))
        off = F.col("words") - F.col("target")
        newton = F.col("tilt") - off / F.col("slope")
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off >= 0, F.col("tilt")).otherwise(F.col("high"))
        inside = F.coalesce((newton < high) & (low.isNull() | (newton > low)), F.lit(False))
        near = F.abs(off) <= F.col("target") * tolerance
        step = (F.when(F.col("words").isNull() | near, F.col("tilt")).when(inside, newton)
                .otherwise((F.coalesce(low, high - 1) + high) / 2))
        state = (state.join(sums, "key", "left")
                 .select(*sources.columns, F.when(F.col("settled"), F.col("low")).otherwise(low).alias("low"),
                         F.when(F.col("settled"), F.col("high")).otherwise(high).alias("high"), step.alias("tilt"),
                         (F.col("settled") | F.coalesce(near, F.lit(True))).alias("settled")).checkpoint())
    return state.select(*sources.columns, "tilt")


def whole_copies(rates: np.ndarray, sizes: np.ndarray, draws: np.ndarray, most: int) -> np.ndarray:
    """Copies of each document whose words together are those that the rates promise.

    Each rate is rounded up with its fraction as chance. The words then missing or left
    over are made up by the longest documents that fit, first within the rate's own
    rounding, then within all allowed copies.
    """
    copies = np.floor(rates + draws).astype("int64")
    gap = float((rates - copies) @ sizes)
    order = np.lexsort((draws, -sizes))
    order = order[sizes[order] > 0]
    for lowest, highest in ((np.floor(rates), np.ceil(rates)), (np.zeros(len(rates)), np.full(len(rates), most))):
        for i in order:
            step = int(gap / sizes[i])
            if step:
                changed = int(min(max(copies[i] + step, lowest[i]), highest[i]))
                gap -= (changed - copies[i]) * int(sizes[i])
                copies[i] = changed
    return np.minimum(copies, most)


def mix_sources(docs: DataFrame, weights: DataFrame, most_copies: int = 3, seed: int = 7, cell_docs: int = CELL_DOCS) -> DataFrame:
    """How many words a mix takes from every document so that sources share all words by weight.

    ``weights`` has one row for each ``source`` (null is one) with its ``weight``. A source
    never gives more than ``most_copies`` times its own words; what it can't give, the
    others share. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``taken`` (words, repeats counted) and ``copies``. The same documents, weights
    and seed give the same mix.

    Null and empty texts have no words and are never taken, nor are sources without a
    weight. Repeated rows count each time; further columns are not read. An empty table
    gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # as the field of a struct, a null source equals itself in joins
    sized = docs.select("doc_id", F.struct("source").alias("key"), words.alias("size")).checkpoint()
    classes = sized.groupBy("key", "size").agg(F.count("*").alias("docs")).checkpoint()
    shares = weights.select(F.struct("source").alias("key"), F.col("weight").cast("double").alias("weight"))
    sources = (classes.groupBy("key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("source_docs"))
               .join(shares, "key", "left").fillna(0.0, "weight")
               .withColumn("room", F.when(F.col("weight") > 0, F.col("source_size") * most_copies).otherwise(0))
               .withColumn("mean_size", F.col("source_size") / F.col("source_docs")).checkpoint())
    level, _ = water_level(sources)
    sources = sources.withColumn("target", F.least(F.col("weight") * level, F.col("room").cast("double")))
    tilted = balance(classes.where("size > 0"), sources, most_copies)

    known = tilted.select("key", "source_size", "target", "mean_size", "tilt", F.ceil(F.col("source_docs") / cell_docs).alias("cells"))
    rate = F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * _pull()), F.lit(float(most_copies)))).otherwise(0.0)
    rated = (spread_join(sized, known, "key", "doc_id")
             .select("key", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("cells")).alias("cell"), "doc_id", "size", "source_size",
                     "target", rate.alias("rate"), F.coalesce(seeded_unit("doc_id", seed), F.lit(0.5)).alias("draw")))

    def settle(cell: pa.Table) -> pa.Table:
        sizes = cell["size"].to_numpy()
        copies = whole_copies(cell["rate"].to_numpy(), sizes, cell["draw"].to_numpy(), most_copies)
        return (cell.select(["doc_id", "size", "source_size", "target"])
                .append_column("taken", pa.array(copies * sizes)).append_column("copies", pa.array(copies)))

    key = docs.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("key", "cell").applyInArrow(
        settle, f"doc_id {key}, size long, source_size long, target double, taken long, copies long")
