"""How far the area under the precision-recall curve would move on other samples of the same size.

Records are drawn with replacement, as many as there are, and each resample gives an area
of its own. Records are numbered and cut into blocks. How many draws fall to a block follows
from halving the blocks again and again with seeded binomial draws, so each block finds its own
share without the others. Only scores that some positive has are steps of the curve: other
records are added up between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.operators.ranking import number_rows, running_totals
from rareclass.schema import KEY, LABEL

BLOCK_RECORDS = 2048
SLICE_RESAMPLES = 64


def block_draws(block: int, records: int, resamples: int, seed: int, size: int = BLOCK_RECORDS) -> np.ndarray:
    """How often each record of a block is drawn, one row for each resample of all ``records``."""
    low, high = 0, math.ceil(records / size)
    draws = np.full(resamples, records)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) * size / (min(high * size, records) - low * size)
        first = np.random.default_rng([seed, low, high]).binomial(draws, share)
        if block < middle:
            draws, high = first, middle
        else:
            draws, low = draws - first, middle
    inside = min(size, records - low * size)
    return np.random.default_rng([seed, low]).multinomial(draws, np.full(inside, 1 / inside))


def _steps(rows: DataFrame, score: str, label: str) -> DataFrame:
    """``score`` and its ``step`` from the highest score down: an even one if a positive has it, else odd and shared."""
    counts = rows.groupBy(score).agg(F.max(label).cast("long").alias("hit"))
    ranked = running_totals(counts, [F.col(score).desc()], ["hit"])
    return ranked.select(score, (2 * F.col("cum_hit") + 1 - F.col("hit")).alias(f"{score}_step"))


def _resample(scores: Sequence[str], label: str, records: int, resamples: int, seed: int):
    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        """Drawn positives and negatives of a block at each step; resample 0 takes every record once."""
        block, place = divmod(rows["place"].to_numpy() - 1, BLOCK_RECORDS)
        drawn = block_draws(int(block[0]), records, resamples, seed)
        drawn = np.vstack([np.ones_like(drawn[:1]), drawn])[:, place] * rows["copies"].to_numpy()
        positive, found = rows[label].to_numpy() == 1, []
        for score in scores:
            steps, at = np.unique(rows[f"{score}_step"].to_numpy(), return_inverse=True)
            order = np.argsort(at, kind="stable")
            starts = np.searchsorted(at[order], np.arange(len(steps)))
            p, n = (np.add.reduceat((drawn * kind)[:, order], starts, axis=1).T for kind in (positive, ~positive))
            for i in range(0, resamples + 1, SLICE_RESAMPLES):
                found.append(pd.DataFrame({"model": score, "first": i, "step": steps, "p": list(p[:, i:i + SLICE_RESAMPLES]),
                                           "n": list(n[:, i:i + SLICE_RESAMPLES])}))
        return pd.concat(found)

    return resample


def _areas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Areas of each model and slice of resamples, from rows sorted by model, slice and step."""
    def precision(tp, fp, otherwise):
        return np.divide(tp, tp + fp, out=np.array(otherwise, dtype=float), where=tp + fp > 0)

    def step_done():
        nonlocal tp, fp, area
        after = precision(tp + p, fp + n, np.zeros(len(p)))
        area = area + p * (after + precision(tp, fp, after)) / 2
        tp, fp = tp + p, fp + n

    def slice_done() -> pd.DataFrame:
        some = np.flatnonzero(tp)
        return pd.DataFrame({"model": at[0], "resample": at[1] + some, "aupr": area[some] / tp[some]})

    at = step = None
    for batch in batches:
        for model, first, now, more_p, more_n in batch[["model", "first", "step", "p", "n"]].itertuples(index=False):
            if at == (model, first) and step == now:
                p, n = p + more_p, n + more_n
                continue
            if at:
                step_done()
            if at != (model, first):
                if at:
                    yield slice_done()
                at, tp, fp, area = (model, first), 0 * more_p, 0 * more_n, np.zeros(len(more_p))
            step, p, n = now, more_p, more_n
    if at:
        step_done()
        yield slice_done()


def resampled_aupr(rows: DataFrame, scores: Sequence[str], resamples: int = 1000, seed: int = 61, key: str = KEY,
                   label: str = LABEL) -> DataFrame:
    """``model`` (a column of ``scores``), ``resample`` and its exact trapezoid ``aupr``.

    Resample 0 is ``rows`` as they are. All models share the resamples. Copies of a record
    are drawn together; rows that share a key but differ are records of their own. Resamples
    without a positive have no row. Labels are 0 or 1, and no score is null or NaN.
    """
    records = rows.groupBy(key, label, *scores).agg(F.count("*").alias("copies"))
    numbered = number_rows(records, [F.col(c) for c in (key, label, *scores)], "place").checkpoint()
    placed = numbered
    for score in scores:
        placed = placed.join(_steps(numbered, score, label), score)
    drawn = (placed.groupBy(F.floor((F.col("place") - 1) / BLOCK_RECORDS))
             .applyInPandas(_resample(scores, label, numbered.count(), resamples, seed),
                            "model string, first int, step long, p array<long>, n array<long>"))
    return (drawn.repartition("model", "first").sortWithinPartitions("model", "first", "step")
            .mapInPandas(_areas, "model string, resample int, aupr double"))
