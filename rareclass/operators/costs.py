"""Choosing the score above which flagging transactions loses the least money.

Every flagged transaction costs a fixed amount to look into; every fraud that isn't
flagged costs its own amount. Money is added as decimals, so equal costs are equal
whatever the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.operators.ranking import running_totals
from rareclass.schema import AMOUNT, LABEL

MONEY = "decimal(24,6)"


def _lost(label: str, amount: str) -> Column:
    return F.when(F.col(label) == 1, F.col(amount).try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def cheapest_threshold(scored: DataFrame, flag_cost: int, score: str = "probability", label: str = LABEL, amount: str = AMOUNT) -> float | None:
    """The score t for which flagging every row with ``score`` >= t costs least; None if flagging nothing does.

    Running totals from the highest score down give the cost at every distinct score. Ties
    go to the highest.
    """
    by_score = scored.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum(_lost(label, amount)).alias("lost"))
    totals = running_totals(by_score, [F.col(score).desc()], ["n", "lost"], totals=True)
    saved = F.col("cum_lost") - F.col("cum_n") * flag_cost
    best = totals.select(score, saved.alias("saved")).orderBy(F.col("saved").desc(), F.col(score).desc()).first()
    return best[score] if best and best["saved"] > 0 else None


def threshold_costs(scored: DataFrame, threshold: float | None, flag_cost: int, by: str = "split", score: str = "probability",
                    label: str = LABEL, amount: str = AMOUNT) -> DataFrame:
    """``by``, threshold, flagged, missed, cost, cost_at_half and cost_unflagged for every value of ``by``."""
    flagged = F.lit(False) if threshold is None else F.col(score) >= threshold
    lost = _lost(label, amount)

    def cost(flag: Column) -> Column:
        return F.sum(F.when(flag, F.lit(flag_cost).cast(MONEY)).otherwise(lost)).cast("double")

    return scored.groupBy(by).agg(
        F.lit(threshold).cast("double").alias("threshold"), F.count_if(flagged).alias("flagged"),
        F.count_if(~flagged & (F.col(label) == 1)).alias("missed"), cost(flagged).alias("cost"),
        cost(F.col(score) > 0.5).alias("cost_at_half"), F.sum(lost).cast("double").alias("cost_unflagged"))
