"""What a merchant did just before each of its transactions.

Time is cut into blocks as long as the period looked back on. A transaction is an arrival
in its own block; in the next block it is there from the start and departs one period
after it happened. The arrivals minus the departures before a moment are the transactions
of the period before it, so one running total for each merchant and block answers every
transaction, and a busy merchant spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareclass.functions.missing import missing_to_null
from rareclass.schema import AMOUNT, KEY, TIME

COLUMNS = f"{KEY}, prior_count, prior_amount, seconds_since_last"


def merchant_velocity(df: DataFrame, seconds: int = 3600, merchant: str = "merchant_id",
                      key: str = KEY, time: str = TIME, amount: str = AMOUNT) -> DataFrame:
    """One row for each ``key``: what its merchant did in the ``seconds`` before.

    ``prior_count`` and ``prior_amount`` cover the transactions from ``seconds`` ago up to,
    but not including, this moment; ``seconds_since_last`` goes back to the latest earlier
    one, however long ago. Moments less than a microsecond apart are the same. Amounts are
    added as decimals with six places, so departures leave no rounding behind; missing
    ones are skipped. All three are null without a merchant or a time. Copies of a row
    count once.
    """
    rows = (df.select(key, F.col(merchant).alias("merchant"), missing_to_null(F.col(time)).alias("at"),
                      F.coalesce(missing_to_null(F.col(amount)).try_cast("decimal(24,6)"), F.lit(0).cast("decimal(24,6)")).alias("money"))
            .dropDuplicates([key]))
    placed = F.col("merchant").isNotNull() & F.col("at").isNotNull()
    known = rows.where(placed).withColumn("block", F.floor(F.col("at") / seconds))

    def event(block, at, sign: int, own: bool):
        return F.struct(block.alias("block"), at.alias("at"), F.lit(sign).alias("n"), (F.col("money") * sign).cast("decimal(24,6)").alias("money"),
                        F.when(F.lit(sign > 0), F.col("at")).alias("seen"), (F.col(key) if own else F.lit(None)).cast("bigint").alias(key),
                        F.lit(own).alias("own"))

    block, at = F.col("block"), F.col("at")
    events = known.select("merchant", F.inline(F.array(
        event(block, at, 1, True), event(block + 1, at, 1, False), event(block + 1, at + seconds, -1, False))))
    # the latest moment of the merchant's earlier blocks starts each block
    latest = known.groupBy("merchant", "block").agg(F.max("at").alias("latest"))
    before = F.lag("latest").over(Window.partitionBy("merchant").orderBy("block"))
    starts = (latest.withColumn("seen", before).where("seen is not null")
              .select("merchant", "block", F.col("seen").alias("at"), F.lit(0).alias("n"), F.lit(0).cast("decimal(24,6)").alias("money"),
                      "seen", F.lit(None).cast("bigint").alias(key), F.lit(False).alias("own")))

    earlier = "OVER (PARTITION BY merchant, block ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND 0.000001D PRECEDING)"
    counted = (events.unionByName(starts)
               .select(key, "own", "at", F.expr(f"sum(n) {earlier}").alias("n"), F.expr(f"sum(money) {earlier}").alias("money"),
                       F.expr(f"max(seen) {earlier}").alias("seen"))
               .where("own").select(key, F.coalesce("n", F.lit(0)).cast("bigint").alias("prior_count"),
                                    F.coalesce(F.col("money").cast("double"), F.lit(0.0)).alias("prior_amount"),
                                    (F.col("at") - F.col("seen")).alias("seconds_since_last")))
    nothing = rows.where(~placed).select(key, F.lit(None).cast("bigint").alias("prior_count"),
                                         F.lit(None).cast("double").alias("prior_amount"), F.lit(None).cast("double").alias("seconds_since_last"))
    return counted.unionByName(nothing)
