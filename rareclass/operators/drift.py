"""How far new values have drifted from the values a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.missing import missing_to_null
from rareclass.operators.ranking import order_statistics


def _values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), missing_to_null(F.col(c).cast("double")).alias("value")) for c in features]))
    return df.select(stack).where("value is not null")


def population_stability(history: DataFrame, recent: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """``feature``, ``history_n``, ``request_n`` and ``psi``, the population stability index of ``recent``.

    The bins hold about equally many values of the history: edge k is the smallest value
    with at least k/``bins`` of the history's values up to it, and a value's bin is the
    number of edges below it. Half a value is added to every bin, so that empty ones count.
    Missing values are skipped; without values on one side the index is null.
    """
    spark = history.sparkSession
    old, new = _values(history, features).cache(), _values(recent, features)
    try:
        sizes, ranked = order_statistics(old, ["feature"], "value", lambda n: {-(-k * n // bins) - 1 for k in range(1, bins)})
        edges = {r["feature"]: [ranked[(r["feature"],), -(-k * r["_n"] // bins) - 1] for k in range(1, bins)] for r in sizes}
        table = F.broadcast(spark.createDataFrame([(f, edges.get(f, [])) for f in features], "feature string, edges array<double>"))
        both = old.withColumn("side", F.lit("h")).unionByName(new.withColumn("side", F.lit("r"))).join(table, "feature")
        place = F.size(F.filter("edges", lambda e: e < F.col("value")))
        counts = {(r["feature"], r["bin"]): r for r in both.groupBy("feature", place.alias("bin")).agg(
            F.count_if(F.col("side") == "h").alias("h"), F.count_if(F.col("side") == "r").alias("r")).collect()}  # features x bins
    finally:
        old.unpersist()
    cells = spark.createDataFrame([(i, f, b, *((c["h"], c["r"]) if (c := counts.get((f, b))) else (0, 0)))
                                   for i, f in enumerate(features) for b in range(bins)], "i int, feature string, bin int, h bigint, r bigint")
    totals = cells.groupBy("feature").agg(F.sum("h").alias("history_n"), F.sum("r").alias("request_n"))
    share = {s: (F.col(s) + 0.5) / (F.col(n) + bins / 2) for s, n in (("h", "history_n"), ("r", "request_n"))}
    term = (share["r"] - share["h"]) * F.ln(share["r"] / share["h"])
    return (cells.join(F.broadcast(totals), "feature").groupBy("feature", "history_n", "request_n").agg(F.sum(term).alias("psi"))
            .withColumn("psi", F.when((F.col("history_n") > 0) & (F.col("request_n") > 0), F.col("psi"))))
