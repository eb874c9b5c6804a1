"""Distributed running totals, row numbers and exact order statistics.

A window ordered over a whole table runs in a single task. Instead the table is range
partitioned and sorted by Spark (``orderBy``), checkpointed so that every later read
sees the same partitions, and each row's running total is its partition's offset (the
totals of all earlier partitions, a table with one row per partition) plus the running
total inside its partition. Every step is a shuffle or a map over balanced partitions,
and only per-partition or per-group totals are ever small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

_PID = "_rt_pid"
_IDX = "_rt_idx"
_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stable_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted across partitions and checkpointed to the shared folder.

    The checkpoint fixes the partition boundaries chosen by the range partitioner, so
    partition ids and in-partition positions are the same in every later read.
    """
    return df.orderBy(*order).checkpoint(eager=True)


def running_totals(df: DataFrame, order: Sequence, sum_cols: Sequence[str],
                   group_cols: Sequence[str] = (), prefix: str = "cum_", totals: bool = False) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over rows up to and including this one.

    Rows are taken in ``group_cols`` (ascending) then ``order``; totals restart in each
    group. Rows that tie on the order get consecutive, arbitrary places, so callers
    aggregate ties first when ties must share a total. With ``totals`` each row also
    gets ``tot_<c>``, the sum of ``c`` over its group (or the whole table), taken from
    the same per-partition sums at no extra pass.
    """
    groups = [F.col(g).asc_nulls_first() for g in group_cols]
    ordered = _stable_sorted(df, groups + [_as_col(o) for o in order])
    base = ordered.select("*", F.spark_partition_id().alias(_PID),
                          F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias(_IDX))

    # totals of each partition, and of all partitions before it (one row per partition)
    per_part = base.groupBy(_PID).agg(*[F.sum(c).alias(f"_p_{c}") for c in sum_cols])
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_part.select(_PID, *[F.coalesce(F.sum(f"_p_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                      for c in sum_cols],
                              *[F.sum(f"_p_{c}").over(everything).alias(f"_t_{c}") for c in sum_cols])

    inside = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = base.join(F.broadcast(offsets), _PID)
    out = out.select("*", *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{prefix}{c}") for c in sum_cols])
    tot = [F.col(f"_t_{c}").alias(f"tot_{c}") for c in sum_cols] if totals else []

    if group_cols:
        # subtract what all earlier groups contributed (one row per group, from the stored sort)
        g_tot = ordered.groupBy(*group_cols).agg(*[F.sum(c).alias(f"_g_{c}") for c in sum_cols])
        g_win = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
        g_off = g_tot.select(*[F.col(g).alias(f"_gk_{i}") for i, g in enumerate(group_cols)],
                             *[F.coalesce(F.sum(f"_g_{c}").over(g_win), F.lit(0)).alias(f"_go_{c}") for c in sum_cols],
                             *[F.col(f"_g_{c}").alias(f"_gt_{c}") for c in sum_cols])
        cond = [F.col(g).eqNullSafe(F.col(f"_gk_{i}")) for i, g in enumerate(group_cols)]
        out = out.join(F.broadcast(g_off), cond)
        tot = [F.col(f"_gt_{c}").alias(f"tot_{c}") for c in sum_cols] if totals else []
        return out.select(*df.columns,
                          *[(F.col(f"{prefix}{c}") - F.col(f"_go_{c}")).alias(f"{prefix}{c}") for c in sum_cols], *tot)
    return out.select(*df.columns, *[f"{prefix}{c}" for c in sum_cols], *tot)


def number_rows(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without a single-task window."""
    ordered = _stable_sorted(df, [_as_col(o) for o in order])
    base = ordered.select("*", F.spark_partition_id().alias(_PID),
                          F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias(_IDX))
    per_part = base.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    out = base.join(F.broadcast(offsets), _PID)
    return out.select((F.col("_off") + F.col(_IDX) + 1).cast("bigint").alias(name), *df.columns)


def order_statistics(long: DataFrame, group_cols: Sequence[str], value: str, ranks: Callable[[int], Iterable[int]],
                     accuracy: int = 10000, grid: int = 1000, final_rows: int = 100_000) -> tuple[list, dict]:
    """Exact values at given ranks (from 0) of the sorted ``value`` per group, by selection.

    ``ranks`` names the ranks wanted of a group of n values. Each needed order
    statistic is narrowed to a bracket of values. One pass sketches every open bracket
    with ``percentile_approx`` on a grid of ``grid`` fractions (rank error at most
    1 / ``accuracy``), which gives each target a candidate sub-bracket about ``grid``
    times narrower; a second pass counts exactly how many values fall below and inside
    each candidate. Once a bracket holds at most ``final_rows`` values, its distinct
    values are counted and ranked in one small window partition per bracket. Targets
    that share a bracket share the work, so no row is read more than once per pass
    while brackets coincide; no pass sorts or shuffles a whole column, and a value held
    by a third of all rows is one counted row.

    ``long`` must hold no null or NaN values. Returns one row per group with its number of
    values ``_n``, and the values by (group values, rank).
    """
    spark = long.sparkSession
    gcols = list(group_cols)
    fracs = [j / grid for j in range(grid + 1)]
    v = F.col(value)

    def rows_in(brackets: dict) -> DataFrame:
        """(value, _bid) for rows inside each bracket; ``brackets`` maps (group, lo, hi) to an id."""
        schema = StructType([*[long.schema[g] for g in gcols], StructField("_bid", IntegerType()),
                             StructField("_lo", DoubleType()), StructField("_hi", DoubleType())])
        t = F.broadcast(spark.createDataFrame([(*g, b, lo, hi) for (g, lo, hi), b in brackets.items()], schema))
        inside = ((F.col("_lo").isNull() | (v >= F.col("_lo"))) & (F.col("_hi").isNull() | (v <= F.col("_hi"))))
        return long.join(t, [long[g].eqNullSafe(t[g]) for g in gcols]).where(inside).select(value, "_bid")

    def bracket_ids(ts) -> dict:
        ids: dict = {}
        for t in ts:
            t["bid"] = ids.setdefault((t["g"], t["lo"], t["hi"]), len(ids))
        return ids

    # one target per needed order statistic: (group, rank); brackets start unbounded
    sizes = long.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n")).collect()  # one row per group
    targets = []
    for row in sizes:
        n = int(row["_n"])
        for r in sorted(set(ranks(n))):
            targets.append(dict(g=tuple(row[c] for c in gcols), r=int(r), lo=None, hi=None, below=0, inside=n, done=None))

    while True:
        active = [t for t in targets if t["done"] is None and t["inside"] > final_rows]
        if not active:
            break
        ids = bracket_ids(active)
        sketch = {r["_bid"]: r["_grid"] for r in rows_in(ids).groupBy("_bid").agg(
            F.percentile_approx(v, fracs, accuracy).alias("_grid")).collect()}
        for t in active:
            g, m, rho = sketch[t["bid"]], t["inside"], t["r"] - t["below"]
            err = m / accuracy
            j_lo, j_hi = math.floor((rho - err) * grid / m) - 1, math.ceil((rho + err) * grid / m) + 1
            t["cand"] = (g[j_lo] if j_lo >= 0 else t["lo"], g[j_hi] if j_hi <= grid else t["hi"])
        # exact counts below each candidate boundary, one aggregate per bracket
        bounds = {}
        for t in active:
            bounds.setdefault(t["bid"], set()).update(x for x in t["cand"] if x is not None)
        width = max([len(b) for b in bounds.values()] + [1])
        bt = spark.createDataFrame([(b, sorted(bounds.get(b, ())) + [None] * (width - len(bounds.get(b, ()))))
                                    for b in ids.values()],
                                   StructType([StructField("_bid", IntegerType()), StructField("_bounds", ArrayType(DoubleType()))]))
        joined = rows_in(ids).join(F.broadcast(bt), "_bid")
        aggs = [F.count(F.lit(1)).alias("_all")]
        for k in range(width):
            aggs += [F.count_if(v < F.col("_bounds")[k]).alias(f"_lt{k}"), F.count_if(v <= F.col("_bounds")[k]).alias(f"_le{k}")]
        counts = {r["_bid"]: r for r in joined.groupBy("_bid").agg(*aggs).collect()}
        order = {b: sorted(x) for b, x in bounds.items()}
        progressed = False
        for t in active:
            c, ob = counts[t["bid"]], order.get(t["bid"], [])
            clo, chi = t["cand"]
            lt = int(c[f"_lt{ob.index(clo)}"]) if clo is not None else 0
            le = int(c[f"_le{ob.index(chi)}"]) if chi is not None else int(c["_all"])
            nb, ni = t["below"] + lt, le - lt
            if nb <= t["r"] < nb + ni and ni < t["inside"]:
                t["lo"], t["hi"], t["below"], t["inside"] = clo, chi, nb, ni
                progressed = True
                if clo is not None and clo == chi:
                    t["done"] = clo  # every value left in the bracket is this one
            else:
                t["inside"] = -1  # no progress: rank the current bracket directly
        if not progressed:
            break

    # rank the distinct values of each remaining bracket
    rest = [t for t in targets if t["done"] is None]
    if rest:
        ids = bracket_ids(rest)
        want = spark.createDataFrame([(i, t["bid"], t["r"] - t["below"]) for i, t in enumerate(rest)],
                                     "_tid int, _bid int, _rho bigint")
        counted = rows_in(ids).groupBy("_bid", value).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy("_bid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counted.withColumn("_cum", F.sum("_c").over(w)).join(F.broadcast(want), "_bid")
        picked = {r["_tid"]: r["_v"] for r in ranked.where(F.col("_cum") > F.col("_rho"))
                  .groupBy("_tid").agg(F.min(value).alias("_v")).collect()}
        for i, t in enumerate(rest):
            t["done"] = picked[i]

    return sizes, {(t["g"], t["r"]): t["done"] for t in targets}


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], value: str, qs: Sequence[float],
                    accuracy: int = 10000, grid: int = 1000, final_rows: int = 100_000) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group (see ``order_statistics``).

    For quantile q of n values the position is q * (n - 1) in the sorted values (from 0),
    interpolated between the two order statistics around it. Output: group columns, ``q``,
    ``quantile``.
    """
    def around(n: int) -> set[int]:
        return {f(q * (n - 1)) for q in qs for f in (math.floor, math.ceil)}

    spark, gcols = long.sparkSession, list(group_cols)
    sizes, stat = order_statistics(long, group_cols, value, around, accuracy, grid, final_rows)
    out = []
    for row in sizes:
        g, n = tuple(row[c] for c in gcols), int(row["_n"])
        for q in qs:
            pos = q * (n - 1)
            lo, hi = stat[(g, math.floor(pos))], stat[(g, math.ceil(pos))]
            out.append((*g, float(q), lo + (pos - math.floor(pos)) * (hi - lo)))
    schema = StructType([*[long.schema[g] for g in gcols], StructField("q", DoubleType()),
                         StructField("quantile", DoubleType())])
    return spark.createDataFrame(out, schema)
