"""Tree-count tuning by holdout and logged forest experiments.

The holdout split is a seeded draw on the record key (not ``rand()``), so the fit and
validation rows are the same under any partitioning; candidates are scored by exact
validation AUPR. Candidate fits are independent Spark jobs and can run concurrently.
"""

from __future__ import annotations

import sys
import unicodedata
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.operators.metrics import area_values
from rareclass.operators.models import DEFAULT_FOREST_SEED, fit_laid_out, forest_rows, score
from rareclass.operators.split import random_split
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES

TREE_GRID = (5, 10, 20, 30)
HOLDOUT_SEED = 54321


def holdout_grid_search(train: DataFrame, grid: Sequence[int] = TREE_GRID, train_ratio: float = 0.75,
                        seed: int = HOLDOUT_SEED, forest_seed: int = DEFAULT_FOREST_SEED,
                        key: str = KEY, label: str = LABEL, parallelism: int = 4):
    """Fit one forest per tree count on ``train_ratio`` of ``train`` and score it by exact
    AUPR on the rest. Returns (rows, best_num_trees) with rows of
    (num_trees, validation_aupr, is_best); the first maximum wins. Fails when the
    validation part holds no positive or no negative row.
    """
    parts = random_split(train.select(key, label, *SELECTED_FEATURES), train_ratio, seed, key, sides=("fit", "validation")).cache()
    try:
        fit_rows = parts.where(F.col("split") == "fit").drop("split")
        val_rows = parts.where(F.col("split") == "validation").drop("split")
        vc = val_rows.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
        if not vc["p"] or not vc["n"]:
            raise ValueError(f"validation part has {vc['p']} positives and {vc['n']} negatives; cannot rank candidates")

        with forest_rows(fit_rows, key=key, label=label) as laid_out, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            def run(n: int) -> float:
                model = fit_laid_out(laid_out, num_trees=n, seed=forest_seed, label=label)
                return area_values(score(model, val_rows), "probability", label)[1]

            metrics = list(pool.map(run, grid))
    finally:
        parts.unpersist()
    best_i = max(range(len(grid)), key=lambda i: (metrics[i], -i))
    rows = [(int(n), float(m), i == best_i) for i, (n, m) in enumerate(zip(grid, metrics))]
    return rows, int(grid[best_i])


@lru_cache(maxsize=1)
def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, from the Unicode database."""
    src = "".join(ch for ch in map(chr, range(sys.maxunicode + 1))
                  if unicodedata.category(ch) == "Nd" and not "0" <= ch <= "9")
    return src, "".join(str(unicodedata.digit(ch)) for ch in src)


def tree_count(arg) -> Column:
    """A command-line tree count as int: the trimmed text must be an optionally signed whole
    number (any Unicode decimal digits, single underscores between digits) of at least 1;
    anything else gives null. Built-in expressions only."""
    src, ascii_ = _unicode_digits()
    a = F.col(arg) if isinstance(arg, str) else arg
    t = F.translate(F.regexp_replace(a, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", ""), src, ascii_)
    n = F.when(t.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$"), F.regexp_replace(t, "_", "").try_cast("int"))
    return F.when(n >= 1, n)


def run_experiments(spark, runs: DataFrame, train: DataFrame, test: DataFrame,
                    default_seed: int = DEFAULT_FOREST_SEED, key: str = KEY, label: str = LABEL,
                    parallelism: int = 4, done: dict | None = None) -> DataFrame:
    """Fit and test one forest per distinct (num_trees, seed) among valid runs.

    ``runs`` has run_id, num_trees_arg and seed. Returns run_id, num_trees, seed_used,
    status ('ok' or 'bad_num_trees'), auroc, aupr. ``done`` maps (num_trees, seed) to
    known (auroc, aupr) so a rerun does not refit.
    """
    parsed = runs.select("run_id", tree_count("num_trees_arg").alias("num_trees"),
                         F.coalesce(F.col("seed"), F.lit(default_seed)).cast("bigint").alias("seed_used"))
    # the run table is a list of requested experiments, one fit each: small by nature
    configs = sorted({(r["num_trees"], r["seed_used"]) for r in
                      parsed.where(F.col("num_trees").isNotNull()).select("num_trees", "seed_used").distinct().collect()})
    known = dict(done or {})
    todo = [c for c in configs if c not in known]

    if todo:
        with forest_rows(train, key=key, label=label) as laid_out, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            def run(cfg):
                n, s = cfg
                return cfg, area_values(score(fit_laid_out(laid_out, num_trees=n, seed=s, label=label), test), "probability", label)

            for cfg, res in pool.map(run, todo):
                known[cfg] = res
    metrics = spark.createDataFrame([(int(n), int(s), a, b) for (n, s), (a, b) in known.items()],
                                    "num_trees int, seed_used bigint, auroc double, aupr double")
    out = parsed.join(F.broadcast(metrics), ["num_trees", "seed_used"], "left")
    return out.select("run_id", "num_trees", "seed_used",
                      F.when(F.col("num_trees").isNull(), "bad_num_trees").otherwise("ok").alias("status"),
                      "auroc", "aupr")
