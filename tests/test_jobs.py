"""Job-level laws: CSV round trips, experiment logs, class counts, previews and unions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rareclass.operators import prepare as P
from rareclass.operators import profile as PR
from rareclass.plans import forest, prepare
from rareclass.schema import TXN_COLUMNS
from rareclass.sources.tables import read_transactions_csv
from tests import reference_parsing as R


def test_csv_copy_round_trip(spark, sf001, scratch_dir):
    hist = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    path = os.path.join(scratch_dir, "csv")
    hist.write.option("header", True).csv(path)
    declared = read_transactions_csv(spark, path)
    assert declared.columns == TXN_COLUMNS
    assert declared.exceptAll(hist).count() == 0 and hist.exceptAll(declared).count() == 0
    inferred = read_transactions_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["txn_id"] in ("bigint", "long") and dict(inferred.dtypes)["V1"] == "double"


def test_csv_reordered_header_fails(spark, sf001, scratch_dir):
    hist = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    path = os.path.join(scratch_dir, "csv")
    hist.select("merchant_id", "txn_id", *TXN_COLUMNS[2:]).write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_transactions_csv(spark, path).collect()


def test_experiment_runs_and_log_are_idempotent(spark, sf001):
    runs = forest.forest_experiment_runs(spark, sf001).collect()
    reqs = pq.read_table(os.path.join(sf001, "run_requests.parquet")).to_pylist()
    assert len(runs) == len(reqs)
    by_id = {r["run_id"]: r for r in runs}
    for q in reqs:
        n = R.tree_count(q["num_trees_arg"])
        r = by_id[q["run_id"]]
        assert r["num_trees"] == n and r["status"] == ("ok" if n else "bad_num_trees")
        assert (r["auroc"] is None) == (n is None)
    same = {}
    for r in runs:
        if r["status"] == "ok":
            same.setdefault((r["num_trees"], r["seed_used"]), set()).add((r["auroc"], r["aupr"]))
    assert all(len(v) == 1 for v in same.values())
    log1 = forest.experiment_log(spark, sf001).collect()
    log2 = forest.experiment_log(spark, sf001).collect()
    assert len(log1) == len(log2) == 2 * sum(1 for r in runs if r["status"] == "ok")
    assert len({(r["run_id"], r["metric"]) for r in log2}) == len(log2)


def test_class_counts_share(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,), (2,)], "Class int")
    got = {r["Class"]: (r["rows"], r["positive_share"]) for r in PR.class_counts(df).collect()}
    assert got == {0: (2, 1 / 3), 1: (1, 1 / 3), None: (1, 1 / 3), 2: (1, 1 / 3)}
    none = spark.createDataFrame([(None,), (5,)], "Class int")
    assert all(r["positive_share"] is None for r in PR.class_counts(none).collect())


def test_preview_shorter_table(spark):
    df = spark.createDataFrame([(2, 5.0), (1, None), (3, 1.0)], "txn_id bigint, Time double")
    got = [(r["position"], r["txn_id"]) for r in P.preview_rows(df, 5).collect()]
    assert sorted(got) == [(1, 1), (2, 3), (3, 2)]


def test_union_law(spark, sf001):
    h = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    assert prepare.union_all(spark, sf001).count() == h.where(F.col("Class").isin(0, 1)).count()


def test_splits_ignore_partitioning(spark, sf001):
    from rareclass.operators.split import exact_stratified_split, stratified_split

    h = spark.read.parquet(os.path.join(sf001, "card_txns.parquet")).select("txn_id", "Class")
    for fn in (stratified_split, exact_stratified_split):
        a = fn(h.repartition(3)).select("txn_id", "Class", "split")
        b = fn(h.repartition(13)).select("txn_id", "Class", "split")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_split_counts(spark, sf001):
    from rareclass.operators.split import exact_stratified_split

    h = spark.read.parquet(os.path.join(sf001, "card_txns.parquet")).select("txn_id", "Class")
    got = exact_stratified_split(h).where("split = 'train'").groupBy("Class").agg(F.count_distinct("txn_id").alias("t"))
    d = h.where(F.col("Class").isin(0, 1)).groupBy("Class").agg(F.count_distinct("txn_id").alias("d"))
    for r in got.join(d, "Class").collect():
        assert r["t"] == int(r["d"] * 7 // 10 + (1 if (r["d"] * 7) % 10 >= 5 else 0))


def test_keyless_split_keeps_copies_together(spark):
    from rareclass.operators.split import random_split

    rows = [(float(i % 17), i % 2) for i in range(400)] * 2  # every row delivered twice
    df = spark.createDataFrame(rows, "x double, Class int")
    a = random_split(df.repartition(3), key=None).collect()
    b = random_split(df.repartition(9), key=None).collect()
    sides = {}
    for r in a:
        sides.setdefault((r["x"], r["Class"]), set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
