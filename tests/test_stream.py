"""The request stream: restarts neither lose nor repeat requests, and the answers equal batch scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rareclass.operators import models as MD
from rareclass.operators import requests as RQ
from rareclass.plans import forest
from rareclass.plans.common import model_input
from rareclass.streaming.monitor import read_counts, request_monitor_stream, start_request_monitor
from rareclass.streaming.requests import progress_dir, read_answers, score_request_stream, start_request_scoring
from tests.reference_parsing import request_error


def test_stream_restart_equals_batch(spark, sf001, scratch_dir):
    model = MD.fit_forest(model_input(spark, sf001), 5)
    model_path = os.path.join(scratch_dir, "model")
    MD.save_model(model, model_path)
    req = spark.read.parquet(os.path.join(sf001, "score_requests.parquet"))
    # deliver the requests as six files in row order, the last repeating some earlier requests
    ordered = req.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    src = os.path.join(scratch_dir, "incoming")
    bounds = [int(n * k / 5) for k in range(6)]
    ids = [r["_i"] for r in ordered.select("_i").orderBy("_i").collect()]
    for k in range(5):
        lo, hi = ids[bounds[k]], ids[bounds[k + 1] - 1]
        part = ordered.where(F.col("_i").between(lo, hi)).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part{k}"))
    req.limit(20).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "part5"))
    out, ck = os.path.join(scratch_dir, "answers"), os.path.join(scratch_dir, "ck")
    glob = os.path.join(src, "part*")

    q = start_request_scoring(spark, glob, model_path, out, ck, files_per_batch=1, available_now=False)
    # stop after the first micro-batches, then resume to the end
    import time

    deadline = time.time() + 60
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.5)
    q.stop()
    mid = read_answers(spark, out).count()
    q2 = start_request_scoring(spark, glob, model_path, out, ck, files_per_batch=1, available_now=True)
    q2.awaitTermination()
    got = read_answers(spark, out)
    assert 0 < mid <= got.count()
    assert got.count() == got.select("request_id").distinct().count() == req.select("request_id").distinct().count()
    batch = RQ.score_requests(MD.load_model(model_path), req)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_monitor_counts_after_restart(spark, sf001, scratch_dir):
    model_path, src = os.path.join(scratch_dir, "model"), os.path.join(scratch_dir, "incoming")
    MD.save_model(MD.fit_forest(model_input(spark, sf001), 5), model_path)
    requests = spark.read.parquet(os.path.join(sf001, "score_requests.parquet"))
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    requests.where("request_id % 3 = 0").coalesce(1).write.parquet(f"{src}/part0")
    start_request_monitor(spark, f"{src}/part*", model_path, out, ck, files_per_batch=1).awaitTermination()
    first = sum(r["requests"] for r in read_counts(spark, out).collect())
    # the rest, some requests again, and late ones come after a restart
    requests.where("request_id % 3 > 0 or request_id % 2 = 0").repartition(3).write.parquet(f"{src}/part1")
    start_request_monitor(spark, f"{src}/part*", model_path, out, ck, files_per_batch=1).awaitTermination()
    got = {r["hour"].strftime("%d %H"): tuple(r)[1:] for r in read_counts(spark, out).collect()}

    answers = {r["request_id"]: r["result"] for r in RQ.score_requests(MD.load_model(model_path), requests).collect()}
    wanted = {}
    for r in requests.dropDuplicates(["request_id"]).collect():
        counts = wanted.setdefault(r["sent_at"].strftime("%d %H"), [0, 0, 0])
        counts[0] += 1
        counts[1] += request_error(r["feature"])[0] is not None
        counts[2] += answers[r["request_id"]] == 1
    assert got == {h: tuple(c) for h, c in wanted.items()}
    assert 0 < first < len(answers)


def test_replaced_request_table_is_answered_anew(spark, sf001, scratch_dir):
    requests = spark.read.parquet(os.path.join(sf001, "score_requests.parquet"))
    spark.read.parquet(os.path.join(sf001, "card_txns.parquet")).write.parquet(f"{scratch_dir}/card_txns.parquet")
    for part in (0, 1):
        requests.where(f"request_id % 2 = {part}").write.mode("overwrite").parquet(f"{scratch_dir}/score_requests.parquet")
        wanted = {r[0] for r in spark.read.parquet(f"{scratch_dir}/score_requests.parquet").select("request_id").collect()}
        for _ in range(2):
            answered = [r[0] for r in score_request_stream(spark, scratch_dir).select("request_id").collect()]
            assert len(answered) == len(wanted) and set(answered) == wanted


@pytest.mark.parametrize("job, name", [(request_monitor_stream, "monitor"), (score_request_stream, "stream")])
def test_many_small_files_take_few_batches(spark, sf001, scratch_dir, job, name):
    MD.save_model(MD.fit_forest(model_input(spark, sf001), 2), forest.model_path(spark, scratch_dir))
    requests = spark.read.parquet(os.path.join(sf001, "score_requests.parquet"))
    requests.repartition(6).write.parquet(f"{scratch_dir}/score_requests.parquet")
    found = job(spark, scratch_dir)
    answered = sum(r["requests"] for r in found.collect()) if name == "monitor" else found.count()
    assert answered == requests.select("request_id").distinct().count()
    commits = os.listdir(f"{progress_dir(spark, scratch_dir, name)}/checkpoint/commits")
    assert [c for c in commits if c.isdigit()] == ["0"]
