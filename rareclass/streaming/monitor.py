"""Hourly counts of the scoring service, kept up to date while requests arrive.

Requests are scored as they come in and each one is counted once, in the hour it was sent.
Every micro-batch adds its counts to those of the batch before and stores the result under
its own number. A batch that is run again after a stop replaces its own result only, so a
restart neither loses nor repeats a request, and late requests still reach their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import requests as RQ
from rareclass.operators.models import load_model
from rareclass.sources import store
from rareclass.streaming.requests import arriving_requests, progress_dir, request_files, rocksdb_state

COUNTS = ["requests", "unscorable", "flagged"]
COUNTS_DDL = "hour timestamp, requests bigint, unscorable bigint, flagged bigint"


def hourly_counts(answers: DataFrame) -> DataFrame:
    """Requests, those that couldn't be scored and those predicted to be class 1, by clock hour (UTC) of ``sent_at``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return answers.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error").isNotNull()).alias("unscorable"),
        F.count_if(F.col("result") == 1).alias("flagged"))


def start_request_monitor(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the monitor over the request files in ``source``; returns the running ``StreamingQuery``."""
    requests = arriving_requests(spark, source, files_per_batch)
    answers = RQ.score_parsed(load_model(model_path), RQ.parse_requests(requests, keep=["request_id", "sent_at"]), keep=["request_id", "sent_at"])

    def add_counts(batch: DataFrame, number: int) -> None:
        counts, before = hourly_counts(batch), f"{output}/{number - 1:012d}"
        if store.path_exists(batch.sparkSession, before):
            counts = counts.unionByName(batch.sparkSession.read.schema(COUNTS_DDL).parquet(before))
        totals = counts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
        totals.coalesce(1).write.mode("overwrite").parquet(f"{output}/{number:012d}")  # one row for each hour

    writer = answers.dropDuplicates(["request_id"]).writeStream.foreachBatch(add_counts).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts up to the latest finished batch."""
    newest = store.newest_written(spark, output)
    return spark.read.schema(COUNTS_DDL).parquet(newest) if newest else spark.createDataFrame([], COUNTS_DDL)


def request_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the request table's files until caught up; return the hourly counts."""
    from rareclass.plans.forest import ensure_tuned_model

    base = progress_dir(spark, data_dir, "monitor")
    query = start_request_monitor(spark, request_files(data_dir), ensure_tuned_model(spark, data_dir), f"{base}/hours", f"{base}/checkpoint")
    query.awaitTermination()
    return read_counts(spark, f"{base}/hours")
