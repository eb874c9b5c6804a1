"""Score requests as files arrive, as a restartable stream.

The stream reads request files (Parquet) from a folder, parses and scores each request
with a model loaded once at start, drops copies of requests it has already answered
(streaming deduplication on request_id), and appends the answers to a Parquet folder.
Only ids and answers are shuffled, never the requests' text. The ids seen are kept in
RocksDB, on the executors' disks rather than in their memory. The checkpoint records
progress and state, so a stopped stream resumes without losing or repeating a request. The
stream is stateless apart from deduplication: no watermark drops late requests.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rareclass.operators import requests as RQ
from rareclass.operators.models import load_model
from rareclass.plans.common import REQUESTS
from rareclass.schema import REQUEST_DDL
from rareclass.sources.store import content_mark
from rareclass.workspace import job_dir, table_path

BATCH_BYTES = 256 * 1024 * 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def arriving_requests(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request files in ``source`` as a stream, in batches of about ``BATCH_BYTES`` unless ``files_per_batch`` is given.

    Every batch opens and commits all of the stream's state, so the number of batches
    goes by the size of what has arrived and not by how many files it came in.
    """
    reader = spark.readStream.schema(REQUEST_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source)


def request_files(data_dir: str) -> str:
    """The request table as a stream source: a glob that names one Parquet file or a folder of them."""
    return table_path(data_dir, REQUESTS)[: -len(".parquet")] + "[.]parquet"


def progress_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for a stream's progress over the request table as it stands; a replaced table gets a new one."""
    return job_dir(spark, data_dir, name, content_mark(spark, table_path(data_dir, REQUESTS)))


def start_request_scoring(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          dedupe_watermark: str | None = None):
    """Start the scoring stream; returns the running ``StreamingQuery``.

    With ``available_now`` the query processes what is in ``source`` and stops.
    ``dedupe_watermark`` (e.g. "2 days") bounds the deduplication state by ``sent_at``;
    requests older than the watermark are then dropped, so it is off by default.
    """
    model = load_model(model_path)  # once per stream, not per request
    parsed = RQ.parse_requests(arriving_requests(spark, source, files_per_batch), keep=["request_id", "sent_at"])
    answers = RQ.score_parsed(model, parsed, keep=["request_id", "sent_at"])
    if dedupe_watermark:
        answers = answers.withWatermark("sent_at", dedupe_watermark).dropDuplicatesWithinWatermark(["request_id"])
    else:
        answers = answers.drop("sent_at").dropDuplicates(["request_id"])
    answers = answers.select("request_id", "result", "error")
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """The answers written so far (request_id, result, error)."""
    return spark.read.schema("request_id bigint, result double, error string").parquet(output)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream over the request table's files until caught up; return all answers.

    Progress and answers live in the job folder, so running it again resumes where it
    stopped and adds nothing for requests already answered.
    """
    from rareclass.plans.forest import ensure_tuned_model

    base = progress_dir(spark, data_dir, "stream")
    q = start_request_scoring(spark, request_files(data_dir), ensure_tuned_model(spark, data_dir),
                              f"{base}/answers", f"{base}/checkpoint")
    q.awaitTermination()
    return read_answers(spark, f"{base}/answers")
