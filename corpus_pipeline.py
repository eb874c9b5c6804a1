"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names each step and its function (spark, docs, data_dir). A step gets what the
one before it kept, written as Parquet and read again; all but the last return the columns
of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rareclass.llm import jobs
from rareclass.workspace import shared_dir, table_path

STAGES = [
    ("toxicity", jobs.keep_civil),
    ("simhash", jobs.keep_one_of_each_group),
    ("passages", jobs.drop_repeated_passages),
    ("benchmarks", jobs.keep_free_of_benchmarks),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result.

    The steps' tables go to a new folder below the session's shared checkpoint folder.
    """
    work = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (name, stage) in enumerate(STAGES):
        path = f"{work}/{i}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
