"""Helpers for large steps: joins in which one key may hold a large part of the rows, and results kept on the way."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.workspace import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below the session's shared folder and read from there.

    Like a checkpoint it survives lost executors and ends the lineage, but its columns are compressed.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_join(rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner", slices: int = 32) -> DataFrame:
    """Join on ``on`` with the rows of each key dealt over ``slices`` tasks.

    The side of a row is a hash of ``spread_by``; every row of ``lookup``, which has one
    row for each key, is repeated once for each slice.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(slices)).cast("int"))
    repeated = lookup.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(repeated, [on, "_slice"], how).drop("_slice")
