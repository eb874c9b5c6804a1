"""Inputs shared by the jobs: the labelled history and its standard split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators.prepare import model_rows
from rareclass.operators.split import SPLIT_SEED, stratified_split
from rareclass.sources.tables import read_table

HISTORY = "card_txns"
FEED = "feed_lines"
REQUESTS = "score_requests"
RUNS = "run_requests"

def sql_present(x: str) -> str:
    """SQL for "x is neither null nor NaN".

    Written with isfinite/isinf because some engines prune ``NOT isnan(x)`` from a
    Parquet scan using min/max statistics, which ignore NaN.
    """
    return f"(isfinite({x}) OR isinf({x}))"


# The seeded draw behind every train/test split, as SQL over a table with txn_id.
SPLIT_DRAW_SQL = "('0x' || substr(md5('12345:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction history (card_txns)."""
    return read_table(spark, data_dir, HISTORY)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows a model can use: label 0 or 1 and the 13 features present."""
    return model_rows(history(spark, data_dir))


def split_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with ``split``: each class drawn 0.7 train / 0.3 test on txn_id (seed 12345)."""
    return stratified_split(model_input(spark, data_dir), 0.7, SPLIT_SEED)


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parts = split_model_input(spark, data_dir)
    return (parts.where(F.col("split") == "train").drop("split"),
            parts.where(F.col("split") == "test").drop("split"))
