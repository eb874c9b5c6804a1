"""Parquet stages, catalog tables and versioned stores.

Stages are handed between jobs as Parquet. Vectors never leave a job: stored tables
carry plain arrays so that any Parquet reader sees numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rareclass.schema import TXN_DDL
from rareclass.workspace import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet stage by its stored schema; raises ValueError if that isn't ``schema``."""
    df = spark.read.parquet(path)
    if schema:
        stored = [(f.name, f.dataType.simpleString()) for f in df.schema]
        wanted = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)]
        if stored != wanted:
            odd = sorted(set(stored) ^ set(wanted)) or "their order"
            raise ValueError(f"the columns stored in {path} are not the expected ones: {odd}")
    return df


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage as Parquet, replacing whatever the folder held."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Publish ``df`` as catalog table ``name`` stored at ``path``, replacing an earlier copy.

    The table is external (explicit location). An earlier copy may be known to the
    catalog or only present as files at ``path`` (after a new session with an empty
    catalog); in both cases the result is exactly one copy of ``df``.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")  # external table: files stay until overwritten below
    df.write.mode("overwrite").option("path", path).saveAsTable(name)


def read_transactions_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a folder of headed CSV transaction files with Spark's CSV source.

    With ``infer=False`` the declared schema binds fields by position, and the header
    names are checked against it (case ignored), so reordered columns fail the read.
    With ``infer=True`` Spark makes an extra pass to infer the column types.
    """
    reader = spark.read.option("header", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(TXN_DDL).option("enforceSchema", False).csv(path)
