"""Jobs that read, reshape, split and store the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import prepare as P
from rareclass.operators import split as S
from rareclass.operators.profile import describe
from rareclass.plans.common import SPLIT_DRAW_SQL, history, sql_present
from rareclass.schema import KEY, LABEL, SELECTED_FEATURES, TIME, TXN_COLUMNS, TXN_DDL
from rareclass.sources.tables import read_parquet, write_stage
from rareclass.workspace import job_dir

_SEL = ", ".join(SELECTED_FEATURES)
_ALL = ", ".join(TXN_COLUMNS)
_SEL_COMPLETE = " AND ".join(sql_present(c) for c in SELECTED_FEATURES)

PROJECTED_COLUMNS_SQL = f"SELECT txn_id, Time, {_SEL}, Class FROM card_txns"
FLAGGED_ROWS_SQL = f"SELECT {_ALL}, Class = 1 AS Fraud FROM card_txns"
COMPLETE_ROWS_SQL = ("SELECT * FROM card_txns WHERE "
                     + " AND ".join(f"{c} IS NOT NULL" if c in ("txn_id", "merchant_id", "Class") else sql_present(c)
                                    for c in TXN_COLUMNS))
FRAUD_ROWS_SQL = "SELECT * FROM card_txns WHERE Class = 1"
BOTH_CLASSES_SQL = "SELECT * FROM card_txns WHERE Class = 0 UNION ALL SELECT * FROM card_txns WHERE Class = 1"
STORED_ROWS_SQL = "SELECT * FROM card_txns"
TIME_ORDER_SQL = ("SELECT row_number() OVER (ORDER BY Time ASC NULLS FIRST, txn_id) AS position, txn_id, Time, Class "
                  "FROM card_txns")
FIRST_ROWS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY Time ASC NULLS FIRST, txn_id) AS INTEGER) AS position, * "
                  "FROM card_txns ORDER BY Time ASC NULLS FIRST, txn_id LIMIT 5")
RANDOM_SIDES_SQL = ("SELECT txn_id, Class, CASE WHEN ('0x' || substr(md5('12345:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT"
                    " / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split FROM card_txns")
STRATIFIED_SIDES_SQL = RANDOM_SIDES_SQL + " WHERE Class IN (0, 1)"
EXACT_SIDES_SQL = """
WITH k AS (SELECT DISTINCT Class, txn_id FROM card_txns WHERE Class IN (0, 1)),
r AS (SELECT Class, txn_id,
        row_number() OVER (PARTITION BY Class ORDER BY ('0x' || substr(md5('12345:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT, txn_id) AS rk,
        count(*) OVER (PARTITION BY Class) AS d FROM k)
SELECT t.txn_id, t.Class, CASE WHEN r.rk <= floor(r.d * 0.7 + 0.5) THEN 'train' ELSE 'test' END AS split
FROM card_txns t JOIN r ON t.Class = r.Class AND t.txn_id = r.txn_id
"""
SPLIT_BALANCE_SQL = f"""
SELECT split, Class, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT txn_id) AS BIGINT) AS txns
FROM ({STRATIFIED_SIDES_SQL}) s GROUP BY split, Class
"""
SPLIT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT CASE WHEN {SPLIT_DRAW_SQL} < 0.7 THEN 'train' ELSE 'test' END AS split, "
    f"CAST({c} AS DOUBLE) AS x FROM card_txns WHERE Class IN (0, 1)) GROUP BY split"
    for c in ("V1", "Class"))
COMPLETE_FEATURE_ROWS_SQL = (f"SELECT txn_id, Class, [{_SEL}]::DOUBLE[] AS features FROM card_txns WHERE {_SEL_COMPLETE}")
FEATURE_TABLE_SQL = (f"SELECT txn_id, Time, {_SEL}, Class, [{_SEL}]::DOUBLE[] AS Features FROM card_txns "
                     f"WHERE {_SEL_COMPLETE}")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, time, the 13 selected features and the label, for every row."""
    return P.project_columns(history(spark, data_dir))


def label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a boolean Fraud flag (Class = 1; null label gives null)."""
    return P.with_flag(history(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no null in any column and no NaN in any double column."""
    return P.drop_incomplete(history(spark, data_dir))


def filter_by_class(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Rows of class ``k`` (fraud by default)."""
    return P.filter_by_class(history(spark, data_dir), k)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genuine and the fraud subsets recombined by name, every repeat kept."""
    h = history(spark, data_dir)
    return P.union_classes([P.filter_by_class(h, 0), P.filter_by_class(h, 1)])


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table as stored, checked against the declared 33-column schema."""
    from rareclass.workspace import table_path

    return read_parquet(spark, table_path(data_dir, "card_txns"), TXN_DDL)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with its Fraud flag to the labelled stage (replacing it), read it back."""
    path = job_dir(spark, data_dir, "stages", "labelled")
    write_stage(P.with_flag(history(spark, data_dir)), path)
    return spark.read.parquet(path)


def feature_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store complete rows' time, features, label and their 13-value array; read it back."""
    rows = P.drop_incomplete(history(spark, data_dir), SELECTED_FEATURES)
    table = P.features_array(rows.select(KEY, TIME, *SELECTED_FEATURES, LABEL), output="Features")
    path = job_dir(spark, data_dir, "stages", "features")
    write_stage(table, path)
    return spark.read.parquet(path)


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by time (missing first) then id, numbered from 1."""
    return P.order_rows(history(spark, data_dir), columns=[KEY, TIME, LABEL]).select("position", KEY, TIME, LABEL)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in time order, numbered."""
    return P.preview_rows(history(spark, data_dir), n)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id, Class and the 13 features packed in order, for complete rows."""
    rows = P.drop_incomplete(history(spark, data_dir), SELECTED_FEATURES)
    packed = P.assemble(rows.select(KEY, LABEL, *SELECTED_FEATURES))
    return packed.select(KEY, LABEL, P.vector_as_array("features").alias("features"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's side of a 0.7 / 0.3 split seeded 12345 on txn_id."""
    return S.random_split(history(spark, data_dir).select(KEY, LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's side, every class split 0.7 / 0.3 on the seeded txn_id draw."""
    return S.stratified_split(history(spark, data_dir).select(KEY, LABEL))


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly round(0.7 d) of each class's d distinct txn_ids in train, by seeded order."""
    return S.exact_stratified_split(history(spark, data_dir).select(KEY, LABEL)).select(KEY, LABEL, "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct transactions per side and class of the stratified split."""
    sides = S.stratified_split(history(spark, data_dir).select(KEY, LABEL))
    return sides.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("txns"))


def split_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, min, max of V1 and Class on each side of the stratified split."""
    sides = S.stratified_split(history(spark, data_dir).select(KEY, "V1", LABEL))
    return describe(sides, ["V1", LABEL], by=["split"])
