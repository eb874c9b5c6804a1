"""Jobs on delivered CSV files: schema inference, declared reads, validation and the merge
of new transactions into the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.operators import profile as PR
from rareclass.operators.prepare import complete_condition, drop_incomplete, with_flag
from rareclass.plans.common import FEED, history
from rareclass.schema import KEY, TXN_COLUMNS, TXN_DDL, TXN_TYPES
from rareclass.sources import feed as FD
from rareclass.sources import store
from rareclass.sources.tables import read_table, write_stage
from rareclass.workspace import job_dir


# Quarantine rules in SQL: fields are split on commas after dropping a trailing carriage
# return, then stripped of spaces and one pair of double quotes.
_STRIP_SQL = "trim(regexp_replace(trim(x), '^\"(.*)\"$', '\\1'))"
_WHOLE_SQL = "regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL"
_DEC_SQL = ("regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            "AND isfinite(TRY_CAST({v} AS DOUBLE))")
QUARANTINE_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM feed_lines),
h AS (SELECT file_name, regexp_replace(text, '^' || chr(65279), '') AS header FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, l.line,
             list_transform(string_split(l.text, ','), lambda x: {_STRIP_SQL}) AS f
      FROM l LEFT JOIN h ON l.file_name = h.file_name
      WHERE l.line_no <> 1 AND trim(l.text) <> ''
        AND NOT coalesce(regexp_replace(l.text, '^' || chr(65279), '') = h.header, false)),
r AS (SELECT file_name, line_no, line,
        CASE WHEN len(f) <> 33 THEN 'field_count'
             WHEN f[1] = '' THEN 'missing_txn_id'
             WHEN NOT coalesce({_WHOLE_SQL.format(v="f[1]")}, false)
               OR NOT (f[2] = '' OR coalesce({_WHOLE_SQL.format(v="f[2]")}, false))
               OR NOT list_bool_and(list_transform(f[3:32], lambda x: x = '' OR coalesce({_DEC_SQL.format(v="x")}, false)))
               OR f[33] NOT IN ('', '0', '1') THEN 'bad_value' END AS reason
      FROM d)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""


_DATA_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM feed_lines),
h AS (SELECT file_name, regexp_replace(text, '^' || chr(65279), '') AS header FROM l WHERE line_no = 1),
d AS (SELECT list_transform(string_split(l.text, ','), lambda x: {_STRIP_SQL}) AS f
      FROM l LEFT JOIN h ON l.file_name = h.file_name
      WHERE l.line_no <> 1 AND trim(l.text) <> ''
        AND NOT coalesce(regexp_replace(l.text, '^' || chr(65279), '') = h.header, false))
"""


def _typed_sql(i: int, name: str, type_: str) -> str:
    v = f"f[{i + 1}]"
    if type_ == "double":
        pattern, cast = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    else:
        pattern, cast = "[+-]?[0-9]+", "INTEGER" if type_ == "int" else "BIGINT"
    return f"CASE WHEN regexp_full_match({v}, '{pattern}') THEN TRY_CAST({v} AS {cast}) END AS {name}"


DECLARED_ROWS_SQL = (_DATA_LINES_SQL + "SELECT "
                     + ", ".join(_typed_sql(i, c, t) for i, (c, t) in enumerate(TXN_TYPES)) + " FROM d")
LABELLED_ROWS_SQL = f"SELECT *, Class = 1 AS Fraud FROM ({DECLARED_ROWS_SQL})"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names from the first file's header and the narrowest type fitting every value."""
    return FD.infer_types(feed_lines(spark, data_dir))


def csv_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line under the declared 33-column schema, after checking every header."""
    return FD.read_declared(feed_lines(spark, data_dir))


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery as real CSV files to a folder, then read that folder under the declared schema."""
    folder = job_dir(spark, data_dir, "feed", "files")
    FD.write_files(feed_lines(spark, data_dir), folder)
    return FD.read_folder(spark, folder)


def explore_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, profile them, and store every parsed row with its Fraud flag.

    Stores under the job folder: row counts and column statistics before and after
    dropping incomplete rows, the per-class rollup of V1..V28, and the labelled table
    (replaced on every run, so a rerun gives the same table).
    """
    rows = FD.read_declared(feed_lines(spark, data_dir))
    out = job_dir(spark, data_dir, "explore")
    labelled = with_flag(rows)
    write_stage(labelled, f"{out}/labelled")
    stored = spark.read.parquet(f"{out}/labelled")
    complete = drop_incomplete(stored.drop("Fraud"))
    write_stage(PR.describe(stored.drop("Fraud")).withColumn("rows", F.lit("all"))
                .unionByName(PR.describe(complete).withColumn("rows", F.lit("complete"))), f"{out}/profile")
    write_stage(stored.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(complete_condition(stored.drop("Fraud"))).alias("complete_rows")),
                f"{out}/row_counts")
    write_stage(PR.class_rollup(stored), f"{out}/class_rollup")
    return stored


def feed_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that fail the 33-column layout, with a reason, written to a quarantine table."""
    checked = FD.validated(feed_lines(spark, data_dir))
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    path = job_dir(spark, data_dir, "feed", "quarantine")
    write_stage(bad, path)
    return spark.read.parquet(path)


def first_deliveries(valid: DataFrame) -> DataFrame:
    """Each transaction once: of several valid lines, the one with the smallest file name and line number."""
    others = [c for c in TXN_COLUMNS if c != KEY]
    return (valid.groupBy(KEY).agg(F.min(F.struct("file_name", "line_no", *others)).alias("r"))
            .select(KEY, *[F.col(f"r.{c}").alias(c) for c in others]))


def merge_feed(spark: SparkSession, base: DataFrame, lines: DataFrame, store_root: str,
               quarantine_path: str | None = None) -> DataFrame:
    """Add valid feed rows whose txn_id is new to the history ``base``; return the merged history.

    The store keeps only what deliveries added, one part for each, so no merge writes old
    rows again. Of several valid lines with one txn_id, the smallest (file_name, line_no)
    wins. Nothing is written when no txn_id is new, so a rerun with the same files changes
    nothing. An added row gives way once ``base`` itself holds its txn_id.
    """
    hist = base.select(*TXN_COLUMNS)
    checked = FD.validated(lines)
    if quarantine_path:
        write_stage(checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
                    quarantine_path)
    valid = checked.where(F.col("reason").isNull())
    first = first_deliveries(valid)

    def unknown(rows: DataFrame, known: DataFrame) -> DataFrame:
        # only the few ids that both sides hold leave the large one
        shared = known.select(KEY).join(rows.select(KEY), KEY, "left_semi").distinct()
        return rows.join(shared, KEY, "left_anti").select(*TXN_COLUMNS)

    new = unknown(unknown(first, store.read_parts(spark, store_root, TXN_DDL)), hist).cache()
    try:
        if new.count():
            store.commit_part(spark, store_root, new)
    finally:
        new.unpersist()
    return hist.unionByName(unknown(store.read_parts(spark, store_root, TXN_DDL), hist))


def feed_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled history after merging the delivered files' valid, new transactions."""
    root = job_dir(spark, data_dir, "feed", "added")
    return merge_feed(spark, history(spark, data_dir), feed_lines(spark, data_dir), root,
                      job_dir(spark, data_dir, "feed", "quarantine"))
