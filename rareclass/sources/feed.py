"""Delivered CSV transaction files, received as a table of lines.

A delivery is a set of headed CSV files; here each physical line is a row
(file_name, line_no, line). Parsing happens with built-in expressions on that table,
so the work spreads over all lines of all files and the exact rules below hold (Spark's
CSV reader, by contrast, reads ``NaN`` and ``1d`` as numbers and treats repeated
header lines as data):

* a file's first line is its header; lines equal to it, ignoring a leading byte-order
  mark and a trailing carriage return, and blank lines are not data;
* data lines drop a trailing carriage return and are split on commas; each field is
  stripped of surrounding spaces and one pair of double quotes;
* fields bind by position to the declared columns; missing trailing fields are null
  and extra ones ignored; an empty field, or one that is not a number of its column's
  type, is null.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.numbers import DECIMAL_PATTERN, WHOLE_PATTERN, parse_decimal, parse_whole, strip_field
from rareclass.schema import TXN_COLUMNS, TXN_TYPES

_BOM = "\ufeff"  # byte-order mark
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), strip_field)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, its header text (no BOM, no CR) and header field names."""
    first = lines.where(F.col("line_no") == 1)
    htext = F.regexp_replace(_text(F.col("line")), f"^{_BOM}", "")
    return first.select("file_name", htext.alias("header_text"), _fields(htext).alias("header_names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines: file_name, line_no, line, text (no CR) and fields (stripped).

    Repeated header lines are those that equal their file's header; the join is on file
    name and text together, so the lines of a large file spread over many tasks.
    """
    hdr = headers(lines).select("file_name", "header_text")
    text = _text(F.col("line"))
    cmp = F.regexp_replace(text, f"^{_BOM}", "")
    return (lines.where((F.col("line_no") != 1) & (F.trim(text) != ""))
            .withColumn("header_text", cmp).join(hdr, ["file_name", "header_text"], "left_anti")
            .select("file_name", "line_no", "line", text.alias("text"), _fields(text).alias("fields")))


def _typed(field: Column, type_: str) -> Column:
    if type_ == "double":
        return parse_decimal(field)
    return parse_whole(field, type_)


def typed_rows(data: DataFrame, types: Sequence[tuple[str, str]] = TXN_TYPES, keep: Sequence[str] = ()) -> DataFrame:
    """Bind fields by position to the declared columns, nulling anything that does not parse."""
    return data.select(*keep, *[_typed(F.get(F.col("fields"), i), t).alias(c) for i, (c, t) in enumerate(types)])


def check_headers(lines: DataFrame, names: Sequence[str] = TXN_COLUMNS) -> None:
    """Fail when any file's header names differ from ``names`` (in order, case ignored)."""
    expected = F.array(*[F.lit(n.lower()) for n in names])
    got = F.transform(F.col("header_names"), lambda x: F.lower(x))
    bad = headers(lines).where(~(got == expected)).select("file_name", "header_text").limit(5).collect()
    if bad:
        shown = "; ".join(f"{r['file_name']}: {r['header_text'][:200]}" for r in bad)
        raise ValueError(f"header does not match the declared columns {list(names)}: {shown}")


def read_declared(lines: DataFrame, types: Sequence[tuple[str, str]] = TXN_TYPES) -> DataFrame:
    """Rows of the delivered files under the declared schema, after checking every header."""
    check_headers(lines, [c for c, _ in types])
    return typed_rows(data_lines(lines), types)


def infer_types(lines: DataFrame) -> DataFrame:
    """position, name, type per header column of the first file.

    A column's type is the narrowest of int (whole numbers within 32 bits), bigint
    (within 64 bits), double (decimal numbers, exponent allowed) and string, over every
    non-empty value of every data line; a column without values is string. One pass over all lines, aggregated per column
    position after unpivoting the fields.
    """
    first = (headers(lines).orderBy("file_name").limit(1).select("header_names").first())
    if first is None:
        return lines.sparkSession.createDataFrame([], "position int, name string, type string")
    names = [n.strip('"') for n in first["header_names"]]
    data = data_lines(lines).select(F.posexplode(F.slice("fields", 1, len(names))).alias("pos", "v"))
    v = F.col("v")
    whole = v.rlike(WHOLE_PATTERN)
    as_long = v.try_cast("bigint")
    present = v != ""
    counts = {r["pos"]: r for r in data.where(present).groupBy("pos").agg(
        F.count_if(~F.coalesce(whole & as_long.between(INT32_MIN, INT32_MAX), F.lit(False))).alias("not_int"),
        F.count_if(~(whole & as_long.isNotNull())).alias("not_bigint"),
        F.count_if(~v.rlike(DECIMAL_PATTERN)).alias("not_double")).collect()}  # one row per column
    out = []
    for i, n in enumerate(names):
        c = counts.get(i)
        t = ("string" if c is None else "int" if c["not_int"] == 0 else "bigint" if c["not_bigint"] == 0
             else "double" if c["not_double"] == 0 else "string")
        out.append((i + 1, n, t))
    return lines.sparkSession.createDataFrame(out, "position int, name string, type string")


def validation_reason(types: Sequence[tuple[str, str]] = TXN_TYPES) -> Column:
    """Why a data line fails the transaction layout, or null when it passes.

    'field_count' when it has not exactly one field per column; else 'missing_txn_id'
    when the first field is empty; else 'bad_value' when the id is not a whole number,
    merchant_id is neither empty nor whole, a double is neither empty nor a finite
    decimal, or the label is not empty, 0 or 1.

    The per-field checks run as one higher-order function over the fields array, so the
    expression stays small however many columns the layout has (the optimizer copies a
    filter's expression into every place it pushes it).
    """
    kinds = ["id" if i == 0 else "label" if c == "Class" else "double" if t == "double" else t
             for i, (c, t) in enumerate(types)]

    def field_ok(v: Column, kind: Column) -> Column:
        empty = v == ""
        whole = lambda tp: v.rlike(WHOLE_PATTERN) & v.try_cast(tp).isNotNull()
        dbl = v.try_cast("double")
        return (F.when(kind == "id", whole("bigint"))
                .when(kind == "double", empty | (v.rlike(DECIMAL_PATTERN) & ~F.isnan(dbl) & (F.abs(dbl) < F.lit(float("inf")))))
                .when(kind == "label", empty | v.isin("0", "1"))
                .when(kind == "int", empty | whole("int"))
                .otherwise(empty | whole("bigint")))

    f = F.col("fields")
    oks = F.zip_with(f, F.array(*[F.lit(k) for k in kinds]), field_ok)
    bad = F.exists(oks, lambda x: ~F.coalesce(x, F.lit(False)))
    return (F.when(F.size(f) != len(types), F.lit("field_count"))
            .when(F.get(f, 0) == "", F.lit("missing_txn_id"))
            .when(bad, F.lit("bad_value")))


def validated(lines: DataFrame, types: Sequence[tuple[str, str]] = TXN_TYPES) -> DataFrame:
    """Data lines with ``reason`` (null when valid) and the typed columns."""
    data = data_lines(lines)
    return data.select("file_name", "line_no", "line", validation_reason(types).alias("reason"),
                       *[_typed(F.get(F.col("fields"), i), t).alias(c) for i, (c, t) in enumerate(types)])


def write_files(lines: DataFrame, folder: str) -> None:
    """Write delivered lines back as files: one for each file name, its lines in order, each ended by a line feed."""
    (lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("overwrite").partitionBy("file_name").text(folder))


def read_folder(spark: SparkSession, folder: str, types: Sequence[tuple[str, str]] = TXN_TYPES) -> DataFrame:
    """The data lines of all CSV files below ``folder`` under the declared columns, by the rules above.

    Only a line feed ends a line. Files are read in parts by many tasks; a file's header is
    the first line of the part that begins at its first byte. Since every header must name
    the declared columns (case ignored, else ValueError), only lines that do so are compared
    with their file's header, and data lines are never shuffled.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    text = F.regexp_replace(_text(F.col("value")), f"^{_BOM}", "")
    lines = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("begin"),
                       F.col("value"), text.alias("text"))
    heads = (lines.withColumn("place", F.monotonically_increasing_id()).where("begin = 0")
             .groupBy("file_name").agg(F.min_by("text", "place").alias("text")).checkpoint())
    expected = F.array(*[F.lit(c.lower()) for c, _ in types])

    def names_columns(column: Column) -> Column:
        return F.transform(_fields(column), F.lower) == expected

    odd = heads.where(~names_columns(F.col("text"))).limit(5).collect()
    if odd:
        raise ValueError("headers do not match the declared columns: " + "; ".join(f"{r['file_name']}: {r['text'][:200]}" for r in odd))
    like_header = F.lower("text").contains(types[0][0].lower()) & names_columns(F.col("text"))
    data = (lines.where(~like_header & (F.trim(_text(F.col("value"))) != "")).select("value")
            .unionByName(lines.where(like_header).join(heads, ["file_name", "text"], "left_anti").select("value")))
    return typed_rows(data.select(_fields(_text(F.col("value"))).alias("fields")), types)
