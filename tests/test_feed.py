"""Feed jobs against plain-Python readings of the CSV rules, on the test tables and hand-made lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rareclass.plans import feed
from rareclass.sources import feed as FD
from tests import reference_parsing as R
from tests.helpers import assert_same_rows

FOLDERS = ["sf0001", "sf001", "odd"]


def _lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "feed_lines.parquet")).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder", FOLDERS)
def test_declared_read_matches_rules(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = [R.declared_row(f) for _, _, _, f in R.data_lines(_lines(d))]
    got = [tuple(r) for r in feed.csv_scan_declared(spark, d).collect()]
    assert_same_rows(got, want, rel=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explore_and_label_adds_flag(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = feed.explore_and_label(spark, d).collect()
    want = [R.declared_row(f) + ((None if R.declared_row(f)[-1] is None else R.declared_row(f)[-1] == 1),)
            for _, _, _, f in R.data_lines(_lines(d))]
    assert_same_rows([tuple(r) for r in rows], want, rel=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_types_match_rules(spark, request, folder):
    d = request.getfixturevalue(folder)
    lines = _lines(d)
    first = min(f for f, _, _ in lines)
    header = [l for f, n, l in lines if f == first and n == 1][0]
    names = [n.strip('"') for n in R.split_line(header.removeprefix(R.BOM))]
    data = [f for _, _, _, f in R.data_lines(lines)]
    want = []
    for i, name in enumerate(names):
        vals = [f[i] for f in data if i < len(f) and f[i] != ""]
        if all(R.typed(v, "int") is not None for v in vals):
            t = "int"
        elif all(R.typed(v, "bigint") is not None for v in vals):
            t = "bigint"
        elif all(R.DECIMAL.match(v) for v in vals):
            t = "double"
        else:
            t = "string"
        want.append((i + 1, name, t))
    got = [tuple(r) for r in feed.csv_scan_inferred(spark, d).orderBy("position").collect()]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_rules(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = [(f, n, R.reason(fl), l) for f, n, l, fl in R.data_lines(_lines(d)) if R.reason(fl)]
    got = [tuple(r) for r in feed.feed_validate_quarantine(spark, d).collect()]
    assert_same_rows(got, want, rel=0)


def test_merge_adds_each_new_transaction_once_and_reruns_add_nothing(spark, sf001, scratch_dir):
    hist = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    lines = spark.read.parquet(os.path.join(sf001, "feed_lines.parquet"))
    root = os.path.join(scratch_dir, "history")
    first = feed.merge_feed(spark, hist, lines, root).collect()
    # brute force: valid lines, first (file_name, line_no) per txn_id, ids not in history
    known = {r["txn_id"] for r in hist.select("txn_id").collect()}
    best = {}
    for f, n, l, fl in sorted(R.data_lines(_lines(sf001))):
        if R.reason(fl) is None:
            row = R.declared_row(fl)
            if row[0] not in known and row[0] not in best:
                best[row[0]] = row
    want = [tuple(r) for r in hist.collect()] + list(best.values())
    assert_same_rows([tuple(r) for r in first], want, rel=0)
    again = feed.merge_feed(spark, hist, lines, root).collect()
    assert len(again) == len(first)
    from rareclass.sources.store import committed_parts

    parts = committed_parts(spark, root)
    assert len(parts) == 1 and spark.read.parquet(*parts).count() == len(best)
    # the history gets a new row, and one that a delivery had added before
    late = spark.createDataFrame([(-5, *list(best.values())[0][1:]), list(best.values())[1]], hist.schema)
    grown = feed.merge_feed(spark, hist.union(late), lines, root).collect()
    assert len(grown) == len(first) + 1 and -5 in {r["txn_id"] for r in grown}
    assert committed_parts(spark, root) == parts


def test_only_one_carriage_return_ends_a_line(spark):
    # made-up lines: a carriage return inside a line, and two at its end
    names = ",".join(f'"{c}"' for c, _ in R.TXN_TYPES)
    good = ["1", "2", *["0.5"] * 30, "0"]
    inside = [*good[:5], "0.5\r", *good[6:]]
    rows = [("a.csv", 1, names), ("a.csv", 2, ",".join(good) + "\r"), ("a.csv", 3, ",".join(inside)),
            ("a.csv", 4, ",".join(good) + "\r\r")]
    checked = FD.validated(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    assert {r["line_no"]: r["reason"] is None for r in checked} == {2: True, 3: False, 4: False}


def test_parquet_with_other_columns_is_refused(spark, sf0001, scratch_dir):
    from rareclass.plans.prepare import parquet_scan

    spark.read.parquet(os.path.join(sf0001, "card_txns.parquet")).drop("V5").write.parquet(f"{scratch_dir}/card_txns.parquet")
    with pytest.raises(ValueError, match="V5"):
        parquet_scan(spark, scratch_dir)


def test_header_mismatch_fails(spark):
    # made-up delivery whose header swaps two columns
    names = [c for c, _ in R.TXN_TYPES]
    swapped = names[:]
    swapped[1], swapped[2] = swapped[2], swapped[1]
    rows = [("a.csv", 1, ",".join(f'"{n}"' for n in swapped)), ("a.csv", 2, ",".join(["1"] * 33))]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    with pytest.raises(ValueError, match="header"):
        FD.read_declared(df)


def test_header_case_and_bom_are_ignored(spark):
    names = [c.upper() for c, _ in R.TXN_TYPES]
    rows = [("a.csv", 1, R.BOM + ",".join(f'"{n}"' for n in names) + "\r"),
            ("a.csv", 2, R.BOM + ",".join(f'"{n}"' for n in names) + "\r"),  # repeated header, not data
            ("a.csv", 3, ""), ("a.csv", 4, " 7 ,," + ",".join(['"1e-05"'] * 30) + ',"1"\r'),
            ("a.csv", 5, "8,9")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = FD.read_declared(df).collect()
    assert len(got) == 2
    a = got[0].asDict() if got[0]["txn_id"] == 7 else got[1].asDict()
    assert a["merchant_id"] is None and a["Time"] == 1e-05 and a["Class"] == 1
