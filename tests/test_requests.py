"""Request parsing and scoring against the plain-Python reading of the request rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rareclass.operators import requests as RQ
from rareclass.operators.tuning import tree_count
from rareclass.plans import requests as jobs
from rareclass.schema import SELECTED_FEATURES
from tests import reference_parsing as R
from tests.helpers import assert_same_rows

FOLDERS = ["sf0001", "sf001", "odd"]


def _requests(d):
    return pq.read_table(os.path.join(d, "score_requests.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_matches_rules(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for r in _requests(d):
        err, vals = R.request_error(r["feature"])
        want.append((r["request_id"], *(vals or [None] * 13), err))
    got = [(r["request_id"], *[r[c] for c in SELECTED_FEATURES], r["error"])
           for r in jobs.parse_requests(spark, d).collect()]
    assert_same_rows(got, want, rel=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_summary_counts_distinct_requests(spark, request, folder):
    d = request.getfixturevalue(folder)
    per_id = {}
    for r in _requests(d):
        per_id[r["request_id"]] = R.request_error(r["feature"])[0] or "ok"
    counts = {}
    for v in per_id.values():
        counts[v] = counts.get(v, 0) + 1
    want = [(k, v, v / len(per_id)) for k, v in counts.items()]
    got = [tuple(r) for r in jobs.request_error_summary(spark, d).collect()]
    assert_same_rows(got, want)


def test_hand_made_requests(spark):
    # made-up payloads covering each parse outcome
    good = ",".join(["0.5"] * 13)
    rows = [(1, good), (2, good + ",junk"), (3, ",".join(["0.5"] * 12)), (4, ""), (5, None),
            (6, "nan," + ",".join(["1"] * 12)), (7, " +1 , .5 ,1e-05," + ",".join(["2"] * 10)),
            (8, "1_0," + ",".join(["1"] * 12)), (9, "1d," + ",".join(["1"] * 12)),
            (10, "\u22121," + ",".join(["1"] * 12)), (11, "1e400," + ",".join(["1"] * 12))]
    df = spark.createDataFrame(rows, "request_id bigint, feature string")
    got = {r["request_id"]: r["error"] for r in RQ.parse_requests(df).collect()}
    assert got == {1: None, 2: None, 3: "too_few_fields", 4: "too_few_fields", 5: "null_request",
                   6: "bad_number", 7: None, 8: "bad_number", 9: "bad_number", 10: "bad_number", 11: "bad_number"}


def test_tree_count_matches_python_int(spark):
    # made-up command-line arguments
    args = ["5", " 20 ", "0", "-5", "ten", "", None, "10.0", "3e1", "\uff12\uff10", "1_0", "1__0", "_1", "+7",
            "\u0661\u0662", "99999999999", "\t8\n"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(args)], "i int, a string")
    got = {r["i"]: r["n"] for r in df.select("i", tree_count("a").alias("n")).collect()}
    assert got == {i: R.tree_count(a) for i, a in enumerate(args)}
