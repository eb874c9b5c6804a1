"""Reading real CSV files strictly, also when one file is split between tasks."""

from __future__ import annotations

import os

import pytest

from rareclass.sources import feed

TYPES = [("id", "bigint"), ("name_code", "int"), ("Value", "double")]


@pytest.fixture()
def small_parts(spark):
    old = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for c, v in old.items():
        spark.conf.set(c, v)


def test_files_split_between_tasks(spark, scratch_dir, small_parts):
    # made-up files: one quoted with a byte-order mark and a repeated header, one with carriage returns
    quoted = '﻿"id","name_code","Value"\n' + "".join(f'"{i}", {i % 7} ,1e-0{i % 9}\n' for i in range(300))
    quoted += '"id","name_code","Value"\r\nid,name_code,Value\n\n5,NaN,NaN,extra\n9999999999,9999999999,.5'
    plain = "ID,NAME_CODE,VALUE\r\n" + "".join(f"{i},,\r\n" for i in range(1000, 1100)) + " \r\n7\rx,1,2\r\n"
    for name, text in (("a.csv", quoted), ("deep/b.csv", plain)):
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = feed.read_folder(spark, scratch_dir, TYPES)
    assert got.dtypes == TYPES
    wanted = [(i, i % 7, float(f"1e-0{i % 9}")) for i in range(300)] + [(i, None, None) for i in range(1000, 1100)]
    wanted += [(None, None, None), (5, None, None), (9999999999, None, 0.5), (None, 1, 2.0)]  # another file's header is a data line here
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


def test_other_header_fails(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "c.csv"), "w", encoding="utf-8") as f:
        f.write("id,Value,name_code\n1,2,3\n")
    with pytest.raises(ValueError, match="c.csv"):
        feed.read_folder(spark, scratch_dir, TYPES)
