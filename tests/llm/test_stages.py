"""Each stage of the corpus pipeline on made-up rows with repeated rows, nulls and clashing column names."""

from __future__ import annotations

import random

import pytest

from rareclass.llm import jobs, quality

SCHEMA = "doc_id long, text string, kept string, row int, known int, label int, doc string, n_chars int"


def text_of(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: text_of(i) for i in range(8)}
    texts[5] = texts[2]
    texts[6] = f"{text_of(100)} {texts[3]} {text_of(101)}"
    rows = [(i, t, f"k{i}", i, i, 0, "d", len(t)) for i, t in texts.items()]
    rows += [rows[1], (None, texts[4], "k", 0, 0, 0, "d", 1), (None, text_of(50), "none", 0, 0, 0, "d", 1)]
    rows += [rows[-1], (20, None, "k20", 0, 0, 0, "d", None), (21, "", "k21", 0, 0, 0, "d", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_one_document_of_each_group_stays(spark, docs):
    got = jobs.keep_one_of_each_group(spark, docs, "")
    assert got.schema == docs.schema
    assert sorted(r["kept"] for r in got.collect()) == sorted([*(f"k{i}" for i in (0, 1, 2, 3, 4, 6, 7, 20)), "none"])
    assert jobs.keep_one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_passages_are_taken_out_of_each_text_once(spark, docs, capsys):
    jobs.drop_repeated_passages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_repeated_passages_go_and_other_columns_stay(spark, docs):
    got = jobs.drop_repeated_passages(spark, docs, "")
    assert got.schema == docs.schema
    rows = {r["doc_id"]: r for r in got.where("doc_id is not null").collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 6, 7, 20, 21}
    assert rows[6]["text"] == f"{text_of(100)} {text_of(101)}" and rows[6]["n_chars"] == len(rows[6]["text"])
    assert all(rows[i]["kept"] == f"k{i}" for i in rows) and rows[20]["text"] is None and rows[1]["text"] == text_of(1)
    assert got.where("doc_id = 1").count() == 2
    assert jobs.drop_repeated_passages(spark, docs.where("false"), "").count() == 0


def test_documents_with_benchmark_items_go(spark, docs, scratch_dir):
    items = spark.createDataFrame([(1, text_of(3, 20)), (2, None)], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = jobs.keep_free_of_benchmarks(spark, docs, scratch_dir)
    assert got.schema == docs.schema
    assert got.count() == docs.count() - 2 and got.where("doc_id in (3, 6)").count() == 0


def test_quality_takes_documents_that_have_a_label_column(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, label int")
    model = quality.fit_quality(docs, labels, columns=("doc",))
    scores = [r[0] for r in docs.select(model.score(docs)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
