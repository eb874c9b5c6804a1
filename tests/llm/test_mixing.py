"""Source mixtures: targets by plain sharing, words near them, and the same mix on every run."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rareclass.llm import mixing


def shared_by_weight(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by sharing again and again what full sources leave."""
    target, left, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if weights.get(s)}
    while left > 1e-9 and open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        for s in open_sources:
            target[s] += unit * weights[s]
        over = {s for s in open_sources if target[s] >= most * sizes[s]}
        left = sum(target[s] - most * sizes[s] for s in over)
        target |= {s: float(most * sizes[s]) for s in over}
        open_sources -= over
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    draw = random.Random(2)
    rows = []
    for source, n in {"hot": 3000, "b": 500, "small": 12, None: 200, "": 5, "wordless": 4, "unweighted": 50}.items():
        for _ in range(n):
            words = 0 if source == "wordless" else int(draw.lognormvariate(3, 1))
            rows.append((len(rows), "wörd\t" * words if words else None, source, 1))
    rows.append((len(rows), "w " * 4000, "b", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    weights = {"hot": 1, "b": 2, "small": 3, None: 1, "": 2, "wordless": 3}
    table = spark.createDataFrame([*weights.items()], "source string, weight int")
    return docs, weights, table, mixing.mix_sources(docs, table).toPandas()


def test_words_meet_the_targets(mixed):
    docs, weights, _, got = mixed
    rows = docs.toPandas()
    rows["words"] = [len((t or "").split()) for t in rows["text"]]
    sizes = {None if s is None or s != s else s: int(n) for s, n in rows.groupby("source", dropna=False)["words"].sum().items()}
    targets = shared_by_weight(sizes, weights, 3)
    got = got.merge(rows[["doc_id", "source", "words"]], on="doc_id")
    assert len(got) == len(rows) and (got["size"] == got["words"]).all()
    for source, own in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert (own["source_size"] == sizes[source]).all()
        assert np.allclose(own["target"], targets[source])
        assert abs(own["taken"].sum() - targets[source]) <= 10 + 0.001 * targets[source]
    assert got["copies"].between(0, 3).all() and (got["taken"] == got["copies"] * got["size"]).all()


def test_reruns_agree(mixed):
    docs, _, table, got = mixed
    again = mixing.mix_sources(docs.repartition(3), table).toPandas()
    assert dict(zip(again["doc_id"], again["taken"])) == dict(zip(got["doc_id"], got["taken"]))


def test_odd_tables(spark, mixed):
    docs, _, table, _ = mixed
    assert mixing.mix_sources(docs.where("doc_id < 0"), table).collect() == []
    rows = [(None, "a b", "x"), (None, "a b", "x"), (7, None, None), (7, "  ", "x")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                             spark.createDataFrame([("x", 1)], "source string, weight int")).collect()
    assert sorted(r["taken"] for r in got) == [0, 0, 2, 2]
