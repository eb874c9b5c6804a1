"""Corpus operators on small made-up rows: brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rareclass.llm import benchmarks, bpe, jobs, packing, pages, quality, simhash, toxicity, vectors

DOCS = "doc_id long, text string, source string, lang string, length int, item_id int"
WORDS = ["the", "Über", "naïve", "cat's", "42", "run,", "日本", "a", "<|endoftext|>", "x" * 30, "\t", "end.\n\n"]


def odd_docs() -> list[tuple]:
    """Made-up texts with copies, near copies, a long one, nulls and repeated rows."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(0, 60))) for _ in range(40)]
    texts += [texts[5], texts[5], texts[6] + " more", None, "", "   ", " ".join(draw.choices(WORDS, k=5000))]
    rows = [(i, t, "s", None, 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[7], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_docs(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizer(docs, tokenizer):
    got = bpe.count_tokens(docs, jobs.vocabulary(), limit=1024).collect()
    wanted = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in odd_docs()]
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(wanted, key=str)
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)


def test_packed_pieces_restore_every_document(docs, tokenizer):
    got = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(), jobs.vocabulary(), end_id=2).toPandas()
    texts = {r[0]: r[1] or "" for r in odd_docs() if r[0] is not None}
    assert set(got["doc_id"]) == set(texts)
    for doc_id, own in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 1024).all()
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 1024
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]


def test_packing_ids_equal_the_tokenizer(tokenizer):
    known = packing.TokenIds(jobs.vocabulary())
    draw = random.Random(6)
    signs = ["a", "The", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "'s", "42", ",", "日", "<|endoftext|>", "é", "\u3000", "\u200b"]
    texts = ["".join(draw.choices(signs, k=12)) for _ in range(5000)]
    for text in [*texts, "", " " * 2_000_000 + "a", "x" * 200_000]:
        assert known.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_packing_needs_few_sequences(spark):
    # Documents that fill 150 sequences exactly if they are put together as they were cut.
    draw = random.Random(7)
    cuts = [sorted(draw.sample(range(1, 1024), 4)) for _ in range(150)]
    sizes = [stop - start for c in cuts for start, stop in zip([0, *c], [*c, 1024], strict=True)]
    rows = [(i, " a" * (n - 1)) for i, n in enumerate(draw.sample(sizes, len(sizes)))]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), jobs.vocabulary(), end_id=2).toPandas()
    assert got["length"].sum() == 150 * 1024 and got["sequence_id"].nunique() <= 154


def test_simhash_groups_match_brute_force(docs):
    got = simhash.near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id is not null").collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((300, 16))
    x[100:160] = x[0] + 0.02 * draw.standard_normal((60, 16))
    x[200:220] = x[1]
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(x)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int, links int")
    got = vectors.near_vectors(table).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = got["n_links"].reindex(range(300)).to_numpy()
    assert (found <= near).all() and found.sum() >= 0.9 * near.sum()
    assert (got["component_id"].loc[range(200, 220)] == 1).all() and got["component_id"].loc[range(100, 160)].eq(0).all()
    assert (got["n_links"].loc[range(1000, 1006)] == 0).all() and got["kept"].loc[range(1000, 1006)].all()


def test_vector_links_are_found_close_to_the_limit(spark):
    draw = np.random.default_rng(8)
    x, y = draw.standard_normal((2, 1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.92, 1000)[:, None]
    y = cosine * x + np.sqrt(1 - cosine ** 2) * y
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *y])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), least=0.9)
    assert got.where("vec_id >= 1000 and component_id = vec_id - 1000").count() >= 995


def test_benchmark_items_match_exact_containment(spark):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 60)))) for i in range(40)]
    texts = []
    for i in range(120):
        words = items[i % 40][1].split()
        for _ in range(i // 40):
            words[draw.randrange(len(words))] = "other"
        texts.append((i, " ".join([*draw.choices(vocabulary, k=300), *words, *draw.choices(vocabulary, k=50)]).upper(), "x"))
    texts += [(500, None, "x"), (501, "", "x"), (502, items[0][1], "x")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, shared string")
    benchmark = spark.createDataFrame([*items, items[3], (99, None), (98, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmarks.leaks(documents, benchmark).collect()}

    def shingles(text: str, size: int) -> set[tuple[str, ...]]:
        words = (text or "").lower().split()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    wanted = set()
    for item, text in items:
        size = min(5, len(text.split()))
        parts = shingles(text, size)
        wanted |= {(i, item) for i, t, _ in texts if len(parts & shingles(t, size)) >= 0.8 * len(parts) - 1e-9}
    assert got == wanted and any(len(items[i][1].split()) < 5 for _, i in wanted)
    clean = benchmarks.without_leaks(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, *_ in texts} - {i for i, _ in wanted}


def test_benchmark_search_takes_empty_tables_and_scripts_without_spaces(spark):
    documents = spark.createDataFrame([(1, "前の文。吾輩は猫である。名前はまだ無い。"), (2, "吾輩は犬"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "吾輩は猫である")], "item_id long, text string")
    assert [tuple(r) for r in benchmarks.leaks(documents, benchmark).collect()] == [(1, 7, 3, 1.0)]
    assert benchmarks.leaks(documents, benchmark.where("false")).collect() == []
    assert benchmarks.leaks(documents.where("false"), benchmark).collect() == []
    assert len(benchmarks.without_leaks(documents, benchmark.where("false")).collect()) == 3


def test_main_text_leaves_out_what_surrounds_an_article():
    html = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><div><h1>A &amp; B</h1><p>First  part<br>goes on here, long enough.</p>
        <p>Second part of the text, <b>bold</b> and plain.</p></div><div id="comments"><p>Nice!</p></div>
        <footer>Imprint</footer></body></html>"""
    assert pages.main_text(html) == "A & B\nFirst part goes on here, long enough.\nSecond part of the text, bold and plain."
    assert pages.main_text(None) == pages.main_text("") == ""


@pytest.mark.parametrize("beside", [
    '<p class="notice">We use cookies', '<ul><li class="share">Share<li>Second part.</ul>', '<div><span class="ad">Buy</div>',
    '<p>Second part.<span class="ad">Buy', '<a class="share"><div>Share</div></a>', '<div><nav><ul><li>Home</div>',
    '<table><thead class="menu"><tr><th>Home<tbody><tr><td>Second part.</table>', '<dl><dt class="ad">Buy<dd>Second part.</dl>',
    '<noscript><p>Turn scripts on</div></noscript>', '<video><p>No video</p></video>'])
def test_text_goes_on_after_skipped_elements_without_end_tags(beside):
    # Made-up page, with and without the end tag of its head.
    second = ["Second part."] if "Second" in beside else []
    for end in ("</head>", ""):
        html = f"<head><title>t</title>{end}<body><div><p>First part of the text.{beside}<p>Last part of the text.</div>"
        assert pages.main_text(html).split("\n") == ["First part of the text.", *second, "Last part of the text."]


def test_classifiers_tell_unseen_documents_apart(spark):
    # Made-up texts: one invented word marks a toxic document, rows of signs a bad one.
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = draw.choices(["river", "stone", "light", "paper", "green"], k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = "grobnik"
        if i % 3 == 0:
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), f"s{i % 5}", "en", 1, 1))
    table = spark.createDataFrame([*rows, (900, None, None, None, None, None)], DOCS)
    for fit, every in ((toxicity.fit_toxicity, 4), (quality.fit_quality, 3)):
        labels = spark.createDataFrame([(i, int(i % every == 0)) for i in range(300)], "doc_id long, label int")
        model = fit(table, labels)
        score = model.score("text") if every == 4 else model.score(table)
        got = {r[0]: r[1] for r in table.select("doc_id", score).collect()}
        right = [(got[i] >= 0.5) == (i % every == 0) for i in range(300, 400)]
        assert np.mean(right) >= 0.95 and 0 <= got[900] <= 1
        assert fit(table, labels.where("label = 0")) is not None
