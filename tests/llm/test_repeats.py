"""Removal of repeated passages and strings against brute force."""

from __future__ import annotations

import random

import pytest

from rareclass.llm import passages, substrings, suffixes

SCHEMA = "doc_id long, text string, doc string, version int, kept int, row int"


def odd_texts(unit: str, size: int) -> list[tuple]:
    """Made-up rows: copies, near copies, a line that most texts share, nulls and repeated rows."""
    draw = random.Random(5)
    letters = ["a", "b", "é", "Z", "\n", "x y"]
    line = unit.join(draw.choices(letters, k=size + 6))
    base = [unit.join(draw.choices(letters, k=draw.randint(0, 8 * size))) for _ in range(12)]
    texts = [*base, base[3], base[3], base[4][:-3] + "q", base[5] + unit + base[5], line * 3, "a" + unit, None, ""]
    texts += [unit.join(draw.choices(letters, k=6)) + unit + line + unit + draw.choice(base) for _ in range(30)]
    rows = [(i * 3 % 101, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[20], (None, base[1], None, None, None, None)]


def expected(rows: list[tuple], split, width: int, inside: bool) -> list[tuple]:
    order = [(2**63 if r[0] is None else r[0], split((r[1] or "").encode())) for r in rows]
    first: dict = {}
    for doc, units in order:
        for i in range(len(units) - width + 1):
            place = (doc, i) if inside else (doc,)
            key = tuple(units[i:i + width])
            first[key] = min(first.get(key, place), place)
    found = []
    for (doc, units), row in zip(order, rows, strict=True):
        gone = set()
        for i in range(len(units) - width + 1):
            if first[tuple(units[i:i + width])] < ((doc, i) if inside else (doc,)):
                gone.update(range(i, i + width))
        kept = [u for i, u in enumerate(units) if i not in gone]
        text = bytes(kept) if inside else b" ".join(kept)
        runs = sum(1 for i in gone if i - 1 not in gone)
        found.append((row[0], text, len(units), len(gone), runs))
    return sorted(found, key=str)


def result(df) -> list[tuple]:
    rows = df.select("doc_id", "kept.text", "kept.units", "kept.removed", "kept.spans").collect()
    return sorted(((r[0], bytes(r[1]), *r[2:]) for r in rows), key=str)


@pytest.mark.parametrize("crowded", [1, 500])
def test_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    rows = odd_texts(" ", 13)
    got = substrings.remove_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), width=13)
    assert got.columns == ["doc_id", "text", "doc", "version", "row", "kept"]
    assert result(got) == expected(rows, bytes.split, 13, inside=False)


@pytest.mark.parametrize("crowded", [1, 500])
def test_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    rows = odd_texts("", 40)
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(3), width=40)
    assert result(got) == expected(rows, bytes, 40, inside=True)


@pytest.mark.parametrize("crowded", [1, 500])
def test_runs_with_a_short_period_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    # Made-up texts: each run stands in one document only, but for the last, which two equal documents hold.
    texts = ["begin " + " Onou" * 30 + " end", "-" * 41, "=" * 40, "x" + "0123456789abc" * 4, "~+" * 60, "~+" * 60]
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    wanted = expected(rows, bytes, 40, inside=True)
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(3), width=40)
    assert result(got) == wanted


def test_a_common_line_is_not_taken_apart_at_every_byte(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 5)
    made, with_text = [], passages._with_text
    monkeypatch.setattr(passages, "_with_text", lambda *given: made.append(with_text(*given)) or made[-1])
    draw = random.Random(7)
    # Made-up texts: one line of 150 letters among others, with a letter changed in every second copy.
    line = "".join(draw.choices("abcdefgh", k=150))
    texts = ["".join(draw.choices("abcdefgh", k=draw.randint(100, 200))) + line + "".join(draw.choices("abcdefgh", k=150)) for _ in range(30)]
    texts += [line[:i * 5] + "#" + line[i * 5 + 1:] for i in range(30)]
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), width=100)
    assert result(got) == expected(rows, bytes, 100, inside=True)
    assert made[0].count() < 10 * len(texts)


def test_long_strings_of_crowded_anchors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 1)
    # Made-up texts with runs of short periods, alone and among others.
    texts = ["begin " + " Onou" * 40 + " end", "-" * 71, "=" * 70, "x" + "0123456789abc" * 9, "~+" * 60, "~+" * 60, "=" * 65 + "Onou " * 20]
    rows = [*odd_texts("", 70), *((200 + i, t, "x", 1, 2, 3) for i, t in enumerate(texts))]
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(3), width=70)
    assert result(got) == expected(rows, bytes, 70, inside=True)


def test_near_copies_are_cut_finer_in_steps(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 5)
    cuts, cut = [], passages._all_segments
    monkeypatch.setattr(passages, "_all_segments", lambda *given: cuts.append(cut(*given)) or cuts[-1])
    draw = random.Random(3)
    # Made-up texts: copies of one text of 1,200 letters, eight of them changed in each.
    text, rows = draw.choices("abcdefgh", k=1200), []
    for i in range(60):
        copy = text[:]
        for at in draw.sample(range(1200), 8):
            copy[at] = "#"
        rows.append((i, "".join(copy), "x", 1, 2, 3))
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), width=100)
    assert result(got) == expected(rows, bytes, 100, inside=True)
    whole, *finer = [c.count() for c in cuts]
    assert finer and max(finer) < 2 * whole, (whole, finer)


def test_texts_are_cut_into_segments_once(spark, monkeypatch):
    cuts, cut = [], passages._all_segments
    monkeypatch.setattr(passages, "_all_segments", lambda *given: cuts.append(given) or cut(*given))
    rows = odd_texts("", 40)
    got = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), width=40)
    assert result(got) == expected(rows, bytes, 40, inside=True)
    assert len(cuts) == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_passages(none).count() == suffixes.remove_repeated_bytes(none).count() == 0


def test_blind_trie_finds_every_repeated_suffix():
    import numpy as np

    draw = random.Random(1)
    text = bytes(draw.choices(b"ab", k=3000)) + b"a" * 200
    for width in (5, 12, 30):
        seen, again = set(), []
        for i in range(len(text) - width + 1):
            again += [i] if text[i:i + width] in seen else []
            seen.add(text[i:i + width])
        got = suffixes.repeated_suffixes(text, np.arange(len(text) - width + 1), width)
        assert got.tolist() == again
