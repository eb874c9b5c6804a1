"""Token alignment against the tokenizers' own libraries and all pairs of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rareclass.llm import alignment, jobs
from rareclass.llm.bpe import byte_alphabet

WORDS = ["the", "Über", "naïve", "cat's", "42,000", "run,", "日本語", "a", "<|endoftext|>", "<s>", "x" * 30, "\t", "end.\n\n", "🙂", "\x00"]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for t in tokens:
        ends.append(ends[-1] + len(t))
    return [*zip(ends, ends[1:])]


def aligned(texts: dict) -> list[tuple]:
    """The expected rows, from every pair of tokens of a text."""
    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, cut, count = {}, {}, Counter()
    for i, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + (text or "").encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        x, y = ranges(a_bytes), ranges(b_bytes)
        links[i] = [(s, t) for s, p in zip(a, x) for t, q in zip(b, y) if max(p[0], q[0]) < min(p[1], q[1])]
        groups = []
        for end in sorted({p[1] for p in x} & {q[1] for q in y}):
            begin = groups[-1][0] if groups else 0
            groups.append((end, *(",".join(str(t) for t, r in zip(ids, at) if begin < r[1] <= end) for ids, at in ((a, x), (b, y)))))
        digest = hashlib.sha256(";".join(f"{s}|{t}" for _, s, t in groups).encode()).hexdigest() if groups else ""
        cut[i] = (len(a), len(b), len(groups), digest)
        count.update(links[i])
    most = defaultdict(int)
    for (_, t), n in count.items():
        most[t] = max(most[t], n)
    return sorted((i, *c[:3], len(links[i]), sum(count[p] == most[p[1]] for p in links[i]), sum(count[p] for p in links[i]), c[3])
                  for i, c in cut.items())


@pytest.mark.parametrize("block_chars", [50, 8_000_000])
def test_alignment_equals_all_pairs(spark, block_chars):
    draw = random.Random(4)
    texts = dict(enumerate(" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(40)))
    texts |= {100: None, 101: "", 102: "a ▁ b", 103: " " * 700, 104: "aaaa " * 300, 105: "\n \n", 106: "é" * 90, 107: texts[3]}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, links int").repartition(3)
    pieces = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    got = alignment.align_tokenizers(table, jobs.vocabulary(), pieces, block_chars).collect()
    assert sorted(map(tuple, got)) == aligned(texts)
    assert alignment.align_tokenizers(table.where("doc_id < 0"), jobs.vocabulary(), pieces).collect() == []


def test_only_unusable_texts_have_no_tokens(spark):
    table = spark.createDataFrame([(None, None), (None, ""), (2 ** 60 + 1, "▁")], "doc_id long, text string")
    pieces = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    got = alignment.align_tokenizers(table, jobs.vocabulary(), pieces).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, *[0] * 6, "")] * 2 + [(2 ** 60 + 1, *[0] * 6, "")], key=str)


def test_long_texts_take_no_more_interpreted_steps():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pair = alignment.tokenizers(jobs.vocabulary(), f.read())

    def steps(text: str) -> int:
        lines = []

        def trace(frame, event, _):
            if frame.f_code.co_filename == alignment.__file__:
                lines.append(event)
                return trace
            return None

        block = alignment.Block(0)
        sys.settrace(trace)
        try:
            block.add(text, *pair)
        finally:
            sys.settrace(None)
        return len(lines)

    assert steps("naïve run, 42,000 cats") == steps("naïve run, 42,000 cats" * 200)
