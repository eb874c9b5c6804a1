"""Removing word passages that earlier documents hold, by relative Lempel-Ziv parsing.

Documents are parsed against blocks of earlier text. Each block has an index of its word
windows. From a window that the index knows, the factor is followed through the reference
as far as both agree, and becomes a duplicate span. The windows across a factor's end are
looked up again, as they may stand elsewhere in the block.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame

from rareclass.llm.passages import PLACE, Units, without_repeats


def factors(words: list[bytes], index: dict[tuple[bytes, ...], tuple[list[bytes], int]], width: int) -> list[tuple[int, int]]:
    """Greedy factors of at least ``width`` words of a text, relative to the indexed reference."""
    found, i = [], 0
    while i + width <= len(words):
        match = index.get(tuple(words[i:i + width]))
        if match is None:
            i += 1
            continue
        reference, at = match
        length = width
        while i + length < len(words) and at + length < len(reference) and words[i + length] == reference[at + length]:
            length += 1
        found.append((i, i + length))
        i += length - width + 1  # the first window that crosses the factor's end
    return found


def _parse(width: int):
    def parse(rows: pd.DataFrame) -> pd.DataFrame:
        """Factor the segments of each block in document order against those of smaller ids."""
        spans = []
        rows = rows.sort_values(["anchor", *PLACE])
        order = zip(rows["anchor"], rows["doc"], rows["version"], rows["start"], rows["piece"], strict=True)
        for _, block in groupby(order, itemgetter(0)):
            index: dict = {}
            for doc, own in groupby(block, itemgetter(1)):
                texts = [(piece.split(), version, start) for _, _, version, start, piece in own]
                for words, version, start in texts:
                    spans += [(doc, version, start + a, start + b) for a, b in factors(words, index, width)]
                for words, _, _ in texts:
                    for i in range(len(words) - width + 1):
                        index.setdefault(tuple(words[i:i + width]), (words, i))
        return pd.DataFrame(spans, columns=["doc", "version", "start", "stop"])

    return parse


def remove_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` with ``kept``: what is left without passages of ``width`` words of documents with smaller ids.

    ``kept`` has ``text`` (UTF-8 bytes of the words left, joined by one space), ``units``
    (words before), ``removed`` (words taken out) and ``spans``. Null, empty and short texts
    lose nothing. Rows that share an id don't count as repeats of each other; rows without
    an id count as later than all others. All rows and columns of ``docs`` are returned.
    """
    return without_repeats(docs, Units(words=True, width=width, gram=min(4, width), inside=False), _parse(width))
