"""Removing byte strings that occur earlier in the corpus, by sorting suffixes.

Deep-shallow sorting: a multikey sort, eight bytes at a time, orders the suffixes to a
shallow depth. Suffixes that still agree there mostly share far more, so each such group is
put into a blind trie, which looks only at the bytes where its strings branch and compares
each new suffix with one other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rareclass.llm.passages import Units, without_repeats

SHALLOW = 24


def shallow_groups(text: np.ndarray, suffixes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Groups of two and more ``suffixes`` that share their first ``depth`` bytes, each in text order."""
    group = np.zeros(len(suffixes), dtype=np.int64)
    for at in range(0, depth, 8):
        key = np.zeros(len(suffixes), dtype=np.uint64)
        for i in range(at, min(at + 8, depth)):
            key = (key << np.uint64(8)) | text[suffixes + i]
        order = np.lexsort((suffixes, key, group))
        suffixes, key, group = suffixes[order], key[order], group[order]
        new = np.concatenate([[True], (np.diff(group) != 0) | (key[1:] != key[:-1])])[:len(key)]
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1  # a suffix alone in its group is in place
        suffixes, group = suffixes[shared], group[shared]
    return np.split(suffixes, np.flatnonzero(np.diff(group)) + 1) if len(suffixes) else []


class BlindTrie:
    """Strings of ``width`` bytes of a text; inner nodes hold only where their strings branch."""

    def __init__(self, text: bytes, width: int):
        self.text, self.width, self.root = text, width, None

    def add(self, suffix: int) -> bool:
        """Insert the string at ``suffix``; False if an equal one is there."""
        if self.root is None:
            self.root = suffix
            return True
        text, node = self.text, self.root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(text[suffix + depth])
            if node is None:
                node = next(iter(branches.values()))
        if text[node:node + self.width] == text[suffix:suffix + self.width]:
            return False
        low, high = 0, self.width  # the strings agree in fewer than ``high`` bytes
        while high - low > 1:
            middle = (low + high) // 2
            if text[node:node + middle] == text[suffix:suffix + middle]:
                low = middle
            else:
                high = middle
        self._branch(suffix, node, low)
        return True

    def _branch(self, suffix: int, other: int, at: int) -> None:
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < at:
            above, node = node, node[1][self.text[suffix + node[0]]]
        if isinstance(node, tuple) and node[0] == at:
            node[1][self.text[suffix + at]] = suffix
            return
        made = (at, {self.text[other + at]: node, self.text[suffix + at]: suffix})
        if above is None:
            self.root = made
        else:
            above[1][self.text[suffix + above[0]]] = made


def repeated_suffixes(text: bytes, suffixes: np.ndarray, width: int) -> np.ndarray:
    """Those ``suffixes`` whose first ``width`` bytes also begin at a smaller one, in order."""
    found = []
    for group in shallow_groups(np.frombuffer(text, dtype=np.uint8), suffixes, min(SHALLOW, width)):
        trie = BlindTrie(text, width)
        found += [s for s in group.tolist() if not trie.add(s)]
    return np.sort(np.array(found, dtype=np.int64))


def _sort(width: int):
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans of the segments' windows that stand earlier in the bucket."""
        begins = np.concatenate([[0], np.cumsum([len(p) for p in rows["piece"]])])
        windows = rows["windows"].to_numpy()
        row = np.repeat(np.arange(len(rows)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        again = repeated_suffixes(b"".join(rows["piece"]), begins[row] + offset, width)
        if not len(again):
            return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("doc", "version", "start", "stop")})
        at = np.searchsorted(begins, again, side="right") - 1
        first = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(at) != 0)])
        last = np.concatenate([first[1:], [True]])
        own = rows.iloc[at[first]]
        start = own["start"].to_numpy() - begins[at[first]]
        return pd.DataFrame({"doc": own["doc"].to_numpy(), "version": own["version"].to_numpy(),
                             "start": start + again[first], "stop": start + again[last] + width})

    return sort


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """``docs`` with ``kept``: what is left without strings of ``width`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one. ``kept``
    has ``text`` (the bytes left), ``units`` (bytes before), ``removed`` (bytes taken out) and
    ``spans`` (runs removed). Null, empty and short texts have no earlier copies to lose.
    Rows with the same id and text are judged as one and all returned; different texts of
    one id follow each other in a fixed order; rows without an id come last.
    """
    gram = min(32, width)
    spare = width - gram  # halved with each longer anchor, and with it the windows that may share one
    finer = tuple(width - spare // part for part in (2, 4, 8) if spare >= part)
    kind = Units(words=False, width=width, gram=gram, inside=True, finer=finer)
    return without_repeats(docs, kind, _sort(width))
