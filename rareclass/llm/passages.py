"""Finding passages of a fixed length that a corpus repeats, whatever the size of their groups.

A text is a sequence of units, bytes or words. Every window of ``width`` units is known by
its smallest hash of ``gram`` neighbouring units, its anchor: equal windows have equal
anchors, wherever they stand. Neighbouring windows with one anchor form a segment, and
every window lies in exactly one.

1. Only segments whose anchor occurs again, in another segment or, where repeats inside one
   document count, in the same one, can hold repeated windows. Anchors are counted first,
   and those that recur marked in a table of bits of fixed size. Segments that the table
   doesn't know are never shuffled; those that it takes in by mistake only cost work.
2. Equal segments are counted first; all but the earliest are repeats as a whole.
3. What is left of an anchor's segments is compared by text, in buckets of bounded size. The
   caller gives the comparison.
4. Anchors with very many different segments, such as a line on a third of all pages, are
   taken apart. Where the caller gives ``finer``, their windows first get longer anchors, in
   steps. Each step makes shorter segments, most of which are equal to others or alone with
   their anchor; steps 2 and 3 are done with those, and only what is still crowded goes on
   to the next. What is crowded after the last is taken apart into single windows, and step
   2 is done with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.llm.spreading import stored

# Different segments that one anchor may have before it is taken apart into windows.
CROWDED = 500
# Segments that are compared in one piece of work.
BUCKET_ROWS = 10_000
# Size of the table that marks recurring anchors, and of the pieces in which it is made.
MARK_BITS = 1 << 27
MARK_PIECE = 1 << 19
SEGMENT = "anchor long, digest long, doc long, version int, start int, windows int"
ALL_SEGMENTS = f"{SEGMENT}, periodic boolean"
SPAN = "doc long, version int, start int, stop int"
PLACE = ["doc", "version", "start"]


@dataclass(frozen=True)
class Units:
    """What texts are made of, and the windows that are looked for.

    ``inside`` tells whether repeats within one document count, ``finer`` the growing lengths
    of the anchors that windows get while very many segments share one, at first of ``gram`` units.
    """

    words: bool
    width: int
    gram: int
    inside: bool
    finer: tuple[int, ...] = ()

    def split(self, text: str | None) -> Sequence:
        """The text's UTF-8 bytes, or its words between ASCII white space."""
        raw = (text or "").encode("utf-8")
        return raw.split() if self.words else raw

    def join(self, units: Sequence) -> bytes:
        """The text of some units."""
        return b" ".join(units) if self.words else bytes(units)

    def codes(self, text: str | None) -> np.ndarray:
        """A hash of each unit of the text."""
        raw = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
        codes = BYTE_CODES[raw]
        if not self.words:
            return codes
        edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANKS[raw], [True]])))
        return run_hashes(codes, edges[::2], edges[1::2])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))
BLANKS = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
# An odd number and its inverse modulo 2^64.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)


def run_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run ``codes[start:stop]`` that doesn't depend on where it stands.

    Codes are summed up with the powers of an odd number, so that a run's hash is a
    difference of two sums, taken back to the first power.
    """
    powers = np.multiply.accumulate(np.full(len(codes), STEP, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers, dtype=np.uint64)])
    back = np.multiply.accumulate(np.full(len(codes) + 1, STEP_BACK, dtype=np.uint64))
    return _mixed((sums[stops] - sums[starts]) * back[starts])


def _over(x: np.ndarray, width: int, both: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Combine each ``width`` neighbours by doubling the reach; ``both`` also gets the distance of its sides."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = both(x[:len(x) - step], x[step:], step)
        reach += step
    return x


def _periodic(grams: np.ndarray, lowest: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each segment holds its anchor at several places, as it does if two of its windows are equal."""
    more = len(grams) - len(lowest)
    edge = np.zeros(more, dtype=np.uint64)
    highest = _over(np.concatenate([edge, lowest, edge]), more + 1, lambda a, b, _: np.maximum(a, b))
    places = np.flatnonzero(grams == highest)  # the lowest gram of some window
    first = np.searchsorted(places, starts)
    counts = np.searchsorted(places, stops + more) - first
    row = np.repeat(np.arange(len(starts)), counts)
    at = places[np.arange(len(row)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
    return np.bincount(row[grams[at] == lowest[starts][row]], minlength=len(starts)) > 1


def segments(text: str | None, kind: Units,
             among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest, start and number of windows of each segment of a text, and whether its own windows may repeat.

    The last is only looked for where repeats inside one document count. ``among``, rows of
    start and stop, limits the segments to these runs of windows, each cut on its own.
    """
    codes = kind.codes(text)
    if len(codes) < kind.width:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(bool)

    def chain(a, b, step):
        return _mixed(a * np.uint64(2 * step + 1) + np.uint64(step) + (b << np.uint64(1)) + (b >> np.uint64(63)))

    grams = _over(codes, kind.gram, chain)
    more = kind.width - kind.gram
    lowest = _over(grams, more + 1, lambda a, b, _: np.minimum(a, b))
    edges = np.concatenate([[0], np.flatnonzero(np.diff(lowest)) + 1, [len(lowest)]])
    if among is not None:
        edges = np.union1d(edges, among)
    starts, stops = edges[:-1], edges[1:]
    if among is not None:
        begun, ended = (np.searchsorted(np.sort(side), starts, side="right") for side in among.T)
        starts, stops = starts[begun > ended], stops[begun > ended]
    digests = run_hashes(grams, starts, stops + more)
    periodic = _periodic(grams, lowest, starts, stops) if kind.inside else np.zeros(len(starts), dtype=bool)
    return lowest[starts].view(np.int64), digests.view(np.int64), starts, stops - starts, periodic


def identified(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text``, ``doc`` and ``version`` of every document.

    ``doc`` is the id, with rows that have none last; ``version`` tells texts of one id apart.
    """
    return docs.select(
        F.struct("*").alias("row"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.hash(F.coalesce("text", F.lit(""))).alias("version"))


def _gathered(parts: Iterator[dict[str, np.ndarray]], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Many small sets of columns as tables of about ``rows`` rows."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part["start"])
        if n >= rows:
            yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})
            held, n = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})


def _marks(anchors: DataFrame) -> np.ndarray:
    """A table of ``MARK_BITS`` bits in 64-bit words; an anchor's last bits name its own."""
    place = F.col("anchor").bitwiseAND(MARK_BITS - 1)
    words = (anchors.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")))

    def piece(key: tuple, rows: pa.Table) -> pa.Table:
        table = np.zeros(MARK_PIECE // 64, dtype=np.int64)
        table[rows["word"].to_numpy() % len(table)] = rows["bits"].to_numpy()
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int32()), "table": pa.array([table.tobytes()], pa.binary())})

    marks = np.zeros(MARK_BITS // 64, dtype=np.int64)
    made = words.groupBy(F.shiftright("word", (MARK_PIECE // 64).bit_length() - 1).alias("piece"))
    for row in made.applyInArrow(piece, "piece int, table binary").toLocalIterator():
        table = np.frombuffer(row["table"], dtype=np.int64)
        marks[row["piece"] * len(table):(row["piece"] + 1) * len(table)] = table
    return marks


def _all_segments(texts: DataFrame, kind: Units) -> DataFrame:
    """The segments of all texts, or of the runs of windows in ``starts`` and ``stops`` if there are such columns."""
    limited = "starts" in texts.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts():
            for rows in batches:
                runs = map(np.column_stack, zip(rows["starts"], rows["stops"], strict=True)) if limited else [None] * len(rows)
                for text, doc, version, among in zip(rows["text"], rows["doc"], rows["version"], runs, strict=True):
                    anchor, digest, start, windows, periodic = segments(text, kind, among)
                    yield {"anchor": anchor, "digest": digest, "doc": np.full(len(start), doc),
                           "version": np.full(len(start), version), "start": start, "windows": windows,
                           "periodic": periodic}

        return _gathered(parts())

    return texts.mapInPandas(cut, ALL_SEGMENTS)


def _marked(marks: np.ndarray) -> Column:
    """Whether a segment's anchor is in the table of bits."""
    @F.pandas_udf("boolean")
    def marked(anchors: pd.Series) -> pd.Series:
        place = anchors.to_numpy() & (MARK_BITS - 1)
        return pd.Series((marks[place >> 6] >> (place & 63) & 1).astype(bool))

    return marked("anchor")


def _split_repeats(rows: DataFrame, key: list[str], kind: Units) -> DataFrame:
    """``rows`` with ``repeat``: whether an equal ``key`` stands earlier."""
    place = F.struct(*(PLACE if kind.inside else ["doc"]))
    so_far = Window.partitionBy(*key).orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("repeat", place > F.first(place).over(so_far))


def _unsettled(known: DataFrame) -> DataFrame:
    """Segments that repeat no earlier one as a whole but share their anchor, and whether very many do (``crowded``)."""
    left = known.where("not repeat")
    sizes = left.groupBy("anchor").agg(F.count("*").alias("count"), F.max("periodic").alias("inner"))
    return (left.join(sizes.where("count > 1 or inner"), "anchor")
            .select("anchor", *PLACE, "windows", (F.col("count") > CROWDED).alias("crowded")).distinct())


def _finer_segments(texts: DataFrame, crowded: DataFrame, kind: Units) -> DataFrame:
    """The windows of ``crowded`` segments as segments by the anchors of ``kind``."""
    runs = crowded.groupBy("doc", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("windows")).alias("stops"))
    return _all_segments(texts.join(runs, ["doc", "version"]), kind)


def _with_text(texts: DataFrame, rows: DataFrame, kind: Units) -> DataFrame:
    """The text of each segment in ``piece``; those that are ``crowded`` as single windows with their digest instead."""
    wanted = rows.groupBy("doc", "version").agg(*[F.collect_list(c).alias(c) for c in ("anchor", "start", "windows", "crowded")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts():
            for batch in batches:
                for row in batch.itertuples(index=False):
                    units = kind.split(row.text)
                    places = [(a, i, k, c) for a, s, n, c in zip(row.anchor, row.start, row.windows, row.crowded, strict=True)
                              for i, k in (((i, 1) for i in range(s, s + n)) if c else ((s, n),))]
                    pieces = [kind.join(units[s:s + n + kind.width - 1]) for _, s, n, _ in places]
                    made = np.empty(len(places), dtype=object)
                    made[:] = [None if c else p for p, (_, _, _, c) in zip(pieces, places, strict=True)]
                    digests = [xxhash.xxh64_intdigest(p) if c else 0 for p, (_, _, _, c) in zip(pieces, places, strict=True)]
                    anchor, start, windows, _ = (np.array(x) for x in zip(*places, strict=True))
                    yield {"anchor": anchor, "digest": np.array(digests, dtype=np.uint64).view(np.int64), "piece": made,
                           "doc": np.full(len(places), row.doc), "version": np.full(len(places), row.version),
                           "start": start, "windows": windows}

        return _gathered(parts(), BUCKET_ROWS)

    return texts.join(wanted, ["doc", "version"]).mapInPandas(cut, f"{SEGMENT}, piece binary")


def repeated_spans(docs: DataFrame, kind: Units, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Runs of units (``doc``, ``version``, ``start``, ``stop``) covered by windows that also stand earlier.

    ``docs`` comes from ``identified``. ``compare`` gets segments with their text in
    ``piece``, ordered by place, and returns the spans that repeat earlier ones.
    """
    texts = docs.select("doc", "version", "text")
    every = stored(_all_segments(texts, kind))
    again = (every.groupBy("anchor").agg(F.count("*").alias("count"), F.max("periodic").alias("inner"))
             .where("count > 1 or inner").select("anchor"))
    known = stored(_split_repeats(every.where(_marked(_marks(again))), ["anchor", "digest"], kind))
    left = _unsettled(known)
    some = texts
    for gram in kind.finer:
        left = stored(left)
        crowded = left.where("crowded")
        if crowded.isEmpty():
            break
        if some is texts:  # later steps need no other texts
            some = stored(texts.join(crowded.select("doc", "version").distinct(), ["doc", "version"], "left_semi"))
        finer = stored(_split_repeats(_finer_segments(some, crowded, replace(kind, gram=gram)), ["anchor", "digest"], kind))
        known, left = known.union(finer), left.where("not crowded").union(_unsettled(finer))
    last = F.col("start") + F.col("windows") + (kind.width - 1)
    whole = known.where("repeat")

    left = stored(_with_text(texts, left, kind))
    single = _split_repeats(left.where("piece is null").drop("piece"), ["anchor", "digest"], kind).where("repeat")

    calm = left.where("piece is not null")
    buckets = max(1, -(-calm.count() // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows.drop_duplicates(PLACE).sort_values(PLACE, ignore_index=True))

    parts = calm.groupBy(bucket).applyInPandas(compared, SPAN)
    return (whole.select(*PLACE, last.alias("stop")).union(single.select(*PLACE, last.alias("stop"))).union(parts))


def merged(spans: Sequence) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    found: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    return found


def without_repeats(docs: DataFrame, kind: Units, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The columns of ``docs`` and ``kept`` (in place of any such column), a struct: ``text`` (binary), ``units``, ``removed`` and ``spans``.

    ``text`` is what is left of a document, ``units`` its length before, ``removed`` the
    units taken out and ``spans`` the number of runs that they formed.
    """
    named = identified(docs.drop("kept"))
    spans = (repeated_spans(named, kind, compare).groupBy("doc", "version")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            units = kind.split(text)
            runs = merged(found) if found is not None else []
            edges = [0, *(x for run in runs for x in run), len(units)]
            kept = [units[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True)]
            rest = [w for part in kept for w in part] if kind.words else b"".join(kept)
            rows.append((kind.join(rest), len(units), len(units) - len(rest), len(runs)))
        return pd.DataFrame(rows, columns=["text", "units", "removed", "spans"])

    # called nondeterministic so that filters on its result don't run it a second time
    once = F.pandas_udf(keep, "text binary, units long, removed long, spans long").asNondeterministic()
    return (named.drop("text").join(spans, ["doc", "version"], "left")
            .select("row.*", once("row.text", "spans").alias("kept")))
