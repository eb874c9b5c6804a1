"""The tree of conversation openings, built as Z-fast tries.

Conversations that begin with the same turns share a path from the root; a node stands for
each distinct opening. Only digests of turns are compared. A compacted node covers the
turns up to the next fork or end. It is found by its handle: the digest of the opening
whose length is the two-fattest number on the node's edge, the one divisible by the
highest power of two. A binary search over such lengths finds where a conversation leaves
the trie in a number of steps that grows with the logarithm of its length.

Distinct conversations are sorted by their turns and cut into blocks, each with its own
trie. A node that no other block can share is settled there and adds its totals to its
parent. What is left, the nodes on the paths of a block's first and last conversation,
becomes weighted conversations for the next round, which joins many blocks into one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.llm.spreading import spread_join

UNIT = 20  # bytes that stand for a turn: 16 of its digest, 4 of its text's length
TURNS_PER_BLOCK = 20_000
BLOCKS_JOINED = 64
NOBODY = hashlib.sha256(b"").hexdigest()

OPEN = "block long, path binary, members long, conv_id long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE = "depth long, n_convs long, key binary, parent_key binary, parent_conv_id long"
OPEN_FIELDS = ["path", "members", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


def opening_marks(path: bytes) -> list[bytes]:
    """A digest of the first 1, 2, ... turns of ``path``."""
    marks, mark = [], b""
    for i in range(0, len(path), UNIT):
        mark = hashlib.blake2b(mark + path[i:i + UNIT], digest_size=16).digest()
        marks.append(mark)
    return marks


@dataclass(eq=False, slots=True)
class Node:
    """A compacted node: the openings of ``start`` + 1 to ``end`` turns of ``path``, and its totals so far."""

    start: int
    end: int
    path: bytes
    marks: list[bytes]
    members: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NOBODY
    parent: Node | None = field(default=None, repr=False)

    def add(self, members: int, conv_id: int | None, n_children: int, n_leaves: int, saved: int) -> None:
        self.members += members
        self.conv_id = conv_id if self.conv_id is None else self.conv_id if conv_id is None else min(self.conv_id, conv_id)
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


class ZFastTrie:
    """Compacted nodes by their handles and by the first opening on their edge."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, b"", [])
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.tops: dict[bytes, Node] = {}

    def exit_node(self, marks: list[bytes], node: Node | None = None) -> Node:
        """The node where a conversation leaves the trie, searched below ``node``, which it passes."""
        node = node or self.root
        low, high = node.end, len(marks)
        while low < high:
            fat = two_fattest(low, high)
            found = self.handles.get(marks[fat - 1])
            if found is None:
                high = fat - 1
            elif found.end <= len(marks) and found.marks[found.end - 1] == marks[found.end - 1]:
                node, low = found, found.end
            else:
                return found
        # an edge may be left before its handle
        return self.tops.get(marks[node.end], node) if node.end < len(marks) else node

    def insert(self, path: bytes, marks: list[bytes], node: Node) -> Node:
        """The node that ends with ``path``, made if need be; ``node`` was its exit when its batch began."""
        shared = self._shared(node, marks)
        while shared == node.end < len(marks) and (below := self.exit_node(marks, node)) is not node:
            node, shared = below, self._shared(below, marks)
        if shared < node.end:
            self._split(node, shared)
        if shared < len(marks):
            node = self._hang(Node(shared, len(marks), path, marks))
        return node

    @staticmethod
    def _shared(node: Node, marks: list[bytes]) -> int:
        low, high = max(node.start, 0), min(node.end, len(marks))
        while low < high:
            middle = (low + high + 1) // 2
            if node.marks[middle - 1] == marks[middle - 1]:
                low = middle
            else:
                high = middle - 1
        return low

    def _hang(self, node: Node) -> Node:
        self.nodes.append(node)
        self.tops[node.marks[node.start]] = node
        self.handles[node.marks[two_fattest(node.start, node.end) - 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> None:
        """Cut an edge: ``node`` keeps the upper part, a new node takes the rest and all totals."""
        del self.handles[node.marks[two_fattest(node.start, node.end) - 1]]
        lower = Node(depth, node.end, node.path, node.marks)
        lower.add(node.members, node.conv_id, node.n_children, node.n_leaves, node.saved)
        lower.ends, node.ends = node.ends, NOBODY
        node.end, node.members, node.conv_id, node.n_children, node.n_leaves, node.saved = depth, 0, None, 0, 0, 0
        self._hang(lower)
        self.handles[node.marks[two_fattest(node.start, node.end) - 1]] = node


def _expanded(node: Node, first_id: int) -> Iterator[tuple]:
    """A row for each opening on the edge of a settled node, the longest first."""
    saved, top = node.saved, node.parent
    for depth in range(node.end, node.start, -1):
        last = depth == node.end
        if depth:
            saved += (node.members - 1) * int.from_bytes(node.path[depth * UNIT - 4:depth * UNIT], "big")
        key = parent_key = None
        parent = node.conv_id
        if depth == 0:
            parent = None
        elif depth == 1:
            parent = first_id
        elif depth - 1 == node.start:
            parent_key = node.marks[depth - 2]
            parent = top.conv_id if top.parent is not top else None  # unknown while the parent is open
        if last and depth:
            key = node.marks[depth - 1]
        yield (node.conv_id, node.n_children if last else 1, max(node.n_leaves, 1), saved, node.ends if last else NOBODY,
               depth, node.members, key, parent_key, parent)


def settle(block: int, batches: Iterable[pa.RecordBatch], first_id: int, closed: bool) -> Iterator[pa.RecordBatch]:
    """Settle the nodes of one block's sorted conversations; without ``closed``, pass on those it may share."""
    trie, first, node, leading = ZFastTrie(), b"", None, True
    for batch in batches:
        rows = [(p, opening_marks(p), *rest) for p, *rest in zip(*(batch[c].to_pylist() for c in OPEN_FIELDS))]
        exits = [trie.exit_node(marks) for _, marks, *_ in rows]
        for (path, marks, members, conv_id, children, leaves, saved, ends), start in zip(rows, exits):
            node = trie.insert(path, marks, start)
            node.add(members, conv_id, children, leaves, saved)
            node.ends = ends if node.ends == NOBODY else node.ends
            # what joined blocks passed on begins with the openings of their first conversation
            leading = leading and path.startswith(first)
            first, last = path if leading else first, path
    if node is None:
        return
    by_end = {n.marks[n.end - 1]: n for n in trie.nodes if n.end}
    for n in trie.nodes[1:]:
        n.parent = by_end[n.marks[n.start - 1]] if n.start else trie.root
    shared: set[int] = set()
    if not closed:
        for path in (first, last):
            n = by_end[opening_marks(path)[-1]] if path else trie.root
            while n is not None:
                shared.add(id(n))
                n = n.parent
    settled, kept = [], []
    for n in sorted(trie.nodes, key=lambda n: -n.end):  # children before parents
        if id(n) in shared:
            kept.append(n)
            continue
        settled.append(n)
        if n.parent:
            own = sum((n.members - 1) * int.from_bytes(n.path[d * UNIT - 4:d * UNIT], "big") for d in range(n.start + 1, n.end + 1))
            n.parent.add(n.members, n.conv_id, 1, max(n.n_leaves, 1), n.saved + own)
    for n in kept:
        n.parent = n  # marks an open node for its children's rows
    open_rows = [(n.path[:n.end * UNIT], n.members, n.conv_id, n.n_children, n.n_leaves, n.saved, n.ends) for n in kept]
    yield _batch([(block, *r, *[None] * 5) for r in open_rows])
    rows: list[tuple] = []
    for n in settled:
        rows += ((None, None, None, c, *rest) for c, *rest in _expanded(n, first_id))
        if len(rows) > 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names = [f.split() for f in f"{OPEN}, {NODE}".split(", ")]
    columns = [*zip(*rows)] or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, names)], names=[n for n, _ in names])


def _joining(first_id: int, closed: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Settles what the blocks of one group left open."""
    def settle_joined(key: tuple, shared: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(settle(key[0].as_py(), shared.sort_by("path").to_batches(), first_id, closed)))

    return settle_joined


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation, from sorted pieces of its members' ids."""
    held: list | None = None

    def rows(done: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], "binary"), pa.array([d[1] for d in done], "int64"), pa.array([d[2] for d in done], "int64"),
             pa.array([d[3].hexdigest() for d in done], "string")], names=["path", "members", "conv_id", "ends_sha256"])

    for batch in batches:
        done = []
        for path, members, conv_id, ids in zip(*(batch[c].to_pylist() for c in ("path", "members", "conv_id", "ids"))):
            if held and held[0] == path:
                held[1] += members
                held[3].update(b"," + ids.encode())
            else:
                done += [held] if held else []
                held = [path, members, conv_id, hashlib.sha256(ids.encode())]
        yield rows(done)
    if held:
        yield rows([held])


def distinct_conversations(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``path``, ``members``, ``conv_id`` (the smallest) and ``ends_sha256`` of every distinct conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    unit = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(size), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", unit.alias("unit")).alias("entry"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
             .select("conv_id", F.unhex(F.array_join("entries.unit", "")).alias("path")))
    pieces = (paths.groupBy("path", F.floor(F.col("conv_id") / 65536).alias("range"))
              .agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("path").sortWithinPartitions("path", "range").select("path", "members", "conv_id", "ids")
            .mapInArrow(_digest_members, "path binary, members long, conv_id long, ends_sha256 string"))


def conversation_tree(turns: DataFrame, members: DataFrame | None = None, turns_per_block: int = TURNS_PER_BLOCK,
                      blocks_joined: int = BLOCKS_JOINED) -> DataFrame:
    """One row for each distinct opening (the first 0, 1, 2, ... turns) of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``members`` may add the
    ``conv_id`` of conversations without turns. A node has ``conv_id``, the smallest of
    the conversations that begin with it; ``depth``; its parent's ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` below it; ``saved_tokens``, the text bytes
    saved if each shared turn at or below it is stored once; and ``ends_sha256``, a digest
    of the conversations that end there.

    Turns are taken by number, null first, equal numbers by a digest of their content.
    Null roles and texts are empty ones, rows without a ``conv_id`` are left out, and a
    repeated row is a turn said twice. One conversation's turns, 20 bytes each, must fit
    into a task. An empty table has no nodes.
    """
    whole = distinct_conversations(turns, members).checkpoint()
    units, first_id = whole.agg(F.sum(F.octet_length("path") / UNIT + 1), F.min("conv_id")).first()
    blocks = int(-(-(units or 0) // turns_per_block)) or 1
    schema = f"{OPEN}, {NODE}"
    weighted = whole.select("path", "members", "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
                            "ends_sha256")

    def settle_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return settle(TaskContext.get().partitionId(), batches, first_id, closed=False)

    rounds = [weighted.repartitionByRange(blocks, "path").sortWithinPartitions("path").mapInArrow(settle_sorted, schema).checkpoint()]
    closed = False
    while not closed:
        blocks = -(-max(blocks, rounds[-1].agg(F.coalesce(F.max("block"), F.lit(0)) + 1).first()[0]) // blocks_joined)
        closed = blocks == 1
        left = rounds[-1].where("block is not null").withColumn("block", F.floor(F.col("block") / blocks_joined))
        rounds.append(left.groupBy("block").applyInArrow(_joining(first_id, closed), schema).checkpoint())

    late = rounds[1]
    for more in rounds[2:]:
        late = late.unionByName(more)
    late = late.where("block is null")
    known = late.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("late_id"))
    nodes = rounds[0].where("block is null").unionByName(late)
    waiting = F.col("parent_key").isNotNull() & F.col("parent_conv_id").isNull()
    found = spread_join(nodes.where(waiting), known, "parent_key", "conv_id", "left").withColumn("parent_conv_id", F.col("late_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where(~waiting).select(*columns).unionByName(found.select(*columns))
