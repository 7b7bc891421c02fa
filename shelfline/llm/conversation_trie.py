"""The trie of conversations that begin alike, with what each shared prefix saves.

A node stands for a sequence of first turns (role and text); its members are
the conversations that begin with it.  The root stands for no turns and has all
conversations as members.

Conversations are sorted by their turns over range partitions, the shards.  A
node whose members lie in several shards is a beginning of a splitter, the path
at which one shard ends and the next begins.  The trie of these beginnings, the
skeleton, has at most as many nodes as there are shards times turns in the
longest shared beginning, so every task can hold it.  All other nodes are
finished in one pass over their shard, which holds the open path only.  For
skeleton nodes each shard gives partial figures, which are then combined.

Equal conversations may fill many shards, as ties are sorted by id.  NULL roles
and texts are empty; NULL turn numbers come first, and equal ones are ordered
by role and text.  Rows without a ``conv_id`` belong to no conversation and are
left out; repeated rows are repeated turns; without conversations there are no
nodes.  One conversation's turns are held together, as digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfline.llm.columns import whole_text, words
from shelfline.session import work_root

#: Hexadecimal digits that stand for a turn in a path.
WIDTH = 32
#: Ids of ended conversations that are handed on together.
_IDS = 50_000
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
#: ``node`` and ``parent`` number skeleton nodes; ``ends`` lists ids for them, in the order of ``part`` and ``seq``.
_SWEPT = f"{NODES}, words long, node int, parent int, part int, seq long, ends string"


@dataclass
class Skeleton:
    """Numbered nodes in the order of their paths, each with its parent, and the way from one to its children."""
    parents: list[int | None] = field(default_factory=lambda: [None])
    depths: list[int] = field(default_factory=lambda: [0])
    children: dict[tuple[int, str], int] = field(default_factory=dict)

    def add(self, path: str) -> None:
        node = 0
        for turn in _turns(path):
            if (node, turn) not in self.children:
                self.children[node, turn] = len(self.parents)
                self.parents.append(node)
                self.depths.append(self.depths[node] + 1)
            node = self.children[node, turn]


class _Ids:
    """SHA-256 of ids joined by commas, taken in as they come."""

    def __init__(self) -> None:
        self.sha, self.begun = sha256(), False

    def add(self, ids: str) -> None:
        self.sha.update(("," + ids if self.begun and ids else ids).encode())
        self.begun |= bool(ids)


@dataclass
class _Open:
    """A node whose members are still being read; ``node`` is its number in the skeleton."""
    words: int
    node: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    digest: _Ids = field(default_factory=_Ids)
    #: Finished children, which wait for this node's ``conv_id``.
    waiting: list[tuple] = field(default_factory=list)


def _turns(path: str) -> list[str]:
    return [path[i:i + WIDTH] for i in range(0, len(path), WIDTH)]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns, joined, and the words in each."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    turn = F.struct("turn", role.alias("role"), F.sha2(text, 256).alias("text"),
                    F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, WIDTH).alias("name"),
                    F.size(words(text)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    each = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return each.select(F.array_join("turns.name", "").alias("path"), "conv_id", F.col("turns.words").alias("words"))


def _skeleton(shards: DataFrame) -> Skeleton:
    """What the paths on both sides of each splitter have in common; one row per shard reaches the driver."""
    edges = shards.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    found = Skeleton()
    for before, after in zip(edges, edges[1:]):
        shared = len(commonprefix([before["last"], after["first"]])) // WIDTH * WIDTH
        found.add(after["first"][:shared])
    return found


class _Sweep:
    """One pass over a sorted shard, which leaves finished nodes and partial ones in ``rows``."""

    def __init__(self, part: int, skeleton: Skeleton):
        self.part, self.skeleton, self.rows, self.partial = part, skeleton, [], 0
        self.path, self.open = "", [_Open(0, 0)]

    def add(self, path: str, conv_id: int, word_counts: list[int]) -> None:
        if path != self.path:
            turns, shared = _turns(path), len(commonprefix([path, self.path])) // WIDTH
            while len(self.open) > shared + 1:
                self.close()
            for turn, count in zip(turns[shared:], word_counts[shared:]):
                self.open.append(_Open(count, self.skeleton.children.get((self.open[-1].node, turn))))
            self.path = path
        node = self.open[-1]
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(conv_id, node.conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) == _IDS:
            self.hand_on(node)

    def hand_on(self, node: _Open) -> None:
        """Take the ids gathered so far into the node's digest or, in the skeleton, pass them on."""
        ids, node.ends = ",".join(node.ends), []
        if node.node is None:
            node.digest.add(ids)
        elif ids:
            self.emit_partial(node.node, ends=ids)

    def emit_partial(self, node: int, conv_id=None, n_convs=0, n_children=0, n_leaves=0, saved=0, words=0, ends="") -> None:
        self.rows.append((conv_id, None, None, n_convs, n_children, n_leaves, saved, None, words, node, None, self.part, self.partial, ends))
        self.partial += 1

    def close(self) -> None:
        """Finish the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        self.hand_on(node)
        self.rows += [(*row[:2], node.conv_id, *row[3:]) for row in node.waiting]
        if self.open:
            above = self.open[-1]
            above.n_convs += node.n_convs
            above.conv_id = node.conv_id if above.conv_id is None else min(node.conv_id, above.conv_id)
        if node.node is not None:
            self.emit_partial(node.node, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words)
            return
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.words
        above.n_children += 1
        above.n_leaves += leaves
        above.saved += saved
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, node.digest.sha.hexdigest(), None, None, above.node,
               None, None, None)
        (self.rows if above.node is not None else above.waiting).append(row)

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def _arrow(kind: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[of]) for name, of in (c.split() for c in kind.split(", "))])


def _batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kind), kind.types)], schema=kind)


def _sweep_shards(shards: DataFrame, skeleton: Skeleton) -> DataFrame:
    known, kind = shards.sparkSession.sparkContext.broadcast(skeleton), _arrow(_SWEPT)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for part, path, conv_id, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "path", "conv_id", "words"))):
                if now is None or part != now.part:
                    if now is not None:
                        yield _batch(_finished(now), kind)
                    now = _Sweep(part, known.value)
                now.add(path, conv_id, counts)
            if now is not None:
                yield _batch(now.taken(), kind)
        if now is not None:
            yield _batch(_finished(now), kind)
    return shards.repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(sweep, _SWEPT)


def _finished(sweep: _Sweep) -> list[tuple]:
    while sweep.open:
        sweep.close()
    return sweep.taken()


def _combined(partial: DataFrame) -> DataFrame:
    """One row per skeleton node: the figures of all shards together, and the digest of its ids in their order."""
    kind = "node int, conv_id long, n_convs long, n_children long, n_leaves long, saved long, words long, ends_sha256 string"
    figures = partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")],
                                          F.sum("saved_tokens").alias("saved"), F.max("words").alias("words"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids = None, _Ids()
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != now and now is not None:
                    yield pa.RecordBatch.from_pydict({"node": pa.array([now], pa.int32()), "ends_sha256": [ids.sha.hexdigest()]})
                    ids = _Ids()
                now = node
                ids.add(ends)
        if now is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([now], pa.int32()), "ends_sha256": [ids.sha.hexdigest()]})
    ids = (partial.select("node", "part", "seq", "ends").repartition("node").sortWithinPartitions("node", "part", "seq")
           .mapInArrow(digest, "node int, ends_sha256 string"))
    return figures.join(ids, "node").select(*[c.split()[0] for c in kind.split(", ")])


def _skeleton_rows(combined: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes with their subtrees' figures; there are as many rows as the skeleton has nodes."""
    rows = {r["node"]: r.asDict() for r in combined.collect()}
    for node in reversed(range(len(skeleton.parents))):  # children come after their parents
        row, above = rows[node], rows.get(skeleton.parents[node])
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved"] += (row["n_convs"] - 1) * row["words"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved"] += row["saved"]
    return [(n, r["conv_id"], skeleton.depths[n], rows[skeleton.parents[n]]["conv_id"] if n else None, r["n_convs"], r["n_children"],
             r["n_leaves"], r["saved"], r["ends_sha256"]) for n, r in sorted(rows.items())]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest member, depth, parent's smallest member, members, children, leaves below,
    words that its subtree saves if each shared turn is kept once, and a digest of the conversations that end at it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    may name further conversations, which have no turns.
    """
    spark, work = turns.sparkSession, work_root(turns.sparkSession, "trie")
    _paths(turns, conversations).write.parquet(f"{work}/paths")
    by = ["path", "conv_id"]
    (spark.read.parquet(f"{work}/paths").repartitionByRange(*by).withColumn("part", F.spark_partition_id()).write.parquet(f"{work}/shards"))
    shards = spark.read.parquet(f"{work}/shards")
    skeleton = _skeleton(shards)
    _sweep_shards(shards, skeleton).write.parquet(f"{work}/swept")
    swept = spark.read.parquet(f"{work}/swept")
    partial = swept.filter("node is not null")
    if partial.isEmpty():
        return spark.createDataFrame([], NODES)
    upper = spark.createDataFrame(_skeleton_rows(_combined(partial), skeleton), f"node int, {NODES}")
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    names = [c.split()[0] for c in NODES.split(", ")]
    lower = swept.filter("node is null").join(F.broadcast(above), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return lower.select(*names).unionAll(upper.select(*names))
