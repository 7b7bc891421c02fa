"""A Merkle tree over the rows of a dataset, whose versions share what did not change.

Each row is a leaf.  The leaves of a group (say, a language) stand in the order
of their key and form a tree; the groups' roots, in the order of the groups,
form the tree above, whose top is the root of the dataset.  A node is the
SHA-256 of its children's digests as hexadecimal text; a child without a
neighbour is hashed alone.

A changed row does not alter the tree.  It makes a version of its own, which
copies the leaf's ancestors only and shares all other nodes with the tree.

Trees are worked on in aligned blocks of 256 neighbouring nodes.  A
block's levels are hashed in one task and leave one node for the next stage; no
task ever holds more than a block.  On the way back each block learns the
siblings above it, so that versions are carried on to the root where their leaf
lies, in as many tasks as there are blocks.  Texts are hashed where they are
read and never move.

NULL fields count as such and differ from empty text.  Rows without a key come
first in their group, rows without a group form the first one, repeated rows
are leaves of their own, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfline.session import work_root

#: Levels of a tree that are worked out in one task.
LEVELS = 8
_BLOCK = ["tree", "block"]
_ABOVE = "tree string, pos long, siblings array<string>, subroot string, root string"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: for each field its length in bytes, a colon and its text, or a dash for NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(part, fields)), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: pa.Table) -> list[list[str]]:
    """The nodes of a block, level by level."""
    levels = [nodes["digest"].to_pylist()]
    for _ in range(nodes["height"][0].as_py()):
        below = levels[-1]
        levels.append([_hash(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands left and right of each node between one of a block and its top; empty text for nothing."""
    beside = []
    for level in levels[:-1]:
        near = level[at ^ 1] if (at ^ 1) < len(level) else ""
        beside += [near, ""] if at & 1 else ["", near]
        at >>= 1
    return beside


def _ancestors(digest: str, siblings: list[str]) -> list[str]:
    """The nodes above ``digest``, up to the root."""
    above = []
    for left, right in zip(siblings[::2], siblings[1::2]):
        digest = _hash(left, digest, right)
        above.append(digest)
    return above


def _placed(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """The rows with their place (``pos``) in their ``tree`` and its size (``total``), sorted by range over all tasks."""
    by = ["tree", *order]
    (rows.repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumns({"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}).write.parquet(folder))
    stored = rows.sparkSession.read.parquet(folder)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("seq").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("total"))
    return (stored.join(starts, ["tree", "part"]).withColumn("pos", F.col("seq") + F.col("shift"))
            .drop("part", "seq", "shift"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes with their block and its ``height``, which is less than ``levels`` where the tree ends sooner."""
    left = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    return nodes.withColumns({"block": F.shiftright("pos", levels), "height": F.least(left, F.lit(levels))})


def _raise(nodes: pa.Table) -> pa.Table:
    """The top node of a block."""
    nodes = nodes.sort_by("pos")
    left = -(-nodes["total"][0].as_py() >> nodes["height"][0].as_py())
    return pa.table({"tree": nodes["tree"][:1], "pos": nodes["block"][:1], "total": [left], "digest": _levels(nodes)[-1]})


def _stages(nodes: DataFrame, levels: int, folder: str) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, stage by stage, until each tree is a single node."""
    stages = [nodes]
    while not stages[-1].filter("total > 1").isEmpty():
        tops = _blocks(stages[-1].select("tree", "pos", "total", "digest"), levels).groupBy(*_BLOCK).applyInArrow(
            _raise, "tree string, pos long, total long, digest string")
        tops.write.parquet(f"{folder}/{len(stages)}")
        stages.append(nodes.sparkSession.read.parquet(f"{folder}/{len(stages)}"))
    return stages


def _paths(nodes: pa.Table, over: pa.Table) -> list[list[str]]:
    """All siblings between each node of a block and the root; ``over`` is what the block's top knows."""
    levels, higher = _levels(nodes), over["siblings"][0].as_py()
    return [_siblings(levels, at) + higher for at in range(len(nodes))]


def _all(value: pa.ChunkedArray, rows: int) -> pa.Array:
    return pa.array([value[0].as_py()] * rows, pa.string())


def _pass_down(nodes: pa.Table, over: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "siblings": pa.array(_paths(nodes, over), pa.list_(pa.string())),
                     "subroot": _all(over["subroot"], len(nodes)), "root": _all(over["root"], len(nodes))})


def _pass_to_groups(groups: pa.Table, over: pa.Table) -> pa.Table:
    """What the top of each group's own tree knows."""
    groups = groups.sort_by("pos")
    return pa.table({"tree": groups["name"], "pos": pa.array([0] * len(groups), pa.int64()),
                     "siblings": pa.array(_paths(groups, over), pa.list_(pa.string())),
                     "subroot": groups["digest"], "root": _all(over["root"], len(groups))})


def _beside(nodes: DataFrame, above: DataFrame, levels: int) -> PandasCogroupedOps:
    """Each block of ``nodes`` together with the row of its top."""
    return _blocks(nodes, levels).groupBy(*_BLOCK).cogroup(above.withColumnRenamed("pos", "block").groupBy(*_BLOCK))


def _descend(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """What the tops of the lowest blocks know, from what the trees' roots do."""
    for nodes in reversed(stages[1:-1]):
        above = _beside(nodes, above, levels).applyInArrow(_pass_down, _ABOVE)
    return above


def _versions(leaves: pa.Table, over: pa.Table) -> pa.Table:
    """Proof and version of each leaf of a block."""
    leaves = leaves.sort_by("pos")
    old, new, siblings = leaves["digest"].to_pylist(), leaves["changed"].to_pylist(), _paths(leaves, over)
    nodes = [[now or was, *_ancestors(now or was, beside)] for now, was, beside in zip(new, old, siblings)]
    texts = pa.list_(pa.string())
    return pa.table({
        "key": leaves["key"], "leaf": leaves["digest"],
        "subroot": _all(over["subroot"], len(leaves)), "root": _all(over["root"], len(leaves)),
        "proof": pa.array([[s for s in beside if s] for beside in siblings], texts),
        "copied": pa.array([path if now else None for now, path in zip(new, nodes)], texts),
        "folded_root": pa.array([path[-1] for path in nodes], pa.string())})


def manifest(rows: DataFrame, group: str, key: str, fields: Sequence[str], now: Mapping[str, Column] | None = None,
             levels: int = LEVELS) -> DataFrame:
    """Each row's place in the Merkle tree of the dataset, and the version that a change to it makes.

    ``fields`` are hashed, in this order.  ``now`` gives what some of them hold
    today, to be checked against the tree; a task works out ``levels`` levels of a
    block.  Returns ``key``, ``leaf``, the
    ``subroot`` of its group, the ``root``, its ``proof`` (siblings from the leaf
    to the root), ``copied`` (the nodes that the row's version does not share
    with the tree, from leaf to root; NULL for an unchanged row) and
    ``folded_root``, the root that today's row leads to.
    """
    spark, work = rows.sparkSession, work_root(rows.sparkSession, "manifest")
    today = {**{f: F.col(f) for f in fields}, **(now or {})}
    differs = F.lit(False)
    for name in now or {}:
        differs |= ~today[name].eqNullSafe(F.col(name))
    (rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
                 row_digest([F.col(f) for f in fields]).alias("digest"),
                 F.when(differs, row_digest([today[f] for f in fields])).alias("changed"))
     .write.parquet(f"{work}/rows"))
    leaves = _placed(spark.read.parquet(f"{work}/rows"), ["key", "digest", "changed"], f"{work}/leaves")
    stages = _stages(leaves, levels, f"{work}/groups")

    groups = _placed(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{work}/subroots")
    upper = _stages(groups, levels, f"{work}/top")
    root = upper[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("pos"),
                            F.array().cast("array<string>").alias("siblings"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _beside(groups, _descend(upper, root, levels), levels).applyInArrow(_pass_to_groups, _ABOVE)
    kind = leaves.schema["key"].dataType.simpleString()
    return _beside(leaves, _descend(stages, tops, levels), levels).applyInArrow(
        _versions, f"key {kind}, leaf string, subroot string, root string, proof array<string>, copied array<string>, folded_root string")
