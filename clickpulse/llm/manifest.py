"""A Merkle manifest of a dataset: one hash that stands for every field of every row.

Rows are the leaves of one tree for each group, and the trees' roots are the leaves
of the tree above.  A parent keeps a copy of its hash state from before each child.
To see what the root becomes when a leaf changes, each parent on the way up goes on
from that copy with the new child and those to its right; the ones to its left are
never hashed again.

Trees are cut into blocks of some levels.  A task holds one block, and the way from
its top to the root as a short list of siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def row_hash(*fields: Column) -> Column:
    """SHA-256 of a row in hex.  Each field is its length in UTF-8, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class Block:
    """Some levels of a hash tree over consecutive nodes, with the hash states before each child."""

    def __init__(self, nodes: Sequence[str], fanout: int, levels: int):
        self.fanout, self.levels, self.states = fanout, [[n.encode() for n in nodes]], []
        for _ in range(levels):
            below, above, states = self.levels[-1], [], []
            for i in range(0, len(below), fanout):
                state = sha256()
                for child in below[i:i + fanout]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.levels.append(above)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.levels[-1][0].decode()

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of a node and of each of its parents, from the bottom."""
        out = []
        for below in self.levels[:-1]:
            first = place - place % self.fanout
            out.append((b"".join(below[first:place]), b"".join(below[place + 1:first + self.fanout])))
            place //= self.fanout
        return out

    def folded(self, place: int, node: bytes) -> bytes:
        """The block's top if ``node`` stood in this place."""
        for below, states in zip(self.levels, self.states):
            state = states[place].copy()
            state.update(node)
            state.update(b"".join(below[place + 1:place - place % self.fanout + self.fanout]))
            node, place = state.hexdigest().encode(), place // self.fanout
        return node


def _places(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, the row's number in its ``tree`` from 0 in ``order``, and ``n``, the rows of that tree.

    Rows are dealt out by ranges of the whole order, so that a large tree is spread over many tasks.
    """
    order = ["tree", *order]
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest-rows")
    parts = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", (F.coalesce(F.sum("rows").over(parts), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return dealt.join(counts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


class Shape(NamedTuple):
    """Children of a parent, and levels in a whole block."""

    fanout: int
    levels: int

    @property
    def size(self) -> int:
        return self.fanout ** self.levels

    def block(self, nodes: Sequence[str], n: int) -> Block:
        """The block over ``nodes`` of a tree with ``n`` nodes; a small tree ends in a lower one."""
        levels = 0
        while self.fanout ** levels < n and levels < self.levels:
            levels += 1
        return Block(nodes, self.fanout, levels)


def _blocks(nodes: DataFrame, shape: Shape, *columns: str) -> DataFrame:
    """Nodes ``tree, n, place, digest`` in blocks: ``tree, n, block, nodes``, the latter in order."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *columns)))
    return nodes.groupBy("tree", "n", F.floor(F.col("place") / shape.size).alias("block")).agg(members.alias("nodes"))


def _levels(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of the blocks of those, and so on to one root for each tree."""
    @F.pandas_udf("string")
    def top(digests: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([shape.block(d, k).top for d, k in zip(digests, n)], dtype=object)

    levels = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 1
    while largest > 1:
        levels.append(stored(_blocks(levels[-1], shape).select(
            "tree", F.ceil(F.col("n") / shape.size).alias("n"), F.col("block").alias("place"),
            top("nodes.digest", "n").alias("digest")), "manifest-level"))
        largest = -(-largest // shape.size)
    return levels


def _ways(levels: list[DataFrame], above: DataFrame, shape: Shape) -> DataFrame:
    """What stands beside each node of the lowest level on its way up: ``tree, block, lefts, rights``.

    ``above`` has the same for the one node of each tree above the highest level.
    """
    @F.pandas_udf("array<struct<lefts: array<string>, rights: array<string>>>")
    def down(digests: pd.Series, n: pd.Series, lefts: pd.Series, rights: pd.Series) -> pd.Series:
        out = []
        for nodes, k, left, right in zip(digests, n, lefts, rights):
            block = shape.block(nodes, k)
            ways = [block.siblings(i) for i in range(len(nodes))]
            out.append([{"lefts": [a.decode() for a, _ in way] + list(left),
                         "rights": [b.decode() for _, b in way] + list(right)} for way in ways])
        return pd.Series(out)

    for nodes in reversed(levels):
        met = _blocks(nodes, shape).join(above, ["tree", "block"])
        each = met.select("tree", "block", F.posexplode(down("nodes.digest", "n", "lefts", "rights")).alias("i", "way"))
        above = each.select("tree", (F.col("block") * shape.size + F.col("i")).alias("block"), "way.lefts", "way.rights")
    return above


def audited(rows: DataFrame, fields: Sequence[str], group: str, order: str, now: dict[str, str] | None = None,
            shape: Shape = Shape(2, 10)) -> DataFrame:
    """Hash ``rows`` into a manifest and check each row's present values against it.

    The leaves of a group's tree are its rows by ascending ``order``, and the trees'
    roots stand in order of ``group``; nulls come first.  Up to ``shape.fanout``
    neighbours make one parent until a single node is left.  ``now`` names, for some of the
    ``fields``, the column with the value that the row has now; a row is ``verified``
    if the root stays the same with it.

    Returns ``<order>, leaf, subroot, root, proof_sha256, folded_root, verified``;
    ``proof_sha256`` is the hash of all siblings that prove the row, from the leaf up
    and from left to right.  Rows with equal ``order`` are in order of their hashes, so
    equal rows count each.  A table without rows has no root and gives no rows.
    """
    now = now or {}
    old, new = [F.col(f"`{f}`") for f in fields], [F.col(f"`{now.get(f, f)}`") for f in fields]
    same = reduce(Column.__and__, (a.eqNullSafe(b) for a, b in zip(old, new)))
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = stored(rows.select(
        name.alias("tree"), F.col(f"`{order}`").alias("id"), row_hash(*old).alias("digest"),
        F.when(~same, row_hash(*new)).alias("changed"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    # The row's number lets many equal rows go to several tasks.
    levels = _levels(stored(_places(leaves, ["id", "digest", "row"]), "manifest-places"), shape)
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _levels(stored(_places(groups, ["name"]), "manifest-groups"), shape)
    root = tops[-1].select("digest").first()
    nothing = F.array().cast("array<string>")
    summit = tops[-1].select("tree", F.col("place").alias("block"), nothing.alias("lefts"), nothing.alias("rights"))
    group_ways = _ways(tops[:-1], summit, shape).withColumnRenamed("block", "place").drop("tree")
    subroots = tops[0].join(group_ways, "place").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "lefts", "rights")
    ways = _ways(levels[1:-1], subroots.select("tree", F.lit(0).cast("long").alias("block"), "lefts", "rights"), shape)

    @F.pandas_udf("array<struct<folded: string, proof: string>>")
    def folded(digests: pd.Series, changed: pd.Series, n: pd.Series, lefts: pd.Series, rights: pd.Series) -> pd.Series:
        return pd.Series([_folded(shape.block(d, k), c, left, right)
                          for d, c, k, left, right in zip(digests, changed, n, lefts, rights)])

    # The trees are few, so their roots join the blocks and not the rows.
    met = _blocks(levels[0], shape, "id", "changed").join(ways.join(subroots.select("tree", "subroot"), "tree"), ["tree", "block"])
    each = met.select("subroot", F.explode(F.arrays_zip(
        "nodes", folded("nodes.digest", "nodes.changed", "n", "lefts", "rights").alias("found"))).alias("one"))
    return each.select(
        F.col("one.nodes.id").alias(order), F.col("one.nodes.digest").alias("leaf"), "subroot",
        F.lit(root and root[0]).alias("root"), F.col("one.found.proof").alias("proof_sha256"),
        F.col("one.found.folded").alias("folded_root"), (F.col("one.found.folded") == F.lit(root and root[0])).alias("verified"))


def _folded(block: Block, changed: Sequence[str | None], lefts: Sequence[str], rights: Sequence[str]) -> list[dict[str, str]]:
    """For each leaf of a block, the root with its changed value and the hash of its siblings up to the root."""
    states = [sha256(left.encode()) for left in lefts]
    rest, siblings = [right.encode() for right in rights], "".join(a + b for a, b in zip(lefts, rights)).encode()
    out = []
    for place, (leaf, new) in enumerate(zip(block.levels[0], changed)):
        node = block.folded(place, new.encode() if new else leaf)
        for before, right in zip(states, rest):
            state = before.copy()
            state.update(node)
            state.update(right)
            node = state.hexdigest().encode()
        proof = b"".join(a + b for a, b in block.siblings(place)) + siblings
        out.append({"folded": node.decode(), "proof": sha256(proof).hexdigest()})
    return out
