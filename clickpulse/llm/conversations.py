"""A prefix trie of conversations: what they share turn by turn, and what sharing it saves.

Every distinct sequence of first turns is a node, named by the smallest id of the
conversations that begin with it and its number of turns.  Sums over subtrees come
from a centroid decomposition: a large component is split at the node below which
about half of it lies, and the sum of the lower half is added to the nodes from
there to the component's top.  Components that fit in a task are summed there.  A
trie of any shape takes few steps that way, be it one conversation of a million turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.operators.scan import ordered_scan

#: Turns under a component that is summed in one task.
BLOCK_TURNS = 1 << 14
#: Ids that differ only in so many low bits are one piece of a node's list of conversations.
PIECE_BITS = 12

_LANES = ["lane_0", "lane_1", "lane_2", "lane_3"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` with the turns of each conversation numbered from 1 by ``turn``.

    Null turns come first, equal ones in order of role and text.  Null roles and texts
    become empty.  Turns without a conversation id are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return ordered_scan(rows, ["conv_id"], [F.col("turn"), F.col("role"), F.col("text")], row_number="depth").drop("turn")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with a key of all turns up to it and of those before it: ``conv_id, depth, node, parent, size``.

    A key adds up 128 hashed bits of every turn and its place, so a long conversation
    can be worked on in pieces.
    """
    hashed = F.sha2(F.concat_ws(":", "depth", F.octet_length("role"), "role", "text"), 256)
    lanes = {lane: F.conv(F.substring(hashed, 1 + 8 * i, 8), 16, 10).cast("long") for i, lane in enumerate(_LANES)}
    own = stored(turns.where("depth > 0").select("conv_id", "depth", F.octet_length("text").cast("long").alias("size"), *(
        c.alias(f"own_{lane}") for lane, c in lanes.items())), "turns")
    summed = ordered_scan(own, ["conv_id"], [F.col("depth")], sums={lane: (F.col(f"own_{lane}"), True) for lane in _LANES})
    before = F.concat_ws("-", F.col("depth") - 1, *(F.col(lane) - F.col(f"own_{lane}") for lane in _LANES))
    return summed.select("conv_id", "depth", F.concat_ws("-", "depth", *_LANES).alias("node"), before.alias("parent"), "size")


def prefix_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, depth, role, text``, with depths 1, 2, ... in each
    conversation (see ``numbered_turns``) and no nulls; a conversation without turns
    is one row of depth 0.  No turns at all give no rows.

    * ``conv_id, depth``: the node; ``parent_conv_id``: that of the node one turn up;
    * ``n_convs``: conversations that begin with it; ``n_children``: next turns;
    * ``n_leaves``: ends of the trie from here on;
    * ``saved_tokens``: bytes of text from here on that are stored once instead of for each conversation;
    * ``ends_sha256``: hash of the ids, ascending and joined by commas, of the conversations that end here.
    """
    rows = _prefixes(turns)
    empty = "-".join(["0"] * (1 + len(_LANES)))
    lone = turns.where("depth = 0").select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(empty).alias("node"),
                                           F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("size"))
    rows = stored(rows.select("conv_id", F.col("depth").cast("long").alias("depth"), "node", "parent", "size").unionByName(lone), "prefixes")
    ends = stored(rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("length")), "ends")
    # The turns that follow in all conversations measure how much lies below a node.
    later = (F.col("length") - F.col("depth") + 1).alias("later")
    begun = rows.join(ends.select("conv_id", "length"), "conv_id").select("conv_id", "depth", "node", "parent", "size", later)
    root = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(empty).alias("node"), F.lit(None).cast("string").alias("parent"),
                       F.lit(0).cast("long").alias("size"), (F.col("length") + 1).alias("later"))
    found = begun.where("depth > 0").unionByName(root).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("size").alias("size"), F.count("*").alias("n_convs"), F.sum("later").alias("below"))
    found = stored(found, "nodes")
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(found.join(children, "node", "left").join(above, "parent", "left")
                   .fillna(0, ["n_children"]), "linked-nodes")
    own = nodes.select("conv_id", "depth", "parent_conv_id", "below", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    ways = rows.where("depth > 0").join(nodes.select("node", F.col("conv_id").alias("at_id"), "parent_conv_id"), "node").select(
        "conv_id", "depth", "at_id", F.col("parent_conv_id").alias("from_id"))
    sums = _subtree_sums(own, ways, ["n_leaves", "saved_tokens"], block_turns)
    return (nodes.join(sums, ["conv_id", "depth"]).join(_id_hashes(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the conversations that end at each node.

    Their ids are first joined in pieces of neighbouring ones, then hashed in a stream,
    so no list of all of them is held.
    """
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"], batch["ids"]):
                if name != node:
                    done.append((node, state.hexdigest()))
                    node, state = name, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "ends_sha256"], dtype=object)
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    piece = F.shiftright("conv_id", PIECE_BITS).alias("piece")
    pieces = ends.groupBy("node", piece).agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInPandas(hashes, "node string, ends_sha256 string"))


def _subtree_sums(nodes: DataFrame, ways: DataFrame, values: list[str], most: int) -> DataFrame:
    """Sums of ``values`` over each node and all below it: ``conv_id, depth`` and the sums.

    ``below`` is how much lies at and below a node.  ``ways`` leads down each conversation:
    for its turn ``depth`` the node ``at_id``, and the node ``from_id`` one turn before.
    A component is known by its top.
    """
    node, sums = ["conv_id", "depth"], [F.sum(v).alias(v) for v in values]
    top = nodes.where("depth = 0").select(F.struct("depth", "conv_id").alias("top")).first()
    if top is None:
        return nodes.select(*node, *values)
    left = nodes.withColumn("top", F.struct(F.lit(0).cast("long").alias("depth"), F.lit(top[0][1]).alias("conv_id")))
    small, gained = [], []
    while True:
        totals = left.groupBy("top").agg(F.max("below").alias("total"))
        left = stored(left.join(totals, "top"), "components")
        small.append(left.where(F.col("total") <= most))
        large = left.where(F.col("total") > most)
        # The nodes with half of a component below them stand in one line; the centroid is its end.
        centres = stored(large.where("2 * below >= total").groupBy("top").agg(
            F.max_by(F.struct("conv_id", "depth", "below"), "depth").alias("centre")), "centroids")
        if centres.isEmpty():
            break
        step = ways.select("conv_id", F.col("depth").alias("next"), "at_id", "from_id")
        met = large.join(centres, "top").withColumn("next", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1))
        cut = stored(met.join(step, ["conv_id", "next"], "left").withColumn("side", F.when(
            F.col("from_id") == F.col("centre.conv_id"), "below").when(
            (F.col("conv_id") == F.col("centre.conv_id")) & (F.col("depth") == F.col("centre.depth")), "centre").otherwise("above")), "split")
        halves = stored(cut.where("side <> 'above'").groupBy("top", "centre").agg(*sums), "halves")
        up = ways.select(F.col("conv_id").alias("id"), F.col("depth").alias("at"), "from_id")
        path = stored(halves.join(up, (F.col("id") == F.col("centre.conv_id")) & (F.col("at") > F.col("top.depth"))
                                  & (F.col("at") <= F.col("centre.depth")))
                      .select(F.col("from_id").alias("conv_id"), (F.col("at") - 1).alias("depth"), *values, F.col("centre.below").alias("less")), "paths")
        gained += [path.select(*node, *values), halves.select("centre.conv_id", "centre.depth", *values)]
        lower = cut.where("side = 'below'").withColumn("top", F.struct((F.col("centre.depth") + 1).alias("depth"), F.col("at_id").alias("conv_id")))
        upper = (cut.where("side = 'above'").join(path.select(*node, "less"), node, "left")
                 .withColumn("below", F.col("below") - F.coalesce("less", F.lit(0))))
        left = lower.select(*nodes.columns, "top").unionByName(upper.select(*nodes.columns, "top"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds each node to the one above it; deeper nodes come first."""
        top, waiting = None, {}
        for batch in batches:
            out = []
            for part, name, depth, parent, *own in batch.itertuples(index=False, name=None):
                if part != top:
                    top, waiting = part, {}
                own = [a + b for a, b in zip(own, waiting.pop((name, depth), nothing))]
                waiting[parent, depth - 1] = [a + b for a, b in zip(own, waiting.get((parent, depth - 1), nothing))]
                out.append((name, depth, *own))
            yield pd.DataFrame(out, columns=[*node, *values])

    nothing = [0] * len(values)
    whole = reduce(DataFrame.unionByName, small).select(
        F.concat_ws(" ", "top.depth", "top.conv_id").alias("top"), *node, F.coalesce("parent_conv_id", "conv_id").alias("parent"), *values)
    whole = whole.repartition("top").sortWithinPartitions("top", F.desc("depth")).mapInPandas(summed, nodes.select(*node, *values).schema)
    return reduce(DataFrame.unionByName, gained, whole).groupBy(*node).agg(*sums)
