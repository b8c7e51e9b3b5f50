"""Near-duplicate vectors by sorted projection passes.

In every pass, vectors are put in the order of a string of random hashes, so
that near vectors tend to stand close, and each is compared with its next
neighbours.  Links of all passes are united into components.  Inside a component
all vectors are then compared with each other, block by block, which finds the
links that no window held.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table

#: Least number of orders to look at, and how many next neighbours to compare in each.
PASSES, WINDOW = 10, 64
#: Expected share of separate pairs at the threshold that some window holds, whatever the number of vectors.
RECALL = 0.999
#: Bits in a vector's string of hashes.
BITS = 62
#: Rows compared in one task, besides the window that reaches into the next block.
BLOCK = 2048
#: Vectors of one component in a block; larger components are compared by pairs of blocks.
COMPONENT_BLOCK = 1024


def passes_for(largest: int, threshold: float) -> int:
    """Passes that find a pair at the threshold among ``largest`` vectors with probability ``RECALL``.

    Two vectors have one hash in common with probability ``p = 1 - angle / pi``.  They
    stand within the window if about ``log2(largest / WINDOW)`` leading hashes agree.
    This holds for vectors that are spread over all directions.
    """
    same = 1 - acos(max(-1.0, min(1.0, threshold))) / pi
    if largest <= WINDOW or same == 1:
        return PASSES
    found = max(same, 1e-3) ** log2(largest / WINDOW)
    return max(PASSES, ceil(log(1 - RECALL) / log1p(-found)))


@cache
def _directions(size: int, number: int) -> np.ndarray:
    """Random directions for one pass, the same in every task."""
    return np.random.default_rng((size, number)).standard_normal((size, BITS))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype("f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(vectors: pd.Series, passes: int) -> pd.Series:
    """One hash string for each pass, as a long whose order is the string's."""
    out, places = pd.Series(index=vectors.index, dtype=object), 1 << np.arange(BITS)[::-1]
    for size, part in vectors.groupby(vectors.map(len)):
        unit = _unit(part)
        out[part.index] = list(np.stack([(unit @ _directions(size, n) > 0) @ places for n in range(passes)], axis=1))
    return out


def _neighbours(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` from the windows of all passes; each block returns what joins its groups."""
    spark = vectors.sparkSession
    largest = vectors.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    passes = passes_for(largest, threshold)

    @F.pandas_udf("array<long>")
    def keys(rows: pd.Series) -> pd.Series:
        return _keys(rows, passes)

    hashed = vectors.select("uid", "kind", F.posexplode(keys("vector")).alias("pass", "key"))
    ordered = (hashed.repartitionByRange("pass", "kind", "key", "uid").sortWithinPartitions("pass", "kind", "key", "uid")
               .select("uid", "pass", F.monotonically_increasing_id().alias("at")))
    ordered = stored(ordered.select("uid", "pass", F.shiftright("at", 33).alias("part"),
                                    F.col("at").bitwiseAND((1 << 33) - 1).alias("at")), "vector-order")
    sizes = ordered.groupBy("part").count().orderBy("part").collect()  # one row per partition
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    starts = spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("at")
    block = F.floor(rank / BLOCK)
    blocks = F.when((rank % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    placed = (ordered.join(F.broadcast(starts), "part")
              .select("uid", "pass", rank.alias("rank"), F.explode(blocks).alias("block")).join(vectors, "uid"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank", ignore_index=True)
        uid, found = rows["uid"].to_numpy(), []
        for _, part in rows.groupby(["pass", "kind"]):
            unit, at = _unit(part["vector"]), part.index.to_numpy()
            for step in range(1, min(WINDOW + 1, len(part))):
                near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= threshold)
                found.append(np.stack([at[near], at[near + step]]))
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
        top, old = np.arange(len(rows)), None
        while old is None or (top != old).any():  # the first row that each is linked to, over any number of links
            old = top.copy()
            np.minimum.at(top, a, old[b])
            np.minimum.at(top, b, old[a])
            top = top[top]
        linked = np.flatnonzero(top != np.arange(len(rows)))
        return pd.DataFrame({"a": uid[top[linked]], "b": uid[linked]})

    return placed.groupBy("block").applyInPandas(compare, "a long, b long")


def _links_inside(members: DataFrame, threshold: float) -> DataFrame:
    """``uid, n``: how many other rows each vector links to in its component."""
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / COMPONENT_BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("uid"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    pairs = members.join(parts, "root").select("*", own.alias("own"), other)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, copies, own = _unit(rows["vector"]), rows["copies"].to_numpy(), rows["own"].to_numpy()
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if (own != own[0]).any():
            near &= own[:, None] != own  # pairs inside a block are counted where it meets itself
        return pd.DataFrame({"uid": rows["uid"], "n": near @ copies})

    return (pairs.groupBy("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .applyInPandas(count, "uid long, n long").groupBy("uid").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id",
                           embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Links and component of every vector: ``vec_id, n_links, component_id, kept``.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``; the search is approximate, but no pair below it links.  Rows
    whose label is null, or whose vector is null, empty, all zero or has a null or
    non-finite component, link with nothing, and neither do vectors of different
    sizes.  Equal vectors are compared once and counted as often as they occur.
    """
    vector = F.col(embedding)
    sound = (F.col(label).isNotNull() & vector.isNotNull() & F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kind = F.when(F.coalesce(sound, F.lit(False)), F.concat(  # vectors of different kinds are never compared
        F.size(vector).cast("string"), F.lit(":"), F.col(label).cast("string")))
    same = ["kind", "hash", "other_hash"]
    rows = vectors.select(F.col(vec_id).alias("vec_id"), kind.alias("kind"), F.xxhash64(vector).alias("hash"),
                          F.hash(vector).alias("other_hash"), vector.alias("vector"))
    distinct = stored(rows.where("kind is not null").groupBy(*same).agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("uid", F.monotonically_increasing_id()), "vectors")
    links = _neighbours(distinct.select("uid", "kind", "vector"), threshold)
    roots = stored(connected_components(links).withColumnRenamed("node", "uid"), "vector-roots")
    members = distinct.join(roots, "uid")
    inside = _links_inside(members.select("uid", "root", "vector", "copies"), threshold)
    smallest = members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    found = (distinct.drop("vector").join(roots, "uid", "left").join(smallest, "root", "left").join(inside, "uid", "left")
             .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
                     F.coalesce("smallest", "first_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.drop("vector").join(found, same, "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings`` of equal label, at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
