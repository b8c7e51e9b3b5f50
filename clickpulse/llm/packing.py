"""Best-fit packing of documents into training sequences of a fixed size.

Two documents of one source, or of one duplicate cluster, never share a
sequence.  Documents are dealt evenly into shards; each shard packs its own,
largest first, and always into the fullest open sequence that takes them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table

#: Bytes in one sequence.
CAPACITY = 8192
#: Documents packed together in one task; enough for tight fits, small in memory.
SHARD_ROWS = 20_000


class OpenBins:
    """Bins ordered by the room they have left, each with a bitmap of what it holds.

    They stand in blocks.  A block knows the bits that all its bins share, so a
    search steps over a whole block when none of its bins can take the item.
    """

    def __init__(self, block: int = 256):
        self._block = block
        self._bins: list[list[tuple[int, int, int]]] = [[]]
        self._shared = [0]

    def _at(self, room: int) -> int:
        """The first block that ends with at least this room, or the last one."""
        return min(bisect_left(self._bins, room, key=lambda b: b[-1][0] if b else -1), len(self._bins) - 1)

    def _recount(self, i: int) -> None:
        shared = -1
        for _, _, held in self._bins[i]:
            shared &= held
        self._shared[i] = shared if self._bins[i] else 0

    def add(self, room: int, number: int, held: int) -> None:
        i = self._at(room)
        bins = self._bins[i]
        self._shared[i] = self._shared[i] & held if bins else held
        insort(bins, (room, number, held))
        if len(bins) > 2 * self._block:
            self._bins[i:i + 1] = bins[:self._block], bins[self._block:]
            self._shared[i:i + 1] = 0, 0
            self._recount(i)
            self._recount(i + 1)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest bin with room for ``size`` that holds none of ``bits``."""
        for i in range(self._at(size), len(self._bins)):
            if self._shared[i] & bits:
                continue
            bins = self._bins[i]
            for j in range(bisect_left(bins, (size,)), len(bins)):
                if not bins[j][2] & bits:
                    found = bins.pop(j)
                    if not bins and len(self._bins) > 1:
                        del self._bins[i], self._shared[i]
                    else:
                        self._recount(i)
                    return found
        return None


def best_fit(sizes: list[int], groups: list[tuple], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each item; items that share a value in the same place of ``groups`` are kept apart.

    Null group values conflict with nothing.  Sizes lie between 0 and ``capacity``.
    """
    count = Counter((i, g) for values in groups for i, g in enumerate(values) if g is not None)
    bit = {g: 1 << k for k, g in enumerate(g for g, n in count.items() if n > 1)}
    least, n_bins, bins = min(sizes, default=0), 0, OpenBins()
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        bits = sum(bit.get(g, 0) for g in enumerate(groups[k]))
        room, number, held = bins.take(sizes[k], bits) or (capacity, n_bins, 0)
        n_bins += number == n_bins
        placed[k] = number, capacity - room
        if room - sizes[k] >= least:
            bins.add(room - sizes[k], number, held | bits)
    return placed


def packed(docs: DataFrame, size: Column, source: Column, cluster: Column, doc_id: str = "doc_id",
           capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, start, length, bin_id, bin_start``.

    A document longer than ``capacity`` is cut: its full pieces fill sequences of
    their own and the rest is packed like a short document.  A null or negative
    size counts as 0; such documents get a place too.  A null source or cluster
    conflicts with nothing.  Repeated rows are packed one by one.  Bin ids are
    unique but not consecutive.
    """
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long").alias("size"),
        source.alias("source"), cluster.alias("cluster"), F.monotonically_increasing_id().alias("row")), "packing")
    shards = max(1, -(-rows.count() // shard_rows))
    rest = F.col("size") - F.col("size") % capacity
    rest = F.when((F.col("size") > 0) & (rest == F.col("size")), rest - capacity).otherwise(rest)
    place = "doc_id, start, length, bin_id, bin_start".split(", ")
    full = (rows.where(F.col("size") > capacity)
            .select("doc_id", "row", F.explode(F.sequence(F.lit(0), (rest / capacity).cast("long") - 1)).alias("piece"))
            .select("doc_id", (F.col("piece") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"),
                    (-1 - F.xxhash64("row", "piece").bitwiseAND((1 << 62) - 1)).alias("bin_id"),
                    F.lit(0).cast("long").alias("bin_start")))
    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")
    # As text, large numbers stay exact beside nulls in pandas.
    exact = [F.col(c).cast("string").alias(c) for c in ("doc_id", "source", "cluster")]
    tails = rows.select(*exact, rest.alias("start"), (F.col("size") - rest).alias("length"), shard)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        groups = part[["source", "cluster"]].itertuples(index=False, name=None)
        bins = np.array(best_fit(part["length"].tolist(), list(groups), capacity), "i8").reshape(-1, 2)
        return part.assign(bin_id=part["shard"] * (1 << 32) + bins[:, 0], bin_start=bins[:, 1])[place]

    kind = full.schema["doc_id"].dataType
    short = tails.groupBy("shard").applyInPandas(pack, full.withColumn("doc_id", F.lit(None).cast("string")).schema)
    return short.withColumn("doc_id", F.col("doc_id").cast(kind)).unionByName(full)


def text_cluster(text: Column) -> Column:
    """Equal for texts that differ only in case and white space; null for a null text."""
    return F.when(text.isNotNull(), F.xxhash64(F.lower(F.btrim(F.regexp_replace(text, r"\s+", " ")))))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 8,192 bytes, copies and sources kept apart."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """A documents table packed by the bytes of its texts."""
    text = F.col("text")
    return packed(docs, F.octet_length(text), F.col("source"), text_cluster(text))
