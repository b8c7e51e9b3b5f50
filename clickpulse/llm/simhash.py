"""Near-duplicate texts by SimHash fingerprints and Golay-code fuzzy hashing.

A binary Golay code of length 23 puts every 23-bit word within three bits of
exactly one codeword.  A word's keys are the codewords within *four* bits of it,
one or six of them.  Two words that differ in at most two bits have a word
between them that is one bit from each; the codeword nearest to that middle
word is a key of both.  So equal keys find near words without trying bit flips.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in
at most two bits, at least one segment is equal and the next one differs in at
most two bits: each fingerprint is filed under (equal segment, codeword of the
next segment), three segments with one or six codewords each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table

#: The code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: First bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Largest distance that the keys cover.
MAX_DISTANCE = 2
#: Members of a key group that are still compared with each other.
PAIRED_GROUP = 64


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles as a long.

    ASCII letters are lower-cased; words are separated by ASCII white space and
    joined by one space in a shingle.  A text with fewer words is one shingle; a
    null text or one without words has fingerprint 0.  A bit is set if it is set
    in more than half of the shingles' XXH64 hashes (seed 42), repeats included.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _fingerprint(text: bytes | None, shingle: int, block: int = 1 << 16) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), "<u8", n)
    ones = sum(np.unpackbits(hashes[i:i + block].view("u1").reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype="i8") for i in range(0, n, block))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words, and per syndrome the flips that lead to a key.

    Rows with one key instead of six repeat it.
    """
    unit = [1]
    for _ in range(22):
        unit.append(unit[-1] << 1 ^ (GENERATOR if unit[-1] >> 10 else 0))
    syndromes = np.zeros(1, "u2")
    for s in unit:
        syndromes = np.concatenate([syndromes, syndromes ^ np.uint16(s)])
    nearest = {int(syndromes[e]): e for n in range(4) for bits in combinations(range(23), n)
               for e in [sum(1 << i for i in bits)]}
    flips = [sorted({nearest[s], *(1 << i ^ nearest[s ^ unit[i]] for i in range(23))}) for s in range(2048)]
    return syndromes, np.array([(f * 6)[:6] for f in flips], "u4")


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, six columns with repeats."""
    syndromes, flips = _golay()
    return (words[:, None].astype("u4") ^ flips[syndromes[words]]) >> 11


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under each of its keys."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype("i8")
        parts = [(prints.view("u8") >> np.uint64(at)) & np.uint64((1 << n) - 1) for at, n in SEGMENTS]
        for i, same in enumerate(parts):
            near = np.sort(golay_keys(parts[(i + 1) % 3]), axis=1)
            first = np.hstack([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]])
            keys = (np.uint64(i) << np.uint64(60) | same << np.uint64(12))[:, None] | near.astype("u8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view("i8")), pa.array(np.repeat(prints, first.sum(axis=1)))], ["key", "print"])


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join the same fingerprints as all pairs within ``distance`` bits do.

    Small key groups are compared pair by pair.  In a large group the pairs could
    grow with its square; there, fingerprints meet at the words one flip away from
    them, which at most 65 fingerprints share, and each links to the smallest.
    """
    filed = prints.mapInArrow(_filed, "key long, print long").repartition("key")
    sizes = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(filed.join(sizes, "key"), "simhash-keys")
    small = shared.where(F.col("n") <= PAIRED_GROUP).select("key", F.col("print").alias("a"))
    other = small.withColumnRenamed("a", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = small.join(other, (small["key"] == other["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")
    if distance == 0:
        return pairs
    crowded = shared.where(F.col("n") > PAIRED_GROUP).select("print").distinct()
    reach = [F.lit(0), *(F.lit(1 << i if i < 63 else -1 << 63) for i in range(64))]
    if distance == 1:
        # Both ends of a one-bit link reach each other's own word; a third word between two does not count.
        reached = crowded.select("print", F.explode(F.array(*reach[1:])).alias("flip"))
        other = crowded.select(F.col("print").alias("b"))
        met = reached.select(F.col("print").alias("a"), F.col("print").bitwiseXOR(F.col("flip")).alias("b"))
        return pairs.unionByName(met.join(other, "b").select("a", "b"))
    met = (crowded.select("print", F.explode(F.array(*reach)).alias("flip"))
           .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("word"))
           .agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
           .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")))
    return pairs.unionByName(met.where("a <> b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate component of every row: ``doc_id, fingerprint, component_id``.

    Texts link if their SimHashes differ in at most ``distance`` bits (0 to 2);
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints
    are compared once, however many rows share them.  Null texts and texts
    without words have fingerprint 0 and link like others.  Repeated ids keep one
    row each; a null id is never a component's id unless all its ids are null.
    Other columns of ``docs`` are not read.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}, not {distance}")
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("print")), "simhash")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_links(prints.select("print"), distance)).withColumnRenamed("node", "print")
    classes = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = stored(classes.join(smallest, "root").select("print", "component_id"), "simhash-classes")
    return rows.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with its smallest id.

    Ids may be null or repeated: null ids come last, and of rows with the same id
    one is kept.  The columns stay as they are.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = stored(docs.select(whole.alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    order = F.struct(F.col("doc")[doc_id].isNull().alias("unnamed"), F.col("doc")[doc_id].alias("id"), "row")
    found = near_duplicates(rows.select(order.alias("place"), F.col("doc")[text].alias("text")), "place", "text", shingle, distance)
    kept = found.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
