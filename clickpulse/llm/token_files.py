"""Token-id files compressed by a grammar, one per block of documents.

In each block, pairs of neighbouring ids that occur often become one new symbol,
again and again, until no pair is frequent (Re-Pair).  The file keeps the rules
and how many ids each symbol stands for, so any stretch of ids can be decoded
without the ones before it.  Files are rows of a Parquet table, which any store
that Spark writes to can hold.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tokens import encoder, stretches
from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table

#: Ids in a block, after which the next document begins a new one.
BLOCK_IDS = 1 << 20
#: A pair that occurs less often stays as it is.
FREQUENT = 64
#: Bytes of text that are encoded at once.
PORTION = 8 << 20
#: Words that a task remembers; it runs one Python process, so there is room for more.
REMEMBERED = 1 << 20
#: Cells that pairs are counted in first, a power of two.
CELLS = 1 << 20
#: Spreads pairs over the cells; odd, so that every bit of a symbol counts.
SPREAD = np.int32(0x1E3779B1)


class Block(NamedTuple):
    """Compressed ids: symbol ``base + i`` stands for ``left[i], right[i]``, which are ``lengths[i]`` ids in all."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, frequent: int = FREQUENT) -> Block:
    """Replace frequent pairs of neighbours by new symbols, round by round, from left to right where they overlap."""
    base = top = int(ids.max(initial=-1)) + 1
    symbols, rules, sizes = ids.astype("i4"), [np.empty((0, 2), "i8")], np.ones(base, "i8")
    at = np.arange(len(symbols) - 1)
    while len(at):
        cells = (symbols[:-1] * SPREAD + symbols[1:] & CELLS - 1)[at].astype(np.intp)
        at = at[(np.bincount(cells, minlength=CELLS) >= frequent)[cells]]  # a pair cannot be frequent in a cell that is not
        kind, kinds = pd.factorize(symbols[at].astype("i8") << 32 | symbols[at + 1])
        often = (np.bincount(kind, minlength=len(kinds)) >= frequent)[kind]
        at, kind = at[often], kind[often]
        if not len(at):
            break
        # In a run of overlapping pairs every other one is taken.
        place = np.arange(len(at))
        begun = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        taken = (place - begun) & 1 == 0
        places, kind = at[taken], kind[taken]
        used = np.bincount(kind, minlength=len(kinds)) > 0
        pair = np.stack([kinds[used] >> 32, kinds[used] & 0xFFFFFFFF], axis=1)
        rules.append(pair)
        sizes = np.concatenate([sizes, sizes[pair].sum(axis=1)])
        symbols[places] = top + (np.cumsum(used) - 1)[kind]
        stay = np.ones(len(symbols), bool)
        stay[places + 1] = False
        symbols = symbols[stay]
        top += len(pair)
        # No frequent pair is left, so only pairs with a new symbol can be frequent next.
        new = places - np.arange(len(places))
        near = np.zeros(len(symbols) + 1, bool)
        near[new] = near[new - 1] = True  # the place before the first is the last one, which begins no pair
        at = np.flatnonzero(near[:len(symbols) - 1])
    left, right = np.concatenate(rules).astype("i4").T
    return Block(base, left, right, sizes[base:].astype("i4"), symbols)


def decompress(block: Block, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only symbols that reach into them are expanded, each once."""
    base, left, right, lengths, out = block
    size = np.append(np.ones(base, "i8"), lengths)[out]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    out, size = out[first:last], size[first:last]
    skipped = start - (int(ends[first - 1]) if first else 0)
    used = np.flatnonzero(np.bincount(out, minlength=base)[base:])
    ids = (used + base).astype("i4")
    while (wide := ids >= base).any():
        places = np.cumsum(1 + wide) - 1 - wide
        rule, grown = ids[wide] - base, np.empty(len(ids) + int(wide.sum()), "i4")
        grown[places] = ids
        grown[places[wide]], grown[places[wide] + 1] = left[rule], right[rule]
        ids = grown
    # Symbols that are ids stand for themselves, the others for a stretch behind them.
    begins = np.arange(base + len(left))
    begins[base + used] = base + np.cumsum(lengths[used]) - lengths[used]
    return stretches(np.append(np.arange(base, dtype="i4"), ids), begins[out], size)[skipped:skipped + stop - start]


def _as_bytes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: the last are mostly zero and take no room in a file."""
    return b"".join([(numbers >> shift).astype("u1").tobytes() for shift in (0, 8, 16, 24)])


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(4, -1).T.copy().view("<i4").ravel()


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in portions of about ``PORTION`` bytes of text; texts stay whole."""
    number = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype="i8") // PORTION
    begins = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
    for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
        yield batch.slice(begin, end - begin)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids to a new folder in order of ``doc_id``.

    A null text is an empty one, so it has only its end id.  Null ids come first
    and rows with equal ids are in order of their texts' hashes.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = rows.schema["doc_id"].dataType
    block = T.StructType([T.StructField("doc_ids", T.ArrayType(T.StringType())), *T.StructType.fromDDL(
        "part int, block int, sizes array<int>, base int, left array<int>, right array<int>, lengths array<int>, symbols binary")])
    kinds = [pa.list_(pa.string()), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.int32(), *[pa.list_(pa.int32())] * 3, pa.binary()]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []  # names, sizes and ids of documents in the open block

        def closed() -> pa.RecordBatch:
            names, sizes, ids = zip(*held)
            made = compress(np.concatenate(ids))
            columns = {"doc_ids": list(chain(*names)), "part": part, "block": number, "sizes": np.concatenate(sizes),
                       **made._asdict(), "symbols": _as_bytes(made.symbols)}
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(columns.values(), kinds)], list(columns))

        for batch in batches:
            for some in _portions(batch):
                ids, sizes = encoder(tokenizer, REMEMBERED).batch(some.column("text"))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                names, ends, begin = some.column("doc_id").to_pylist(), np.append(0, np.cumsum(sizes)), 0
                while begin < len(names):
                    # The document that fills the block is its last.
                    end = min(int(np.searchsorted(ends, ends[begin] + block_ids - size)), len(names))
                    held.append((names[begin:end], sizes[begin:end], ids[ends[begin]:ends[end]]))
                    size += int(ends[end] - ends[begin])
                    begin = end
                    if size >= block_ids:
                        yield closed()
                        number, held, size = number + 1, [], 0
        if held:
            yield closed()

    (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(blocks, block)
     .withColumn("doc_ids", F.col("doc_ids").cast(T.ArrayType(key))).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds the document's
    ids as little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, ends = decompress(_block(row)).astype("<i4"), np.cumsum(row.sizes)
                yield pd.DataFrame({"doc_id": pd.Series(list(row.doc_ids), dtype=object), "start": row.at + ends - row.sizes,
                                    "ids": [i.tobytes() for i in np.split(ids, ends[:-1])]})

    sizes = files.select("part", "block", F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda total, x: total + x).alias("size"))
    # First over the few parts, then inside each: no task sorts all blocks.
    earlier = (Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1),
               Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier[0]), F.lit(0)).alias("part_start"))
    starts = (sizes.withColumn("block_start", F.coalesce(F.sum("size").over(earlier[1]), F.lit(0)))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("at")))
    # Starts are one small row for each block, so they go to the files.
    named = files.join(F.broadcast(starts), ["part", "block"]).withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return named.mapInPandas(documents, "doc_id string, start long, ids binary").withColumn("doc_id", F.col("doc_id").cast(key))


def _block(row: NamedTuple) -> Block:
    return Block(row.base, row.left, row.right, row.lengths, _from_bytes(row.symbols))


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence) -> DataFrame:
    """Token ids of some documents in a folder of token files: ``doc_id, ids``.

    Only the blocks that hold them are sent to a task, and there only the stretch of
    each document is decoded.
    """
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType
    wanted = F.array(*(F.lit(i).cast(key) for i in doc_ids)).cast(T.ArrayType(key))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(row.sizes)
                found = [(row.doc_ids[i], decompress(_block(row), int(ends[i] - row.sizes[i]), int(ends[i]))) for i in row.places]
                yield pd.DataFrame(found, columns=["doc_id", "ids"])

    places = F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.array_contains(wanted, F.get("doc_ids", i)))
    held = files.where(F.arrays_overlap("doc_ids", wanted)).withColumn("places", places)
    return (held.withColumn("doc_ids", F.col("doc_ids").cast("array<string>")).mapInPandas(stretches, "doc_id string, ids array<int>")
            .withColumn("doc_id", F.col("doc_id").cast(key)))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files and return what they hold, as sizes and checksums.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the default is ``$TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
