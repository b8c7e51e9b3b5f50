"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import packing, quality, secrets, simhash
from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(quality.quality(F.col("text"))["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    found = secrets.scan(docs, secrets.train(secrets.example_findings(spark)), path="source")
    return secrets.redacted(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
