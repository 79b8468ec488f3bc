"""Turn raw documents into the shards of a training corpus.

``run(spark, folder)`` reads documents and benchmark from the folder and applies the stages in
order. Each stage gets everything the one before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.llm import decontamination, mixing, quality, sharding, simhash
from deskbook.session import written


def sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject junk documents."""
    return quality.sound_documents(spark, docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source takes its share of the words."""
    return mixing.mixed(docs, budget=1.5, max_epochs=2.0)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard, of 24 with near-equal bytes."""
    return docs.withColumn("shard", sharding.shard_column(docs, 24))


STAGES = [
    ("quality classifier", sound),
    ("near-duplicates", distinct),
    ("benchmark decontamination", unseen),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder: the mixed corpus with its shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
