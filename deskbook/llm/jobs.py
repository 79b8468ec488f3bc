"""Ready-made jobs over a folder of tables: ``job(spark, data_dir)`` gives one row per document, page or neighbour.

The operators keep their own, richer results; a job runs one with production settings over a
whole table and reduces texts, spans and files to sizes and digests that are cheap to compare.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm import (
    decontamination, linededup, mixing, neighbours, quality, secrets, sharding, simhash, toxicity, warc,
)
from deskbook.llm.columns import text_of
from deskbook.session import scratch_path, written

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 150% of all words takes each document, by source weights of 3, 1, 2 in turn."""
    sizes = mixing.measured(_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(sizes), budget=1.5, max_epochs=2.0)
    mix = mixing.with_copies(sizes, mixing.repetition_plan(sizes, targets), F.col("size"), F.col("draw"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and a digest of the items found."""
    hits = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in each document."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < 3)
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secrets.KINDS[:3])]
    return secrets.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list(spans).alias("spans"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 24 with near-equal bytes, and its place in the shard."""
    docs = _table(spark, data_dir, "documents")
    rows = written(docs.select("doc_id", sharding.byte_size().alias("size"), F.crc32(text_of()).alias("text_crc32"),
                               F.lit("bytes").alias("law"), sharding.shard_column(docs, SHARDS).alias("shard")), "shards")
    return sharding.with_slots(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash of 4-word shingles, linked at up to 4 differing bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is sound prose, and whether a corpus should keep it."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality.soundness(spark, quality.train(docs)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document's toxicity, its grade from 0 to 3, and a yes or no."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.severity(spark, model).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("expected_severity"), F.col("s.grade").alias("grade"),
                         (F.col("s.grade") > 0).alias("toxic"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because five or more documents share them, and a digest of the rest."""
    @F.pandas_udf("struct<n_lines: long, kept_sha256: string>")
    def digest(texts: pd.Series, keep: pd.Series) -> pd.DataFrame:
        kept = [linededup.kept_text(t, k) for t, k in zip(texts, keep, strict=True)]
        return pd.DataFrame({"n_lines": [t.count("\n") + 1 for t in texts],
                             "kept_sha256": [sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in kept]})

    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows = linededup.with_bitmaps(docs, linededup.keep_bitmaps(docs, least_length=40, least_docs=5))
    return rows.select("doc_id", digest(text_of(), "keep").alias("d"), "n_dropped") \
        .select("doc_id", "d.n_lines", "n_dropped", "d.kept_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list what they hold when read back by offset."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/crawl")
    records = warc.read_records(warc.normalise(spark, f"{folder}/crawl", f"{folder}/archive"))
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every 50th vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
