"""Shards hold near-equal bytes, alike documents stay together, and slots have no gaps."""

from collections import Counter

import pytest
from deskbook.llm import sharding
from llm.conftest import SCHEMA, doc_rows, prose


@pytest.mark.parametrize("shards", [1, 2, 7, 24])
def test_equal_bytes_and_gapless_slots(spark, shards):
    import random
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 12)) for _ in range(3000)] + ["same text"] * 1500 + [None, ""]
    docs = spark.createDataFrame(doc_rows(texts, ["hot" if i % 3 else f"s{i % 50}" for i in range(len(texts))]), SCHEMA)
    placed = docs.select("doc_id", sharding.byte_size().alias("size"), sharding.shard_column(docs, shards).alias("shard"))
    rows = sharding.with_slots(placed, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, counts = Counter(), Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        sizes[r.shard] += r["size"]
        counts[r.shard] += 1
    assert set(sizes) == set(range(shards))
    mean = sum(sizes.values()) / shards
    assert max(abs(s - mean) for s in sizes.values()) < 0.02 * mean
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_documents_alike_share_shards(spark):
    texts = ["x" * 50] * 4000
    docs = spark.createDataFrame(doc_rows(texts, [f"s{i % 8}" for i in range(4000)]), SCHEMA)
    docs = docs.withColumn("shard", sharding.shard_column(docs, 8, ("source",)))
    assert docs.select("source", "shard").distinct().count() <= 16


def test_odd_rows_and_empty_table(documents, no_documents):
    docs = documents.union(documents)
    shards = docs.select("doc_id", sharding.shard_column(docs, 4).alias("n")).distinct()
    assert shards.count() == documents.count()  # copies of a row share a shard
    assert no_documents.select(sharding.shard_column(no_documents, 4)).count() == 0
    bare = docs.select("doc_id", "text")
    assert bare.select(sharding.shard_column(bare, 4).alias("n")).distinct().count() > 1
