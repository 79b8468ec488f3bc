"""The corpus pipeline on made-up documents: every stage's decisions take effect."""

import random

import corpus_pipeline
from llm.conftest import SCHEMA, doc_rows, prose


def test_stages_in_order(spark, tmp_path, odd_texts):
    rng = random.Random(9)
    passage = prose(rng, 30)
    clean = [prose(rng, 80) + "." for _ in range(200)]
    junk = [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(20)]
    leaks = [prose(rng, 60) + " " + passage + " " + prose(rng, 20) for _ in range(5)]
    texts = odd_texts + clean + clean[:50] + junk + leaks
    docs = spark.createDataFrame(doc_rows(texts), SCHEMA).drop("score", "shard")
    docs.union(docs.limit(60)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    n = len(odd_texts)

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
    sound, distinct, unseen, mixed = kept.values()
    assert set(range(n, n + 250)) <= set(sound) and not set(range(n + 250, n + 270)) & set(sound)
    assert len(distinct) == len(set(distinct)) and set(range(n, n + 200)) <= set(distinct)
    assert not set(range(n + 200, n + 250)) & set(distinct)
    assert set(distinct) - set(unseen) == set(range(n + 270, n + 275))
    assert len(mixed) > len(set(mixed)) and set(mixed) <= set(unseen)

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard"]
    assert sorted(r.doc_id for r in out.collect()) == mixed
