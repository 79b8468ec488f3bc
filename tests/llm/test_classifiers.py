"""Held-out accuracy of the quality and toxicity scorers on made-up documents."""

import random
from collections import Counter

from deskbook.llm import quality, toxicity
from llm.conftest import SCHEMA, doc_rows, prose


def test_quality_separates_junk_without_labels(spark, odd_texts):
    rng = random.Random(4)
    sound = [prose(rng, rng.randint(5, 150)) + "." for _ in range(600)]
    junk = [" ".join(w for x in prose(rng, 20).split() for w in [x] * 9) for _ in range(40)]
    junk += [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(40)]
    junk += [" | ".join(prose(rng, 60).split()) for _ in range(40)]
    junk += [prose(rng, 60).replace(" ", "%%% ") for _ in range(40)]
    docs = spark.createDataFrame(doc_rows(odd_texts + sound + junk), SCHEMA)
    scores = {r.doc_id: r.q for r in docs.select("doc_id", quality.soundness(spark, quality.train(docs)).alias("q")).collect()}
    n = len(odd_texts)
    assert all(scores[i] == 0.0 for i in range(4))  # null and blank texts
    assert sum(scores[n + i] >= 0.5 for i in range(600)) >= 597
    assert sum(scores[n + 600 + i] < 0.5 for i in range(160)) >= 157


def test_repetition_counts_wherever_it_stands():
    rng = random.Random(5)
    start = " ".join(f"{prose(rng, 1)}{i % 1500}" for i in range(2000))
    found, _ = quality.shares(start + " one phrase again and again" * 2000)
    assert quality.votes(found)[1] == quality.JUNK
    assert quality.votes(quality.shares(start + " " + start)[0])[1] != quality.JUNK
    assert quality.votes(quality.shares(start + " no no no no")[0])[1] != quality.JUNK
    assert quality.votes(quality.shares("buy buy buy buy")[0])[1] == quality.ABSTAIN


def test_every_word_shape_is_a_feature():
    shapes = {("A" * i).encode(): 1 for i in range(1, 500)}
    assert len(quality.features({}, Counter(shapes))) == 499


def test_toxicity_grades_held_out_documents(spark, odd_texts):
    rng = random.Random(6)
    insults = ["grumbo", "snarfle", "blatzen", "vorpid"]  # made-up insults
    texts = []
    for i in range(1500):
        words = prose(rng, 60).split(" ")
        for _ in range([0, 0, 1, 4, 9][i % 5]):
            words[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "s", "er"])
        texts.append(" ".join(words))
    docs = spark.createDataFrame(doc_rows(texts + odd_texts), SCHEMA)
    labels = [(i, int(i % 5 > 1)) for i in range(1000)] + [(1001, None), (None, 1), (0, 0)]
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.severity(spark, model).alias("s")).collect()}
    right = sum((got[i].grade > 0) == (i % 5 > 1) for i in range(1000, 1500))
    assert right >= 480
    mean = [sum(got[i].expected for i in range(1000 + k, 1500, 5)) / 100 for k in range(5)]
    assert mean[1] < mean[2] < mean[3] < mean[4]
    assert got[1500].expected == 0.0


def test_toxicity_of_a_language_with_few_documents(spark):
    rng = random.Random(8)
    texts = [prose(rng, 40) + (" grumbo" if i % 2 else "") for i in range(800)]  # made-up insults
    texts += [" ".join(rng.choices(["uno", "dos", "tres", "vez", "casa"], k=30)) + (" zurvik" if i % 2 else "") for i in range(40)]
    docs = spark.createDataFrame(doc_rows(texts), SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([(i, i % 2) for i in range(820)], "doc_id long, toxic int"))
    got = docs.where("doc_id >= 820").select("doc_id", toxicity.severity(spark, model).alias("s")).collect()
    assert {r.doc_id: r.s.grade > 0 for r in got} == {i: i % 2 == 1 for i in range(820, 840)}


def test_empty_tables(spark, no_documents):
    model = quality.train(no_documents)
    assert no_documents.select(quality.soundness(spark, model)).count() == 0
    toxic = toxicity.train(no_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert no_documents.select(toxicity.severity(spark, toxic)).count() == 0
