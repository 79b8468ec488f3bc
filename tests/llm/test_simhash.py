"""SimHash groups against all pairs of a plain computation."""

import random

import xxhash
from deskbook.llm.components import connected_components
from deskbook.llm.simhash import near_duplicates, one_of_each, segment_masks
from llm.conftest import SCHEMA, doc_rows, prose


def plain_print(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lower = lower.replace(blank, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_masks_leave_one_bit_at_most():
    rng = random.Random(1)
    for bits in range(1, 7):
        masks = segment_masks(bits)
        for _ in range(3000):
            diff = sum(1 << b for b in rng.sample(range(64), rng.randint(0, bits)))
            assert min((diff & m).bit_count() for m in masks) <= 1


def test_same_groups_as_all_pairs(spark, odd_texts):
    rng = random.Random(11)
    texts = list(odd_texts)
    for _ in range(3):
        words = prose(rng, 300).split(" ")
        for _ in range(40):  # near copies with a few changed words
            copy = list(words)
            for i in rng.sample(range(300), rng.randint(0, 4)):
                copy[i] = prose(rng, 1)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(doc_rows(texts), SCHEMA)
    got = near_duplicates(docs).collect()
    want = [plain_print(t) for t in texts]
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == dict(enumerate(want))
    linked = [(i, j) for i in range(len(want)) for j in range(i) if (want[i] ^ want[j]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in got} == groups_of(range(len(want)), linked)


def test_one_of_each_with_shared_and_missing_ids(spark):
    rng = random.Random(12)
    first, second, third = (prose(rng, 200) for _ in range(3))
    rows = [(1, first), (1, first.replace(" ", "  ")), (None, second), (None, second.replace(" ", "  ")), (None, second),
            (1, third), (None, third)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept) == sorted([(1, first), (0, second), (1, third)])


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
