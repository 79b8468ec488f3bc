"""SimHash near-duplicates by deletion-variant signatures.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of the text's word
shingles. Two documents are linked if their fingerprints differ in at most ``max_bits`` bits.

To find links without comparing all pairs, the 64 bits are dealt into blocks, and blocks are
joined into segments such that for any linked pair at least one segment differs by one bit at
most. Each segment is indexed once per bit with that bit left out: fingerprints that differ there
by at most one bit share a variant. With 6 blocks for 4 bits, a linked pair has 2 clean blocks at
least; 6 segments of 3 blocks cover every 2 blocks, so each has 32 bits and random matches are rare.

Within a variant, members are first compared with one of their number. The links found join most
groups of copies as a whole; only members that are still apart are compared pairwise, so a large
group never emits all its pairs and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, combinations_with_replacement
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskbook.llm.columns import text_key, text_of, without
from deskbook.llm.components import connected_components
from deskbook.session import written

SEED = 42
CHUNK = 65_536


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, text_key (a hash of the text) and the 64-bit fingerprint as a signed long.

    Words are separated by ASCII blanks, A-Z count as lower case, and repeated shingles count
    repeatedly. A text of fewer words is one shingle; without words the fingerprint is 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", text_key().alias("text_key"), simhash(text_of()).alias("fingerprint"))


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, last, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans[i:i + CHUNK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


@cache
def segment_masks(max_bits: int) -> list[int]:
    """Bit masks such that numbers differing in at most max_bits bits differ in at most one bit under some mask.

    The bits are dealt into max_bits + 2 blocks, and each mask joins three of them. Masks are added
    until every way to spread the differing bits over the blocks is covered. Up to 6 blocks the
    fewest masks are found by trying all; beyond, each new mask is the one that covers most.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    ways = list(combinations_with_replacement(range(blocks), max_bits))  # the block of each differing bit
    covers = {t: sum(1 << i for i, w in enumerate(ways) if sum(b in t for b in w) <= 1) for t in combinations(range(blocks), 3)}
    left, chosen = (1 << len(ways)) - 1, []
    while left:
        chosen.append(max(covers, key=lambda t: (covers[t] & left).bit_count()))
        left &= ~covers[chosen[-1]]
    if blocks <= 6:
        every = (1 << len(ways)) - 1
        smaller = (c for n in range(1, len(chosen)) for c in combinations(covers, n))
        chosen = next((c for c in smaller if reduce(or_, (covers[t] for t in c)) == every), chosen)
    return [sum(1 << b for i in t for b in range(edges[i], edges[i + 1])) for t in chosen]


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its fingerprint and component_id, the smallest doc_id it is linked to through any chain.

    Every input row gives one row. A document linked to nothing is its own component. Null and
    empty texts share the fingerprint 0 and are linked like any others; a null doc_id never names
    a component unless all its members have none. Returns doc_id, text_key, fingerprint, component_id
    and component_key, the text_key of the document that names the component.
    """
    prints = written(fingerprints(docs, shingle), "simhash")
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    first = written(first, "simhash-distinct")
    roots = connected_components(links(first.select("fingerprint"), max_bits))
    groups = first.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("best"))
    members = written(groups.join(smallest, "root").select(
        "fingerprint", F.col("best.doc_id").alias("component_id"), F.col("best.text_key").alias("component_key")), "simhash-groups")
    return prints.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "component_key")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, with all its columns.

    Documents without an id come last, and among equal ids a hash of the text decides. Rows
    repeated with the same id and text become one.
    """
    groups = written(near_duplicates(docs, shingle, max_bits), "simhash-members")
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    kept = without(docs, groups.where(~first))
    repeated = groups.where(first).groupBy("doc_id", "text_key").count().where("count > 1")
    repeated = written(repeated.drop("count"), "simhash-repeated")
    if repeated.isEmpty():
        return kept
    single = without(kept, repeated)
    again = kept.withColumn("_text_key", text_key()).join(
        repeated.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text_key")), "_text_key") \
        .where(F.col("doc_id").eqNullSafe(F.col("_doc"))).dropDuplicates(["_doc", "_text_key"]).drop("_doc", "_text_key")
    return single.unionByName(again)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect all that are within max_bits bits of each other.

    Not every close pair is listed, but every close pair is connected by the edges.
    """
    shared = W.partitionBy("variant")
    variants = prints.select("fingerprint", F.explode(_variants(F.col("fingerprint"), max_bits)).alias("variant"))
    hub = F.min(F.struct(F.xxhash64("variant", "fingerprint").alias("h"), F.col("fingerprint").alias("f"))).over(shared)
    shared_variants = written(variants.withColumns({"hub": hub["f"], "n": F.count(F.lit(1)).over(shared)})
                              .where("n > 1").drop("n"), "simhash-variants")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    stars = written(shared_variants.select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
                    .where("a <> b").where(near).distinct(), "simhash-links")

    # What the hubs left apart: members of one variant in different groups.
    roots = connected_components(stars)
    apart = shared_variants.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("variant", "fingerprint", F.coalesce("root", "fingerprint").alias("root")) \
        .withColumns({"low": F.min("root").over(shared), "high": F.max("root").over(shared)}) \
        .where("low < high").select("variant", "fingerprint", "root")
    apart = written(apart, "simhash-apart")
    pairs = apart.select("variant", F.col("fingerprint").alias("a"), F.col("root").alias("ra")) \
        .join(apart.select("variant", F.col("fingerprint").alias("b"), F.col("root").alias("rb")), "variant") \
        .where((F.col("ra") < F.col("rb")) & near).select("a", "b")
    return stars.union(pairs)


def _variants(fingerprint: Column, max_bits: int) -> Column:
    """One key per segment and left-out bit; the key also tells which bit and segment it is."""
    keep = [(i, bit, mask & ~(1 << bit)) for i, mask in enumerate(segment_masks(max_bits)) for bit in range(64) if mask >> bit & 1]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for _, _, m in keep])
    return F.transform(masks, lambda m, i: F.xxhash64(fingerprint.bitwiseAND(m), i))
