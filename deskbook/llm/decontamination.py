"""Benchmark decontamination: find benchmark passages in training documents by winnowing.

Both sides are cut into words and hashed as 5-word grams. Of every 6 neighbouring grams (a
window of 10 words) only the smallest hash is kept as a fingerprint, so any shared run of 10
words shares at least one fingerprint. Fingerprints are joined, and each hit is extended over
the 10-word windows around it, which are compared with the benchmark's own windows.

Everything is a DataFrame expression. Documents are read once and never shuffled by text:
what leaves the scan is one summary row per document plus the fingerprints that hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.columns import ascii_lower, let, small_side, split_words, text_key, text_of, without
from deskbook.session import written

WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = WINDOW // 2
GRAMS = WINDOW - GRAM + 1
BROADCAST_ROWS = 2_000_000


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Words are runs of ASCII letters, digits and any non-ASCII characters, A-Z in lower case. A
    passage is 10 consecutive words of an item, or a whole item that is shorter. Every input row
    gives one result row, repeated rows too; null and empty texts have no words and no hits.
    Items without words match nothing; items without an id count as hits but are not listed.

    Returns doc_id, text_key (a hash of the text), n_words, n_hit, item_ids (sorted as text).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("words")) \
        .where(F.size("words") > 0)
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())

    prints, item_passages = _item_prints(items), _item_passages(items)
    passages = item_passages.select("passage").distinct().withColumn("found", F.lit(True))
    prints = small_side(prints, prints.count(), broadcast_rows)
    passages = small_side(passages, passages.count(), broadcast_rows)

    # A document's first mark is its summary: it always stays and keeps documents without a hit.
    marks = let(_words(), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _marks(w, short).alias("marks")))
    row = F.monotonically_increasing_id()
    document = F.struct("doc_id", text_key().alias("text_key")).alias("doc")
    rows = docs.select(document, row.alias("row"), marks.alias("m")) \
        .select("doc", "row", "m.n_words", F.explode(F.concat(
            F.array(F.struct(F.lit(-1).alias("start"), F.lit(0).alias("words"), F.xxhash64("row").alias("print"),
                             F.lit(None).cast("array<long>").alias("near"))), F.col("m.marks"))).alias("mark")) \
        .select("doc", "row", "n_words", "mark.*")

    hits = rows.join(prints, "print", "left").where((F.col("start") < 0) | F.col("known")) \
        .select("doc", "row", "n_words", F.explode_outer(_windows_around()).alias("w")) \
        .select("doc", "row", "n_words", F.col("w.start").alias("start"), F.col("w.words").alias("words"),
                F.coalesce("w.passage", F.xxhash64("row")).alias("passage")) \
        .join(passages, "passage", "left")

    found = F.when(F.col("found"), F.struct("start", "words"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1)))
    seen = written(hits.groupBy("row").agg(
        F.first("doc").alias("doc"), F.first("n_words").alias("n_words"),
        F.collect_set(found).alias("spans"), F.collect_set(F.when(F.col("found"), F.col("passage"))).alias("passages"))
        .select("row", "doc.*", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "passages"), "benchmark-hits")

    # A passage may stand in very many items: they are looked up once per document and passage.
    listed = seen.select("row", F.explode("passages").alias("passage")).join(item_passages, "passage") \
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return seen.join(listed, "row", "left").select(
        "doc_id", "text_key", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return without(docs, benchmark_hits(docs, benchmark).where("n_hit > 0"))


def _words() -> Column:
    return split_words(ascii_lower(text_of()), WORD_SEPARATORS)


def _grams(words: Column) -> Column:
    return F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, GRAM)))


def _smallest(grams: Column) -> Column:
    """For the window that starts at each word, the smallest hash among its grams."""
    return F.transform(grams, lambda _, i: F.least(*[F.get(grams, i + k) for k in range(GRAMS)]))


def _marks(words: Column, short: list[int]) -> Column:
    """A document's fingerprints, each with the grams of the windows around it.

    Neighbouring windows mostly keep the same gram: one mark stands for up to 6 of them.
    ``short`` lists the lengths of whole items below a window; grams of those lengths are all kept.
    """
    def of_grams(grams: Column) -> Column:
        def kept(smallest: Column) -> Column:
            first = F.filter(F.sequence(F.lit(0), F.size(smallest) - 1),
                             lambda i: (i % GRAMS == 0) | (F.get(smallest, i) != F.get(smallest, i - 1)))
            return F.transform(first, lambda i: F.struct(
                i.alias("start"), F.lit(WINDOW).alias("words"), F.get(smallest, i).alias("print"),
                F.slice(grams, i + 1, GRAM + GRAMS).alias("near")))
        return let(_smallest(grams), kept)

    none = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("print"),
                                    F.lit(None).cast("array<long>").alias("near"))), 1, 0)
    lists = [F.when(F.size(words) >= WINDOW, let(_grams(words), of_grams)).otherwise(none)]
    lists += [F.when(F.size(words) >= n, _whole_marks(words, n)).otherwise(none) for n in short]
    return F.concat(*lists)


def _whole_marks(words: Column, n: int) -> Column:
    """A mark for every run of n words."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.struct(
        i.alias("start"), F.lit(n).alias("words"), F.xxhash64(F.slice(words, i + 1, n)).alias("print"),
        F.lit(None).cast("array<long>").alias("near")))


def _windows_around() -> Column:
    """The windows that a hit may belong to, as (start, words, passage hash); null for summaries."""
    near = F.transform(F.sequence(F.lit(0), F.size("near") - GRAM - 1), lambda t: F.struct(
        (F.col("start") + t).alias("start"), F.col("words").alias("words"),
        F.xxhash64(F.get("near", t), F.get("near", t + GRAM)).alias("passage")))
    whole = F.array(F.struct(F.col("start").alias("start"), F.col("words").alias("words"), F.col("print").alias("passage")))
    return F.when(F.col("start") < 0, F.lit(None)).when(F.col("near").isNull(), whole) \
        .when(F.size("near") > GRAM, near)


def _item_prints(items: DataFrame) -> DataFrame:
    long = items.where(F.size("words") >= WINDOW).select(F.explode(let(_grams(F.col("words")), _smallest)).alias("print"))
    short = items.where(F.size("words") < WINDOW).select(F.xxhash64("words").alias("print"))
    return long.union(short).distinct().withColumn("known", F.lit(True))


def _item_passages(items: DataFrame) -> DataFrame:
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(
        F.xxhash64(F.slice("words", i + 1, GRAM)), F.xxhash64(F.slice("words", i + 1 + GRAM, GRAM))))
    long = items.where(F.size("words") >= WINDOW).select("item_id", F.explode(windows).alias("passage"))
    short = items.where(F.size("words") < WINDOW).select("item_id", F.xxhash64("words").alias("passage"))
    return long.union(short).distinct()
