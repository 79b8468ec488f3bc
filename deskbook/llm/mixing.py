"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

Targets come from the source totals alone. Every source gets its weighted share of the budget;
sources whose share would repeat them more often than allowed are clamped there, and their excess
goes to the others by weight until nothing is above its cap.

A source that is to be read 1.4 times is taken once whole, plus a seeded selection of documents
that holds 40% of its words. Documents above a thousandth of their source are at most a thousand
per source and are picked one by one; the many small ones are taken in hash order up to a cut
that closes the rest of the gap. The rule is a column expression per document, so documents are
never sorted or moved by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskbook.llm.columns import let, small_side, split_words, text_of
from deskbook.session import written

BROADCAST_SOURCES = 20_000
LARGE_SHARE = 1000
BUCKET_BITS = 12


def measured(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The compact facts that mixing needs, written once: doc_id, source, size in words, and a draw.

    The draw is a hash of the seed, the id and the text: equal rows share it, and reruns repeat it.
    Null texts have size 0.
    """
    return written(docs.select("doc_id", "source", word_count().alias("size"), draw(seed).alias("draw")), "mix-sizes")


def word_count() -> Column:
    return F.size(split_words(text_of())).cast("long")


def draw(seed: int) -> Column:
    """A repeatable non-negative random number for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_of()), 1)


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating a cycle."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place % len(cycle) + 1)
    return sizes.groupBy("source").agg(F.lit(None)).select("source", weight.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``budget`` is a multiple of all words. Sources without a weight, or with one of 0 or below,
    get nothing. If the caps can't hold the budget, every weighted source is taken to its cap.
    """
    w = weights.select(F.col("source").alias("_source"), F.greatest(F.col("weight"), F.lit(0.0)).alias("_weight"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = written(totals.join(w, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("_weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap")), "mix-sources")

    words = (totals.agg(F.sum("source_size")).first()[0] or 0) * budget
    level, clamped = 0.0, -1
    while True:  # each pass clamps at least one more source; only sums come back
        full = F.col("weight") * level > F.col("cap")
        n, used, free = totals.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped:
            break
        if not free:
            level = float("inf")
            break
        clamped, level = n, (words - (used or 0.0)) / free
    share = F.when(F.col("weight") > 0, F.least(F.col("weight") * level, "cap")).otherwise(0.0)
    return totals.select("source", "source_size", share.alias("target"))


def repetition_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how to repeat its documents: whole times, and the rule for once more.

    Adds to the targets: whole, large (the size above which documents are picked singly),
    picked (draws of the picked ones) and cut (small documents with a draw up to it are taken).
    """
    targets = targets.withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        "large": F.col("source_size") / LARGE_SHARE})
    targets = written(targets.withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    docs = _with_source(sizes, targets)

    # Large documents, in the order of their draws: each is taken if it still fits.
    step = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<long>").alias("picked"))
    pick = F.aggregate("docs", step, lambda a, d: F.when(
        a["sum"] + d["size"] <= F.col("gap"),
        F.struct((a["sum"] + d["size"]).alias("sum"), F.concat(a["picked"], F.array(d["draw"])).alias("picked"))
    ).otherwise(a))
    # Those left over no longer fit. The smallest of them is taken too if all small documents would fall
    # short by more than it goes beyond the target, as in a source of few documents.
    def completed(docs: Column, pick: Column, gap: Column, source_size: Column) -> Column:
        left = F.array_min(F.transform(F.filter(docs, lambda d: ~F.array_contains(pick["picked"], d["draw"])),
                                       lambda d: F.struct(d["size"].alias("size"), d["draw"].alias("draw"))))
        small = source_size - F.aggregate(docs, F.lit(0).cast("long"), lambda a, d: a + d["size"])
        nearer = pick["sum"] + left["size"] - gap < gap - pick["sum"] - small
        return F.when(nearer, F.struct((pick["sum"] + left["size"]).alias("sum"), F.array_append(pick["picked"], left["draw"]).alias("picked"))) \
            .otherwise(pick)

    large = docs.where(F.col("size") > F.col("large")).groupBy("source", "source_size", "gap") \
        .agg(F.array_sort(F.collect_list(F.struct("draw", "size"))).alias("docs")) \
        .select(F.col("source").alias("_source"), let(pick, lambda p: completed(F.col("docs"), p, F.col("gap"), F.col("source_size"))).alias("pick"))
    plan = targets.join(large, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        *targets.columns, F.coalesce("pick.picked", F.array().cast("array<long>")).alias("picked"),
        (F.col("gap") - F.coalesce("pick.sum", F.lit(0.0))).alias("rest"))
    plan = written(plan, "mix-picked")

    # Small documents: sums per bucket of draws find the bucket in which the gap closes, then its
    # rows the exact cut. A bucket holds a 4096th of its source.
    small = _with_source(sizes, plan.select("source", "large", "rest")).where(F.col("size") <= F.col("large"))
    bucket = F.shiftright("draw", 63 - BUCKET_BITS)
    sums = small.groupBy("source", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.partitionBy("source").orderBy("bucket")) - F.col("size")
    crossing = sums.withColumn("before", running).where(F.col("before") <= F.col("rest")) \
        .groupBy("source").agg(F.max(F.struct("bucket", "before")).alias("at")) \
        .select(F.col("source").alias("_source"), F.col("at.bucket").alias("_bucket"), F.col("at.before").alias("before"))
    inside = small.join(crossing, F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("_bucket"))) \
        .withColumn("after", F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("draw")))
    cuts = inside.groupBy("source").agg(
        F.max(F.when(F.col("after") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("last"),
        F.first("_bucket").alias("_bucket")) \
        .select(F.col("source").alias("_source"),
                F.coalesce("last", F.shiftleft("_bucket", 63 - BUCKET_BITS) - 1).alias("cut"))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    return written(plan.select("source", "source_size", "target", "whole", "large", "picked",
                               F.coalesce("cut", F.lit(-1)).alias("cut")), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, size: Column, draw: Column) -> DataFrame:
    """For every document: doc (its whole row), source_size, target, and copies, how often the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), "source", size.alias("size"), draw.alias("draw"))
    once_more = F.when(F.col("size") > F.col("large"), F.array_contains("picked", F.col("draw"))) \
        .otherwise(F.col("draw") <= F.col("cut"))
    copies = F.when((F.col("target") > 0) & (F.col("size") > 0), F.col("whole") + once_more.cast("long")).otherwise(0)
    return _with_source(rows, plan).select("doc", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, budget: float = 1.5, max_epochs: float = 2.0,
          seed: int = 42) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with the columns of ``docs``.

    Documents of size 0 and sources without a target drop out. An empty table gives an empty mix.
    """
    sizes = measured(docs, seed)
    targets = source_targets(sizes, cyclic_weights(sizes) if weights is None else weights, budget, max_epochs)
    rows = with_copies(docs, repetition_plan(sizes, targets), word_count(), draw(seed))
    return rows.select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*")


def _with_source(rows: DataFrame, side: DataFrame) -> DataFrame:
    """Rows joined to their source's line of a small written table."""
    side = side.withColumnRenamed("source", "_source")
    return rows.join(small_side(side, side.count(), BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
