"""Exact order statistics of large groups.

A group is never sorted. Its values are counted in bins between the smallest and the greatest, and
the bin that holds the wanted number becomes the next, narrower range. Only counts leave the tasks,
so a group that holds a third of all rows costs each task no more than its own share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.session import written

BINS = 4096


def order_statistics(rows: DataFrame, keys: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Per group: its number of values ``n``, and for each name the value with that rank from 1.

    Ranks are expressions over ``n`` between 1 and n. Missing values and NaN don't count.
    Each round reads the rows again and narrows a range by up to ``BINS`` times; values that stand
    close together take two or three rounds.
    """
    values = written(rows.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, F.col(value).cast("double").alias("_v")), "values")
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in ranks.items()]))
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    fields = [*keys, "n", "name", "rank", "below", "lo", "hi"]
    ranges = written(groups.withColumn("_w", wanted).select(*keys, "n", "_w.*", F.lit(0).cast("long").alias("below"), "lo", "hi"), "ranges")
    found = []
    while True:
        found.append(ranges.where("lo = hi"))
        wide = ranges.where("lo < hi")
        if wide.isEmpty():
            break
        share = (F.col("_v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)  # halves can't overflow
        bins = (values.join(wide, keys).where(F.col("_v").between(F.col("lo"), F.col("hi")))
                .groupBy(*keys, "n", "name", "rank", "below", F.least(F.floor(share * BINS), F.lit(BINS - 1)).alias("_bin"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("lo"), F.max("_v").alias("hi")))
        upto = F.col("below") + F.sum("_c").over(Window.partitionBy(*keys, "name").orderBy("_bin"))
        ranges = written(bins.withColumn("_upto", upto).where((F.col("rank") <= F.col("_upto")) & (F.col("rank") > F.col("_upto") - F.col("_c")))
                         .withColumn("below", F.col("_upto") - F.col("_c")).select(*fields), "ranges")
    return reduce(DataFrame.unionByName, found).groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("name") == name, F.col("lo"))).alias(name) for name in ranks])
