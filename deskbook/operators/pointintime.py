"""Point-in-time selection: which fact rows a cut-off sees, and which of them wins.

Many cut-offs are answered in one job. A fact row is matched to the cut-offs whose
window contains it with a bucketed band join: time is cut into buckets as wide as
the window, each (request-sized, broadcast) cut-off lists the one or two buckets its
window touches, and the facts join on their own bucket with an equality plus a
residual range filter. No fact is copied per cut-off and no nested-loop join runs.

The winner per key is chosen with ``max(struct(order..., payload...))``: a hash
aggregate with map-side partial aggregation, so a key holding a third of all rows
is reduced in every task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.cutoffs import MAX_BROADCAST_ROWS, Cutoffs, request_frame


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def attach_cutoffs(spark: SparkSession, facts: DataFrame, ts_col: str, cutoffs: Cutoffs,
                   before: dt.timedelta, after: dt.timedelta) -> DataFrame:
    """Rows of ``facts`` paired with every cut-off c with c - before <= ts <= c + after.

    Adds column ``cutoff``. The facts are pruned to the overall span with literal bounds
    so the filter reaches the Parquet scan.
    """
    lo, hi = _micros(before), _micros(after)
    width = max(lo + hi, 60_000_000)
    rows = []
    for c in cutoffs.micros:
        for b in range((c - lo) // width, (c + hi) // width + 1):
            rows.append((c, b))
    cut = spark.createDataFrame(rows, "m long, _bucket long").select(
        F.timestamp_micros("m").alias("cutoff"), "_bucket")
    if len(rows) <= MAX_BROADCAST_ROWS:
        cut = F.broadcast(cut)
    first, last = cutoffs.bounds()
    ts = F.col(ts_col)
    pruned = facts.where((ts >= F.timestamp_micros(F.lit(first - lo)))
                         & (ts <= F.timestamp_micros(F.lit(last + hi))))
    bucketed = pruned.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(width)).cast("long"))
    joined = bucketed.join(cut, "_bucket")
    lo_lit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lo / 1e6))
    hi_lit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hi / 1e6))
    return joined.where((ts >= F.col("cutoff") - lo_lit) & (ts <= F.col("cutoff") + hi_lit)).drop("_bucket")


def _expand(df: DataFrame, keys: Sequence[str], packed: str, cols: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(f"{packed}.{c}").alias(c) for c in cols])


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULLs lose).

    Returns ``keys`` plus ``order`` and ``cols``.
    """
    fields = list(dict.fromkeys([*order, *cols]))
    fields = [f for f in fields if f not in keys]
    packed = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_w"))
    return _expand(packed, keys, "_w", fields)


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    fields = list(dict.fromkeys([*order, *cols]))
    fields = [f for f in fields if f not in keys]
    packed = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_w"))
    return _expand(packed, keys, "_w", fields)


def keep_extreme_ties(df: DataFrame, keys: Sequence[str], order_col: str, smallest: bool = True) -> DataFrame:
    """Every row whose ``order_col`` equals its key's minimum (or maximum): rank() == 1.

    Used on rows already limited to one cut-off's window, so each (cut-off, key) group is
    bounded by the window's length; a window aggregate keeps the input to a single
    derivation (an aggregate joined back would read it twice)."""
    w = Window.partitionBy(*keys)
    extreme = F.min(order_col).over(w) if smallest else F.max(order_col).over(w)
    return df.withColumn("_extreme", extreme).where(F.col(order_col) == F.col("_extreme")).drop("_extreme")


def newest_in_window(spark: SparkSession, facts: DataFrame, ts_col: str, cutoffs: Cutoffs,
                     before: dt.timedelta, after: dt.timedelta, keys: Sequence[str],
                     tiebreak: str, cols: Sequence[str]) -> DataFrame:
    """Per (cut-off, keys): the newest fact in the window; ties go to the larger ``tiebreak``."""
    seen = attach_cutoffs(spark, facts, ts_col, cutoffs, before, after)
    return pick_max(seen, ["cutoff", *keys], [ts_col, tiebreak], cols)


def cumulative_at_cutoffs(spark: SparkSession, facts: DataFrame, ts_col: str, cutoffs: Cutoffs,
                          keys: Sequence[str], sums: dict[str, Column], maxes: dict[str, Column] | None = None,
                          inclusive: bool = True) -> DataFrame:
    """Running totals per ``keys`` as seen at each cut-off (facts with ts <= cut-off, or < when
    not ``inclusive``), carried over cut-offs without new facts.

    One pass over the facts: each fact is charged to the first cut-off that sees it (a
    bucketed band join on the interval between consecutive cut-offs) and summed per
    (keys, cut-off). A running window over each key's charged cut-offs - at most one row
    per requested cut-off, however many facts the key has - gives the totals, and each
    row is then repeated over the cut-offs up to the key's next charged one. Keys appear
    from the first cut-off that sees one of their facts.
    """
    maxes = maxes or {}
    ts = F.col(ts_col)
    micros = cutoffs.micros
    n = len(micros)
    first, last = micros[0], micros[-1]
    # Interval of cut-off i: (c[i-1], c[i]] when inclusive, [c[i-1], c[i]) otherwise. Time is
    # cut into buckets as wide as the smallest gap between cut-offs (at least a minute), so a
    # fact's bucket overlaps one or two intervals whatever the cut-off spacing.
    gaps = [b - a for a, b in zip(micros, micros[1:])]
    width = max(min(gaps) if gaps else 86_400_000_000, 60_000_000)
    rows = []
    for i, c in enumerate(micros[1:], start=1):
        prev = micros[i - 1]
        for b in range(prev // width, c // width + 1):
            rows.append((i, prev, c, b))
    first_lit, last_lit = F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))
    in_first = (ts <= first_lit) if inclusive else (ts < first_lit)
    seen_by_last = (ts <= last_lit) if inclusive else (ts < last_lit)
    projected = facts.where(seen_by_last).select(*keys, ts_col, *[e.alias(k) for k, e in sums.items()],
                                                 *[e.alias(k) for k, e in maxes.items()])
    if rows:
        # One scan: a left join finds each later fact's interval; facts up to the first
        # cut-off find none and are charged to it.
        intervals = request_frame(spark, rows, "_i int, p long, m long, _bucket long").select(
            "_i", F.timestamp_micros("p").alias("_prev"), F.timestamp_micros("m").alias("_cut"), "_bucket")
        inside = ((ts > F.col("_prev")) & (ts <= F.col("_cut"))) if inclusive else \
            ((ts >= F.col("_prev")) & (ts < F.col("_cut")))
        bucketed = projected.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(width)).cast("long"))
        joined = bucketed.join(intervals, (bucketed["_bucket"] == intervals["_bucket"]) & inside, "left")
        charged = joined.select(*keys, *sums, *maxes,
                                F.when(in_first, F.lit(0)).otherwise(F.col("_i")).alias("_i"))
    else:
        charged = projected.withColumn("_i", F.lit(0))
    per_cut = charged.groupBy(*keys, "_i").agg(*[F.sum(k).alias(k) for k in sums],
                                               *[F.max(k).alias(k) for k in maxes])
    w = Window.partitionBy(*keys).orderBy("_i")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_cut.select(
        *keys, "_i", F.lead("_i").over(w).alias("_next"),
        *[F.coalesce(F.sum(k).over(running), F.lit(0)).alias(k) for k in sums],
        *[F.max(k).over(running).alias(k) for k in maxes])
    spread = totals.select(*keys, *sums, *maxes, F.explode(F.sequence(
        F.col("_i"), F.coalesce(F.col("_next") - 1, F.lit(n - 1)))).alias("_i"))
    index = request_frame(spark, [(i, m) for i, m in enumerate(micros)], "_i int, m long").select(
        "_i", F.timestamp_micros("m").alias("cutoff"))
    return spread.join(index, "_i").select(*keys, "cutoff", *sums, *maxes)
