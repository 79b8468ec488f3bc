"""Market data: last prices, settlement prints, venue marks, bars, volatility and quantiles.

Ticks are the largest table and one symbol carries a large share of it. Every
aggregate here groups by (symbol, bucket) - or (symbol, bucket, tick_id) when
repeated deliveries must count once - so partial aggregation reduces a hot symbol
inside each task, and the tick_id in the de-duplication key spreads it across
reducers. Open and close use ``min/max(struct(ts, tick_id, price))`` instead of a
sorted window.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import CHICAGO, local_time, utc_date
from deskbook.functions.cutoffs import Cutoffs
from deskbook.operators.pointintime import attach_cutoffs, newest_in_window, pick_max, pick_min

GK_C = 2 * math.log(2) - 1


def bucket_start(ts, width_seconds: int):
    """Start of the fixed-width bucket (aligned to 00:00 UTC) holding ``ts``."""
    w = width_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(w)).cast("long") * F.lit(w))


def last_ticks(ticks: DataFrame) -> DataFrame:
    """Last-trade prints with the symbol upper-cased."""
    return ticks.where(F.col("kind") == "last").select("tick_id", F.upper("symbol").alias("symbol"), "ts", "price")


def distinct_ticks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, tick_id): repeated deliveries of a tick are exact copies."""
    return df.groupBy(*keys, "tick_id").agg(F.max("ts").alias("ts"), F.max("price").alias("price"))


def last_tick_price(spark: SparkSession, ticks: DataFrame, cutoffs: Cutoffs,
                    before: dt.timedelta = dt.timedelta(minutes=65),
                    after: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Newest last-trade price per (cut-off, symbol); ties to the larger tick_id."""
    best = newest_in_window(spark, last_ticks(ticks), "ts", cutoffs, before, after, ["symbol"], "tick_id", ["price"])
    return best.select("cutoff", "symbol", "ts", "price", "tick_id")


def first_settlement_print(ticks: DataFrame, zone: str = CHICAGO, first: str = "16:00", last: str = "23:00") -> DataFrame:
    """First settlement print per (local date, symbol) between two local wall-clock times."""
    local = local_time("ts", zone)
    day = F.to_date(local)
    h1, m1 = (int(x) for x in first.split(":"))
    h2, m2 = (int(x) for x in last.split(":"))
    lo = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(h1), F.lit(m1))
    hi = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(h2), F.lit(m2))
    rows = (ticks.where(F.col("kind") == "settle")
            .select(day.alias("as_of"), F.upper("symbol").alias("symbol"), "ts", "tick_id", "price",
                    local.alias("_local"), lo.alias("_lo"), hi.alias("_hi"))
            .where((F.col("_local") >= F.col("_lo")) & (F.col("_local") <= F.col("_hi"))))
    return pick_min(rows, ["as_of", "symbol"], ["ts", "tick_id"], ["price"]).select("as_of", "symbol", "ts", "price")


def settlement_or_tick(spark: SparkSession, ticks: DataFrame, cutoffs: Cutoffs, zone: str = CHICAGO) -> DataFrame:
    """Price per (cut-off, symbol): near the 16:00 close (15:55-16:04 local) the day's
    settlement prints when that day has any, otherwise the last tick. Chosen per cut-off."""
    settles = first_settlement_print(ticks, zone)
    cuts = cutoffs.frame(spark).select(
        "cutoff", F.to_date(local_time("cutoff", zone)).alias("as_of"),
        (F.hour(local_time("cutoff", zone)) * 60 + F.minute(local_time("cutoff", zone))).alias("_mod"))
    near = cuts.where(F.col("_mod").between(15 * 60 + 55, 16 * 60 + 4))
    settle_days = settles.select("as_of").distinct()
    chosen = near.join(settle_days, "as_of", "left_semi").select("cutoff", "as_of")
    from_settle = chosen.join(settles, "as_of").select("cutoff", "symbol", "price", F.lit("settle").alias("source"))
    from_ticks = (last_tick_price(spark, ticks, cutoffs).join(chosen.select("cutoff"), "cutoff", "left_anti")
                  .select("cutoff", "symbol", "price", F.lit("last").alias("source")))
    return from_settle.unionByName(from_ticks)


def venue_marks(spark: SparkSession, ticks: DataFrame, instruments: DataFrame, cutoffs: Cutoffs,
                before: dt.timedelta = dt.timedelta(minutes=6),
                after: dt.timedelta = dt.timedelta(minutes=2)) -> DataFrame:
    """Newest venue mark per (cut-off, venue symbol), mapped to every swap or future with that
    venue symbol and a house symbol; marks without an instrument drop out."""
    marks = ticks.where(F.col("kind") == "mark").select("tick_id", "symbol", "ts", "price")
    best = newest_in_window(spark, marks, "ts", cutoffs, before, after, ["symbol"], "tick_id", ["price"])
    inst = instruments.where(F.col("instrument_type").isin("swap", "future") & F.col("symbol").isNotNull()).select(
        "endpoint", F.col("symbol").alias("house_symbol"), F.col("venue_symbol").alias("symbol"))
    return best.join(inst, "symbol").select("cutoff", "endpoint", "house_symbol", F.col("symbol").alias("venue_symbol"),
                                            "ts", F.col("price").alias("mark_price"))


def ohlc_bars(ticks: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Open, high, low, close and distinct tick count per (symbol, bucket) of last trades."""
    rows = last_ticks(ticks).withColumn("bucket_start", bucket_start(F.col("ts"), width_seconds))
    uniq = distinct_ticks(rows, ["symbol", "bucket_start"])
    agg = uniq.groupBy("symbol", "bucket_start").agg(
        F.min(F.struct("ts", "tick_id", "price")).alias("_o"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max(F.struct("ts", "tick_id", "price")).alias("_c"),
        F.count("*").alias("ticks"))
    return agg.select("symbol", "bucket_start", F.col("_o.price").alias("open"), "high", "low",
                      F.col("_c.price").alias("close"), "ticks")


def resample_ticks(ticks: DataFrame, width_seconds: int = 900, how: str = "max") -> DataFrame:
    """One value per (symbol, bucket): 'open', 'max', 'mean' or 'close' of last-trade prices."""
    rows = last_ticks(ticks).withColumn("bucket_start", bucket_start(F.col("ts"), width_seconds))
    uniq = distinct_ticks(rows, ["symbol", "bucket_start"])
    value = {
        "open": F.min(F.struct("ts", "tick_id", "price"))["price"],
        "close": F.max(F.struct("ts", "tick_id", "price"))["price"],
        "max": F.max("price"),
        "mean": F.avg("price"),
    }[how]
    return uniq.groupBy("symbol", "bucket_start").agg(value.alias("value"))


def range_volatility(bars: DataFrame) -> DataFrame:
    """Daily range-based volatility per symbol from its bars (open and low must be > 0).

    ``reference_vol = sqrt(1/(2T) * sum(a^2 - (c/T) b^2))`` and Garman-Klass
    ``sqrt(1/T * sum(0.5 a^2 - c b^2))`` with a = ln(H/L), b = ln(C/O), c = 2 ln 2 - 1;
    NULL when the value under the root is negative."""
    ok = bars.where((F.col("open") > 0) & (F.col("low") > 0))
    a2 = F.pow(F.log(F.col("high") / F.col("low")), 2)
    b2 = F.pow(F.log(F.col("close") / F.col("open")), 2)
    agg = ok.groupBy("symbol", utc_date("bucket_start").alias("as_of")).agg(
        F.count("*").alias("bars"), F.sum(a2).alias("_a"), F.sum(b2).alias("_b"))
    t = F.col("bars").cast("double")
    ref = (F.lit(1.0) / (2 * t)) * (F.col("_a") - F.lit(GK_C) / t * F.col("_b"))
    gk = (F.lit(1.0) / t) * (0.5 * F.col("_a") - F.lit(GK_C) * F.col("_b"))
    return agg.select("symbol", "as_of", "bars",
                      F.when(ref >= 0, F.sqrt(ref)).alias("reference_vol"),
                      F.when(gk >= 0, F.sqrt(gk)).alias("garman_klass"))


# Symbols placed side by side by aligned_prices, and their column names.
ALIGNED_SYMBOLS = (("BTC-USDT-SWAP", "btc"), ("ETH-USDT-SWAP", "eth"), ("SOL-USDT-SWAP", "sol"))


def aligned_prices(ticks: DataFrame, symbols: Sequence[tuple[str, str]] = ALIGNED_SYMBOLS,
                   width_seconds: int = 3600) -> DataFrame:
    """Bucket opens of several symbols as columns, only for buckets where all have a price."""
    wanted = [s for s, _ in symbols]
    opens = resample_ticks(ticks.where(F.upper("symbol").isin(*wanted)), width_seconds, "open")
    wide = opens.groupBy("bucket_start").agg(
        *[F.max(F.when(F.col("symbol") == s, F.col("value"))).alias(c) for s, c in symbols])
    cond = F.lit(True)
    for _, c in symbols:
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond)


def rate_coverage(ticks: DataFrame) -> DataFrame:
    """First and last tick time and distinct tick count per symbol and overall (symbol NULL)."""
    rows = ticks.select(F.upper("symbol").alias("symbol"), "ts", "tick_id")
    per = distinct_ticks(rows.withColumn("price", F.lit(0.0)), ["symbol"])
    return per.rollup("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                    F.count("*").alias("ticks"))


def mark_history(ticks: DataFrame, instruments: DataFrame, endpoint: str = "ARB",
                 venue_symbols: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Venue mark prints of one venue's swaps and futures (or a list of venue symbols) over a period."""
    inst = instruments.where((F.col("endpoint") == endpoint) & F.col("instrument_type").isin("swap", "future"))
    if venue_symbols is not None:
        inst = inst.where(F.col("venue_symbol").isin(list(venue_symbols)))
    wanted = inst.select(F.col("venue_symbol").alias("symbol")).distinct()
    rows = ticks.where(F.col("kind") == "mark")
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(str(start)).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(str(end)).cast("timestamp"))
    rows = rows.join(wanted, "symbol", "left_semi")
    return rows.groupBy("tick_id").agg(F.max("symbol").alias("symbol"), F.max("ts").alias("ts"),
                                       F.max("price").alias("price"))


def top_coins(daily_marks: DataFrame, k: int = 10) -> DataFrame:
    """The k best-ranked coins per date (by market_rank, then symbol, then mark_id)."""
    rows = daily_marks.where((F.col("source") == "close") & F.col("market_rank").isNotNull()
                             & F.col("volume").isNotNull())
    w = Window.partitionBy("as_of").orderBy("market_rank", "symbol", "mark_id")
    return (rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("as_of", F.col("position").cast("int").alias("position"), "symbol", "name", "market_rank", "volume"))


def vol_surface(spark: SparkSession, quotes: DataFrame, cutoffs: Cutoffs, underlying: str = "BTC",
                min_days: int = 3, min_delta: float = 0.04, max_strike: float = 60_000.0,
                lookback: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Implied-volatility points per (cut-off, option): newest quote in the last minute among
    quotes with enough time to expiry, delta and strike limits (filtered before ranking)."""
    q = quotes.where((F.col("underlying") == underlying)
                     & (F.col("expiration") >= F.col("ts") + F.make_dt_interval(F.lit(min_days)))
                     & (F.col("delta") >= min_delta) & (F.col("strike") <= max_strike))
    seen = attach_cutoffs(spark, q, "ts", cutoffs, lookback, dt.timedelta(0))
    best = pick_max(seen, ["cutoff", "option_symbol"], ["ts", "quote_id"], ["strike", "delta", "expiration", "mark_iv"])
    return best.select("cutoff", "option_symbol", "strike", "delta",
                       F.datediff(utc_date("expiration"), utc_date("cutoff")).alias("days"),
                       (F.col("mark_iv") / 100).alias("iv"))


def approx_tick_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily 1st, 50th and 99th percentile of last-trade prices per symbol (rank error
    about 1/accuracy of n) with the exact count n."""
    rows = distinct_ticks(last_ticks(ticks).withColumn("as_of", utc_date("ts")), ["symbol", "as_of"])
    agg = rows.groupBy("symbol", "as_of").agg(
        F.count("*").alias("n"), F.percentile_approx("price", [0.01, 0.5, 0.99], accuracy).alias("_q"))
    return agg.select("symbol", "as_of", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p99"))


def heavy_symbols(ticks: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``min_share`` of a day's distinct ticks, with their counts.

    Counts are exact: a grouped count per (day, symbol) after de-duplication is a fully
    distributed partial aggregate, so no sketch is needed to bound memory."""
    rows = ticks.select(utc_date("ts").alias("as_of"), F.upper("symbol").alias("symbol"), "tick_id")
    per = rows.groupBy("as_of", "symbol", "tick_id").agg(F.lit(1).alias("_one")).groupBy("as_of", "symbol").agg(
        F.count("*").alias("est_ticks"))
    day = Window.partitionBy("as_of")
    with_n = per.withColumn("_n", F.sum("est_ticks").over(day))
    return (with_n.withColumn("share", F.col("est_ticks") / F.col("_n")).where(F.col("share") >= min_share)
            .select("as_of", "symbol", "est_ticks", "share"))
