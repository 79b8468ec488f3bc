"""Daily USD marks and valuation of balances.

The primary source is the daily close per token; fallback marks fill gaps such as
fiat currencies and stablecoins; wrapped tokens can be pointed at their base token.
The merged table has one row per (as_of, currency), so every valuation is a plain
equi-join on that key (broadcast by the adaptive planner when its measured size is
small, a shuffle join otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import upper_trim
from deskbook.functions.cutoffs import request_frame
from deskbook.operators.pointintime import pick_min


def primary_marks(daily_marks: DataFrame, blocklist: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Daily closes with a token name, minus blocklisted token names (tickers that collide)."""
    df = daily_marks.where((F.col("source") == "close") & F.col("name").isNotNull())
    if blocklist:
        df = df.where(~F.col("name").isin(list(blocklist)))
    if start is not None:
        df = df.where(F.col("as_of") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("as_of") <= F.lit(str(end)).cast("date"))
    return df.select("as_of", "symbol", "name", "price", "mark_id")


def merged_marks(spark: SparkSession, daily_marks: DataFrame, proxies: Sequence[tuple[str, str]] = (),
                 blocklist: Sequence[str] = ()) -> DataFrame:
    """One mark per (as_of, currency): primary close first, then fallback; smallest mark_id
    within a source. ``proxies`` are (wrapped, base) pairs: the wrapped currency takes the
    base's mark that day (source 'proxy')."""
    # One scan: primary closes (named, not blocklisted) rank before fallbacks.
    primary = (F.col("source") == "close") & F.col("name").isNotNull()
    if blocklist:
        primary = primary & ~F.col("name").isin(list(blocklist))
    candidates = daily_marks.where(primary | (F.col("source") == "fallback")).select(
        "as_of", upper_trim("symbol").alias("currency"),
        F.when(primary, F.lit(0)).otherwise(F.lit(1)).alias("_prio"), "mark_id",
        F.col("price").alias("mark"),
        F.when(primary, F.lit("close")).otherwise(F.lit("fallback")).alias("source"))
    merged = pick_min(candidates, ["as_of", "currency"], ["_prio", "mark_id"],
                      ["mark", "source"]).select("as_of", "currency", "mark", "source")
    return with_proxies(merged, request_frame(spark, list(proxies), "name string, target string")) if proxies else merged


def with_proxies(marks: DataFrame, proxies: DataFrame) -> DataFrame:
    """Marks in which each wrapped token (``name``) takes the day's mark of its base (``target``)."""
    proxied = marks.join(proxies, marks["currency"] == proxies["target"]).select(
        "as_of", F.col("name").alias("currency"), "mark", F.lit("proxy").alias("source"))
    return marks.join(proxied.select("as_of", "currency"), ["as_of", "currency"], "left_anti").unionByName(proxied)


def names_of(name_aliases: DataFrame, kind: str) -> DataFrame:
    """The (name, target) pairs of one kind; where a name repeats, the smallest alias_id counts."""
    return pick_min(name_aliases.where(F.col("kind") == kind), ["name"], ["alias_id"], ["target"]).select("name", "target")


def desk_marks(spark: SparkSession, daily_marks: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Merged marks by the desk's own lists: closes of blocked token names don't count, wrapped tokens take their base's mark."""
    blocked = names_of(name_aliases, "blocked").select(F.col("name").alias("_blocked"))
    known = daily_marks.join(blocked, (daily_marks["source"] == "close") & (daily_marks["name"] == blocked["_blocked"]), "left_anti")
    return with_proxies(merged_marks(spark, known), names_of(name_aliases, "proxy"))


def mark_to_market(balances: DataFrame, marks: DataFrame) -> DataFrame:
    """Value balance rows in USD: ``notional = balance * mark``; an unpriced currency is
    worth 0 and flagged with ``is_priced = false``. ``balances`` must carry an upper-cased
    ``currency``."""
    m = marks.select("as_of", "currency", F.col("mark").alias("_mark"))
    joined = balances.join(m, ["as_of", "currency"], "left")
    return (joined
            .withColumn("is_priced", F.col("_mark").isNotNull())
            .withColumn("mark", F.coalesce("_mark", F.lit(0.0)))
            .withColumn("notional", F.col("balance").cast("double") * F.col("mark"))
            .drop("_mark"))


def valued_balances(spark: SparkSession, eod_balances: DataFrame, daily_marks: DataFrame,
                    proxies: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Every end-of-day balance row valued at the day's merged mark."""
    rows = eod_balances.select(
        "balance_id", "as_of", "account", "endpoint", upper_trim("currency").alias("currency"),
        "balance_type", F.col("balance").cast("decimal(38,9)").alias("balance"), "captured_at")
    return mark_to_market(rows, merged_marks(spark, daily_marks, proxies))


def canonical_names(spark: SparkSession, df: DataFrame, account_aliases: Sequence[tuple[str, str]] = (),
                    currency_aliases: Sequence[tuple[str, str]] = (), account_col: str = "account",
                    currency_col: str = "currency") -> DataFrame:
    """Replace account and currency names by their canonical names in one pass: an alias
    target is never itself replaced again. Currencies are upper-cased and trimmed first."""
    out = df.withColumn(currency_col, upper_trim(currency_col))
    for column, aliases in ((account_col, account_aliases), (currency_col, currency_aliases)):
        if not aliases:
            continue
        table = request_frame(spark, list(aliases), "_from string, _to string")
        out = (out.join(table, out[column] == table["_from"], "left")
               .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))
    return out
