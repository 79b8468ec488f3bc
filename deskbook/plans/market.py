"""Tick, settlement, bar, option and market-rank jobs over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.functions.cutoffs import Cutoffs, daily_local_cutoffs, hourly_cutoffs
from deskbook.operators import market
from deskbook.sources.tables import Tables

START, END = "2026-01-01", "2026-03-31"


def close_cutoffs() -> Cutoffs:
    """16:00 America/Chicago on each date of the covered quarter."""
    return daily_local_cutoffs(START, END, "16:00", "America/Chicago")


# Cut-offs at 16:00 America/Chicago on each date 2026-01-01..2026-03-31.
CLOSE_CUTOFFS_CTE = """
cut AS (
  SELECT timezone('America/Chicago', CAST(d AS TIMESTAMP) + INTERVAL 16 HOUR) AS cutoff
  FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d))"""

# Every full UTC hour from 2026-01-01 00:00 to 2026-03-31 23:00.
HOURLY_CUTOFFS_CTE = """
cut AS (
  SELECT timezone('UTC', d) AS cutoff
  FROM range(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00', INTERVAL 1 HOUR) t(d))"""

LAST_TICK_CTE = """
lt AS (
  SELECT cutoff, symbol, ts, price, tick_id FROM (
    SELECT c.cutoff, upper(t.symbol) AS symbol, t.ts, t.price, t.tick_id,
           row_number() OVER (PARTITION BY c.cutoff, upper(t.symbol) ORDER BY t.ts DESC, t.tick_id DESC) AS rn
    FROM ticks t JOIN cut c ON t.ts BETWEEN c.cutoff - INTERVAL 65 MINUTE AND c.cutoff + INTERVAL 10 MINUTE
    WHERE t.kind = 'last') x
  WHERE rn = 1)"""

SETTLE_CTE = """
st AS (
  SELECT as_of, symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, symbol ORDER BY ts, tick_id) AS rn FROM (
      SELECT CAST(timezone('America/Chicago', ts) AS DATE) AS as_of, upper(symbol) AS symbol, ts, price, tick_id,
             timezone('America/Chicago', ts) AS lt
      FROM ticks WHERE kind = 'settle') y
    WHERE lt >= CAST(as_of AS TIMESTAMP) + INTERVAL 16 HOUR AND lt <= CAST(as_of AS TIMESTAMP) + INTERVAL 23 HOUR) x
  WHERE rn = 1)"""


def last_tick_price(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Newest last-trade price per symbol before each cut-off."""
    return market.last_tick_price(spark, Tables(spark, data_dir).ticks, cutoffs or close_cutoffs())


LAST_TICK_PRICE_SQL = f"WITH {CLOSE_CUTOFFS_CTE}, {LAST_TICK_CTE} SELECT * FROM lt"


def first_settlement_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """First settlement print per futures code and local date."""
    return market.first_settlement_print(Tables(spark, data_dir).ticks)


FIRST_SETTLEMENT_PRINT_SQL = f"WITH {SETTLE_CTE} SELECT * FROM st"


def settlement_or_tick(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Settlement prints near the close when available, otherwise the last tick."""
    return market.settlement_or_tick(spark, Tables(spark, data_dir).ticks, cutoffs or close_cutoffs())


SETTLEMENT_OR_TICK_SQL = f"""
WITH {CLOSE_CUTOFFS_CTE}, {LAST_TICK_CTE}, {SETTLE_CTE},
chosen AS (
  SELECT c.cutoff, CAST(timezone('America/Chicago', c.cutoff) AS DATE) AS as_of FROM cut c
  WHERE hour(timezone('America/Chicago', c.cutoff)) * 60 + minute(timezone('America/Chicago', c.cutoff))
        BETWEEN 955 AND 964
    AND EXISTS (SELECT 1 FROM st WHERE st.as_of = CAST(timezone('America/Chicago', c.cutoff) AS DATE)))
SELECT ch.cutoff, st.symbol, st.price, 'settle' AS source FROM chosen ch JOIN st ON st.as_of = ch.as_of
UNION ALL
SELECT cutoff, symbol, price, 'last' FROM lt WHERE cutoff NOT IN (SELECT cutoff FROM chosen)"""


def venue_marks(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Newest venue mark per contract at each cut-off, with its house symbol."""
    t = Tables(spark, data_dir)
    return market.venue_marks(spark, t.ticks, t.instruments, cutoffs or close_cutoffs())


VENUE_MARKS_SQL = f"""
WITH {CLOSE_CUTOFFS_CTE},
m AS (
  SELECT cutoff, symbol, ts, price FROM (
    SELECT c.cutoff, t.symbol, t.ts, t.price,
           row_number() OVER (PARTITION BY c.cutoff, t.symbol ORDER BY t.ts DESC, t.tick_id DESC) AS rn
    FROM ticks t JOIN cut c ON t.ts BETWEEN c.cutoff - INTERVAL 6 MINUTE AND c.cutoff + INTERVAL 2 MINUTE
    WHERE t.kind = 'mark') x
  WHERE rn = 1)
SELECT m.cutoff, i.endpoint, i.symbol AS house_symbol, m.symbol AS venue_symbol, m.ts, m.price AS mark_price
FROM m JOIN instruments i ON i.venue_symbol = m.symbol AND i.instrument_type IN ('swap', 'future')
  AND i.symbol IS NOT NULL"""


def _bucketed_ticks_sql(width_us: int) -> str:
    return f"""
b AS (
  SELECT tick_id, symbol, ts, price,
         make_timestamp(CAST(floor(epoch_us(ts) / {width_us}) AS BIGINT) * {width_us}) AS bucket_start
  FROM (SELECT DISTINCT tick_id, upper(symbol) AS symbol, ts, price FROM ticks WHERE kind = 'last') x)"""


def ohlc_bars(spark: SparkSession, data_dir: str, width_seconds: int = 3600) -> DataFrame:
    """Open, high, low and close bars per symbol and time bucket."""
    return market.ohlc_bars(Tables(spark, data_dir).ticks, width_seconds)


OHLC_BARS_SQL = f"""
WITH {_bucketed_ticks_sql(3_600_000_000)}
SELECT symbol, bucket_start, first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
FROM b GROUP BY symbol, bucket_start"""


def resample_ticks(spark: SparkSession, data_dir: str, width_seconds: int = 900, how: str = "max") -> DataFrame:
    """One value per symbol and time bucket (open, max, mean or close)."""
    return market.resample_ticks(Tables(spark, data_dir).ticks, width_seconds, how)


RESAMPLE_TICKS_SQL = f"""
WITH {_bucketed_ticks_sql(900_000_000)}
SELECT symbol, bucket_start, max(price) AS value FROM b GROUP BY symbol, bucket_start"""


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily range-based volatility per symbol from hourly bars."""
    return market.range_volatility(market.ohlc_bars(Tables(spark, data_dir).ticks, 3600))


RANGE_VOLATILITY_SQL = f"""
WITH {_bucketed_ticks_sql(3_600_000_000)},
bars AS (
  SELECT symbol, bucket_start, first(price ORDER BY ts, tick_id) AS o, max(price) AS h, min(price) AS l,
         last(price ORDER BY ts, tick_id) AS c
  FROM b GROUP BY symbol, bucket_start),
g AS (
  SELECT symbol, CAST(bucket_start AS DATE) AS as_of, count(*) AS bars,
         sum(pow(ln(h / l), 2)) AS a, sum(pow(ln(c / o), 2)) AS bb
  FROM bars WHERE o > 0 AND l > 0 GROUP BY symbol, CAST(bucket_start AS DATE)),
v AS (
  SELECT symbol, as_of, bars,
         (1.0 / (2 * bars)) * (a - (2 * ln(2) - 1) / bars * bb) AS r,
         (1.0 / bars) * (0.5 * a - (2 * ln(2) - 1) * bb) AS gk
  FROM g)
SELECT symbol, as_of, bars, CASE WHEN r >= 0 THEN sqrt(r) END AS reference_vol,
       CASE WHEN gk >= 0 THEN sqrt(gk) END AS garman_klass
FROM v"""


def aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly opens of several symbols side by side where all have a price."""
    return market.aligned_prices(Tables(spark, data_dir).ticks)


ALIGNED_PRICES_SQL = f"""
WITH {_bucketed_ticks_sql(3_600_000_000)},
o AS (SELECT symbol, bucket_start, first(price ORDER BY ts, tick_id) AS v FROM b
      WHERE symbol IN ('BTC-USDT-SWAP', 'ETH-USDT-SWAP', 'SOL-USDT-SWAP') GROUP BY symbol, bucket_start),
w AS (SELECT bucket_start, max(CASE WHEN symbol = 'BTC-USDT-SWAP' THEN v END) AS btc,
             max(CASE WHEN symbol = 'ETH-USDT-SWAP' THEN v END) AS eth,
             max(CASE WHEN symbol = 'SOL-USDT-SWAP' THEN v END) AS sol
      FROM o GROUP BY bucket_start)
SELECT * FROM w WHERE btc IS NOT NULL AND eth IS NOT NULL AND sol IS NOT NULL"""


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last tick time and tick count per symbol and overall."""
    return market.rate_coverage(Tables(spark, data_dir).ticks)


RATE_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT tick_id, upper(symbol) AS symbol, ts FROM ticks)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ticks FROM t GROUP BY symbol
UNION ALL
SELECT NULL, min(ts), max(ts), count(*) FROM t"""


def mark_history(spark: SparkSession, data_dir: str, endpoint: str = "ARB", venue_symbols=None,
                 start=None, end=None) -> DataFrame:
    """Venue mark prints of one venue's swaps and futures."""
    t = Tables(spark, data_dir)
    return market.mark_history(t.ticks, t.instruments, endpoint, venue_symbols, start, end)


MARK_HISTORY_SQL = """
SELECT DISTINCT tick_id, symbol, ts, price FROM ticks
WHERE kind = 'mark' AND symbol IN (SELECT venue_symbol FROM instruments
                                   WHERE endpoint = 'ARB' AND instrument_type IN ('swap', 'future'))"""


def top_coins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-ranked coins per date with their volume."""
    return market.top_coins(Tables(spark, data_dir).daily_marks, k)


TOP_COINS_SQL = """
SELECT as_of, CAST(position AS INTEGER) AS position, symbol, name, market_rank, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY market_rank, symbol, mark_id) AS position
  FROM daily_marks WHERE source = 'close' AND market_rank IS NOT NULL AND volume IS NOT NULL) x
WHERE position <= 10"""


def vol_surface(spark: SparkSession, data_dir: str, underlying: str = "BTC", cutoffs: Cutoffs | None = None) -> DataFrame:
    """Implied-volatility points per cut-off and option."""
    return market.vol_surface(spark, Tables(spark, data_dir).option_quotes, cutoffs or hourly_cutoffs(START, END),
                              underlying)


VOL_SURFACE_SQL = f"""
WITH {HOURLY_CUTOFFS_CTE},
q AS (SELECT * FROM option_quotes WHERE underlying = 'BTC' AND expiration >= ts + INTERVAL 3 DAY
      AND delta >= 0.04 AND strike <= 60000),
r AS (SELECT c.cutoff, q.*, row_number() OVER (PARTITION BY c.cutoff, q.option_symbol
                                               ORDER BY q.ts DESC, q.quote_id DESC) AS rn
      FROM q JOIN cut c ON q.ts BETWEEN c.cutoff - INTERVAL 1 MINUTE AND c.cutoff)
SELECT cutoff, option_symbol, strike, delta,
       CAST(CAST(expiration AS DATE) - CAST(cutoff AS DATE) AS INTEGER) AS days, mark_iv / 100 AS iv
FROM r WHERE rn = 1"""


def approx_tick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily price quantiles per symbol with the exact count."""
    return market.approx_tick_quantiles(Tables(spark, data_dir).ticks)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying a large share of each day's ticks."""
    return market.heavy_symbols(Tables(spark, data_dir).ticks)


APPROX_HEAVY_SYMBOLS_SQL = """
WITH t AS (SELECT DISTINCT CAST(ts AS DATE) AS as_of, upper(symbol) AS symbol, tick_id FROM ticks),
c AS (SELECT as_of, symbol, count(*) AS est_ticks FROM t GROUP BY as_of, symbol),
n AS (SELECT as_of, sum(est_ticks) AS n FROM c GROUP BY as_of)
SELECT c.as_of, c.symbol, c.est_ticks, c.est_ticks / n.n AS share FROM c JOIN n USING (as_of)
WHERE c.est_ticks / n.n >= 0.05"""
