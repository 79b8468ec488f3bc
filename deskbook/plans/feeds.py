"""Wallet-feed, loan and broker-cash jobs over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import utc_date
from deskbook.functions.cutoffs import Cutoffs, from_micros, next_midnight_cutoffs
from deskbook.operators import feeds
from deskbook.operators.marks import merged_marks, valued_balances
from deskbook.plans.sqlparts import ACCOUNT_DIM_CTE, MERGED_MARKS_CTE, VALUED_CTE
from deskbook.sources import landed
from deskbook.sources.reports import write_by_date
from deskbook.sources.tables import Tables

START, END = "2026-01-01", "2026-03-31"


def default_cutoffs() -> Cutoffs:
    """00:00 UTC after each business date of the covered quarter."""
    return next_midnight_cutoffs(START, END)


# Cut-offs at 00:00 UTC after each date 2026-01-01..2026-03-31.
MIDNIGHT_CUTOFFS_CTE = """
cut AS (
  SELECT timezone('UTC', CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS cutoff
  FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d))"""

WINDOW_SQL = "f.ts BETWEEN c.cutoff - INTERVAL 180 MINUTE AND c.cutoff + INTERVAL 5 MINUTE"


def latest_wallet_balance(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Newest non-zero wallet amount per cut-off, account and currency."""
    return feeds.latest_wallet_balance(spark, Tables(spark, data_dir).balance_feed, cutoffs or default_cutoffs())


LATEST_WALLET_BALANCE_SQL = f"""
WITH {MIDNIGHT_CUTOFFS_CTE},
r AS (
  SELECT c.cutoff, f.account, upper(trim(f.asset)) AS currency, f.feed, f.amount, f.ts, f.row_id,
         row_number() OVER (PARTITION BY c.cutoff, f.account, upper(trim(f.asset))
                            ORDER BY f.ts DESC, f.row_id DESC) AS rn
  FROM balance_feed f JOIN cut c ON {WINDOW_SQL}
  WHERE f.feed IN ('spot_wallet', 'margin_wallet', 'futures_wallet'))
SELECT cutoff, account, currency, feed, CAST(amount AS DECIMAL(38,9)) AS amount, ts, row_id
FROM r WHERE rn = 1 AND amount <> 0"""


def latest_feed_batch(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Rows of each account's newest typed batch at each cut-off."""
    return feeds.latest_feed_batch(spark, Tables(spark, data_dir).balance_feed, cutoffs or default_cutoffs())


LATEST_FEED_BATCH_SQL = f"""
WITH {MIDNIGHT_CUTOFFS_CTE},
b AS (SELECT c.cutoff, f.* FROM balance_feed f JOIN cut c ON {WINDOW_SQL} WHERE f.feed = 'typed_batch'),
m AS (SELECT cutoff, account, max(ts) AS mts FROM b GROUP BY cutoff, account)
SELECT b.cutoff, b.account, b.ts, b.row_id, upper(trim(b.asset)) AS currency, b.wallet_type,
       CAST(b.amount AS DECIMAL(38,9)) AS amount
FROM b JOIN m ON m.cutoff = b.cutoff AND m.account = b.account AND m.mts = b.ts"""


def latest_feed_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's newest feed row over the whole history."""
    return feeds.latest_feed_row(Tables(spark, data_dir).balance_feed)


LATEST_FEED_ROW_SQL = """
SELECT account, row_id, ts, feed, upper(trim(asset)) AS currency, CAST(amount AS DECIMAL(38,9)) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY ts DESC, row_id DESC) AS rn FROM balance_feed) x
WHERE rn = 1"""


def latest_vault_sum(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Newest custody vault sum per cut-off, account and currency."""
    return feeds.latest_vault_sum(spark, Tables(spark, data_dir).balance_feed, cutoffs or default_cutoffs())


LATEST_VAULT_SUM_SQL = f"""
WITH {MIDNIGHT_CUTOFFS_CTE},
s AS (SELECT account, upper(trim(asset)) AS currency, ts, sum(amount) AS amount FROM balance_feed
      WHERE feed = 'vault' GROUP BY account, upper(trim(asset)), ts),
r AS (SELECT c.cutoff, f.*, row_number() OVER (PARTITION BY c.cutoff, f.account, f.currency ORDER BY f.ts DESC) AS rn
      FROM s f JOIN cut c ON {WINDOW_SQL})
SELECT cutoff, account, currency, ts, CAST(amount AS DECIMAL(38,9)) AS amount FROM r WHERE rn = 1 AND amount <> 0"""


def exchange_balance_snapshot(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Raw exchange balances per cut-off from all wallet feeds."""
    return feeds.exchange_balances(spark, Tables(spark, data_dir).balance_feed, cutoffs or default_cutoffs())


SNAPSHOT_CTE = f"""
m AS (
  SELECT row_id, feed, endpoint, account, ts, upper(trim(asset)) AS currency, '' AS balance_type,
         CAST(CASE WHEN feed = 'spot_wallet' THEN amount + coalesce(locked, 0) ELSE amount END AS DECIMAL(38,9)) AS balance
  FROM balance_feed WHERE feed IN ('spot_wallet', 'margin_wallet', 'futures_wallet')
  UNION ALL
  SELECT row_id, feed, endpoint, account, ts, upper(trim(asset)), 'Unrealized', CAST(unrealized AS DECIMAL(38,9))
  FROM balance_feed WHERE feed = 'futures_wallet'
  UNION ALL
  SELECT max(row_id), 'vault', max(endpoint), account, ts, upper(trim(asset)), '', CAST(sum(amount) AS DECIMAL(38,9))
  FROM balance_feed WHERE feed = 'vault' GROUP BY account, upper(trim(asset)), ts),
ranked AS (
  SELECT c.cutoff, f.*, row_number() OVER (PARTITION BY c.cutoff, f.account, f.currency, f.feed, f.balance_type
                                            ORDER BY f.ts DESC, f.row_id DESC) AS rn
  FROM m f JOIN cut c ON {WINDOW_SQL}),
b AS (SELECT c.cutoff, f.* FROM balance_feed f JOIN cut c ON {WINDOW_SQL} WHERE f.feed = 'typed_batch'),
bm AS (SELECT cutoff, account, max(ts) AS mts FROM b GROUP BY cutoff, account),
batch AS (
  SELECT b.cutoff, b.endpoint, b.account, upper(trim(b.asset)) AS currency,
         CASE WHEN b.wallet_type = 'exchange' THEN '' ELSE b.wallet_type END AS balance_type,
         CAST(b.amount AS DECIMAL(38,9)) AS balance, b.ts AS captured_at, 'typed_batch' AS source
  FROM b JOIN bm ON bm.cutoff = b.cutoff AND bm.account = b.account AND bm.mts = b.ts),
snapshot AS (SELECT DISTINCT * FROM (
  SELECT cutoff, endpoint, account, currency, balance_type, balance, ts AS captured_at, feed AS source
  FROM ranked WHERE rn = 1
  UNION ALL SELECT * FROM batch) x
WHERE balance <> 0)"""

EXCHANGE_BALANCE_SNAPSHOT_SQL = f"WITH {MIDNIGHT_CUTOFFS_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot"


def write_exchange_balance_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                                    cutoffs: Cutoffs | None = None) -> str:
    """Write the raw-balance report with one output per cut-off date (partition ``as_of`` =
    UTC date of the cut-off). A re-run replaces the dates of its cut-offs and no others."""
    first, last = (from_micros(m).date() for m in (cutoffs or default_cutoffs()).bounds())
    df = exchange_balance_snapshot(spark, data_dir, cutoffs).withColumn("as_of", utc_date("cutoff"))
    write_by_date(df, out_dir, dates=(first, last))
    return out_dir


def loan_balances_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest loan-account balance strictly before each date."""
    t = Tables(spark, data_dir)
    return feeds.loan_balances_asof(t.eod_balances, t.accounts)


LOAN_BALANCES_ASOF_SQL = f"""
WITH {ACCOUNT_DIM_CTE},
r AS (
  SELECT e.as_of, e.account, upper(trim(e.currency)) AS currency, coalesce(e.balance_type, '') AS balance_type,
         e.balance, e.captured_at, e.balance_id
  FROM eod_balances e WHERE e.account IN (SELECT account FROM acc WHERE account_type = 'Loan')
    AND coalesce(e.balance_type, '') <> 'Margin Loan'),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-02', DATE '2026-04-02', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT days.d, r.*, row_number() OVER (PARTITION BY days.d, r.account, r.currency, r.balance_type
                                         ORDER BY r.as_of DESC, r.captured_at DESC NULLS LAST, r.balance_id DESC) AS rn
  FROM days JOIN r ON r.as_of < days.d)
SELECT d AS as_of, account, currency, balance_type, CAST(balance AS DECIMAL(38,9)) AS balance, as_of AS source_date
FROM cand WHERE rn = 1 AND balance <> 0"""


def broker_cash_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker total equity per account and calendar day, carried over gaps."""
    return landed.broker_cash_by_day(Tables(spark, data_dir).landed_lines, spark, START, END)


# Broker total equity per account and day (files carried over weekends and gaps).
BROKER_CASH_CTE = r"""
files AS (
  SELECT regexp_extract(file_path, '^landing/broker/([^/]+)/statement_(\d{8})\.csv$', 1) AS account,
         CAST(strptime(regexp_extract(file_path, '^landing/broker/([^/]+)/statement_(\d{8})\.csv$', 2), '%Y%m%d') AS DATE)
           AS file_date,
         file_path, line_no, string_split(line, ',') AS f
  FROM landed_lines
  WHERE regexp_matches(file_path, '^landing/broker/([^/]+)/statement_(\d{8})\.csv$') AND line_no > 1),
m AS (
  SELECT account, file_date, total_equity FROM (
    SELECT account, file_date, TRY_CAST(trim(f[4]) AS DOUBLE) AS total_equity,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
    FROM files WHERE trim(f[1]) = 'M' AND TRY_CAST(trim(f[4]) AS DOUBLE) IS NOT NULL) x
  WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
look AS (SELECT as_of, CAST(as_of - CASE isodow(as_of) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS DATE) AS lookup
         FROM days),
accts AS (SELECT DISTINCT account FROM files),
grid AS (SELECT l.as_of, l.lookup, a.account FROM look l CROSS JOIN accts a),
broker AS (
  SELECT g.as_of, g.account, x.total_equity, x.file_date AS source_date
  FROM grid g ASOF JOIN m x ON x.account = g.account AND x.file_date <= g.lookup)"""

BROKER_CASH_BY_DAY_SQL = f"WITH {BROKER_CASH_CTE} SELECT * FROM broker"


def stale_wallet_feeds(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Accounts and feeds whose newest snapshot is too old for the raw-balance report."""
    return feeds.stale_wallet_feeds(spark, Tables(spark, data_dir).balance_feed, cutoffs or default_cutoffs())


STALE_WALLET_FEEDS_SQL = f"""
WITH {MIDNIGHT_CUTOFFS_CTE},
l AS (SELECT c.cutoff, f.account, f.feed, max(f.ts) AS last_ts FROM balance_feed f
      JOIN cut c ON f.ts <= c.cutoff + INTERVAL 5 MINUTE GROUP BY c.cutoff, f.account, f.feed)
SELECT *, (epoch_us(cutoff) - epoch_us(last_ts)) / 6e7 AS age_minutes FROM l WHERE last_ts < cutoff - INTERVAL 180 MINUTE"""


def six_hour_cutoffs(balance_feed: DataFrame) -> Cutoffs:
    """06:00, 12:00, 18:00 and 24:00 UTC of every date on which the feeds delivered."""
    days = [row[0] for row in balance_feed.select(F.unix_date(utc_date("ts"))).distinct().collect()]
    return Cutoffs.of((day * 24 + hour) * 3_600_000_000 for day in days for hour in (6, 12, 18, 24))


def feed_nav_by_cutoff(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Net asset value per cut-off and venue from the raw balances, beside the latest finished report."""
    t = Tables(spark, data_dir)
    balances = feeds.exchange_balances(spark, t.balance_feed, cutoffs or six_hour_cutoffs(t.balance_feed))
    return feeds.nav_by_cutoff(balances, merged_marks(spark, t.daily_marks), valued_balances(spark, t.eod_balances, t.daily_marks))


FEED_NAV_BY_CUTOFF_SQL = f"""
WITH cut AS (SELECT timezone('UTC', d + to_hours(h)) AS cutoff
             FROM (SELECT DISTINCT date_trunc('day', timezone('UTC', ts)) AS d FROM balance_feed) x, (VALUES (6), (12), (18), (24)) v(h)),
{SNAPSHOT_CTE}, {MERGED_MARKS_CTE}, {VALUED_CTE},
s AS (SELECT cutoff, trim(endpoint) AS endpoint, account, currency, balance,
             CAST(timezone('UTC', cutoff - INTERVAL 1 MICROSECOND) AS DATE) AS business_date,
             CAST(timezone('UTC', cutoff) AS DATE) - 1 AS report_date FROM snapshot),
f AS (SELECT s.cutoff, s.endpoint, max(business_date) AS business_date, count(DISTINCT account) AS accounts,
             count(*) FILTER (m.mark IS NULL) AS unpriced, sum(CAST(balance AS DOUBLE) * coalesce(m.mark, 0)) AS nav,
             max(report_date) AS report_date
      FROM s LEFT JOIN merged m ON m.as_of = s.business_date AND m.currency = s.currency GROUP BY s.cutoff, s.endpoint),
r AS (SELECT a.cutoff, a.endpoint, sum(v.notional) AS report_nav
      FROM (SELECT DISTINCT cutoff, endpoint, account, report_date FROM s) a
      JOIN valued v ON v.as_of = a.report_date AND v.account = a.account GROUP BY a.cutoff, a.endpoint)
SELECT f.cutoff, f.endpoint, f.business_date, f.accounts, f.unpriced, f.nav, f.report_date, r.report_nav, f.nav - r.report_nav AS difference
FROM f LEFT JOIN r ON r.cutoff = f.cutoff AND r.endpoint IS NOT DISTINCT FROM f.endpoint"""


def venue_liquidity(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None, specs=feeds.LIQUIDITY_SPECS) -> DataFrame:
    """Free, locked, margin and custody money per venue and cut-off."""
    t = Tables(spark, data_dir)
    measures = feeds.feed_measures(spark, t.balance_feed, cutoffs or default_cutoffs(), specs)
    return feeds.venue_liquidity(measures, merged_marks(spark, t.daily_marks))


VENUE_LIQUIDITY_SQL = f"""
WITH {MIDNIGHT_CUTOFFS_CTE}, {MERGED_MARKS_CTE},
specs(feed, wallet_type, col, bucket, mode) AS (VALUES
  ('spot_wallet', NULL, 'amount', 'free', 'latest'), ('spot_wallet', NULL, 'locked', 'locked', 'latest'),
  ('margin_wallet', NULL, 'amount', 'margin', 'latest'), ('futures_wallet', NULL, 'amount', 'margin', 'latest'),
  ('futures_wallet', NULL, 'unrealized', 'unrealized', 'latest'), ('vault', NULL, 'amount', 'custody', 'sum'),
  ('typed_batch', 'exchange', 'amount', 'free', 'batch'), ('typed_batch', 'funding', 'amount', 'free', 'batch'),
  ('typed_batch', 'margin', 'amount', 'margin', 'batch')),
d AS (SELECT max(row_id) AS row_id, COLUMNS(* EXCLUDE (row_id)) FROM balance_feed GROUP BY ALL),
w AS (SELECT c.cutoff, f.*, upper(trim(asset)) AS currency,
             row_number() OVER (PARTITION BY cutoff, feed, account, upper(trim(asset)) ORDER BY ts DESC, row_id DESC) AS rn,
             max(ts) OVER (PARTITION BY cutoff, feed, account, upper(trim(asset))) AS asset_ts,
             max(ts) OVER (PARTITION BY cutoff, feed, account) AS batch_ts
      FROM d f JOIN cut c ON {WINDOW_SQL})
SELECT w.cutoff, trim(w.endpoint) AS endpoint, s.bucket,
       sum(CAST(coalesce(CASE s.col WHEN 'amount' THEN amount WHEN 'locked' THEN locked ELSE unrealized END, 0) AS DOUBLE) * coalesce(m.mark, 0)) AS amount_usd
FROM w JOIN specs s ON s.feed = w.feed AND (s.wallet_type IS NULL OR s.wallet_type = w.wallet_type)
 AND CASE s.mode WHEN 'latest' THEN rn = 1 WHEN 'sum' THEN ts = asset_ts ELSE ts = batch_ts END
LEFT JOIN merged m ON m.as_of = CAST(timezone('UTC', w.cutoff - INTERVAL 1 MICROSECOND) AS DATE) AND m.currency = w.currency
GROUP BY w.cutoff, trim(w.endpoint), s.bucket"""
