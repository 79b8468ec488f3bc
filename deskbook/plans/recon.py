"""Reconciliation jobs over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import utc_date
from deskbook.functions.cutoffs import next_midnight_cutoffs
from deskbook.operators import feeds
from deskbook.operators import marks as mk
from deskbook.operators import futures, nav, recon
from deskbook.operators import positions as ps
from deskbook.plans.feeds import BROKER_CASH_CTE, broker_cash_by_day
from deskbook.plans.nav import _detail
from deskbook.plans.positions import FUTURES_POSITION_REPORT_SQL, OPEN_POSITIONS_CTE, close_cutoffs
from deskbook.plans.sqlparts import ACCOUNT_DIM_CTE, ASSETS_LOANS_CTE, MERGED_MARKS_CTE, NONZERO_CTE, VALUED_CTE
from deskbook.sources.freshness import book_days
from deskbook.sources.tables import Tables


def _views(spark: SparkSession, t: Tables):
    marks = mk.merged_marks(spark, t.daily_marks)
    valued = mk.mark_to_market(
        t.eod_balances.select("balance_id", "as_of", "account", "endpoint",
                              F.upper(F.trim("currency")).alias("currency"), "balance_type",
                              F.col("balance").cast("decimal(38,9)").alias("balance"), "captured_at"), marks)
    assets = nav.valued_assets(t.eod_balances, t.accounts, marks)
    loans = nav.valued_loans(t.eod_balances, t.accounts, marks)
    return marks, valued, assets, loans


RECON_CTE = f"""
{MERGED_MARKS_CTE}, {VALUED_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE},
l AS (SELECT as_of, account, currency, balance_type, notional FROM valued WHERE balance <> 0),
r AS (SELECT as_of, account, currency, balance_type, notional FROM assets
      UNION ALL SELECT as_of, account, currency, balance_type, notional FROM loans),
flag AS (
  SELECT l.*, EXISTS (SELECT 1 FROM r WHERE r.as_of IS NOT DISTINCT FROM l.as_of
                        AND r.account IS NOT DISTINCT FROM l.account AND r.currency IS NOT DISTINCT FROM l.currency
                        AND r.balance_type IS NOT DISTINCT FROM l.balance_type
                        AND r.notional IS NOT DISTINCT FROM l.notional) AS hit
  FROM l)"""


def ignored_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued ledger rows that match no reported row."""
    _, valued, assets, loans = _views(spark, Tables(spark, data_dir))
    return recon.ignored_rows(recon.ledger_view(valued), recon.reported_view(assets, loans))


IGNORED_LEDGER_ROWS_SQL = f"WITH {RECON_CTE} SELECT as_of, account, currency, balance_type, notional FROM flag WHERE NOT hit"


def included_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, notional of matched and unmatched ledger rows and the total."""
    _, valued, assets, loans = _views(spark, Tables(spark, data_dir))
    return recon.included_totals(recon.ledger_view(valued), recon.reported_view(assets, loans))


INCLUDED_LEDGER_ROWS_SQL = f"""
WITH {RECON_CTE}
SELECT as_of, coalesce(sum(CASE WHEN hit THEN notional END), 0.0) AS included,
       coalesce(sum(CASE WHEN NOT hit THEN notional END), 0.0) AS ignored, sum(notional) AS total
FROM flag GROUP BY as_of"""


def exposure_buckets(spark: SparkSession, data_dir: str, unrealized_labels=("Unrealized",)) -> DataFrame:
    """Each valued balance split into unrealized, loans and assets."""
    t = Tables(spark, data_dir)
    return recon.exposure_buckets(mk.valued_balances(spark, t.eod_balances, t.daily_marks), unrealized_labels)


EXPOSURE_BUCKETS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE}
SELECT balance_id, as_of, account, notional,
       CASE WHEN balance_type = 'Unrealized' THEN notional ELSE 0 END AS unrealized,
       CASE WHEN balance_type IS DISTINCT FROM 'Unrealized' AND balance < 0 THEN notional ELSE 0 END AS loans,
       CASE WHEN balance_type IS DISTINCT FROM 'Unrealized' AND balance >= 0 THEN notional ELSE 0 END AS assets
FROM valued"""


def usd_like_split(spark: SparkSession, data_dir: str, currencies=recon.USD_LIKE) -> DataFrame:
    """Valued balances per date in USD-like currencies, the rest and overall."""
    t = Tables(spark, data_dir)
    return recon.usd_like_split(mk.valued_balances(spark, t.eod_balances, t.daily_marks), currencies)


USD_LIKE_SPLIT_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE}
SELECT as_of, coalesce(sum(CASE WHEN currency IN ('USD', 'USDT', 'USDC') THEN notional END), 0.0) AS usd_like,
       coalesce(sum(CASE WHEN currency NOT IN ('USD', 'USDT', 'USDC') THEN notional END), 0.0) AS other,
       sum(notional) AS total
FROM valued GROUP BY as_of"""


def nav_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued balances by venue, by currency, and by venue, currency and type."""
    t = Tables(spark, data_dir)
    return recon.nav_breakdowns(mk.valued_balances(spark, t.eod_balances, t.daily_marks))


NAV_BREAKDOWNS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE},
v AS (SELECT as_of, trim(endpoint) AS endpoint, currency, coalesce(balance_type, '') AS balance_type,
             CAST(balance AS DOUBLE) AS balance, notional FROM valued)
SELECT as_of, 'endpoint' AS level, endpoint, NULL AS currency, NULL AS balance_type, sum(balance), sum(notional)
FROM v GROUP BY as_of, endpoint
UNION ALL
SELECT as_of, 'currency', NULL, currency, NULL, sum(balance), sum(notional) FROM v GROUP BY as_of, currency
UNION ALL
SELECT as_of, 'detail', endpoint, currency, balance_type, sum(balance), sum(notional)
FROM v GROUP BY as_of, endpoint, currency, balance_type"""


def override_account(spark: SparkSession, data_dir: str, accounts: DataFrame | None = None,
                     replacements: DataFrame | None = None) -> DataFrame:
    """Valued rows with the balances of some accounts replaced, by default the broker's by its own statements."""
    t = Tables(spark, data_dir)
    marks, valued, _, _ = _views(spark, t)
    statements = broker_cash_by_day(spark, data_dir)
    if replacements is None:
        replacements = statements.join(t.eod_balances.select("as_of").distinct(), "as_of", "left_semi").select(
            "account", "as_of", F.lit("USD").alias("currency"), F.col("total_equity").alias("balance"))
    return recon.override_account(valued, marks, statements if accounts is None else accounts, replacements)


OVERRIDE_ACCOUNT_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE}, {BROKER_CASH_CTE}
SELECT as_of, account, currency, balance_type, CAST(balance AS DOUBLE) AS balance, notional FROM valued
WHERE account NOT IN (SELECT account FROM broker)
UNION ALL
SELECT b.as_of, b.account, 'USD', '', b.total_equity, b.total_equity * coalesce(m.mark, 0)
FROM broker b LEFT JOIN merged m ON m.as_of = b.as_of AND m.currency = 'USD'
WHERE b.as_of IN (SELECT as_of FROM eod_balances)"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset, loan and unrealized totals per date and venue for four views of the books:
    the report's detail (with synthetic cash rows), the report's valued rows alone, the
    full valued ledger, and the raw exchange feeds valued at the business date's marks."""
    t = Tables(spark, data_dir)
    start, end = book_days(t)
    marks, valued, assets, loans = _views(spark, t)
    detail = _detail(spark, t, start, end)
    raw = feeds.exchange_balances(spark, t.balance_feed, next_midnight_cutoffs(start, end))
    raw_valued = mk.mark_to_market(
        raw.select(F.date_sub(utc_date("cutoff"), 1).alias("as_of"), "account", "currency", "balance_type",
                   "balance"), marks)
    views = {
        "report": detail,
        "report_rows": assets.unionByName(loans.select(*assets.columns)),
        "ledger": valued.where(F.col("balance") != 0),
        "feeds": raw_valued,
    }
    return recon.reconcile_views(views)


def restore_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance report as it was written, with the desk's own account names and loan types."""
    t = Tables(spark, data_dir)
    return recon.restore_account_names(t.reported_balances, mk.names_of(t.name_aliases, "account"))


RESTORED_CTE = """
names AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, name ORDER BY alias_id) AS rn FROM name_aliases) x WHERE rn = 1),
stripped AS (SELECT * REPLACE (regexp_replace(account, ' Margin Loan$', '') AS account,
                               CASE WHEN trim(coalesce(balance_type, '')) = '' AND balance < 0 THEN 'Margin Loan' ELSE balance_type END AS balance_type)
             FROM reported_balances),
restored AS (SELECT s.* REPLACE (coalesce(n.target, s.account) AS account) FROM stripped s LEFT JOIN names n ON n.kind = 'account' AND n.name = s.account)"""

RESTORE_ACCOUNT_NAMES_SQL = f"WITH {RESTORED_CTE} SELECT * FROM restored"


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances restated since the report was written, and what they are worth."""
    t = Tables(spark, data_dir)
    return recon.restatements(restore_account_names(spark, data_dir), t.eod_balances, mk.names_of(t.name_aliases, "currency"),
                              mk.desk_marks(spark, t.daily_marks, t.name_aliases))


REPORT_RESTATEMENT_SQL = f"""
WITH {RESTORED_CTE},
{MERGED_MARKS_CTE.replace("name IS NOT NULL", "name NOT IN (SELECT name FROM names WHERE kind = 'blocked')")},
prox AS (SELECT m.as_of, n.name AS currency, m.mark FROM merged m JOIN names n ON n.kind = 'proxy' AND n.target = m.currency),
mk AS (SELECT * FROM prox UNION ALL SELECT as_of, currency, mark FROM merged WHERE (as_of, currency) NOT IN (SELECT (as_of, currency) FROM prox)),
now AS (SELECT *, upper(trim(currency)) AS cur, row_number() OVER (PARTITION BY as_of, account, upper(trim(currency)), balance_type
                                                                   ORDER BY captured_at DESC NULLS LAST, balance_id DESC) AS rn
        FROM eod_balances WHERE as_of IN (SELECT as_of FROM reported_balances)),
u AS (SELECT as_of, account, upper(trim(currency)) AS currency, balance AS r, 0 AS c FROM restored
      UNION ALL SELECT w.as_of, w.account, coalesce(n.target, w.cur), 0, w.balance
      FROM now w LEFT JOIN names n ON n.kind = 'currency' AND n.name = w.cur WHERE w.rn = 1),
g AS (SELECT as_of, account, currency, CAST(sum(r) AS DECIMAL(38,9)) AS reported, CAST(sum(c) AS DECIMAL(38,9)) AS current
      FROM u GROUP BY as_of, account, currency)
SELECT g.*, current - reported AS difference, CAST(current - reported AS DOUBLE) * coalesce(m.mark, 0) AS notional
FROM g LEFT JOIN mk m ON m.as_of = g.as_of AND m.currency = g.currency WHERE current <> reported"""


def align_ledger_names(spark: SparkSession, data_dir: str, asset_aliases=(), loan_aliases=()) -> DataFrame:
    """Valued non-zero ledger rows renamed as the report names them and custody rows consolidated."""
    t = Tables(spark, data_dir)
    _, valued, _, _ = _views(spark, t)
    rows = valued.where(F.col("balance") != 0).select(
        "as_of", "account", "currency", "balance_type", "captured_at", "balance", "notional")
    return recon.align_ledger_names(rows, spark, t.accounts, asset_aliases, loan_aliases)


def position_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the exchanges' derivative positions and the trading ledger's, per date."""
    t = Tables(spark, data_dir)
    first, last = t.ledger.agg(F.min("as_of"), F.max("as_of")).first()
    ledger = recon.ledger_contracts(t.ledger, t.instruments)
    if first is None:
        return recon.position_breaks(ledger, ledger)
    reported = recon.exchange_contracts(
        ps.open_positions(spark, t.position_snapshots, t.instruments, close_cutoffs(first, last)),
        futures.futures_positions(spark, t.futures_fills, t.daily_marks, t.instruments, first, last))
    return recon.position_breaks(reported.join(t.ledger.select("as_of").distinct(), "as_of", "left_semi"), ledger)


POSITION_BREAKS_SQL = OPEN_POSITIONS_CTE + f""",
fut AS ({FUTURES_POSITION_REPORT_SQL}),
con AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, symbol ORDER BY instrument_id) AS rn
                       FROM instruments WHERE instrument_type IN ('swap', 'future')) x WHERE rn = 1),
ex AS (SELECT as_of, account, symbol, sum(position) AS position FROM (
         SELECT CAST(timezone('America/Chicago', cutoff) AS DATE) AS as_of, upper(account) AS account,
                coalesce(house_symbol, instrument) AS symbol, position FROM book
         UNION ALL SELECT as_of, upper(account), symbol, position FROM fut) x
       WHERE as_of IN (SELECT as_of FROM ledger) GROUP BY as_of, account, symbol),
led AS (SELECT l.as_of, upper(l.account) AS account, l.symbol,
               sum(CAST(l.value AS DOUBLE) / CASE WHEN coalesce(c.qty_multiplier, 0) = 0 THEN 1 ELSE c.qty_multiplier END) AS position
        FROM ledger l JOIN con c ON c.endpoint = l.endpoint AND c.symbol = l.symbol
        WHERE l.entry_type = 'POSITION' GROUP BY l.as_of, upper(l.account), l.symbol)
SELECT as_of, account, symbol, coalesce(e.position, 0) AS exchange_position, coalesce(l.position, 0) AS ledger_position,
       coalesce(e.position, 0) - coalesce(l.position, 0) AS difference,
       CASE WHEN l.position IS NULL THEN 'exchange_only' WHEN e.position IS NULL THEN 'ledger_only' ELSE 'both' END AS status
FROM ex e FULL JOIN led l USING (as_of, account, symbol)
WHERE abs(coalesce(e.position, 0) - coalesce(l.position, 0)) > 1e-6"""


def underlying_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross exposure per date and underlying over assets, loans, derivatives and futures."""
    t = Tables(spark, data_dir)
    marks = mk.merged_marks(spark, t.daily_marks)
    first, last = t.eod_balances.agg(F.min("as_of"), F.max("as_of")).first()
    first, last = (first, last) if first else ("1970-01-01", "1970-01-01")
    return nav.underlying_exposure(
        nav.valued_assets(t.eod_balances, t.accounts, marks), nav.valued_loans(t.eod_balances, t.accounts, marks),
        ps.open_positions(spark, t.position_snapshots, t.instruments, close_cutoffs(first, last)),
        futures.futures_positions(spark, t.futures_fills, t.daily_marks, t.instruments, first, last), t.eod_balances)


UNDERLYING_EXPOSURE_SQL = OPEN_POSITIONS_CTE + f""",
fut AS ({FUTURES_POSITION_REPORT_SQL}), {MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE},
x AS (SELECT as_of, 'a' AS side, upper(trim(currency)) AS u, NULL AS house, notional AS v FROM assets
      UNION ALL SELECT as_of, 'l', upper(trim(currency)), NULL, notional FROM loans
      UNION ALL SELECT CAST(timezone('America/Chicago', cutoff) AS DATE), 'd', upper(trim(underlying)), house_symbol, notional FROM book
      UNION ALL SELECT as_of, 'f', upper(trim(underlying)), NULL, notional FROM fut)
SELECT as_of, CASE WHEN coalesce(u, '') <> '' THEN u ELSE coalesce(upper(trim(split_part(house, '-', 1))), 'UNKNOWN') END AS underlying,
       coalesce(sum(v) FILTER (side = 'a'), 0) AS assets, coalesce(sum(v) FILTER (side = 'l'), 0) AS loans,
       coalesce(sum(v) FILTER (side = 'd'), 0) AS derivatives, coalesce(sum(v) FILTER (side = 'f'), 0) AS futures,
       sum(v) AS net, sum(abs(v)) AS gross
FROM x WHERE as_of IN (SELECT as_of FROM eod_balances) GROUP BY 1, 2"""
