"""Net asset value: from end-of-day balances to the daily statement.

Every function works on the whole history at once: rows carry ``as_of`` and all
grouping keys start with it, so one job produces every date's statement. The
account table is reference data; it is reduced to one row per account name before
any join so that a repeated account never multiplies balance rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import endpoint_from_account, local_date, text_before_dash, upper_trim
from deskbook.functions.cutoffs import request_frame
from deskbook.operators.marks import mark_to_market
from deskbook.operators.pointintime import pick_min

ASSET_SCOPES = ("asset", "both")
LOAN_SCOPES = ("loan", "both")
# Latest capture time, in seconds after midnight, accepted for an asset balance.
MAX_ASSET_AGE_SECONDS = 79_259
TOTAL_LINES = ("TOTAL ASSETS", "TOTAL LOANS", "NET ASSETS")


def account_dim(accounts: DataFrame) -> DataFrame:
    """One row per account name (the smallest account_id wins)."""
    cols = [c for c in accounts.columns if c not in ("account", "account_id")]
    return pick_min(accounts, ["account"], ["account_id"], cols)


def _labelled(eod_balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-zero balances with the account's type (as ``source``) and scope, in one join."""
    acc = account_dim(accounts).select("account", F.col("account_type").alias("_type"), F.col("scope").alias("_scope"))
    return (eod_balances.where(F.col("balance") != 0)
            .join(acc, "account", "left")
            .select("balance_id", "as_of", "account", "endpoint",
                    upper_trim("currency").alias("currency"),
                    F.coalesce("balance_type", F.lit("")).alias("balance_type"),
                    "balance", "captured_at", "seconds_from_midnight",
                    F.coalesce("_type", F.lit("")).alias("source"), "_scope"))


def nonzero_eod_balances(eod_balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-zero balances, currency upper-cased and trimmed, labelled with the account's
    type as ``source`` ('' when the account is unknown); NULL balance type becomes ''."""
    return _labelled(eod_balances, accounts).drop("_scope").withColumn("balance", F.col("balance").cast("decimal(38,9)"))


def _in_scope(eod_balances: DataFrame, accounts: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Labelled non-zero balances of accounts whose scope is one of ``scopes``."""
    return _labelled(eod_balances, accounts).where(F.col("_scope").isin(list(scopes))).drop("_scope")


class BalanceRule(NamedTuple):
    """Drops balances whose account starts with ``prefix``, whose type is among ``types`` (or is not,
    if ``negate``) and whose sign fits: 'any', 'negative' or 'non_negative'. Texts are compared exactly.

    Rules of the stage 'before' see the account as stored, those of the stage 'after' its new name."""

    rule_no: int
    stage: str
    prefix: str
    types: tuple[str, ...]
    negate: bool = False
    sign: str = "any"

    def matches(self, account: str, balance_type: str = "balance_type", balance: str = "balance") -> Column:
        listed = F.col(balance_type).isin(list(self.types))
        sign = {"any": F.lit(True), "negative": F.col(balance) < 0, "non_negative": F.col(balance) >= 0}[self.sign]
        return F.startswith(F.col(account), F.lit(self.prefix)) & (~listed if self.negate else listed) & sign


ASSET_RULES = (
    BalanceRule(1, "before", "ARB-", ("Margin Loan", "Unrealized")),
    BalanceRule(2, "after", "", ("Unrealized",), negate=True, sign="negative"),
)


def custody_names(accounts: DataFrame, custody_type: str = "Custody") -> DataFrame:
    """(account, new_name) of the custody accounts, which are reported under their venue's name."""
    return (account_dim(accounts).where((F.col("account_type") == custody_type) & F.col("endpoint").isNotNull())
            .select("account", F.trim("endpoint").alias("new_name")))


def apply_balance_rules(balances: DataFrame, renames: DataFrame, rules: Sequence[BalanceRule] = ASSET_RULES) -> DataFrame:
    """Rename accounts once and add ``dropped_by``: the first rule that drops the row, NULL if it stays.

    Rules of the stage 'before' come first, then those of the stage 'after', each by number. All of
    them are one expression over the row. ``renames`` has one (account, new_name) per account."""
    if {rule.stage for rule in rules} - {"before", "after"}:
        raise ValueError("a rule's stage is 'before' or 'after'")
    ordered = sorted(rules, key=lambda r: (r.stage == "after", r.rule_no))
    hits = [F.when(r.matches("account" if r.stage == "before" else "_name"), F.lit(r.rule_no)) for r in ordered]
    named = balances.join(renames.select("account", F.col("new_name").alias("_name")), "account", "left") \
        .withColumn("_name", F.coalesce("_name", "account"))
    return (named.withColumn("dropped_by", F.coalesce(*hits, F.lit(None).cast("int")))
            .withColumn("account", F.col("_name")).drop("_name"))


def reportable_assets(eod_balances: DataFrame, accounts: DataFrame, max_age_seconds: int = MAX_ASSET_AGE_SECONDS) -> DataFrame:
    """Non-zero balances of asset accounts, without swaps, captured at most so long after midnight."""
    return (_in_scope(eod_balances, accounts, ASSET_SCOPES)
            .where(~F.col("currency").contains("SWAP"))
            .where(F.coalesce(F.col("seconds_from_midnight") <= max_age_seconds, F.lit(False))))


def valued_assets(eod_balances: DataFrame, accounts: DataFrame, marks: DataFrame,
                  max_age_seconds: int = MAX_ASSET_AGE_SECONDS,
                  dropped_types: Sequence[str] = ("Margin Loan",),
                  consolidated_types: Sequence[str] = ("Custody",),
                  rules: Sequence[BalanceRule] | None = None) -> DataFrame:
    """Asset rows valued in USD.

    In scope: accounts with scope asset or both, currency without 'SWAP', captured at most
    ``max_age_seconds`` after midnight. Dropped: listed balance types, and negative rows
    that are not unrealized P&L. Rows of consolidated account types (custody) are summed
    per (as_of, account, currency, balance_type, captured_at); others pass through. With
    ``rules``, those decide what drops instead, and custody accounts take their venue's name.
    """
    kept = reportable_assets(eod_balances, accounts, max_age_seconds)
    if rules is None:
        kept = (kept.where(~F.col("balance_type").isin(list(dropped_types)))
                .where((F.col("balance") >= 0) | (F.lower("balance_type") == "unrealized")))
    else:
        kept = apply_balance_rules(kept, custody_names(accounts), rules).where("dropped_by IS NULL").drop("dropped_by")
    valued = mark_to_market(kept, marks).withColumn("balance", F.col("balance").cast("decimal(38,9)"))
    keys = ["as_of", "account", "currency", "balance_type", "captured_at"]
    cols = [*keys, "balance", "mark", "notional"]
    consolidate = F.col("source").isin(list(consolidated_types))
    summed = (valued.where(consolidate).groupBy(*keys)
              .agg(F.sum("balance").cast("decimal(38,9)").alias("balance"),
                   F.max("mark").alias("mark"), F.sum("notional").alias("notional")))
    return valued.where(~consolidate).select(*cols).unionByName(summed.select(*cols))


def valued_loans(eod_balances: DataFrame, accounts: DataFrame, marks: DataFrame,
                 loan_type: str = "Margin Loan") -> DataFrame:
    """Margin-loan rows of loan-scope accounts valued in USD; no age limit, no aliases."""
    nz = _in_scope(eod_balances, accounts, LOAN_SCOPES)
    kept = (nz.where(~F.col("currency").contains("SWAP"))
            .where(F.lower("balance_type") != "unrealized")
            .where((F.col("balance_type") == loan_type) & (F.col("balance") < 0)))
    return (mark_to_market(kept, marks)
            .select("balance_id", "as_of", "account", "currency", "balance_type", "captured_at",
                    F.col("balance").cast("decimal(38,9)").alias("balance"), "mark", "notional"))


def bank_cash(eod_balances: DataFrame, accounts: DataFrame, marks: DataFrame,
              anchor_bank: str = "BNKA", bank_type: str = "Bank") -> DataFrame:
    """Bank cash lines per date: 'BANK <bank>' sums balances across currencies without
    conversion; the anchor bank also gives a 'USD' line and an 'EUR' line at the EUR mark."""
    banks = (account_dim(accounts).where(F.col("account_type") == bank_type)
             .select("account", F.trim("endpoint").alias("bank")))
    rows = eod_balances.join(banks, "account").select(
        "as_of", "bank", upper_trim("currency").alias("currency"), "balance")
    per_bank = rows.groupBy("as_of", "bank").agg(F.sum("balance").cast("double").alias("amount")).select(
        "as_of", F.concat(F.lit("BANK "), "bank").alias("line"), "amount")
    anchor = (rows.where((F.col("bank") == anchor_bank) & F.col("currency").isin("USD", "EUR"))
              .groupBy("as_of", "currency").agg(F.sum("balance").cast("double").alias("_sum")))
    eur = marks.where(F.col("currency") == "EUR").select("as_of", "currency", "mark")
    anchor_lines = anchor.join(eur, ["as_of", "currency"], "left").select(
        "as_of", F.col("currency").alias("line"),
        F.when(F.col("currency") == "EUR", F.col("_sum") * F.coalesce("mark", F.lit(0.0)))
        .otherwise(F.col("_sum")).alias("amount"))
    return per_bank.unionByName(anchor_lines)


def statement_line_dim(accounts: DataFrame) -> DataFrame:
    """Statement lines per section (assets, loans) with their order: the distinct
    statement_line of accounts whose scope fits the section; order = the smallest
    line_order of any account on that line."""
    per_line = (account_dim(accounts).where(F.col("statement_line").isNotNull())
                .groupBy(F.col("statement_line").alias("line"))
                .agg(F.min("line_order").alias("line_order"),
                     F.max(F.coalesce(F.col("scope").isin(list(ASSET_SCOPES)), F.lit(False))).alias("_a"),
                     F.max(F.coalesce(F.col("scope").isin(list(LOAN_SCOPES)), F.lit(False))).alias("_l")))
    sections = F.filter(F.array(F.when(F.col("_a"), F.lit("assets")), F.when(F.col("_l"), F.lit("loans"))),
                        lambda x: x.isNotNull())
    return per_line.select(F.explode(sections).alias("section"), "line", "line_order")


def statement_lines(assets: DataFrame, loans: DataFrame, accounts: DataFrame, dates: DataFrame) -> DataFrame:
    """Notional per (as_of, section, line) for every line on every date (0 when empty).

    The spine is the product of two reference-sized sets, the run's dates and the
    statement lines; both are tiny and bounded by the request and the line layout.
    """
    acc = account_dim(accounts).where(F.col("statement_line").isNotNull()).select(
        "account", F.col("statement_line").alias("line"))
    amounts = (assets.select("as_of", "account", "notional").withColumn("section", F.lit("assets"))
               .unionByName(loans.select("as_of", "account", "notional").withColumn("section", F.lit("loans")))
               .join(acc, "account")
               .groupBy("as_of", "section", "line").agg(F.sum("notional").alias("amount")))
    lines = statement_line_dim(accounts)
    spine = dates.select("as_of").distinct().crossJoin(lines)
    return (spine.join(amounts, ["as_of", "section", "line"], "left")
            .select("as_of", "section", "line", "line_order",
                    F.coalesce("amount", F.lit(0.0)).alias("amount")))


def with_previous_day(df: DataFrame, keys: Sequence[str], value: str, previous: str = "previous") -> DataFrame:
    """Adds the value of the same keys on the previous calendar day (NULL when that day has
    no row). A window over each key's dates - bounded by the number of dates - replaces a
    self-join, so the input is computed once."""
    w = Window.partitionBy(*keys).orderBy("as_of")
    return df.withColumn(previous, F.when(F.lag("as_of").over(w) == F.date_sub("as_of", 1), F.lag(value).over(w)))


def statement_order(accounts: DataFrame) -> DataFrame:
    """Global line order: sections assets, loans, totals; within a section the accounts'
    line_order, then the line text; the totals in their fixed order. Computed over the
    small set of distinct lines."""
    section_rank = F.when(F.col("section") == "assets", 0).when(F.col("section") == "loans", 1).otherwise(2)
    fixed = accounts.sparkSession.createDataFrame(
        [("totals", line, i + 1) for i, line in enumerate(TOTAL_LINES)], "section string, line string, line_order int")
    dim = statement_line_dim(accounts).unionByName(fixed)
    return dim.select("section", "line", F.row_number().over(
        Window.orderBy(section_rank, F.col("line_order").asc_nulls_last(), "line")).cast("int").alias("line_order"))


def nav_statement(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Statement with section totals, global line order, previous calendar day and change.

    Lines and the day's three totals (TOTAL ASSETS, TOTAL LOANS, NET ASSETS) come out of one
    grouping-sets aggregate over the lines; a section without lines has the total 0."""
    parts = lines.select("as_of", "section", "line", "amount",
                         F.when(F.col("section") == "assets", F.col("amount")).otherwise(0.0).alias("_assets"),
                         F.when(F.col("section") == "loans", F.col("amount")).otherwise(0.0).alias("_loans"))
    g = parts.groupingSets([["as_of", "section", "line"], ["as_of"]], "as_of", "section", "line").agg(
        F.sum("amount").alias("amount"), F.sum("_assets").alias("_assets"), F.sum("_loans").alias("_loans"),
        F.grouping_id().alias("_gid"))

    def entry(section, line, amount):
        return F.struct(section.alias("section"), line.alias("line"), amount.alias("amount"))

    sums = (F.col("_assets"), F.col("_loans"), F.col("_assets") + F.col("_loans"))
    totals = F.array(*[entry(F.lit("totals"), F.lit(line), amount) for line, amount in zip(TOTAL_LINES, sums)])
    own = F.array(entry(F.col("section"), F.col("line"), F.col("amount")))
    body = g.select("as_of", F.explode(F.when(F.col("_gid") == 0, own).otherwise(totals)).alias("_e")).select("as_of", "_e.*")
    out = with_previous_day(body.join(statement_order(accounts), ["section", "line"]),
                            ["section", "line"], "amount")
    return out.select("as_of", "section", "line", "line_order", "amount", "previous",
                      (F.col("amount") - F.col("previous")).alias("change"))


def day_over_day(statement: DataFrame) -> DataFrame:
    """Each statement line today, on the previous calendar day, and the difference."""
    return statement.select("as_of", "section", "line", F.col("amount").alias("today"),
                            "previous", (F.col("amount") - F.col("previous")).alias("change"))


def unchanged_lines(day_over_day_df: DataFrame, exempt: Sequence[str] = TOTAL_LINES) -> DataFrame:
    """Lines that did not move from the previous day (a stale-feed check)."""
    return (day_over_day_df.where((F.col("change") == 0) & F.col("previous").isNotNull()
                                  & ~F.col("line").isin(list(exempt)))
            .select("as_of", "section", "line", "today"))


def accrued_interest(spark: SparkSession, dates: DataFrame, loan_terms: Sequence[tuple]) -> DataFrame:
    """Interest accrued in tokens per date: ((as_of - start) + 1) * rate / basis * principal
    - interest_paid. ``loan_terms`` rows: (book, token, principal, rate, basis, start,
    interest_paid); only the first row listed for a book counts."""
    first: dict[str, tuple] = {}
    for row in loan_terms:
        first.setdefault(row[0], row)
    terms = request_frame(
        spark, [(b, t, float(p), float(r), int(bs), s if isinstance(s, dt.date) else dt.date.fromisoformat(str(s)),
          float(pd)) for b, t, p, r, bs, s, pd in first.values()],
        "book string, token string, principal double, rate double, basis int, start date, paid double")
    d = dates.select("as_of").distinct()
    return d.join(terms, d.as_of >= terms.start).select(
        "as_of", "book", "token",
        ((F.datediff("as_of", "start") + 1) * F.col("rate") / F.col("basis") * F.col("principal")
         - F.col("paid")).alias("accrued"))


def manual_adjustments(spark: SparkSession, dates: DataFrame, schedule: Sequence[tuple]) -> DataFrame:
    """Manual collateral per (as_of, account) from (account, amount, valid_from, valid_to)
    rows, valid_from <= as_of < valid_to (NULL valid_to is open); overlaps are summed."""
    sched = request_frame(
        spark, [(a, str(m), str(f), None if t is None else str(t)) for a, m, f, t in schedule],
        "account string, amount string, valid_from string, valid_to string").select(
        "account", F.col("amount").cast("decimal(28,9)").alias("amount"),
        F.col("valid_from").cast("date").alias("valid_from"), F.col("valid_to").cast("date").alias("valid_to"))
    d = dates.select("as_of").distinct()
    cond = (d.as_of >= sched.valid_from) & (sched.valid_to.isNull() | (d.as_of < sched.valid_to))
    return (d.join(sched, cond).groupBy("as_of", "account")
            .agg(F.sum("amount").cast("decimal(38,9)").alias("amount")))


def balance_detail(assets: DataFrame, loans: DataFrame, bank_lines: DataFrame, broker_cash: DataFrame,
                   manual: DataFrame, anchor_bank: str = "BNKA") -> DataFrame:
    """Valued assets and loans plus synthetic USD rows for total bank cash, broker cash and manual
    collateral. The anchor bank's money counts by its USD and EUR lines, not by its own line.

    Synthetic rows have mark 1, type 'Cash' and borrow the earliest capture time of that
    date's asset rows."""
    cols = ["as_of", "side", "account", "currency", "balance_type", "captured_at", "balance", "mark", "notional"]
    a = assets.select("as_of", F.lit("asset").alias("side"), "account", "currency", "balance_type",
                      "captured_at", F.col("balance").cast("double").alias("balance"), "mark", "notional")
    lo = loans.select("as_of", F.lit("loan").alias("side"), "account", "currency", "balance_type",
                      "captured_at", F.col("balance").cast("double").alias("balance"), "mark", "notional")
    first_capture = assets.groupBy("as_of").agg(F.min("captured_at").alias("captured_at"))
    bank_total = (bank_lines.where(F.col("line") != f"BANK {anchor_bank}")
                  .groupBy("as_of").agg(F.sum("amount").alias("balance"))
                  .select("as_of", F.lit("BANK CASH").alias("account"), "balance"))
    broker = broker_cash.select("as_of", "account", F.col("total_equity").alias("balance"))
    collateral = manual.select("as_of", "account", F.col("amount").cast("double").alias("balance"))
    synthetic = (bank_total.unionByName(broker).unionByName(collateral).join(first_capture, "as_of", "left")
                 .select("as_of", F.lit("asset").alias("side"), "account", F.lit("USD").alias("currency"),
                         F.lit("Cash").alias("balance_type"), "captured_at", "balance",
                         F.lit(1.0).alias("mark"), F.col("balance").alias("notional")))
    return a.select(*cols).unionByName(lo.select(*cols)).unionByName(synthetic.select(*cols))


def classify_accounts(detail: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add account type and venue; unknown accounts get 'UNKNOWN' and the text before the
    first dash. Adds the lookup keys type.endpoint.balance_type.currency and type.endpoint."""
    acc = account_dim(accounts).select("account", F.col("account_type").alias("_t"),
                                       F.trim("endpoint").alias("_e"))
    joined = detail.join(acc, "account", "left")
    known = F.col("_t").isNotNull()
    out = (joined.withColumn("account_type", F.when(known, F.col("_t")).otherwise(F.lit("UNKNOWN")))
           .withColumn("endpoint", F.when(known, F.col("_e")).otherwise(text_before_dash("account")))
           .drop("_t", "_e"))
    return (out.withColumn("key_full", F.concat_ws(".", "account_type", "endpoint", "balance_type", "currency"))
            .withColumn("key_full", F.when(F.col("account_type").isNull() | F.col("endpoint").isNull()
                                           | F.col("balance_type").isNull() | F.col("currency").isNull(),
                                           F.lit(None)).otherwise(F.col("key_full")))
            .withColumn("key_short", F.concat("account_type", F.lit("."), "endpoint")))


def unmapped_accounts(eod_balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with non-zero balances that never reach the statement: no mapping, or no line."""
    seen = eod_balances.where(F.col("balance") != 0).select("account").distinct()
    acc = account_dim(accounts).select("account", "account_type", "statement_line", "scope")
    j = seen.join(acc, "account", "left")
    reason = (F.when(F.col("account_type").isNull(), F.lit("no_mapping"))
              .when(F.col("statement_line").isNull() | F.col("scope").isNull(), F.lit("no_line")))
    return j.select("account", reason.alias("reason")).where(F.col("reason").isNotNull())


def exposure_split(df: DataFrame, unrealized_labels: Sequence[str] = ("Unrealized",)) -> DataFrame:
    """Adds buckets unrealized / loans / assets that add up to notional."""
    unreal = F.coalesce(F.col("balance_type").isin(list(unrealized_labels)), F.lit(False))
    return (df.withColumn("unrealized", F.when(unreal, F.col("notional")).otherwise(0.0))
            .withColumn("loans", F.when(~unreal & (F.col("balance") < 0), F.col("notional")).otherwise(0.0))
            .withColumn("assets", F.when(~unreal & (F.col("balance") >= 0), F.col("notional")).otherwise(0.0)))


def net_assets_by_endpoint(valued: DataFrame) -> DataFrame:
    """Net assets per (as_of, endpoint) with the previous day's net and the change."""
    rows = exposure_split(valued.where(F.col("balance") != 0)).withColumn(
        "endpoint", endpoint_from_account("account"))
    per = rows.groupBy("as_of", "endpoint").agg(
        F.sum("assets").alias("assets"), F.sum("loans").alias("loans"), F.sum("unrealized").alias("unrealized"))
    per = per.withColumn("net", F.col("assets") + F.col("loans") + F.col("unrealized"))
    out = with_previous_day(per, ["endpoint"], "net", "previous_net")
    return out.select("as_of", "endpoint", "assets", "loans", "unrealized", "net",
                      F.coalesce("previous_net", F.lit(0.0)).alias("previous_net"),
                      (F.col("net") - F.coalesce("previous_net", F.lit(0.0))).alias("change"))


def bank_balance_rows(eod_balances: DataFrame, accounts: DataFrame, marks: DataFrame,
                      bank_type: str = "Bank") -> DataFrame:
    """Bank balances as valued balance rows of type 'Cash' (unpriced currencies are worth 0)."""
    banks = account_dim(accounts).where(F.col("account_type") == bank_type).select("account")
    rows = eod_balances.join(banks, "account", "left_semi").select(
        "balance_id", "as_of", "account", "endpoint", upper_trim("currency").alias("currency"),
        F.lit("Cash").alias("balance_type"), F.col("balance").cast("decimal(38,9)").alias("balance"), "captured_at")
    return mark_to_market(rows, marks)


def bank_carry_forward(eod_balances: DataFrame, accounts: DataFrame, start: str, end: str,
                       anchor_bank: str = "BNKA", max_days: int | None = None, bank_type: str = "Bank") -> DataFrame:
    """Bank rows per calendar date: a date on which the anchor bank has no rows takes all
    bank rows of the latest earlier date on which it has, relabelled (``source_date`` keeps
    the original date). With ``max_days`` a date never reaches back further than that.

    Each anchor date is valid until the day before the next one, expanded over the
    requested dates only, and joined to the bank rows by date."""
    banks = (account_dim(accounts).where(F.col("account_type") == bank_type)
             .select("account", F.trim("endpoint").alias("bank")))
    rows = eod_balances.join(banks, "account").select(
        F.col("as_of").alias("source_date"), "account", "bank", upper_trim("currency").alias("currency"), "balance")
    anchor_days = rows.where(F.col("bank") == anchor_bank).select("source_date").distinct()
    w = Window.orderBy("source_date")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    valid = anchor_days.withColumn("_next", F.lead("source_date").over(w))
    hi = F.least(F.coalesce(F.date_sub("_next", 1), last), last)
    if max_days is not None:
        hi = F.least(hi, F.date_add("source_date", max_days))
    lo = F.greatest(F.col("source_date"), first)
    spans = valid.where(lo <= hi).select("source_date", F.explode(F.sequence(lo, hi)).alias("as_of"))
    return spans.join(rows, "source_date").select("as_of", "source_date", "account", "bank", "currency", "balance")


def managed_book_nav(assets: DataFrame, loans: DataFrame, marks: DataFrame, accrued: DataFrame, members: DataFrame,
                     dates: DataFrame, book: str, token: str, principal: float) -> DataFrame:
    """The managed book's statement per date: a line for each account that is a member on that date,
    then 'TOTAL', 'LOAN' = (principal + accrued interest) * token mark, and 'NET' = TOTAL - LOAN;
    each with the previous calendar day's amount and the change.

    A member's amount is its asset and its loan notional, each rounded half-even to whole units.
    ``members`` has as_of, account and member_order; accounts without an order come last, by name."""
    def rounded(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("as_of", "account").agg(F.bround(F.sum("notional"), 0).alias(name))
    zero = F.lit(0.0)
    by_date = Window.partitionBy("as_of").orderBy(F.col("member_order").asc_nulls_last(), "account")
    lines = (members.select("as_of", "account", F.row_number().over(by_date).alias("line_order"))
             .join(rounded(assets, "_a"), ["as_of", "account"], "left").join(rounded(loans, "_l"), ["as_of", "account"], "left")
             .select("as_of", F.col("account").alias("line"), "line_order", (F.coalesce("_a", zero) + F.coalesce("_l", zero)).alias("amount")))
    sums = lines.groupBy("as_of").agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n"))
    owed = (accrued.where(F.col("book") == book).select("as_of", "accrued")
            .join(marks.where(F.col("currency") == token).select("as_of", "mark"), "as_of", "left")
            .select("as_of", ((F.lit(principal) + F.col("accrued")) * F.coalesce("mark", zero)).alias("_owed")))
    days = dates.select("as_of").distinct().join(sums, "as_of", "left").join(owed, "as_of", "left")
    total, loan = F.coalesce("_total", zero), F.coalesce("_owed", zero)
    totals = F.explode(F.array(*[F.struct(F.lit(line).alias("line"), (F.coalesce("_n", F.lit(0)) + i).cast("int").alias("line_order"), amount.alias("amount"))
                                 for i, (line, amount) in enumerate((("TOTAL", total), ("LOAN", loan), ("NET", total - loan)), 1)]))
    out = with_previous_day(lines.unionByName(days.select("as_of", totals.alias("t")).select("as_of", "t.*")), ["line"], "amount")
    return out.select("as_of", F.lit(book).alias("book"), "line", "line_order", "amount", "previous",
                      (F.col("amount") - F.col("previous")).alias("change"))


def managed_book_members(book_members: DataFrame, dates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts of each managed book on each date, with the smallest order of the entries that hold.

    An entry holds from valid_from up to the day before valid_to. Entries are expanded over the
    days of the books that they cover, so no entry meets every date."""
    days = dates.select("as_of").distinct()
    ends = days.agg(F.min("as_of").alias("_first"), F.max("as_of").alias("_last"))  # one row
    low, high = F.greatest("valid_from", "_first"), F.least(F.coalesce(F.date_sub("valid_to", 1), F.col("_last")), F.col("_last"))
    held = (book_members.crossJoin(F.broadcast(ends)).where(low <= high)
            .select("book", F.trim("account").alias("account"), "member_order", F.explode(F.sequence(low, high)).alias("as_of"))
            .join(days, "as_of", "left_semi")
            .groupBy("as_of", "book", "account").agg(F.min("member_order").alias("member_order")))
    known = accounts.select(F.trim("account").alias("account"), F.lit(True).alias("_known")).distinct()
    return held.join(known, "account", "left").select(
        "as_of", "book", "account", "member_order", F.coalesce("_known", F.lit(False)).alias("is_known"))


FULL_LINES = ("EXCHANGES", "BROKER CASH", "BANK CASH", "WALLETS", "MANUAL COLLATERAL", "TOTAL ASSETS", "TOTAL LOANS",
              "MANAGED NET", "NET ASSETS")


def full_nav_statement(assets: DataFrame, loans: DataFrame, accounts: DataFrame, dates: DataFrame, members: DataFrame,
                       cash: DataFrame, managed_loan: DataFrame) -> DataFrame:
    """The complete net asset value per date: nine lines, all on every date, with the previous day.

    ``members`` (as_of, account) are the managed book's accounts; all others count only with a
    statement line. ``cash`` (as_of, line, amount) holds amounts for BROKER CASH, BANK CASH and
    MANUAL COLLATERAL, ``managed_loan`` (as_of, owed) what the managed book owes."""
    acc = account_dim(accounts).select("account", "account_type", "statement_line")
    rows = (assets.select("as_of", "account", F.col("notional").alias("asset"), F.lit(0.0).alias("loan"))
            .unionByName(loans.select("as_of", "account", F.lit(0.0).alias("asset"), F.col("notional").alias("loan")))
            .groupBy("as_of", "account").agg(F.sum("asset").alias("asset"), F.sum("loan").alias("loan"))
            .join(acc, "account", "left")
            .join(members.select("as_of", "account", F.lit(True).alias("_member")), ["as_of", "account"], "left"))
    member = F.col("_member").isNotNull()
    other = ~member & F.col("statement_line").isNotNull()
    kind = F.coalesce("account_type", F.lit(""))
    line = F.array(
        F.struct(F.when(kind == "Wallet", "WALLETS").when(~kind.isin("Bank", "Broker"), "EXCHANGES").alias("line"),
                 F.when(other, F.col("asset")).alias("amount")),
        F.struct(F.lit("TOTAL LOANS").alias("line"), F.when(other, F.col("loan")).alias("amount")),
        F.struct(F.lit("MANAGED NET").alias("line"),
                 F.when(member, F.bround("asset", 0) + F.bround("loan", 0)).alias("amount")))
    amounts = (rows.select("as_of", F.explode(line).alias("l")).select("as_of", "l.line", "l.amount")
               .unionByName(cash.select("as_of", "line", "amount"))
               .unionByName(managed_loan.select("as_of", F.lit("MANAGED NET").alias("line"), (-F.col("owed")).alias("amount")))
               .unionByName(dates.select("as_of").distinct().select("as_of", F.lit("").alias("line"), F.lit(0.0).alias("amount"))))
    of = {name: F.coalesce(F.sum(F.when(F.col("line") == name, F.col("amount"))), F.lit(0.0)) for name in FULL_LINES}
    of["TOTAL ASSETS"] = sum((of[name] for name in FULL_LINES[1:5]), of[FULL_LINES[0]])
    of["NET ASSETS"] = of["TOTAL ASSETS"] + of["TOTAL LOANS"] + of["MANAGED NET"]
    per_date = amounts.groupBy("as_of").agg(*[of[name].alias(name) for name in FULL_LINES])
    out = per_date.join(dates.select("as_of").distinct(), "as_of", "left_semi").select("as_of", F.explode(F.array(*[
        F.struct(F.lit(name).alias("line"), F.lit(i + 1).alias("line_order"), F.col(name).alias("amount"))
        for i, name in enumerate(FULL_LINES)])).alias("l")).select("as_of", "l.*")
    return with_previous_day(out, ["line"], "amount").withColumn("change", F.col("amount") - F.col("previous"))


def change_attribution(valued: DataFrame, marks: DataFrame) -> DataFrame:
    """Each day's change in value per venue and currency, split into prices, balances and missing marks.

    Days follow a day with balances. A side without a balance is 0. With q and p for balance and mark,
    prices explain q0 * (p - p0) and balances (q - q0) * p; without either mark, all of the change is a gap."""
    keys = ["as_of", "endpoint", "currency"]
    held = valued.select("as_of", endpoint_from_account("account").alias("endpoint"), "currency", "balance")
    later = held.withColumn("as_of", F.date_add("as_of", 1))
    none = F.lit(0).cast("decimal(38,9)")
    both = held.withColumn("_before", none).unionByName(later.withColumn("_before", F.col("balance")).withColumn("balance", none)) \
        .groupBy(*keys).agg(F.sum("balance").cast("double").alias("q"), F.sum("_before").cast("double").alias("q0"))
    days = held.select("as_of").distinct()
    both = both.join(days, "as_of", "left_semi").join(later.select("as_of").distinct(), "as_of", "left_semi")
    p = marks.select("as_of", "currency", F.col("mark").alias("p"))
    p0 = marks.select(F.date_add("as_of", 1).alias("as_of"), "currency", F.col("mark").alias("p0"))
    rows = both.join(p, ["as_of", "currency"], "left").join(p0, ["as_of", "currency"], "left")
    zero, priced = F.lit(0.0), F.col("p").isNotNull() & F.col("p0").isNotNull()
    rows = rows.withColumn("previous", F.col("q0") * F.coalesce("p0", zero)).withColumn("notional", F.col("q") * F.coalesce("p", zero)) \
        .withColumn("change", F.col("notional") - F.col("previous"))
    return rows.select(*keys, "previous", "notional", "change",
                       F.when(priced, F.col("q0") * (F.col("p") - F.col("p0"))).otherwise(zero).alias("price_effect"),
                       F.when(priced, (F.col("q") - F.col("q0")) * F.col("p")).otherwise(zero).alias("balance_effect"),
                       F.when(priced, zero).otherwise(F.col("change")).alias("mark_gap"))


def underlying_exposure(assets: DataFrame, loans: DataFrame, open_book: DataFrame, futures: DataFrame, dates: DataFrame) -> DataFrame:
    """Value per date and underlying over the whole book, with net and gross totals.

    A blank underlying is read off the house symbol, up to its first dash; without one it is UNKNOWN."""
    none = F.lit(None).cast("string")
    sides = {
        "assets": assets.select("as_of", F.col("currency").alias("underlying"), none.alias("house_symbol"), "notional"),
        "loans": loans.select("as_of", F.col("currency").alias("underlying"), none.alias("house_symbol"), "notional"),
        "derivatives": open_book.select(local_date("cutoff").alias("as_of"), "underlying", "house_symbol", "notional"),
        "futures": futures.select("as_of", "underlying", none.alias("house_symbol"), "notional"),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("side", F.lit(name)) for name, df in sides.items()])
    named = F.coalesce(F.nullif(upper_trim("underlying"), F.lit("")), upper_trim(text_before_dash("house_symbol")), F.lit("UNKNOWN"))
    amount = F.coalesce("notional", F.lit(0.0))
    return rows.join(dates.select("as_of").distinct(), "as_of", "left_semi").groupBy("as_of", named.alias("underlying")).agg(
        *[F.sum(F.when(F.col("side") == name, amount).otherwise(0.0)).alias(name) for name in sides],
        F.sum(amount).alias("net"), F.sum(F.abs(amount)).alias("gross"))
