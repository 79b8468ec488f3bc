"""Column expressions shared by the desk's jobs. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHICAGO = "America/Chicago"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c) -> Column:
    """Canonical currency / symbol text: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def is_sell(side) -> Column:
    """A fill is a sale when its side is 'S' in any case; any other side, NULL included, buys."""
    return F.coalesce(F.upper(col(side)) == "S", F.lit(False))


def signed(side, quantity) -> Column:
    """Quantity with the fill's sign: negative for sales, positive otherwise."""
    return F.when(is_sell(side), -col(quantity)).otherwise(col(quantity))


def endpoint_from_account(account) -> Column:
    """Venue code of an account name: the first '-' segment, or the second after 'LEND'."""
    a = col(account)
    first = F.split_part(a, F.lit("-"), F.lit(1))
    return F.when(a.contains("-") & (first == "LEND"), F.split_part(a, F.lit("-"), F.lit(2))).otherwise(first)


def text_before_dash(c) -> Column:
    """Text before the first '-' (the whole text when there is none)."""
    return F.split_part(col(c), F.lit("-"), F.lit(1))


def local_time(ts, zone: str = CHICAGO) -> Column:
    """Wall-clock time in ``zone`` of an instant, without a time zone of its own.

    Counted from the epoch, so the session's time zone has no part in it."""
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds(ts).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(ts, zone: str = CHICAGO) -> Column:
    return F.to_date(local_time(ts, zone))


def utc_date(ts) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day) -> Column:
    """The instant at which a date begins in UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_date(col(day)).cast("long") * F.lit(86_400_000_000))


def roll_to_weekday(d) -> Column:
    """Saturday and Sunday map to the Friday before; weekdays map to themselves."""
    return F.date_sub(col(d), F.greatest(F.weekday(col(d)) - 4, F.lit(0)))


def seconds(c) -> Column:
    return F.unix_micros(col(c)) / F.lit(1_000_000)


def scaled_e9(c) -> Column:
    """A quantity stored as a long scaled by 1e9, as a double in units."""
    return col(c).cast("double") / F.lit(1e9)
