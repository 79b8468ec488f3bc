"""Parsing of timestamp text typed into uploaded files.

Accepted forms (after trimming blanks):

* ISO ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` - a UTC instant;
* ``yyyy-MM-dd HH:mm:ss[.fraction]`` - wall-clock time in a given zone; in the repeated
  hour when clocks go back the later of the two instants is taken;
* 16 digits - epoch microseconds, accepted from 2009 up to the end of 2100.

Anything else, impossible dates included, parses to NULL. All of it is built-in
column expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskbook.functions.columns import CHICAGO, col

ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
LOCAL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
EPOCH_MICROS = r"^\d{16}$"
# Accepted range of epoch-microsecond values: 2009-01-01 to 2101-01-01 (exclusive), UTC.
MICROS_FROM = 1_230_768_000_000_000
MICROS_UNTIL = 4_133_980_800_000_000


def _wall_clock(text: Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.f]' as the instant at which UTC clocks show it; NULL for impossible dates.

    Counted from the epoch, so the session's time zone has no part in it. Fractions are cut to microseconds."""
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    hour, minute, second = (F.substring(text, at, 2).try_cast("int") for at in (12, 15, 18))
    frac = F.regexp_extract(text, r"^.{19}\.(\d{1,9})$", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("long"))
    seconds = ((day * 24 + hour) * 60 + minute) * 60 + second
    return F.when((hour < 24) & (minute < 60) & (second < 60), F.timestamp_micros(seconds * 1_000_000 + micros))


def parse_instant(text, zone: str = CHICAGO) -> Column:
    """UTC instant of a typed timestamp text, or NULL when it is not in an accepted form."""
    s = F.trim(col(text))
    utc_wall = _wall_clock(F.regexp_replace(F.regexp_replace(s, "T", " "), "Z$", ""))
    local_wall = _wall_clock(s)
    # local_wall holds the wall-clock reading as if it were UTC; convert it from the zone.
    earlier = F.to_utc_timestamp(local_wall, zone)
    later = earlier + F.expr("INTERVAL 1 HOUR")
    repeated = F.from_utc_timestamp(later, zone) == local_wall
    local_instant = F.when(repeated, later).otherwise(earlier)
    digits = F.when(s.rlike(EPOCH_MICROS), s.cast("long"))
    epoch = F.when((digits >= MICROS_FROM) & (digits < MICROS_UNTIL), F.timestamp_micros(digits))
    return (F.when(s.rlike(ISO_UTC), utc_wall)
            .when(s.rlike(LOCAL), local_instant)
            .when(s.rlike(EPOCH_MICROS), epoch))


def normalize_timestamps(df, text_col: str, zone: str = CHICAGO, ts_col: str = "ts",
                         valid_col: str = "is_valid"):
    """Adds the parsed instant and a validity flag for a column of timestamp text."""
    parsed = parse_instant(text_col, zone)
    return df.withColumn(ts_col, parsed).withColumn(valid_col, F.col(ts_col).isNotNull())


def format_in_zone(ts, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant written as wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(col(ts), zone), pattern)
