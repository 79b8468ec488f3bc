"""Report cut-offs: the instants at which a point-in-time job takes its picture.

A cut-off list is a request parameter, so its size is bounded by what the caller
asks for (a date range times a few instants per day), never by the data volume.
That bound is what makes it safe to broadcast; ``Cutoffs.frame`` checks it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

# Above this many rows a request-sized table is joined without a broadcast hint.
MAX_BROADCAST_ROWS = 2_000_000


def request_frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A DataFrame of request parameters built on the driver (dates, alias pairs, loan
    terms). Its row count is known here, so it carries a broadcast hint exactly when that
    count is within ``MAX_BROADCAST_ROWS``; a longer list is joined like any table."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df


def to_micros(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=UTC)
    delta = instant - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(start, end) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass(frozen=True)
class Cutoffs:
    """A sorted, de-duplicated set of cut-off instants (epoch microseconds, UTC)."""

    micros: tuple[int, ...]

    @staticmethod
    def of(instants) -> "Cutoffs":
        values = {i if isinstance(i, int) else to_micros(i) for i in instants}
        return Cutoffs(tuple(sorted(values)))

    def __len__(self) -> int:
        return len(self.micros)

    def frame(self, spark: SparkSession, broadcast: bool = True) -> DataFrame:
        """One row per cut-off, column ``cutoff`` (timestamp)."""
        df = spark.createDataFrame([(m,) for m in self.micros], "m long").select(
            F.timestamp_micros("m").alias("cutoff"))
        return F.broadcast(df) if broadcast and len(self) <= MAX_BROADCAST_ROWS else df

    def bounds(self) -> tuple[int, int]:
        return self.micros[0], self.micros[-1]


def daily_local_cutoffs(start, end, local_time: str = "16:00", zone: str = "America/Chicago") -> Cutoffs:
    """The wall-clock time ``local_time`` in ``zone`` on each date from start to end."""
    hour, minute = (int(p) for p in local_time.split(":")[:2])
    tz = ZoneInfo(zone)
    return Cutoffs.of(
        dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=tz).astimezone(UTC)
        for d in date_range(start, end))


def next_midnight_cutoffs(start, end) -> Cutoffs:
    """00:00 UTC after each date: the close of business date D is D+1 00:00 UTC."""
    return Cutoffs.of(
        dt.datetime(d.year, d.month, d.day, tzinfo=UTC) + dt.timedelta(days=1)
        for d in date_range(start, end))


def hourly_cutoffs(start, end) -> Cutoffs:
    """Every full UTC hour from start 00:00 to end 23:00."""
    first = as_date(start)
    hours = len(date_range(start, end)) * 24
    origin = dt.datetime(first.year, first.month, first.day, tzinfo=UTC)
    return Cutoffs.of(origin + dt.timedelta(hours=h) for h in range(hours))


def report_cutoffs(spark: SparkSession, start, end, local_time: str = "16:00",
                   zone: str = "America/Chicago") -> DataFrame:
    """Per date: ``position_cutoff``, the local cut-off as an instant; ``nav_cutoff``, the next
    midnight UTC; and ``nav_cutoff_local``, the text that local clocks show then."""
    pairs = zip(date_range(start, end), daily_local_cutoffs(start, end, local_time, zone).micros,
                next_midnight_cutoffs(start, end).micros, strict=True)
    rows = [(day, close, midnight, from_micros(midnight).astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S"))
            for day, close, midnight in pairs]
    return request_frame(spark, rows, "as_of date, c long, m long, nav_cutoff_local string").select(
        "as_of", F.timestamp_micros("c").alias("position_cutoff"), F.timestamp_micros("m").alias("nav_cutoff"), "nav_cutoff_local")
