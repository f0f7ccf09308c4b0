"""Display formats: UTC dates and times, compact counts and age labels."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from resinbook import DEFAULT_AS_OF


def newest_first(a: Column, b: Column) -> Column:
    """Comparator for arrays of structs: latest ``created_at`` first, then lowest ``id``."""
    return (F.when(a["created_at"] > b["created_at"], -1).when(a["created_at"] < b["created_at"], 1)
            .when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))


def parse_as_of(as_of: str | datetime | None) -> datetime:
    """The as-of instant as an aware UTC datetime; text is read as UTC."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def today(as_of) -> date:
    return parse_as_of(as_of).date()


def today_col(as_of) -> Column:
    return F.lit(today(as_of))


def as_of_seconds(as_of) -> int:
    return int(parse_as_of(as_of).timestamp())


def utc_wall(ts: Column) -> Column:
    """A timestamp shifted so that rendering it in the session zone shows its
    UTC wall-clock time; the identity when the session zone is UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def fmt_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def fmt_utc_minute(ts: Column) -> Column:
    return F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm")


def fmt_utc_day(ts: Column) -> Column:
    return F.date_format(utc_wall(ts), "yyyy-MM-dd")


def compact_count(n: Column) -> Column:
    """Counts from 1000 as thousands with one decimal and 'K'.

    The quotient is a binary double rounded to one decimal with exact halves
    going up: 1150 gives 1.1K (1.15 is stored just below the half) and 1250
    gives 1.3K.  ``format_number`` rounds the double's exact binary value half
    to even; the only exact halves are n % 500 == 250, and adding one to those
    makes them round up.
    """
    bumped = n + F.when(n % 500 == 250, F.lit(1)).otherwise(F.lit(0))
    thousands = F.regexp_replace(F.format_number(bumped.cast("double") / 1000.0, 1), ",", "")
    return F.when(n.isNull(), F.lit(None)).when(n < 1000, n.cast("string")) \
        .otherwise(F.concat(thousands, F.lit("K")))


def age_label(created_at: Column, as_of) -> Column:
    """'N unit(s) ago' for the largest non-zero of years (365 days), months (30
    days), weeks, days, hours and minutes; 'Just now' under a minute or for
    future times."""
    s = F.lit(as_of_seconds(as_of)) - F.unix_seconds(created_at)
    days = F.floor(s / 86400)
    units = [
        (F.floor(days / 365), "year"),
        (F.floor(days / 30), "month"),
        (F.floor(days / 7), "week"),
        (days, "day"),
        (F.floor(s / 3600), "hour"),
        (F.floor(s / 60), "minute"),
    ]
    label = F.lit("Just now")
    for value, unit in reversed(units):
        text = F.concat(value.cast("string"), F.lit(f" {unit}"),
                        F.when(value > 1, F.lit("s")).otherwise(F.lit("")), F.lit(" ago"))
        label = F.when(value > 0, text).otherwise(label)
    return F.when(created_at.isNull(), F.lit(None)).otherwise(label)
