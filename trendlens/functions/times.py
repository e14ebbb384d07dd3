"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regex fragments for an ISO 8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative when ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_number(instant, HOUR) * HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def in_utc_year(instant: Column, year: int) -> Column:
    """Check whether the timestamp is in the UTC year, using a range for predicate pushdown."""
    start, end = (datetime(y, 1, 1, tzinfo=timezone.utc) for y in (year, year + 1))
    return (instant >= F.lit(start)) & (instant < F.lit(end))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC; return null for other input.

    A plain cast would accept fragments such as ``2025`` and apply the session time zone.
    """
    text_with_zone = (
        F.when(text.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def year_prefix(text: Column) -> Column:
    """Extract the leading four-digit year without time zone conversion; null if there is none."""
    return F.when(text.rlike(r"^\d{4}"), F.substring(text, 1, 4).try_cast("int"))
