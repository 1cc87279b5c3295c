"""UTC date and run id helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablewatch.functions.values import column

# Each day's data is checked at 06:30 UTC the next day, after the nightly loads finish.
DAY_CUTOFF_OFFSET = timedelta(days=1, hours=6, minutes=30)

Period = tuple[date, date]

_DAY_SECONDS = 86_400
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def last_complete_day(run_time: datetime) -> date:
    """Return the UTC date before ``run_time``, which is the date that the run checks."""
    return as_utc(run_time).date() - timedelta(days=1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def day_start(day: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * _DAY_SECONDS)


def cutoff_time(day: Column | str) -> Column:
    """Return the cutoff time at which ``day`` is checked. Rows loaded after it are late-arriving."""
    return timestamp_seconds(
        unix_seconds(day_start(day)) + int(DAY_CUTOFF_OFFSET.total_seconds())
    )


def last_closed_day(timestamp: Column | str) -> Column:
    """Return the latest date whose cutoff time is at or before ``timestamp``."""
    return utc_day(
        timestamp_seconds(
            unix_seconds(timestamp) - int(DAY_CUTOFF_OFFSET.total_seconds())
        )
    )


def explode_days(period: Period) -> Column:
    """Explode an inclusive date range into one row per day."""
    start_date, end_date = period
    if start_date > end_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    return explode(sequence(lit(start_date), lit(end_date)))


def run_id(timestamp: Column | str) -> Column:
    """Format a timestamp as a run id, ``qc_yyyyMMdd_HHmmss`` in UTC."""
    seconds = pmod(unix_seconds(timestamp), _DAY_SECONDS)
    day = date_format(utc_day(timestamp), "yyyyMMdd")
    return format_string(
        "qc_%s_%02d%02d%02d",
        day,
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
    )


def day_of(df: DataFrame, name: str) -> Column:
    """Convert a date or timestamp column to a date, using UTC for time-zone-aware timestamps."""
    is_tz_aware = isinstance(_get_temporal_type(df, name), TimestampType)
    return utc_day(column(name)) if is_tz_aware else column(name).cast("date")


def within_days(
    df: DataFrame, name: str, start_date: date, end_date: date | None = None
) -> Column:
    """Build an inclusive date range filter. It compares the raw column so predicate pushdown can skip files."""
    data_type = _get_temporal_type(df, name)

    def to_bound(day: date) -> Column:
        # Pass the date as a string because lit does not support dates before the year 1000.
        literal = lit(day.isoformat()).cast("date")
        return (
            day_start(literal)
            if isinstance(data_type, TimestampType)
            else literal.cast(data_type)
        )

    start_filter = column(name) >= to_bound(start_date)
    return (
        start_filter
        if end_date is None
        else start_filter & (column(name) < to_bound(end_date + timedelta(days=1)))
    )


def is_in_days(day: Column, days: Iterable[date]) -> Column:
    """Return whether ``day`` is in ``days``."""
    return unix_date(day).isin([(d - date(1970, 1, 1)).days for d in days])


def has_day_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has a date or timestamp column with exactly this name."""
    return name in df.columns and isinstance(df.schema[name].dataType, _TEMPORAL_TYPES)


def _get_temporal_type(df: DataFrame, name: str) -> DataType:
    if not has_day_column(df, name):
        raise ValueError(
            f"no date or timestamp column named {name!r} among {df.columns}"
        )
    return df.schema[name].dataType
