"""Date and time arithmetic in UTC.

Timestamps are ``timestamp_ntz``. ``date_trunc`` and ``unix_timestamp`` would apply the session time zone and shift
them at DST transitions, so hours are represented as integer offsets from the Unix epoch instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    make_date,
    unix_date,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
MINUTES_PER_DAY = 60 * HOURS_PER_DAY
MICROSECONDS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1)

# Long time series are processed in blocks of about three months, so that no task needs the full history.
BLOCK_HOURS = 96 * HOURS_PER_DAY


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_to_epoch_hour(date: Column) -> Column:
    """Return the epoch hour at the start of a date."""
    return unix_date(date).cast("long") * HOURS_PER_DAY


def to_epoch_hour(ts: Column) -> Column:
    """Convert ``ts`` to hours since 1970-01-01 00:00, rounded down."""
    return date_to_epoch_hour(ts.cast("date")) + hour(ts)


def epoch_hour_to_block(epoch_hour: Column) -> Column:
    """Return the index of the block containing an epoch hour."""
    return floor(epoch_hour / BLOCK_HOURS)


def to_epoch_micros(ts: Column) -> Column:
    """Convert ``ts`` to microseconds since 1970-01-01 00:00."""
    return ((ts - instant(EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast("long")


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return instant(EPOCH) + expr("INTERVAL 1 HOUR") * epoch_hour


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Return the date containing an epoch hour."""
    return date_from_unix_date(floor(epoch_hour / HOURS_PER_DAY).cast("int"))


def to_month_index(year: Column, month: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year * 12 + month - 1


def timestamp_to_month_index(ts: Column | str) -> Column:
    """Return the month index of a timestamp or date; see ``to_month_index``."""
    return to_month_index(F.year(ts), F.month(ts))


def period_start(year: Column, month: Column | int = 1) -> Column:
    """Return midnight on the first day of a year or month, or null if the year is null."""
    return make_date(year, lit(month), lit(1)).cast("timestamp_ntz")


def in_years(ts: Column, years: range) -> Column:
    """Check whether ``ts`` is within consecutive ``years``, using a range filter for Parquet predicate pushdown."""
    return (ts >= instant(datetime(years.start, 1, 1))) & (
        ts < instant(datetime(years.stop, 1, 1))
    )
