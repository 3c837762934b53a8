"""Date and time helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.layout import TIMESTAMP

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. UTC avoids backward jumps when DST ends."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit(datetime)`` depends on the process time zone."""
    return F.lit(moment.isoformat()).cast(TIMESTAMP)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def unix_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, with microsecond precision."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(_EPOCH)
    )
