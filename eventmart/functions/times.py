"""Helpers for timezone-naive timestamps that represent UTC.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts it around daylight saving transitions. Nothing in this module
depends on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    lit,
    raise_error,
    timestamp_add,
    to_date,
    when,
)

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return _to_naive_utc(datetime.now(timezone.utc))


def to_epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to whole milliseconds since the Unix epoch."""
    return (_to_naive_utc(dt) - EPOCH) // MILLISECOND


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC."""
    return lit(_to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_ms_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds. Null stays null; a value outside years 1-9999 fails the job."""
    out_of_range = ~millis.between(to_epoch_ms(datetime.min), to_epoch_ms(datetime.max))
    error_message = format_string(
        "the epoch %s lies outside the years 1 to 9999", millis
    )
    validated = when(out_of_range, raise_error(error_message)).otherwise(millis)
    return timestamp_add("MILLISECOND", validated, timestamp_literal(EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket_index(ts: Column, bucket_size: timedelta) -> Column:
    """Number the consecutive periods of ``length``, whole seconds, and tell that of ``time``."""
    seconds, remainder = divmod(bucket_size, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"a period must be a positive number of whole seconds, not {bucket_size}"
        )
    seconds_since_year_one = (ts - timestamp_literal(datetime.min)).cast("bigint")
    return floor(seconds_since_year_one / seconds)


def to_event_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts``."""
    return to_date(ts)


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt
