"""Column expressions that split CSV lines into cells and parse their values.

Each ``parse_*`` function returns null for malformed input, so the caller decides whether to fail
the job or quarantine the line.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    make_dt_interval,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
    year,
)

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive, so a line of any length is matched without backtracking.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"

_ID_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_EPOCH_PATTERN = r"\A-?[0-9]{1,13}\z"
_LONG_EPOCH_PATTERN = r"\A-?[0-9]{1,15}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A *(?:(?<y>\d{4})(?<sep>[-/])(?<m>\d\d)\k<sep>(?<d>\d\d)"
    r"|(?<m2>\d\d)/(?<d2>\d\d)/(?<y2>\d{4}))"
    r"(?:[ T](?<clock>(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)"
    r"(?:(?<=\.\d{6})\d{1,3})?"
    r"(?: ?(?:Z|UTC|(?<sign>[+-])(?<hours>\d\d)(?::?(?<minutes>[0-5]\d))?))?)? *\z"
)
_MAX_UTC_OFFSET_MINUTES = 18 * 60


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, keeping their quotes. Return null if quoting is malformed."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip the outer quotes and unescape the inner ones in a cell from :func:`split_csv_line`."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_id(text: Column) -> Column:
    """Parse an id such as ``7``, ``+007`` or ``7.9`` as an exact bigint, truncating toward zero."""
    return when(
        text.rlike(_ID_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_epoch(text: Column) -> Column:
    """Parse epoch milliseconds of at most 13 digits; more digits suggest a different unit."""
    return when(text.rlike(_EPOCH_PATTERN), text.try_cast("bigint"))


def parse_long_epoch(text: Column) -> Column:
    """Parse integer epoch milliseconds of up to 15 digits, enough to cover the year 9999."""
    return when(text.rlike(_LONG_EPOCH_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp with up to microsecond precision and no time zone."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_any_time(text: Column) -> Column:
    """Parse a timestamp in any common format, converted to UTC and truncated to microseconds.

    The date is ``YYYY-MM-DD``, ``YYYY/MM/DD`` or ``MM/DD/YYYY``. A time of day may follow, with
    optional seconds and up to nine fractional digits, and then a time zone: ``Z``, ``UTC``,
    ``+HH``, ``+HHMM`` or ``+HH:MM``. Leading and trailing spaces are ignored. The result must fall
    within the years 1 to 9999.
    """

    def reformat(template: str) -> Column:
        return regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, template)

    local_ts = reformat("${y}${y2}-${m}${m2}-${d}${d2} ${clock}").try_cast(
        "timestamp_ntz"
    )
    hours, minutes = (
        reformat(f"${{sign}}0${{{unit}}}") for unit in ("hours", "minutes")
    )
    offset_minutes = 60 * hours.try_cast("int") + minutes.try_cast("int")
    utc_ts = local_ts - make_dt_interval(mins=offset_minutes)
    is_valid = (year(local_ts) >= 1) & (
        F.abs(offset_minutes) <= _MAX_UTC_OFFSET_MINUTES
    )
    lenient_ts = when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        when(is_valid & year(utc_ts).between(1, 9999), utc_ts),
    )
    return coalesce(parse_time(text), lenient_ts)


def parse_text(text: Column) -> Column:
    """Return the text unchanged, preserving case and whitespace."""
    return text


# Maps each required column of a file type to its parser.
Layout = Mapping[str, Callable[[Column], Column]]

EXPORT_LAYOUT: Layout = {
    "timestamp": parse_epoch,
    "visitorid": parse_id,
    "event": parse_text,
    "itemid": parse_id,
    "transactionid": parse_id,
}
USERS_LAYOUT: Layout = {
    "user_id": parse_id,
    "email": parse_text,
    "country": parse_text,
    "created_at": parse_time,
    "updated_at": parse_time,
}
EVENTS_LAYOUT: Layout = {
    "event_id": parse_id,
    "user_id": parse_id,
    "event_type": parse_text,
    "event_ts": parse_time,
}
