"""UTC time bucketing, plus parsing and formatting of minute labels and message timestamps.

All calculations use epoch seconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    rpad,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE_LABEL_PATTERN = rf"\A{_DATE_PATTERN}-\d\d-\d\d\z"
_MESSAGE_TIME_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d([+-]\d\d:\d\d)?\z"


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return timestamp_seconds(period_index * period_seconds)


def utc_floor(ts: Column | str, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its ``period_seconds``-long period."""
    return period_start(period_number(ts, period_seconds), period_seconds)


def utc_minute(ts: Column | str) -> Column:
    return utc_floor(ts, MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def minute_label(ts: Column | str) -> Column:
    """``ts`` as ``yyyy-MM-dd-HH-mm``, the form of search bounds and count keys."""
    dash = lit("-")
    date = utc_date(ts).cast("string")
    return concat(
        date,
        dash,
        _format_time_field(ts, HOUR, 24),
        dash,
        _format_time_field(ts, MINUTE, 60),
    )


def parse_minute_label(label: Column) -> Column:
    """The minute named by exactly ``yyyy-MM-dd-HH-mm``; null for anything else."""
    iso = regexp_replace(label, r"-(\d\d)-(\d\d)\z", "T$1:$2:00Z")
    return when(label.rlike(_MINUTE_LABEL_PATTERN), iso.try_cast("timestamp"))


def format_message_time(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss+00:00``, as used in messages."""
    parts = (
        _format_time_field(ts, HOUR, 24),
        _format_time_field(ts, MINUTE, 60),
        _format_time_field(ts, 1, 60),
    )
    date = utc_date(ts).cast("string")
    return concat(date, lit(" "), concat_ws(":", *parts), lit("+00:00"))


def parse_message_time(text: Column) -> Column:
    """Parse a message timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = rpad(text, len("yyyy-MM-dd HH:mm:ss+00:00"), "+00:00")
    return when(text.rlike(_MESSAGE_TIME_PATTERN), with_offset.try_cast("timestamp"))


def _format_time_field(ts: Column | str, unit_seconds: int, modulus: int) -> Column:
    return lpad(
        pmod(period_number(ts, unit_seconds), lit(modulus)).cast("string"), 2, "0"
    )
