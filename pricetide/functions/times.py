"""Arithmetic and formatting for timestamps without a time zone (`timestamp_ntz`).

`date_trunc` and `date_format` convert through the session time zone, which shifts timestamps that fall
into a daylight-saving gap. All functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    convert_timezone,
    get,
    lit,
    regexp_extract,
    split,
    substring,
    timestamp_micros,
    translate,
    try_make_timestamp_ntz,
)

from pricetide.functions.numbers import integer_divide

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MARKET_ZONE = "Asia/Seoul"

# Length of the "yyyy-MM-dd HH:mm:ss" prefix for each grain.
_TEXT_LENGTH_BY_GRAIN = {DAY: 10, HOUR: 13, MINUTE: 16, SECOND: 19}

# Pattern and month names for an RFC 2822 date such as "Thu, 03 Apr 2025 14:05:33 +0900".
_RFC_2822_PATTERN = r"\A\s*(?:[A-Za-z]{3},\s*)?(\d{1,2} [A-Za-z]{3} [1-9]\d{3} \d{2}:\d{2}:[0-5]\d)(?:\s|\z)"
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def time_literal(value: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal. Plain `F.lit` would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of whole periods between two timestamps."""
    return integer_divide(end - start, lit(period))


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the clock-aligned period containing the timestamp. Consecutive periods differ by 1."""
    return periods_between(time_literal(datetime.min), timestamp, period)


def truncate_time(timestamp: Column, grain: timedelta) -> Column:
    """Truncate the timestamp to a multiple of `grain`, such as `HOUR` or `2 * HOUR`."""
    return time_literal(datetime.min) + lit(grain) * period_number(timestamp, grain)


def format_time(timestamp: Column, grain: timedelta) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm:ss`, truncated to the day, hour, minute or second."""
    return substring(timestamp.cast("string"), 1, _TEXT_LENGTH_BY_GRAIN[grain])


def to_local_time(utc_time: Column, zone: str = MARKET_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in `zone`."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def as_instant(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only timestamp type that watermarks accept."""
    return timestamp_micros(
        periods_between(
            time_literal(datetime(1970, 1, 1)), utc_time, timedelta.resolution
        )
    )


def local_date(utc_time: Column, zone: str = MARKET_ZONE) -> Column:
    """Convert a UTC timestamp to the calendar date in `zone`."""
    return to_local_time(utc_time, zone).cast("date")


def response_time(text: Column) -> Column:
    """Parse the wall-clock time of an RFC 2822 date, ignoring its time zone. Invalid dates yield null."""
    parts = split(regexp_extract(text, _RFC_2822_PATTERN, 1), "[ :]")
    day, year, hour, minute, second = (
        get(parts, index).try_cast("int") for index in (0, 2, 3, 4, 5)
    )
    month = array_position(lit(_MONTHS), get(parts, 1)).cast("int")
    return try_make_timestamp_ntz(year, month, day, hour, minute, second)


def day_in_observation_id(name: str = "id") -> Column:
    """Extract the date from an `observation_id`, returning null for any other text."""
    return regexp_extract(
        name, r"_([1-9]\d{3}-\d\d-\d\d)_\d\d(?:-\d\d)?\z", 1
    ).try_cast("date")


def observation_id(
    product_id: Column, timestamp: Column, grain: timedelta = HOUR
) -> Column:
    """Build the ID `<product>_yyyy-MM-dd_HH`, with `-mm` appended at minute grain. A null `product_id` yields null."""
    return concat(
        product_id.cast("string"),
        lit("_"),
        translate(format_time(timestamp, grain), " :", "_-"),
    )
