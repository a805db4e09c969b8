"""Strict parsers for numbers, timestamps and qualified results. Input must be trimmed; invalid input gives null."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.building import first_match
from weirline.functions.text import WHITE_SPACE

SEASONS = ("Winter", "Spring", "Summer", "Autumn")
UPPER_BOUND_QUALIFIERS = ("<=", "<")
LOWER_BOUND_QUALIFIERS = (">=", ">")

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME_PATTERN = r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_SLASH_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})"


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(value) < float("inf"), value)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse as UTC and rebuild from the epoch offset, so the session time zone can't shift or skip an hour."""
    timestamp = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def parse_time(text: Column, more_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or slash-separated date (month-first, then day-first) with an optional time as `timestamp_ntz`.

    Any other input falls back to the Spark datetime patterns in `more_formats`.
    """
    month_first, day_first = (
        F.regexp_replace(text, _SLASH_DATE_PATTERN, iso).try_cast("timestamp_ntz")
        for iso in ("$3-$1-$2", "$3-$2-$1")
    )
    return first_match(
        [
            (
                text.rlike(_ISO_DATE_PATTERN + _TIME_PATTERN),
                text.try_cast("timestamp_ntz"),
            ),
            (
                text.rlike(_SLASH_DATE_PATTERN + _TIME_PATTERN),
                F.coalesce(month_first, day_first),
            ),
        ],
        (
            F.coalesce(*(_parse_with_format(text, pattern) for pattern in more_formats))
            if more_formats
            else None
        ),
    )


def leading_qualifier(result: Column) -> Column:
    """Extract the leading comparison operator from a result such as '<3' or '>= 10'."""
    return first_match(
        (result.startswith(op), op)
        for op in UPPER_BOUND_QUALIFIERS + LOWER_BOUND_QUALIFIERS
    )


def without_qualifier(result: Column) -> Column:
    """Remove one leading comparison operator, and any whitespace after it, from a result."""
    has_qualifier = result.startswith("<") | result.startswith(">")
    return F.when(
        has_qualifier, F.regexp_replace(result, rf"\A[<>]=?[{WHITE_SPACE}]*", "")
    ).otherwise(result)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def season(timestamp: Column) -> Column:
    """Return the meteorological season, with winter from December to February."""
    return F.get(F.lit(list(SEASONS)), F.floor(F.month(timestamp) % 12 / 3).cast("int"))
