"""Helpers for dates and timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``to_timestamp`` convert ``timestamp_ntz`` values through the session time
zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    floor,
    get_json_object,
    lit,
    make_date,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    timestamp_add,
    to_json,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    typeof,
    when,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# A datetime pattern token is a quoted literal, a run of one letter, or any other single character.
_PATTERN_TOKEN = re.compile(r"(?:'[^']*')+|([A-Za-z])\1*|.", re.DOTALL)
# Pattern letters for UTC offsets, all time zone fields, and fields that Spark can format but not parse.
_OFFSET_LETTERS = "XxZ"
_ZONE_LETTERS = "XxZOVz"
_DERIVED_LETTERS = "EFQq"
_UTC_OFFSET_PATTERN = r"[+-](?:0\d|1[0-8])(?::?[0-5]\d){0,2}"


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_period(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether ``time`` is in ``[start_date, end_date)``. Supports predicate pushdown."""
    return (time >= midnight(start_date)) & (time < midnight(end_date))


def in_year(time: Column, year: int) -> Column:
    """Check whether ``time`` falls in the given calendar year."""
    return in_period(time, date(year, 1, 1), date(year + 1, 1, 1))


def to_date_key(day: date) -> int:
    """Convert a date to a yyyyMMdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_key_in_period(packed: Column, start_date: date, end_date: date) -> Column:
    """Check whether a yyyyMMdd date key is in ``[start_date, end_date)``. Supports predicate pushdown."""
    return packed.between(
        to_date_key(start_date), to_date_key(end_date - timedelta(days=1))
    )


def date_key_in_year(packed: Column, year: int) -> Column:
    """Check whether a yyyyMMdd date key is between the first and last day of ``year``, inclusive."""
    return date_key_in_period(packed, date(year, 1, 1), date(year + 1, 1, 1))


def date_key_has_year_prefix(packed: Column, year: int) -> Column:
    """Check whether a yyyyMMdd date key starts with ``year``, without validating the date."""
    return packed.cast("string").startswith(str(year))


def unpack_date(packed: Column) -> Column:
    """Convert a yyyyMMdd date key to a date, or null if it is not a valid eight-digit date."""
    year = floor(packed / 10_000)
    month = floor(packed / 100) % 100
    day = (packed % 100).cast("int")
    # `make_date` raises on invalid dates, so let them roll over instead and reject them in the check below.
    candidate = date_add(make_date(year, pmod(month - 1, 12) + 1, lit(1)), day - 1)
    return when(
        packed.between(10_000_000, 99_999_999)
        & month.between(1, 12)
        & (F.day(candidate) == day),
        candidate,
    )


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def floor_time(time: Column, interval_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_seconds``."""
    origin = midnight(date.min)
    elapsed = (time - origin).cast("long")
    return timestamp_add("SECOND", elapsed - elapsed % interval_seconds, origin)


def format_time(time: Column, pattern: str = TIME_FORMAT) -> Column:
    """Format a ``timestamp_ntz`` with a Spark datetime ``pattern``, truncating fractional seconds.

    Time zone and offset fields in the pattern are omitted because the value has neither.
    """
    pattern = "".join(
        token for token in _tokenize_pattern(pattern) if token[0] not in _ZONE_LETTERS
    )
    if pattern == DATE_FORMAT:
        return time.cast("date").cast("string")
    if pattern == TIME_FORMAT:
        return substring_index(time.cast("string"), ".", 1)
    # Use the built-in JSON writer because it accepts any pattern and applies no time zone conversion.
    as_json = to_json(struct(time.alias("time")), {"timestampNTZFormat": pattern})
    return get_json_object(as_json, "$.time")


def parse_time(text: Column, pattern: str = TIME_FORMAT) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, returning null unless it matches ``pattern`` exactly.

    Parsing is strict: February 30 does not roll over, and surrounding spaces or trailing text are rejected. Years
    have at most four digits. A time zone or offset must be well formed but is not applied to the result.
    """
    if pattern == TIME_FORMAT:
        return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    # Spark's parser raises on some inputs, so validate with a regex first and strip the fields it cannot parse.
    tokens = dict(
        enumerate(token for token in _tokenize_pattern(pattern) if token not in "[]")
    )
    regex = (
        r"\A"
        + "".join(
            f"(?<p{index}>{_token_to_regex(token)})" for index, token in tokens.items()
        )
        + r"\z"
    )

    def strip_fields(letters: str) -> tuple[Column, str]:
        retained = {
            f"${{p{index}}}": token
            for index, token in tokens.items()
            if token[0] not in letters
        }
        return when(
            text.rlike(regex), regexp_replace(text, regex, "".join(retained))
        ), "".join(retained.values())

    parseable_text, parseable_pattern = strip_fields(_ZONE_LETTERS + _DERIVED_LETTERS)
    valid_text = when(
        try_to_timestamp(parseable_text, lit(parseable_pattern)).isNotNull(),
        parseable_text,
    )
    parsed = to_timestamp_ntz(valid_text, lit(parseable_pattern))
    ntz_text, ntz_pattern = strip_fields(_ZONE_LETTERS)
    return when(
        (format_time(parsed, ntz_pattern) == ntz_text) & (F.year(parsed) > 0), parsed
    )


def convert_date(
    value: Column, input_format: str = TIME_FORMAT, output_format: str = DATE_FORMAT
) -> Column:
    """Convert a timestamp, or a string in ``input_format``, to a string in ``output_format``.

    Unparseable strings and columns of any other type return null instead of raising.
    """
    type_name = typeof(value)
    text = value.cast("string")
    time = when(type_name == "string", parse_time(text, input_format)).when(
        type_name.startswith("timestamp"), text.try_cast("timestamp_ntz")
    )
    return format_time(time, output_format)


def _tokenize_pattern(pattern: str) -> list[str]:
    return [match[0] for match in _PATTERN_TOKEN.finditer(pattern)]


def _token_to_regex(token: str) -> str:
    """Build a regex that matches the values of one datetime pattern token."""
    letter = token[0]
    if letter == "'":
        return re.escape(token[1:-1].replace("''", "'") or "'")
    if letter in _ZONE_LETTERS:
        return (
            f"Z|{_UTC_OFFSET_PATTERN}"
            if letter in _OFFSET_LETTERS
            else rf"[A-Z][\w/:+-]*|{_UTC_OFFSET_PATTERN}"
        )
    if letter in "GEa" or letter in "MLQq" and len(token) > 2:
        return r"\w+(?: \w+)??"
    if letter.isascii() and letter.isalpha():
        max_digits = (
            4
            if letter == "y" and len(token) != 2
            else max(len(token), 3 if letter == "D" else 2)
        )
        return rf"\d{{{min(len(token), max_digits)},{max_digits}}}"
    return re.escape(token)
