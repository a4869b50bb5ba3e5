"""Split RFC 4180 lines into fields and cast them with strict format validation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    when,
)
from pyspark.sql.types import DataType

from tillcast.functions.dates import parse_time
from tillcast.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'

_NUMBER_PATTERNS = {INT: r"\A-?\d+\z", LONG: r"\A-?\d+\z", DOUBLE: r"\A-?\d+(\.\d+)?\z"}


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Embedded quotes stay escaped; call :func:`field_text` to unescape only the fields you need.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), fields
    )


def field_text(field: Column) -> Column:
    """Unescape the quotes in a field returned by :func:`split_fields`, preserving whitespace."""
    return replace(field, lit('""'), lit('"'))


def fold_case(name: Column) -> Column:
    """Lowercase the ASCII letters in a column name, independent of locale."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match that type's format.

    Integers are digits with an optional minus sign and must be in range. Doubles may also have a fractional
    part. Timestamps must be valid and formatted as yyyy-MM-dd HH:mm:ss.
    """
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP_NTZ:
        return parse_time(text)
    if data_type not in _NUMBER_PATTERNS:
        raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return when(
        text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type.simpleString())
    )
