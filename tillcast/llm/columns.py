"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    regexp_count,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to choose their partition counts."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single value, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def binary_search_steps(limit: int) -> Column:
    """Return the step sizes for a binary search: the powers of two up to ``limit``, in descending order."""
    return array_literal(
        [1 << bit for bit in reversed(range(limit.bit_length()))], "int"
    )


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_row(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct created by :func:`nest_row`, adding or replacing ``columns``."""
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    new_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *new_columns
    )
