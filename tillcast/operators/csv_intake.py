"""Parse and validate untrusted CSV files from their numbered lines (``file_name``, ``line_no``, ``line``).

Spark's CSV reader applies one schema to all files by position. This module resolves columns by name from each
file's own header (line 1) and assigns every line one of these outcomes:

* ``skipped``: the header, a repeated header or an empty line;
* ``bad_header``: the header does not contain each expected column exactly once, ignoring order and case;
* ``field_count``: the quoting is malformed, or the field count differs from the header's;
* ``loaded``: any other line. Empty fields become null, as do *bad* fields, whose text does not match the
  format of their data type.

Headers are joined to each line, so the lines of a large file stay distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    lit,
    nullif,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tillcast.functions.csv_fields import (
    field_text,
    fold_case,
    split_fields,
    try_cast_strict,
)
from tillcast.functions.dates import DATE_FORMAT, TIME_FORMAT, convert_date
from tillcast.joins import broadcast_if_small, null_safe_join, union_by_name
from tillcast.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ
from tillcast.sources.workspace import materialize

SKIPPED = "skipped"
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
LOADED = "loaded"
BAD_VALUE = "bad_value"

# Candidate types for schema inference, narrowest first, and the types that can be widened to each.
_INFERRED_TYPES = {
    "int": INT,
    "bigint": LONG,
    "double": DOUBLE,
    "timestamp": TIMESTAMP_NTZ,
}
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}

_LINE_KEY = ("file_name", "line_no")
_HEADER_OVERHEAD_BYTES = 128


def check_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate headers against ``schema`` and return one row per file describing the differences.

    ``status`` is ``exact`` if the file can be read by position, ``by_name`` if it can only be read by name,
    and ``unusable`` if an expected column is missing or duplicated.
    """
    line_counts = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    with_headers = null_safe_join(
        line_counts, _extract_headers(lines), ["file_name"], "left"
    ).withColumn("names", _header_names())
    names = col("names")
    expected = _expected_names(schema)
    missing = array_except(expected, names)
    duplicated = F.filter(expected, lambda name: _count_header_matches(name) > 1)
    status = (
        when(size(missing) + size(duplicated) > 0, "unusable")
        .when(names == expected, "exact")
        .otherwise("by_name")
    )
    return with_headers.select(
        "file_name",
        status.alias("status"),
        array_join(missing, ",").alias("missing_columns"),
        array_join(duplicated, ",").alias("doubled_columns"),
        size(F.filter(names, lambda name: ~array_contains(expected, name))).alias(
            "extra_fields"
        ),
        "line_count",
    )


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line and assign its ``outcome``. Other functions in this module select from the result.

    A loaded line also has ``text`` and ``typed`` (structs with the columns of ``schema``), a ``bad_fields``
    count, and the ``first_bad_column`` in ``schema`` order.
    """
    expected = _expected_names(schema)
    positions = transform(
        expected, lambda name: array_position("names", name).cast("int")
    )
    is_valid_header = forall(expected, lambda name: _count_header_matches(name) == 1)
    headers = materialize(_extract_headers(lines), "headers").withColumn(
        "names", _header_names()
    )
    layouts = headers.select(
        "file_name",
        "header",
        size("names").alias("width"),
        when(is_valid_header, positions).alias("positions"),
    )
    tokenized = _with_fields(_with_layout(lines, layouts))

    outcome = (
        when(~_is_data_line(), SKIPPED)
        .when(col("positions").isNull(), BAD_HEADER)
        .when(array_size("fields") == col("width"), LOADED)
        .otherwise(FIELD_COUNT)
    )
    fields = col("fields")
    field_positions = col("positions")
    empty = lit("")
    text_columns = [
        field_text(nullif(try_element_at(fields, field_positions[index]), empty)).alias(
            name
        )
        for index, name in enumerate(schema.names)
    ]
    mapped = tokenized.select(
        *_LINE_KEY,
        "line",
        outcome.alias("outcome"),
        struct(*text_columns).alias("text")
    )

    text, typed = col("text"), col("typed")
    typed_columns = [
        try_cast_strict(text[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    non_string_columns = [field.name for field in schema if field.dataType != STRING]
    cast_failures = {
        name: text[name].isNotNull() & typed[name].isNull()
        for name in non_string_columns
    }
    return _with_pushdown_barrier(mapped, "typed", struct(*typed_columns)).withColumns(
        {
            "bad_fields": sum(
                (failed.cast("int") for failed in cast_failures.values()), lit(0)
            ),
            "first_bad_column": coalesce(
                *(when(failed, name) for name, failed in cast_failures.items()),
                lit(None)
            ),
        }
    )


def materialize_parsed_lines(classified: DataFrame) -> DataFrame:
    """Materialize the columns used by :func:`get_loaded_rows` and :func:`get_rejected_lines` to avoid parsing twice."""
    is_loaded = col("outcome") == LOADED
    payload_columns = when(~is_loaded, col("line")).alias("line"), when(
        is_loaded, col("typed")
    ).alias("typed")
    return materialize(
        classified.select(*_LINE_KEY, "outcome", *payload_columns, "bad_fields"),
        "judged-lines",
    )


def get_loaded_rows(classified: DataFrame) -> DataFrame:
    """Return the typed values of loaded lines, with their file name, line number and ``bad_fields`` count."""
    return classified.filter(col("outcome") == LOADED).select(
        *_LINE_KEY, "typed.*", "bad_fields"
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the data lines that were not loaded, with the rejection ``reason``."""
    rejected = classified.filter(col("outcome").isin(BAD_HEADER, FIELD_COUNT))
    return rejected.select(*_LINE_KEY, col("outcome").alias("reason"), "line")


def get_invalid_lines(classified: DataFrame) -> DataFrame:
    """Return rejected lines, plus loaded lines with a bad field, reported as ``bad_value`` with the first bad column."""
    outcome = col("outcome")
    column_name = when(outcome == LOADED, col("first_bad_column"))
    reason = when(outcome.isin(BAD_HEADER, FIELD_COUNT), outcome).when(
        column_name.isNotNull(), BAD_VALUE
    )
    with_reason = classified.select(
        *_LINE_KEY, reason.alias("reason"), column_name.alias("column_name"), "line"
    )
    return with_reason.filter(col("reason").isNotNull())


def build_file_ledger(
    lines: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count loaded, rejected and skipped ``lines`` per file, based on the rows that were actually written."""
    entries = [
        lines.selectExpr("file_name", "true AS read"),
        loaded.select("file_name", "bad_fields"),
        rejected.select("file_name", "reason"),
    ]
    line_count = count("read")
    loaded_count = count("bad_fields")
    rejected_count = count("reason")
    return (
        union_by_name(entries)
        .groupBy("file_name")
        .agg(
            line_count.alias("line_count"),
            loaded_count.alias("loaded_rows"),
            rejected_count.alias("rejected_lines"),
            (line_count - loaded_count - rejected_count).alias("skipped_lines"),
            count_if(col("bad_fields") > 0).alias("rows_with_bad_fields"),
        )
    )


def convert_sale_dates(
    classified: DataFrame,
    input_format: str = TIME_FORMAT,
    output_format: str = DATE_FORMAT,
) -> DataFrame:
    """Convert each loaded receipt's raw ``date_time`` to ``output_format`` and to a date, or null if unparseable."""
    raw_text = col("raw_text")
    sale_date = convert_date(raw_text, input_format).cast("date")
    return extract_raw_field(classified, "date_time").withColumns(
        {
            "date_text": convert_date(raw_text, input_format, output_format),
            "date": sale_date,
        }
    )


def extract_raw_field(classified: DataFrame, column: str) -> DataFrame:
    """Extract ``column`` from each loaded line as ``raw_text``: unquoted, untrimmed and null if empty."""
    return classified.filter(col("outcome") == LOADED).select(
        *_LINE_KEY, col("text")[column].alias("raw_text")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field with the narrowest type that fits all its non-empty values."""
    headers = materialize(_extract_headers(lines), "headers").withColumn(
        "names", split_fields(col("header"))
    )
    layouts = headers.select("file_name", "header", array_size("names").alias("width"))
    tokenized = _with_fields(_with_layout(lines, layouts).filter(_is_data_line()))
    well_formed_fields = when(array_size("fields") == col("width"), col("fields"))
    value = col("value")
    values = tokenized.select(
        "file_name", posexplode(well_formed_fields).alias("index", "value")
    ).filter(value != "")
    value_type = coalesce(
        *(
            when(try_cast_strict(value, data_type).isNotNull(), name)
            for name, data_type in _INFERRED_TYPES.items()
        ),
        lit("string")
    )
    type_checks = [
        bool_and(col("own_type").isin(*compatible)).alias(name)
        for name, compatible in _COMPATIBLE_TYPES.items()
    ]
    type_counts = values.groupBy(
        "file_name", "index", value_type.alias("own_type")
    ).count()
    column_stats = type_counts.groupBy("file_name", "index").agg(
        F.sum("count").alias("value_count"), *type_checks
    )

    columns = headers.select("file_name", posexplode("names").alias("index", "name"))
    narrowest_type = coalesce(
        *(when(col(name), name) for name in _INFERRED_TYPES), lit("string")
    )
    return null_safe_join(columns, column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("field_no"),
        field_text(col("name")).alias("column_name"),
        narrowest_type.alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("line").alias("header"))
    )


def _with_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    row_bytes = (
        octet_length("file_name") + octet_length("header") + _HEADER_OVERHEAD_BYTES
    )
    return null_safe_join(
        lines, broadcast_if_small(layouts, row_bytes), ["file_name"], "left"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return _with_pushdown_barrier(lines, "fields", split_fields(col("line")))


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that it is not re-evaluated.

    The optimizer pushes a filter below a projection by inlining the projected expressions once per
    reference. It does not push such a filter below ``explode``.
    """
    return df.withColumn(name, explode(array(value)))


def _header_names() -> Column:
    return coalesce(split_fields(fold_case(col("header"))), array())


def _expected_names(schema: StructType) -> Column:
    return lit([name.lower() for name in schema.names])


def _count_header_matches(name: Column) -> Column:
    return size("names") - size(array_remove("names", name))


def _is_data_line() -> Column:
    line = col("line")
    return (col("line_no") > 1) & (line != "") & ~line.eqNullSafe(col("header"))
