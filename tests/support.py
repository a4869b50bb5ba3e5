"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tillcast.plans import sql
from tillcast.schemas import INT, build_schema
from tillcast.sources.tables import TABLE_SCHEMAS

Rows = Iterable[Mapping | Sequence]


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_receipt(**overrides) -> dict:
    """Build a valid receipt that joins to :func:`make_reading`, with optional field overrides."""
    return {
        "id": 1,
        "date_time": parse_ts("2022-07-01 12:00:00"),
        "franchise_id": "F1",
        "franchise_name": "Harbour Grill",
        "restaurant_franchise_id": "R1",
        "country": "Norland",
        "city": "Port Ash",
        "lat": 10.0,
        "lng": 20.0,
        "receipt_id": "T1",
        "total_cost": 20.0,
        "discount": 0.1,
        "items_count": 2,
    } | overrides


def make_reading(**overrides) -> dict:
    return {
        "wthr_date": 20220701,
        "lat": 10.0,
        "lng": 20.0,
        "avg_tmpr_c": 28.0,
    } | overrides


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession,
    expression: Column,
    data_type: DataType,
    values: Iterable,
    column_name: str = "value",
) -> list:
    """Evaluate ``expression`` over ``values`` in the column ``column_name`` and return the results in input order."""
    df = make_df(
        spark, build_schema(index=INT, **{column_name: data_type}), enumerate(values)
    )
    # Without a shuffle, Spark would interpret the expression during planning and never run its generated code.
    return [
        result
        for _, result in sorted(df.repartition(2).select("index", expression).collect())
    ]


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_part_files(folder: Path, schema: StructType, parts: Iterable[Rows]) -> str:
    """Add one Parquet file per part to ``folder``, setting modification times so a stream reads them in order."""
    folder.mkdir(exist_ok=True)
    for part_index, rows in enumerate(parts, len(os.listdir(folder))):
        file = folder / f"part-{part_index:03}.parquet"
        pq.write_table(make_arrow_table(schema, rows), file)
        os.utime(file, (part_index + 1, part_index + 1))
    return str(folder)


def run_reference_sql(query_name: str, tables: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB against the Parquet tables in the ``tables`` directory."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(tables, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(sql.build_statement(query_name))


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, tables: str
) -> None:
    expected = run_reference_sql(query_name, tables)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for float summation error."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return type(found) is type(wanted) and found == wanted
