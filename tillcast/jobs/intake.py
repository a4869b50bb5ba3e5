"""Ingest untrusted CSV files into typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillcast.functions.dates import unpack_date
from tillcast.operators import csv_intake
from tillcast.operators.enrichment import enrich_receipts
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.sources.parquet_files import write_parquet
from tillcast.sources.workspace import temporary_results


def load_receipts(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder/loaded`` with the typed receipts and ``folder/quarantine`` with the rejected lines."""
    return _load_with_quarantine(lines, RECEIPTS, folder)


def load_weather(lines: DataFrame, folder: str) -> DataFrame:
    """Load weather like :func:`load_receipts`, adding a ``date`` column parsed from ``wthr_date`` where valid."""
    return _load_with_quarantine(
        lines, WEATHER, folder, date=unpack_date(col("wthr_date"))
    )


def load_and_enrich(
    receipt_lines: DataFrame,
    weather_lines: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load both feeds under ``folder`` and overwrite ``folder/enriched``, tolerating malformed files and fields."""
    receipts = load_receipts(receipt_lines, f"{folder}/receipts").select(
        *RECEIPTS.names
    )
    weather = load_weather(weather_lines, f"{folder}/weather").select(*WEATHER.names)
    return write_parquet(
        enrich_receipts(receipts, weather, rules), f"{folder}/enriched"
    )


def _load_with_quarantine(
    lines: DataFrame, schema: StructType, folder: str, **derived: Column
) -> DataFrame:
    columns = "file_name", "line_no", *schema.names, *derived, "bad_fields"
    with temporary_results():
        parsed = csv_intake.materialize_parsed_lines(
            csv_intake.classify_lines(lines, schema)
        )
        write_parquet(csv_intake.get_rejected_lines(parsed), f"{folder}/quarantine")
        return write_parquet(
            csv_intake.get_loaded_rows(parsed).withColumns(derived).select(*columns),
            f"{folder}/loaded",
        )
