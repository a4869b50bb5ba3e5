"""Plans that validate and ingest raw CSV files and convert their date formats."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillcast.functions.dates import DATE_FORMAT, TIME_FORMAT, convert_date, format_time
from tillcast.jobs import intake
from tillcast.joins import union_by_name
from tillcast.operators import csv_intake
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.sources.dropped_files import write_dropped_files, watch_dropped_files
from tillcast.sources.file_streams import Inbox
from tillcast.sources.parquet_files import write_parquet
from tillcast.sources.tables import ensure_parallelism, read_table
from tillcast.sources.workspace import session_folder
from tillcast.streaming.csv_drops import CsvIngestionJob
from tillcast.streaming.replay import get_backlog_batch_size

# Maps each feed to its table of raw CSV lines and its expected schema.
_FEEDS = {"receipts": ("receipt_csv", RECEIPTS), "weather": ("weather_csv", WEATHER)}
_COMPACT_DATE_FORMAT = "yyyyMMdd"


def read_receipt_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw receipt files into a typed table, mapping columns by header and quarantining malformed lines."""
    return intake.load_receipts(
        _read_lines(spark, tables, "receipt_csv"), session_folder(spark, "receipts")
    )


def read_weather_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw weather files, mapping columns by header, parsing dates and quarantining malformed lines."""
    return intake.load_weather(
        _read_lines(spark, tables, "weather_csv"), session_folder(spark, "weather")
    )


def csv_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each raw file's header as an exact match, usable by column name, or unusable."""
    return _apply_to_feeds(spark, tables, csv_intake.check_headers)


def csv_faulty_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid lines from both feeds with a rejection reason so the sender can fix them."""
    invalid_lines = _apply_to_feeds(
        spark,
        tables,
        lambda lines, schema: csv_intake.get_invalid_lines(
            csv_intake.classify_lines(lines, schema)
        ),
    )
    return write_parquet(invalid_lines, session_folder(spark, "quarantine"))


def infer_csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each raw file's column types to show where a malformed value forces a column to string."""
    return _apply_to_feeds(
        spark, tables, lambda lines, _: csv_intake.infer_column_types(lines)
    )


def convert_date_text(
    spark: SparkSession,
    tables: str,
    input_format: str = TIME_FORMAT,
    output_format: str = DATE_FORMAT,
) -> DataFrame:
    """Convert sale timestamps in the raw receipt files to dates, returning null for unparseable values."""
    classified_lines = csv_intake.classify_lines(
        _read_lines(spark, tables, "receipt_csv"), RECEIPTS
    )
    return csv_intake.convert_sale_dates(classified_lines, input_format, output_format)


def normalize_feed_dates(
    spark: SparkSession, tables: str, output_format: str = DATE_FORMAT
) -> DataFrame:
    """Normalize all four feeds to one date format and count rows per feed and date, including null dates."""

    def read_raw_field(table: str, schema: StructType, column: str) -> DataFrame:
        return csv_intake.extract_raw_field(
            csv_intake.classify_lines(_read_lines(spark, tables, table), schema), column
        )

    # Maps each feed to its DataFrame, its date column and the input format used if that column is a string.
    feeds = {
        "receipts": (
            read_table(spark, tables, "receipts"),
            col("date_time"),
            TIME_FORMAT,
        ),
        "weather": (
            read_table(spark, tables, "weather"),
            col("wthr_date").cast("string"),
            _COMPACT_DATE_FORMAT,
        ),
        "receipt_csv": (
            read_raw_field("receipt_csv", RECEIPTS, "date_time"),
            col("raw_text"),
            TIME_FORMAT,
        ),
        "weather_csv": (
            read_raw_field("weather_csv", WEATHER, "wthr_date"),
            col("raw_text"),
            _COMPACT_DATE_FORMAT,
        ),
    }
    converted = union_by_name(
        df.select(
            lit(feed).alias("feed"),
            convert_date(date_col, input_format, output_format).alias("date_text"),
        )
        for feed, (df, date_col, input_format) in feeds.items()
    )
    return converted.groupBy("feed", "date_text").agg(count("*").alias("row_count"))


def format_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Format each receipt's sale timestamp as date and datetime strings for export."""
    sale_time = col("date_time")
    formatted_cols = {
        "date_text": format_time(sale_time, DATE_FORMAT),
        "date_time_text": format_time(sale_time, TIME_FORMAT),
    }
    return (
        read_table(spark, tables, "receipts")
        .select("id", "receipt_id", "date_time")
        .withColumns(formatted_cols)
    )


def enrich_from_raw_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich receipts directly from the raw files of both feeds, tolerating malformed input."""
    receipt_lines = _read_lines(spark, tables, "receipt_csv")
    weather_lines = _read_lines(spark, tables, "weather_csv")
    return intake.load_and_enrich(
        receipt_lines, weather_lines, session_folder(spark, "drops")
    )


def stream_csv_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest receipt files from a watched folder, archive them and return the per-file ingestion log.

    The files are rebuilt from their raw lines in two batches, and the job is restarted for the second.
    """
    lines = read_table(spark, tables, "receipt_csv")
    folder = session_folder(spark, "intake")
    inbox = Inbox(
        f"{folder}/inbox", get_backlog_batch_size(spark), archive=f"{folder}/archive"
    )
    job = CsvIngestionJob(spark, folder)
    in_first_batch = F.hash("file_name") < 0
    for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
        write_dropped_files(batch, inbox.path)
        job.run(watch_dropped_files(spark, inbox))
    return job.result()


def _read_lines(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, name))


def _apply_to_feeds(
    spark: SparkSession,
    tables: str,
    operator: Callable[[DataFrame, StructType], DataFrame],
) -> DataFrame:
    return union_by_name(
        operator(_read_lines(spark, tables, table), schema).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, (table, schema) in _FEEDS.items()
    )
