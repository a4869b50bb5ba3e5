"""Plans that run the batch enrichment and the promotion stream, separately or end to end."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, format_string

from tillcast.functions.dates import midnight
from tillcast.jobs.application import Application, Folders, Settings
from tillcast.jobs.maintenance import compact_promotions
from tillcast.operators.enrichment import enrich_receipts, flag_promotions
from tillcast.operators.placing import filter_weather_to_sales_period
from tillcast.rules import DEFAULT_RULES
from tillcast.sources.csv_files import ROWS_PER_CSV_FILE, write_csv
from tillcast.sources.deliveries import deliver_csv
from tillcast.sources.file_streams import Inbox
from tillcast.sources.tables import ensure_parallelism, read_tables
from tillcast.sources.workspace import scratch_folder, session_folder
from tillcast.streaming.promotion import process_pending_files

_JUNE_START = date(DEFAULT_RULES.year, 6, 1)
_JULY_START = date(DEFAULT_RULES.year, 7, 1)
_DAYS_IN_LEAP_YEAR = 366
_DRAIN_SETTINGS = Settings(files_per_batch=1, delete_consumed=True, compress_csv=True)


def enrich_receipts_batch(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Join receipts to weather by location and date, and add cost, order size and daily statistics.

    The batch job reads CSV files, so the tables are exported first. Returns the job's Parquet output.
    """
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    application = _create_application(spark, settings)
    with _export_temp_csv(receipts) as receipts_csv, _export_temp_csv(
        weather
    ) as weather_csv:
        application.run_batch(receipts_csv, weather_csv)
    return application.enriched()


def promo_cold_drinks_stream(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Stream CSV files of enriched receipts and flag warm days for the cold-drinks promotion."""
    return _run_streaming_application(spark, tables, settings).promotions()


def promo_cold_drinks_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the promotion stream's output in one batch without CSV files, for rebuilds or validation."""
    return flag_promotions(
        enrich_receipts(*read_tables(spark, tables, "receipts", "weather"))
    )


def receipts_to_promo_app(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Run the application end to end once and reconcile the batch and promotion outputs by date."""
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    application = _create_application(spark, settings)
    with _export_temp_csv(receipts) as receipts_csv, _export_temp_csv(
        weather
    ) as weather_csv:
        application.run(receipts_csv, weather_csv)
    return application.reconciliation()


def promo_stream_restart(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Run the promotion stream on each half of the year, resuming from its checkpoint.

    A third run finds no new input. Returns the output, which contains every enriched row exactly once.
    """
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    application = _create_application(spark, settings)
    in_first_half = col("date_time") < midnight(_JULY_START)
    for batch in (receipts.filter(in_first_half), receipts.filter(~in_first_half)):
        _hand_over(batch, weather, application)
        application.run_stream()
    application.run_stream()
    return application.promotions()


def promo_app_second_run(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Run the application on two input batches that overlap in June and return the final row counts per date.

    The second run overwrites the batch output but appends to the promotion output.
    """
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    application = _create_application(spark, settings)
    sale_time = col("date_time")
    with _export_temp_csv(weather) as weather_csv:
        for batch in (
            receipts.filter(sale_time < midnight(_JULY_START)),
            receipts.filter(sale_time >= midnight(_JUNE_START)),
        ):
            with _export_temp_csv(batch) as receipts_csv:
                application.run(receipts_csv, weather_csv)
    return application.reconciliation().select(
        "date", "stored_rows", "output_rows", "promo_rows"
    )


def compact_promo_output(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Compact the promotion stream's CSV files into Parquet by month and return monthly totals."""
    output_path = _run_streaming_application(spark, tables, settings).folders.promotions
    return compact_promotions(spark, output_path, session_folder(spark, "compacted"))


def drain_promo_inbox(
    spark: SparkSession, tables: str, settings: Settings = _DRAIN_SETTINGS
) -> DataFrame:
    """Drain the promotion inbox one file per micro-batch, delete consumed files and return per-batch metrics.

    Enriched receipts are staged in up to eight files, bucketed by day of year. Lower-numbered files are older.
    """
    enriched = enrich_receipts(
        *read_tables(spark, tables, "receipts", "weather"), settings.rules
    )
    folders = Folders.under(session_folder(spark, "application"))
    file_name = format_string(
        "part-%d.csv", dayofyear("date") % (settings.csv_files or _DAYS_IN_LEAP_YEAR)
    )
    multiline = deliver_csv(enriched, file_name, folders.handover)
    inbox = Inbox(folders.handover, settings.files_per_batch, settings.delete_consumed)
    output_path = folders.promotions
    checkpoint_path = folders.checkpoint
    return process_pending_files(
        spark,
        inbox,
        output_path,
        checkpoint_path,
        settings.rules,
        multiline,
        settings.compress_csv,
    )


def _create_application(spark: SparkSession, settings: Settings | None) -> Application:
    """Create an application in new folders, defaulting to compressed CSV and one file per core per micro-batch."""
    num_cores = spark.sparkContext.defaultParallelism
    settings = settings or Settings(
        files_per_batch=num_cores, multiline_input=True, compress_csv=True
    )
    return Application(
        spark, Folders.under(session_folder(spark, "application")), settings
    )


def _run_streaming_application(
    spark: SparkSession, tables: str, settings: Settings | None
) -> Application:
    receipts, weather = read_tables(spark, tables, "receipts", "weather")
    application = _create_application(spark, settings)
    _hand_over(receipts, weather, application)
    application.run_stream()
    return application


def _hand_over(
    receipts: DataFrame, weather: DataFrame, application: Application
) -> None:
    """Append enriched receipts to the stream's input folder, in enough files for several micro-batches."""
    settings = application.settings
    inbox_path = application.folders.handover
    rows_per_file = min(
        receipts.count() // (2 * settings.files_per_batch) + 1, ROWS_PER_CSV_FILE
    )
    enriched = enrich_receipts(
        receipts,
        filter_weather_to_sales_period(weather, receipts, settings.rules),
        settings.rules,
    )
    write_csv(
        enriched,
        inbox_path,
        rows_per_file=rows_per_file,
        mode="append",
        compress=settings.compress_csv,
    )


@contextmanager
def _export_temp_csv(rows: DataFrame) -> Iterator[str]:
    with scratch_folder(rows.sparkSession, "export") as folder:
        write_csv(
            ensure_parallelism(rows),
            folder,
            rows_per_file=ROWS_PER_CSV_FILE,
            mode="append",
            compress=True,
        )
        yield folder
