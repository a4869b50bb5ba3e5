"""Plans that replay receipts and weather through the streaming jobs, with a mid-stream stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import read_table, get_table_path
from tillcast.sources.workspace import session_folder
from tillcast.streaming.receipts import (
    LiveEnrichment,
    LiveOrderStats,
    PromotionMatches,
    ReceiptDeduplication,
)
from tillcast.streaming.replay import replay
from tillcast.streaming.service_periods import ServicePeriods
from tillcast.streaming.weather import PromotionSwitches, WeatherUpserts


def stream_enrich_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Join streaming receipts to static weather data and add net cost, order size and the promotion flag."""
    job = LiveEnrichment(
        spark,
        session_folder(spark, "live-enrichment"),
        read_table(spark, tables, "weather"),
    )
    return replay(job, get_table_path(spark, tables, "receipts"))


def stream_order_size_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update daily order counts per restaurant, including late-arriving receipts."""
    job = LiveOrderStats(
        spark, session_folder(spark, "live-stats"), read_table(spark, tables, "weather")
    )
    return replay(job, get_table_path(spark, tables, "receipts"))


def stream_dedupe_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Drop exact duplicates from the receipt stream, across batches and restarts."""
    job = ReceiptDeduplication(spark, session_folder(spark, "deduplication"))
    return replay(job, get_table_path(spark, tables, "receipts"))


def stream_service_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each restaurant's receipt stream, splitting on gaps of more than 30 minutes."""
    job = ServicePeriods(spark, session_folder(spark, "service-periods"))
    return replay(job, get_table_path(spark, tables, "receipts"))


def stream_receipt_weather_join(spark: SparkSession, tables: str) -> DataFrame:
    """Run a stream-stream join of receipts and promotion weather, allowing either side to arrive first."""
    job = PromotionMatches(spark, session_folder(spark, "promotion-matches"))
    return replay(
        job,
        get_table_path(spark, tables, "receipts"),
        get_table_path(spark, tables, "weather"),
    )


def stream_promo_switches(spark: SparkSession, tables: str) -> DataFrame:
    """Build a change log of promotion on/off dates per grid cell from the weather stream."""
    job = PromotionSwitches(spark, session_folder(spark, "promotion-switches"))
    return replay(job, get_table_path(spark, tables, "weather"))


def upsert_weather_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert a stream of out-of-order revisions, keeping the latest reading per station and day."""
    job = WeatherUpserts(spark, session_folder(spark, "weather"))
    job.start_from(read_table(spark, tables, "weather"))
    return replay(job, get_table_path(spark, tables, "weather_revisions"))
