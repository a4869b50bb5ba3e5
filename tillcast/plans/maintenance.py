"""Plans that apply receipt corrections and weather revisions to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.maintenance import (
    OrderStatsStore,
    ReceiptHistory,
    ReceiptStore,
    backfill_month,
)
from tillcast.jobs.settlement import settle_sales
from tillcast.operators import corrections, enrichment, revisions
from tillcast.rules import DEFAULT_RULES
from tillcast.schemas import ENRICHED
from tillcast.sources.parquet_files import MonthlyTable
from tillcast.sources.tables import read_tables
from tillcast.sources.workspace import session_folder

_JULY_START = date(DEFAULT_RULES.year, 7, 1)


def merge_receipt_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Store the receipts, merge in corrections, voids and late-arriving receipts, and return the result."""
    receipts, changes = read_tables(spark, tables, "receipts", "receipt_corrections")
    store = ReceiptStore(spark, session_folder(spark, "receipts"))
    store.start_from(receipts)
    return store.merge(changes)


def receipt_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build a history of every receipt version with its validity period (SCD Type 2)."""
    receipts, changes = read_tables(spark, tables, "receipts", "receipt_corrections")
    history = ReceiptHistory(spark, session_folder(spark, "history"))
    history.start_from(receipts)
    history.record(changes)
    return history.read()


def settle_promo_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Run year-end settlement: store cleaned, deduplicated sales with promotion flags based on revised weather."""
    inputs = read_tables(
        spark, tables, "receipts", "receipt_corrections", "weather", "weather_revisions"
    )
    return settle_sales(*inputs, session_folder(spark, "settled"))


def refresh_order_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Store the daily order statistics, refresh them after corrections, and return only the changes."""
    receipts, changes, weather = read_tables(
        spark, tables, "receipts", "receipt_corrections", "weather"
    )
    store = OrderStatsStore(spark, session_folder(spark, "order-stats"))
    store.start_from(receipts, weather)
    return store.refresh(receipts, changes, weather)


def revenue_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Report how corrections and duplicate receipts affect each country's monthly net revenue."""
    return corrections.compute_revenue_restatement(
        *read_tables(spark, tables, "receipts", "receipt_corrections")
    )


def promo_changes_after_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find cells and dates where weather revisions flip the promotion flag, and count the affected receipts."""
    return revisions.find_reversed_promotions(
        *read_tables(spark, tables, "receipts", "weather", "weather_revisions")
    )


def backfill_enriched_month(
    spark: SparkSession, tables: str, month: date = _JULY_START
) -> DataFrame:
    """Write the enriched table partitioned by month, backfill one month with revised weather, and return all rows."""
    receipts, weather, weather_revisions = read_tables(
        spark, tables, "receipts", "weather", "weather_revisions"
    )
    table = MonthlyTable(spark, session_folder(spark, "enriched"), ENRICHED)
    table.replace_all(enrichment.enrich_receipts(receipts, weather))
    backfill_month(
        table,
        month,
        receipts,
        revisions.apply_weather_revisions(weather, weather_revisions),
    )
    return table.read().drop("month_start")
