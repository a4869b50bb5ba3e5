"""Data quality checks and cleaning plans for receipts."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import feed_audit, receipt_quality, receipt_repair
from tillcast.sources.tables import read_table


def receipt_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count receipts with missing, invalid or duplicate values per restaurant."""
    return receipt_quality.build_quality_report(read_table(spark, tables, "receipts"))


def dedupe_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate resent and re-entered sales, keeping the latest version of each receipt."""
    return receipt_quality.get_latest_versions(read_table(spark, tables, "receipts"))


def restaurant_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each restaurant's franchise, name and location from the most frequent values on its receipts."""
    return receipt_quality.build_restaurant_directory(
        read_table(spark, tables, "receipts")
    )


def restaurant_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Map each variant of a restaurant ID to its canonical form so that sales can be aggregated."""
    return receipt_repair.find_restaurant_aliases(read_table(spark, tables, "receipts"))


def repair_receipt_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Reassign receipts with missing, zero, swapped or drifted coordinates to their restaurant's grid cell."""
    return receipt_repair.repair_positions(read_table(spark, tables, "receipts"))


def franchise_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each franchise's name change history from its receipts."""
    return receipt_repair.build_franchise_name_history(
        read_table(spark, tables, "receipts")
    )


def receipt_number_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find receipt number gaps per till and count the missing numbers not explained by unnumbered sales."""
    return feed_audit.find_sequence_gaps(read_table(spark, tables, "receipts"))


def receipt_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Count late-arriving receipts at delay thresholds from one minute to one month."""
    return feed_audit.measure_lateness(read_table(spark, tables, "receipts"))
