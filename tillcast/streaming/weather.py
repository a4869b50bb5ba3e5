"""Streaming jobs for weather readings and their revisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lag,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillcast.functions.dates import unpack_date
from tillcast.functions.orders import promo_applies
from tillcast.joins import null_safe_join
from tillcast.operators import placing, revisions
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LOCATION_KEY,
    LOCATION_DAY_KEY,
    STATION_DAY_KEY,
    WEATHER,
    WEATHER_REVISIONS,
    build_schema,
)
from tillcast.sources.batch_tables import INITIAL_BATCH, KeyedTable
from tillcast.sources.partitioned_tables import PartitionedTable, week_number
from tillcast.sources.workspace import materialize, temporary_results
from tillcast.streaming.base import StreamJob

_DAILY_HIGHS_SCHEMA = build_schema(lat=DOUBLE, lng=DOUBLE, date=DATE, max_tmpr_c=DOUBLE)
_SWITCH_SCHEMA = build_schema(
    date=DATE, promo_cold_drinks=BOOLEAN, max_tmpr_c=DOUBLE, previous_switch=DATE
)
_CELL_LOGS_SCHEMA = build_schema(lat=DOUBLE, lng=DOUBLE, log=ArrayType(_SWITCH_SCHEMA))


class WeatherUpserts(StreamJob):
    """Upserts the latest reading per station and day from revisions that may arrive out of order."""

    inputs = (WEATHER_REVISIONS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/weather",
            revisions.CURRENT_WEATHER,
            STATION_DAY_KEY,
            unpack_date(col("wthr_date")),
        )

    def start_from(self, weather_df: DataFrame) -> None:
        """Seed the table with the original readings. Call before the first run; later calls are no-ops."""
        self.table.upsert(revisions.to_original_versions(weather_df), INITIAL_BATCH)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return revisions.to_revised_versions(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(
            before=batch_id, dates=self.table.changes.dates_of(batch_df)
        )
        matched_df = null_safe_join(
            existing_df,
            batch_df.select(*STATION_DAY_KEY).distinct(),
            STATION_DAY_KEY,
            "semi",
        )
        self.table.upsert(
            revisions.get_latest_versions(matched_df.unionByName(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the current readings, each with its effective ``revision_id`` and ``origin``."""
        return revisions.with_origin(self.table.read())


class PromotionSwitches(StreamJob):
    """Maintains a log of the dates on which each grid cell must switch the promotion on or off.

    The promotion is initially off, and a cell's state carries forward over days without readings. Late data can
    add, move or remove switches, so each micro-batch recomputes an affected cell's log from its earliest new date.
    The log has one row per cell, hash-partitioned into a fixed number of ``buckets``. Only affected buckets are read.
    """

    inputs = (WEATHER,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        buckets: int = 8,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.highs = PartitionedTable(
            spark, f"{folder}/highs", _DAILY_HIGHS_SCHEMA, week_number(col("date"))
        )
        bucket_expr = pmod(F.hash(*LOCATION_KEY), lit(buckets))
        self.log = PartitionedTable(
            spark, f"{folder}/switches", _CELL_LOGS_SCHEMA, bucket_expr, replacing=True
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results():
            new_highs_df = materialize(
                placing.daily_highs(batch_df, self.rules), "arrived-highs"
            )
            self.highs.write(new_highs_df, batch_id)
            first_week, buckets = new_highs_df.agg(
                F.min(self.highs.part), collect_set(self.log.part)
            ).first()
            weeks = [
                week for week in self.highs.parts() if buckets and week >= first_week
            ]
            logs_df = self.log.read(buckets, before=batch_id).drop("batch")
            self.log.write(
                self._corrected(
                    logs_df, self.highs.read(weeks, before=batch_id + 1), new_highs_df
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return one row per switch, with the date of the cell's ``previous_switch``."""
        return self.log.read().select(*LOCATION_KEY, inline("log"))

    def _corrected(
        self, logs_df: DataFrame, highs_df: DataFrame, new_highs_df: DataFrame
    ) -> DataFrame:
        start_dates_df = new_highs_df.groupBy(*LOCATION_KEY).agg(
            F.min("date").alias("start")
        )
        recent_highs_df = null_safe_join(highs_df, start_dates_df, LOCATION_KEY).filter(
            "date >= start"
        )
        # Logged switches fully determine a cell's state before its start date, so earlier highs are not needed.
        switches_df = null_safe_join(
            logs_df, start_dates_df, LOCATION_KEY, "semi"
        ).select(*LOCATION_KEY, inline("log"))
        combined_df = recent_highs_df.select(*_DAILY_HIGHS_SCHEMA.names).union(
            switches_df.select(*_DAILY_HIGHS_SCHEMA.names)
        )
        daily_highs_df = combined_df.groupBy(*LOCATION_DAY_KEY).agg(
            F.max("max_tmpr_c").alias("max_tmpr_c")
        )
        log_entries = collect_list(when(col("switches"), struct(*_SWITCH_SCHEMA.names)))
        updated_logs_df = (
            self._mark_switches(daily_highs_df)
            .groupBy(*LOCATION_KEY)
            .agg(log_entries.alias("log"))
        )
        return null_safe_join(
            logs_df, start_dates_df, LOCATION_KEY, "anti"
        ).unionByName(updated_logs_df)

    def _mark_switches(self, daily_highs_df: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy(*LOCATION_KEY).orderBy("date")
        preceding_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            daily_highs_df.withColumn(
                "promo_cold_drinks", promo_applies("max_tmpr_c", self.rules)
            )
            .withColumn(
                "switches",
                col("promo_cold_drinks")
                != lag("promo_cold_drinks", 1, False).over(cell_window),
            )
            .withColumn(
                "previous_switch",
                F.max(when(col("switches"), col("date"))).over(preceding_window),
            )
        )
