"""Streaming jobs for the live receipt feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, day, month, struct, year, zeroifnull

from tillcast.functions.orders import largest_size_sold, promo_applies
from tillcast.joins import null_safe_join, union_by_name
from tillcast.operators import placing
from tillcast.operators.enrichment import match_weather
from tillcast.operators.order_stats import compute_daily_order_stats
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    ORDER_STATS,
    LOCATION_KEY,
    LOCATION_DAY_KEY,
    RECEIPTS,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
    SIZE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    WEATHER,
    select_fields,
    build_schema,
)
from tillcast.sources.batch_tables import BatchTable, KeyedTable
from tillcast.sources.date_spans import DateSpans
from tillcast.sources.partitioned_tables import PartitionedTable, week_number
from tillcast.streaming.base import StatefulStreamJob, StreamJob, consume_batch

_RECEIPT_ID_SCHEMA = build_schema(
    id=LONG, receipt_id=STRING, restaurant_franchise_id=STRING
)
_PRICED_RECEIPT_SCHEMA = build_schema(
    _RECEIPT_ID_SCHEMA,
    date=DATE,
    lat=DOUBLE,
    lng=DOUBLE,
    avg_tmpr_c=DOUBLE,
    real_total_cost=DOUBLE,
    order_size=STRING,
    promo_cold_drinks=BOOLEAN,
)
_SALE_SCHEMA = build_schema(
    _RECEIPT_ID_SCHEMA, date_time=TIMESTAMP_NTZ, lat=DOUBLE, lng=DOUBLE
)
_READING_SCHEMA = build_schema(
    station_lat=DOUBLE, station_lng=DOUBLE, avg_tmpr_c=DOUBLE
)

# A DataFrame's file listing is fixed when it is created. If weather data is added while the job is
# running, pass a function that reads the table; it is called for every micro-batch.
WeatherSource = DataFrame | Callable[[], DataFrame]


class LiveEnrichment(StreamJob):
    """Joins incoming receipts to the weather available at processing time and adds cost, order size and promo flag."""

    inputs = (
        select_fields(
            RECEIPTS, *_SALE_SCHEMA.names, "total_cost", "discount", "items_count"
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weather: WeatherSource,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.weather = weather
        self.rules = rules
        self.table = BatchTable(spark, f"{folder}/enriched", _PRICED_RECEIPT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return placing.filter_receipts_by_year(stream, self.rules)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        weather_df = _filter_weather_by_dates(
            self.weather, DateSpans.of(batch_df, col("date_time"))
        )
        matched_df = match_weather(batch_df, weather_df, self.rules)
        self.table.write(
            matched_df.withColumn("promo_cold_drinks", promo_applies(rules=self.rules)),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per matching pair of receipt and weather reading."""
        return self.table.read()


class LiveOrderStats(StreamJob):
    """Incrementally updates daily order counts per restaurant, no matter how late a receipt arrives."""

    inputs = (
        select_fields(
            RECEIPTS,
            RESTAURANT_COLUMN,
            "receipt_id",
            "date_time",
            *LOCATION_KEY,
            "items_count",
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weather: WeatherSource,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.weather = weather
        self.rules = rules
        self.table = KeyedTable(
            spark,
            f"{folder}/stats",
            ORDER_STATS,
            RESTAURANT_DAY_KEY,
            dated_by=col("date"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return placing.filter_receipts_by_year(stream, self.rules)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = DateSpans.of(batch_df, col("date_time"))
        batch_stats_df = compute_daily_order_stats(
            batch_df, _filter_weather_by_dates(self.weather, dates), self.rules
        )
        existing_df = self.table.read(before=batch_id, dates=dates)
        previous_counts_df = existing_df.select(
            *RESTAURANT_DAY_KEY, struct(*SIZE_COLUMNS.values()).alias("so_far")
        )
        totals_df = null_safe_join(
            batch_stats_df, previous_counts_df, RESTAURANT_DAY_KEY, "left"
        ).withColumns(
            {
                name: col(name) + zeroifnull(f"so_far.{name}")
                for name in SIZE_COLUMNS.values()
            }
        )
        self.table.upsert(
            totals_df.withColumn("most_popular_order_type", largest_size_sold()),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per restaurant and date."""
        return self.table.read()


class ReceiptDeduplication(StatefulStreamJob):
    """Keeps the first occurrence of each receipt row and drops exact duplicates, no matter how late they arrive.

    Each row is looked up in Spark's state store, so processing cost scales with the size of the micro-batch.
    """

    inputs = (RECEIPTS,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/receipts", RECEIPTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
        normalized_cols = [
            col(field.name) + 0.0 if field.dataType == DOUBLE else col(field.name)
            for field in RECEIPTS
        ]
        return stream.withColumn("whole_row", struct(*normalized_cols)).dropDuplicates(
            ["whole_row"]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            consume_batch(batch_df)
        else:
            self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all distinct rows seen so far."""
        return self.table.read()


class PromotionMatches(StreamJob):
    """Joins a receipt stream to a stream of promotion-eligible weather readings, regardless of arrival order.

    Each side is stored on arrival, partitioned by week and sorted by date and grid cell. Each batch joins its
    new receipts to all readings and its new readings to earlier receipts, so every match is emitted
    exactly once. Only the dates present in the batch are read back.
    """

    inputs = (_SALE_SCHEMA, WEATHER)

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.rules = rules
        week = week_number(col("date"))
        self.sales = PartitionedTable(
            spark,
            f"{folder}/sales",
            build_schema(_SALE_SCHEMA, date=DATE),
            week,
            LOCATION_DAY_KEY,
        )
        gridded_reading_schema = build_schema(
            _READING_SCHEMA, date=DATE, lat=DOUBLE, lng=DOUBLE
        )
        self.readings = PartitionedTable(
            spark, f"{folder}/readings", gridded_reading_schema, week, LOCATION_DAY_KEY
        )
        self.matches = BatchTable(
            spark, f"{folder}/matches", build_schema(_SALE_SCHEMA, _READING_SCHEMA)
        )

    def prepare(self, receipts: DataFrame, weather: DataFrame) -> DataFrame:
        sales_df = placing.sales(receipts.dropna(subset=LOCATION_KEY), self.rules)
        promo_weather_df = placing.filter_warmer_than(
            placing.filter_weather_by_year(weather, self.rules),
            self.rules.promo_temperature,
        )
        readings_df = promo_weather_df.withColumns(
            {f"station_{axis}": col(axis) for axis in LOCATION_KEY}
        )
        return sales_df.unionByName(
            placing.snap_weather_to_grid(readings_df, self.rules),
            allowMissingColumns=True,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sale = col("avg_tmpr_c").isNull()
        date_col = col("date")
        new_sales_df = batch_df.filter(is_sale)
        new_readings_df = batch_df.filter(~is_sale)
        self.sales.write(new_sales_df, batch_id)
        self.readings.write(new_readings_df, batch_id)
        # Safe to collect: at most two rows for each day of the year.
        batch_dates = (
            batch_df.select(is_sale, week_number(date_col), date_col)
            .distinct()
            .collect()
        )

        def read_join_candidates(
            table: PartitionedTable, for_sales: bool, before: int
        ) -> DataFrame:
            week_by_date = {
                date: week
                for is_sale_date, week, date in batch_dates
                if is_sale_date == for_sales
            }
            return table.read(set(week_by_date.values()), before).filter(
                date_col.isin(list(week_by_date))
            )

        readings_df = read_join_candidates(self.readings, True, batch_id + 1)
        previous_sales_df = read_join_candidates(self.sales, False, batch_id)
        self.matches.write(
            union_by_name(
                [
                    _join_sales_to_readings(new_sales_df, readings_df),
                    _join_sales_to_readings(previous_sales_df, new_readings_df),
                ]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all matches emitted so far."""
        return self.matches.read()


def _join_sales_to_readings(sales_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    return null_safe_join(
        sales_df.select("date", *_SALE_SCHEMA.names),
        readings_df.select(*LOCATION_DAY_KEY, *_READING_SCHEMA.names),
        LOCATION_DAY_KEY,
    )


def _filter_weather_by_dates(weather: WeatherSource, dates: DateSpans) -> DataFrame:
    """Filter the weather table to the given date ranges.

    A plain stream-static join would scan and shuffle the entire table for every micro-batch.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)

    weather_df = weather() if callable(weather) else weather
    return weather_df.filter(
        dates.any(
            lambda start, end: col("wthr_date").between(
                to_yyyymmdd(start), to_yyyymmdd(end)
            )
        )
    )
