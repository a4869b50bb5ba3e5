"""Physical plan properties that jobs need in order to scale to large and skewed data."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
    write_part_files,
)
from tillcast import key_filters
from tillcast.jobs.maintenance import ReceiptHistory
from tillcast.joins import broadcast_if_small, null_safe_join, salted_join
from tillcast.operators import corrections
from tillcast.operators.enrichment import enrich_receipts, match_weather
from tillcast.operators.match_audit import find_dropped_receipts, compute_match_rates
from tillcast.operators.order_stats import compute_daily_order_stats
from tillcast.operators.receipt_quality import get_latest_versions
from tillcast.operators.receipt_repair import repair_positions
from tillcast.operators.weather_series import last_known_weather
from tillcast.ordering import with_preceding_max
from tillcast.rules import Rules
from tillcast.schemas import INT, RECEIPT_CORRECTIONS, RECEIPTS, WEATHER, build_schema
from tillcast.session import session_settings
from tillcast.sources.file_streams import Inbox, watch_parquet
from tillcast.sources.tables import ensure_parallelism, read_tables
from tillcast.streaming.receipts import LiveEnrichment

NUM_ROWS = 24_000


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that Spark plans a few thousand rows as it would plan terabytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> tuple[str, DataFrame]:
    """Return a receipts path and matching weather. A third of the receipts share one restaurant and date."""
    rng = Random(6)
    location_ids = [
        0 if i % 3 == 0 else rng.randrange(1, 2000) for i in range(NUM_ROWS)
    ]
    receipts = [
        make_receipt(
            id=rng.getrandbits(60),
            receipt_id=rng.randbytes(30).hex(),
            restaurant_franchise_id=f"R{location_id}",
        )
        | {"lat": location_id / 100}
        for location_id in location_ids
    ]
    receipts_path = write_part_files(
        tmp_path_factory.mktemp("skewed"),
        RECEIPTS,
        [receipts[start::16] for start in range(16)],
    )
    return receipts_path, make_df(
        spark,
        WEATHER,
        [make_reading(lat=location_id / 100) for location_id in range(2000)],
    )


@pytest.fixture(scope="module")
def nearly_clean(spark, tmp_path_factory) -> tuple[DataFrame, DataFrame]:
    """Return 1,000 receipts plus duplicates of the first ten, and a correction that voids a non-duplicated one."""
    receipts = [make_receipt(id=i, receipt_id=f"T{i}") for i in range(1000)]
    receipts_path = write_part_files(
        tmp_path_factory.mktemp("nearly-clean"), RECEIPTS, [receipts, receipts[:10]]
    )
    void_correction = {
        "change_id": 1,
        "changed_at": parse_ts("2022-07-05"),
        "voided": True,
        "id": 500,
    }
    return spark.read.parquet(receipts_path), make_df(
        spark, RECEIPT_CORRECTIONS, [void_correction]
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        enrich_receipts,
        match_weather,
        last_known_weather,
        lambda receipts, weather: find_dropped_receipts(
            receipts, weather, Rules(min_temperature=40)
        ),
        lambda receipts, _: repair_positions(receipts),
    ],
    ids=["enrich", "match", "last_known", "dropped", "repair"],
)
def test_hot_key_is_distributed_across_partitions(spark, skewed, as_if_large, operator):
    receipts_path, weather = skewed
    partition_ids = (
        operator(spark.read.parquet(receipts_path), weather)
        .withColumn("task", spark_partition_id())
        .toPandas()["task"]
    )
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


def test_salted_join_handles_skew_without_aqe(spark, skewed, as_if_large):
    receipts_path, weather = skewed
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched = last_known_weather(
            spark.read.parquet(receipts_path), weather
        ).withColumn("task", spark_partition_id())
        matched_pdf = matched.toPandas()
    assert matched_pdf["avg_tmpr_c"].count() == len(matched_pdf) == NUM_ROWS
    assert matched_pdf["task"].value_counts().max() < NUM_ROWS / 7


def test_salted_join_distributes_identical_rows(spark, as_if_large):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    skewed_df = spark.range(0, NUM_ROWS, numPartitions=64).select(join_key.alias("id"))
    lookup_df = spark.range(NUM_ROWS)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            salted_join(skewed_df, lookup_df, ["id"])
            .withColumn("task", spark_partition_id())
            .toPandas()["task"]
        )
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 6


def test_hot_key_is_distributed_within_micro_batch(
    spark, tmp_path, skewed, as_if_large
):
    receipts_path, weather = skewed
    job = LiveEnrichment(spark, str(tmp_path), weather)
    job.run(watch_parquet(spark, Inbox(receipts_path, files_per_batch=None), RECEIPTS))
    rows_per_task = [
        count for _, count in job.result().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == NUM_ROWS
    assert max(rows_per_task) < NUM_ROWS / 10


def test_enrichment_shuffles_full_rows_once_without_python_udfs(
    spark, awkward_tables, as_if_large, capsys
):
    plan = get_query_plan(
        enrich_receipts(*read_tables(spark, awkward_tables, "receipts", "weather")),
        capsys,
    )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum("franchise_name" in node for node in shuffles) == 1
    assert "Python" not in plan and "Broadcast" not in plan


def test_enrichment_scans_and_joins_weather_once(
    spark, awkward_tables, as_if_large, capsys
):
    plan_nodes = get_query_plan(
        enrich_receipts(*read_tables(spark, awkward_tables, "receipts", "weather")),
        capsys,
    ).split("\n\n")
    assert (
        sum(") Scan parquet" in node and "wthr_date" in node for node in plan_nodes)
        == 1
    )
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert len(shuffles) == 6
    assert not any("most_popular_order_type" in node for node in shuffles)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_tables, capsys):
    plan = get_query_plan(
        compute_daily_order_stats(
            *read_tables(spark, awkward_tables, "receipts", "weather")
        ),
        capsys,
    )
    assert "LessThan(date_time,2023-01-01" in plan
    assert "LessThanOrEqual(wthr_date,20221231)" in plan
    assert "GreaterThan(avg_tmpr_c,0.0)" in plan
    assert "total_cost" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(spark, capsys, limit, join):
    lookup_df = broadcast_if_small(spark.range(100), lit(8), limit)
    assert join in get_query_plan(
        null_safe_join(spark.range(1000), lookup_df, ["id"]), capsys
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_preceding_max_spans_range_partitions(spark, as_if_large):
    rng = Random(7)
    values = [
        None,
        5,
        *(rng.choice([None, rng.randrange(position)]) for position in range(1, 400)),
    ]
    df = make_df(spark, build_schema(position=INT, value=INT), enumerate(values))
    non_null_prefixes = [
        [value for value in values[:position] if value is not None]
        for position in range(len(values))
    ]
    expected = [
        (position, values[position], max(prefix, default=None))
        for position, prefix in enumerate(non_null_prefixes)
    ]
    assert_rows_equal(
        with_preceding_max(df, ["position"], col("value"), "highest"), expected
    )


@pytest.mark.parametrize(
    ("words", "most_passed"), [(1, 2000), (64, 400), (key_filters.WORDS, 200)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(key_filters, "WORDS", words)
    bloom_filter = key_filters.build_bloom_filter(spark.range(200), xxhash64("id"))
    splits = key_filters.split_by_filter(
        spark.range(2000), xxhash64("id"), bloom_filter
    )
    passed_ids, rejected_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(passed_ids + rejected_ids) == list(range(2000))
    assert set(range(200)) <= set(passed_ids) and len(passed_ids) <= most_passed


def test_history_recomputes_only_corrected_receipts(
    spark, tmp_path, nearly_clean, monkeypatch
):
    receipts, changes = nearly_clean
    original_extended_history = corrections.extended_history
    recomputed_counts = []

    def spy_extended_history(versions: DataFrame, new_changes: DataFrame) -> DataFrame:
        recomputed_counts.append(versions.count())
        return original_extended_history(versions, new_changes)

    monkeypatch.setattr(corrections, "extended_history", spy_extended_history)
    history = ReceiptHistory(spark, str(tmp_path), buckets=2)
    history.start_from(receipts)
    history.record(changes)
    assert recomputed_counts == [1]
    assert_rows_equal(
        history.read().select("id", "version"),
        [*((i, 0) for i in range(1000)), (500, 1)],
    )


def test_restatement_materializes_only_corrected_and_duplicate_receipts(
    nearly_clean, monkeypatch
):
    original_materialize = corrections.materialize
    materialized_dfs = []

    def spy_materialize(df: DataFrame, purpose: str) -> DataFrame:
        materialized_dfs.append(original_materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(corrections, "materialize", spy_materialize)
    restated = corrections.compute_revenue_restatement(*nearly_clean)
    assert_rows_equal(
        restated.drop("country", "month_start"),
        [(1010, 999, 18180.0, -18.0, -180.0, 17982.0)],
    )
    assert max(df.count() for df in materialized_dfs) == 21


def test_match_rate_partition_count_scales_with_grid_cell_count(
    spark, skewed, monkeypatch, capsys
):
    receipts_path, weather = skewed
    monkeypatch.setattr("tillcast.joins.GROUPS_PER_TASK", 2000)
    rates = compute_match_rates(spark.read.parquet(receipts_path), weather)
    repartition_match = re.search(
        r"hashpartitioning\(decimals#\d+, date.*, (\d+)\), REPARTITION_BY_NUM",
        get_query_plan(rates, capsys),
    )
    assert int(repartition_match[1]) >= 4 * (NUM_ROWS + weather.count()) / 2000
    assert_rows_equal(
        rates.where("decimals > 1"),
        [(decimals, NUM_ROWS, NUM_ROWS, 0, NUM_ROWS, 1.0) for decimals in (2, 3, 4)],
    )


def test_get_latest_versions_shuffles_only_duplicate_receipts(nearly_clean, capsys):
    latest = get_latest_versions(nearly_clean[0])
    assert sorted(row.copies for row in latest.collect()) == [1] * 990 + [2] * 10
    plan = get_query_plan(latest, capsys)
    (stage_id,) = re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput.*receipt_id", plan)
    assert (
        float(
            re.search(rf"ShuffleQueryStage \({stage_id}\).*rowCount=([^)]+)", plan)[1]
        )
        <= 20
    )
