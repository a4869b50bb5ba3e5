"""Apply late-arriving corrections to receipts and their derived statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    floor,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.functions.dates import month_start
from tillcast.functions.numbers import total
from tillcast.functions.orders import net_cost
from tillcast.joins import null_safe_join, union_by_name
from tillcast.key_filters import (
    build_bloom_filter,
    flag_by_filter,
    build_duplicate_key_filter,
    split_by_filter,
)
from tillcast.operators.order_stats import compute_daily_order_stats
from tillcast.operators.placing import with_receipt_date
from tillcast.operators.receipt_quality import get_latest_versions, sale_hash
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    BOOLEAN,
    INT,
    LONG,
    ORDER_STATS,
    RECEIPT_CORRECTIONS,
    RECEIPTS,
    RESTAURANT_DAY_KEY,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillcast.sources.date_spans import DateSpans
from tillcast.sources.workspace import materialize

# A stored receipt with its last applied correction, if any, and whether its id exists in the original receipts.
RECEIPT_STATES = build_schema(RECEIPT_CORRECTIONS, in_original=BOOLEAN)
RECEIPT_VERSIONS = build_schema(
    RECEIPTS,
    version=INT,
    change_id=LONG,
    voided=BOOLEAN,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)


def get_unkeyed_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections that cannot be applied because their ``id`` is null."""
    return corrections.filter(col("id").isNull()).distinct()


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per ``id`` by ``changed_at``, breaking ties by highest ``change_id``."""
    latest = max_by(
        struct("voided", *RECEIPTS.names), struct("changed_at", "change_id")
    )
    return (
        corrections.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(latest.alias("change"))
        .select("change.*")
    )


def corrected_receipts(receipts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction per ``id``, replacing all rows with that ``id`` or deleting them if voided.

    The operation is idempotent and does not depend on the order of the corrections.
    """
    return _get_uncorrected_receipts(receipts, corrections).unionByName(
        _get_replacement_rows(corrections)
    )


def split_by_corrections(
    rows: DataFrame, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by Bloom filter into those whose ``id`` (including null) may match a correction, and the rest."""
    return split_by_filter(
        rows, _id_hash(), build_bloom_filter(corrections, _id_hash())
    )


def split_conflict_candidates(
    receipts: DataFrame, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split receipts into those that a correction or another version of the same sale may supersede, and the rest.

    The small candidate set is materialized. The rest cannot change and are neither materialized nor shuffled.
    """
    receipts = receipts.select(*RECEIPTS.names)
    changed_filter = build_bloom_filter(
        corrections.filter(col("id").isNotNull()), _id_hash()
    )
    duplicate_filter = materialize(
        build_duplicate_key_filter(union_by_name([receipts, corrections]), sale_hash()),
        "repeated-sales",
    )
    flagged = flag_by_filter(
        flag_by_filter(receipts, _id_hash(), changed_filter, "changed"),
        sale_hash(),
        duplicate_filter,
        "repeated",
    )
    is_candidate = col("changed") | col("repeated")
    candidates, unaffected = (
        flagged.filter(condition).select(*RECEIPTS.names)
        for condition in (is_candidate, ~is_candidate)
    )
    return materialize(candidates, "contested-receipts"), unaffected


def merge_receipt_states(states: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge new ``corrections`` into ``states`` and return the updated ``RECEIPT_STATES`` rows.

    Voids are kept as tombstones so a late, older change cannot restore a receipt. Unkeyed corrections are also kept.
    """
    changes = corrections.withColumn("in_original", lit(False))
    changed_ids = _get_changed_ids(corrections)
    columns = RECEIPT_CORRECTIONS.names
    candidates = null_safe_join(states, changed_ids, ["id"], "semi").unionByName(
        changes.filter(col("id").isNotNull())
    )
    latest = max_by(struct(*columns), struct("changed_at", "change_id")).alias("latest")
    latest_states = candidates.groupBy("id").agg(
        latest, bool_or("in_original").alias("in_original")
    )
    new_unkeyed = get_unkeyed_corrections(changes).join(
        states.filter(col("id").isNull()), "change_id", "anti"
    )
    unchanged = null_safe_join(states, changed_ids, ["id"], "anti")
    return union_by_name(
        [unchanged, latest_states.select("latest.*", "in_original"), new_unkeyed]
    )


def to_original_versions(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipt rows and return each as version 0 with an unbounded validity period."""
    row_hash = xxhash64(*RECEIPTS.names)
    possible_duplicates, unique_rows = split_by_filter(
        receipts, row_hash, build_duplicate_key_filter(receipts, row_hash)
    )
    deduplicated = unique_rows.union(possible_duplicates.distinct())
    return deduplicated.withColumns({"version": lit(0), "voided": lit(False)}).to(
        RECEIPT_VERSIONS
    )


def extended_history(versions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``corrections`` to the ``RECEIPT_VERSIONS`` history (SCD Type 2), ignoring duplicates and null ids.

    Each id's changes are versioned from 1 in ``changed_at`` order. A version is valid until the next one starts.
    """
    is_original = col("version") == 0
    incoming = corrections.filter(col("id").isNotNull()).withColumnRenamed(
        "changed_at", "valid_from"
    )
    changes = (
        versions.filter(~is_original)
        .select(*incoming.columns)
        .union(incoming)
        .distinct()
    )
    version_window = Window.partitionBy("id").orderBy("valid_from", "change_id")
    version_columns = {
        "version": row_number().over(version_window),
        "valid_to": lead("valid_from").over(version_window),
    }
    first_changes = changes.groupBy("id").agg(F.min("valid_from").alias("valid_to"))
    originals = null_safe_join(
        versions.filter(is_original).drop("valid_to"), first_changes, ["id"], "left"
    )
    return union_by_name([originals, changes.withColumns(version_columns)])


def corrected_days(receipts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct restaurant and date keys across all versions of the corrected receipts."""
    before = null_safe_join(
        with_receipt_date(receipts), _get_changed_ids(corrections), ["id"], "semi"
    )
    after = with_receipt_date(corrections)
    return (
        before.select(*RESTAURANT_DAY_KEY)
        .unionByName(after.select(*RESTAURANT_DAY_KEY))
        .dropna()
        .distinct()
    )


def compute_order_stat_changes(
    stats: DataFrame,
    days: DataFrame,
    receipts: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the change set that reconciles ``stats`` with ``receipts`` for the given restaurant ``days``.

    Only those days are recomputed. ``change_type`` is ``insert``, ``update`` or ``delete``, and the other
    columns hold the new values, which are null for a delete.
    """
    sale_time = col("date_time")
    date_spans = DateSpans.of(days, col("date"))
    receipts_in_range = receipts.filter(
        date_spans.any(
            lambda first, last: (sale_time >= first) & (sale_time < date_add(last, 1))
        )
    )
    recomputed = compute_daily_order_stats(
        null_safe_join(
            with_receipt_date(receipts_in_range), days, RESTAURANT_DAY_KEY, "semi"
        ),
        weather,
        rules,
    )
    values = struct(
        *(name for name in ORDER_STATS.names if name not in RESTAURANT_DAY_KEY)
    )
    old = null_safe_join(stats, days, RESTAURANT_DAY_KEY, "semi").select(
        *RESTAURANT_DAY_KEY, values.alias("old")
    )
    new = recomputed.select(*RESTAURANT_DAY_KEY, values.alias("new"))
    changed = old.join(new, list(RESTAURANT_DAY_KEY), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return changed.select(
        *RESTAURANT_DAY_KEY, change_type.alias("change_type"), "new.*"
    )


def compute_revenue_restatement(
    receipts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Reconcile exported net revenue with final net revenue for each country and month.

    Corrections are applied first, then sales are deduplicated by receipt number. ``correction_effect`` and
    ``repeat_effect`` sum to the total difference. Receipts are rounded to cents so that these small
    differences between large sums are exact. A null country or month forms its own group.
    """
    candidates, unaffected = split_conflict_candidates(receipts, corrections)
    corrected_candidates = materialize(
        corrected_receipts(candidates, corrections), "corrected-receipts"
    )
    indicator = lit(1)
    stage_rows = [
        unaffected.withColumns(
            {"exported": indicator, "corrected": indicator, "final": indicator}
        ),
        candidates.withColumn("exported", indicator),
        corrected_candidates.withColumn("corrected", indicator),
        get_latest_versions(corrected_candidates).withColumn("final", indicator),
    ]
    cents = floor(zeroifnull(net_cost()) * 100 + 0.5).cast("double")
    exported, corrected, final = (
        total(cents * col(stage)) for stage in ("exported", "corrected", "final")
    )
    amounts = {
        "exported_revenue": exported,
        "correction_effect": corrected - exported,
        "repeat_effect": final - corrected,
        "final_revenue": final,
    }
    by_month = union_by_name(stage_rows).groupBy(
        "country", month_start(col("date_time")).alias("month_start")
    )
    return by_month.agg(
        total("exported").alias("exported_rows"),
        total("final").alias("final_rows"),
        *((amount / 100).alias(name) for name, amount in amounts.items()),
    )


def _get_uncorrected_receipts(receipts: DataFrame, corrections: DataFrame) -> DataFrame:
    return null_safe_join(
        receipts.select(*RECEIPTS.names), _get_changed_ids(corrections), ["id"], "anti"
    )


def _get_replacement_rows(corrections: DataFrame) -> DataFrame:
    return get_latest_corrections(corrections).filter(~col("voided")).drop("voided")


def _get_changed_ids(corrections: DataFrame) -> DataFrame:
    return corrections.filter(col("id").isNotNull()).select("id").distinct()


def _id_hash() -> Column:
    return xxhash64(col("id").cast(LONG))
