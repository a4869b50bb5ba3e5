from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import array, col, concat, lit, spark_partition_id

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tillcast.llm.id_order import partition_as_ring, lead_in_ring
from tillcast.llm.syncmers import SyncmerConfig, compare_revisions, with_fingerprints
from tillcast.session import session_settings


def reference_fingerprint(text, k=28, s=4):
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(xxhash.xxh64_digest(data[offset : offset + s], 42), signed=True)
        for offset in range(len(data))
    ]
    windows = (
        smer_hashes[offset : offset + k - s + 1] for offset in range(len(data) - k + 1)
    )
    syncmer_offsets = [
        offset
        for offset, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    anchors = [
        *((offset, data[offset : offset + k]) for offset in syncmer_offsets),
        (len(data), data),
    ]
    return [
        offset << 32 | xxhash.xxh64_intdigest(content, 42) % 2**32
        for offset, content in anchors
    ]


@pytest.mark.parametrize("k, s", [(28, 4), (5, 3)])
def test_full_and_incremental_fingerprints_match_closed_syncmer_reference(spark, k, s):
    text, config = generate_prose(60, seed=1), SyncmerConfig(k, s)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *((text[:offset], text[: offset + 2]) for offset in range(30)),
    ]
    pairs += [
        (text, text),
        (text, text[:200]),
        (text, text[:200] + "?" + text[200:]),
        (text, None),
    ]
    revision = array(*(lit(revision) for _, revision in pairs))[
        col("doc_id").cast("int")
    ]
    ring_df = partition_as_ring(
        documents(spark, enumerate(text for text, _ in pairs))
    ).withColumn("revision", revision)
    for row, (text, revision) in zip(
        sorted(compare_revisions(ring_df, config).collect()), pairs, strict=True
    ):
        assert row.fingerprint == reference_fingerprint(text, k, s)
        assert row.revision_fingerprint == reference_fingerprint(revision, k, s)


def test_fingerprinting_preserves_duplicates_nulls_and_extra_columns(spark):
    rows = with_fingerprints(
        documents(
            spark,
            [(None, None), (1, generate_prose(40, 1)), (1, generate_prose(40, 2))] * 2,
        )
    ).collect()
    assert len(rows) == 6
    assert all(row.fingerprint == reference_fingerprint(row.text) for row in rows)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs_df = spark.range(0, 640, numPartitions=32).select(
        lit(1).alias("doc_id"), lit(generate_prose(9, 1)).alias("text")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            with_fingerprints(docs_df)
            .select(spark_partition_id().alias("task"), "fingerprint")
            .collect()
        )
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(generate_prose(9, 1))
    ] * 640
    assert max(Counter(row.task for row in rows).values()) < 640 / 3


def test_similarity_detects_shifted_text_without_python_udfs(spark):
    ring_df = partition_as_ring(
        documents(
            spark,
            [
                (1, generate_prose(300, 1)),
                (2, generate_prose(300, 1)),
                (3, generate_prose(300, 2)),
                (4, None),
                (5, ""),
            ],
        )
    )
    similarity_df = compare_revisions(
        ring_df.withColumn("revision", concat(lit("A new opening. "), "text"))
    )
    rows_by_id = {row.doc_id: row for row in similarity_df.collect()}
    assert [rows_by_id[doc_id].near_next for doc_id in range(1, 6)] == [1, 0, 0, 1, 0]
    assert all(0.95 < rows_by_id[doc_id].near_revision < 1 for doc_id in (1, 2, 3))
    plan = (
        similarity_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[2]
    )
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_ring_follows_id_order_across_partitions_with_null_duplicate_and_large_ids(
    spark,
):
    rows = [
        (None, "n"),
        (-4, "a"),
        (7, "b"),
        (7, "c"),
        (7, "c"),
        *((2**60 + 99 * n, f"t{n}") for n in range(40)),
    ]
    ring_df = (
        partition_as_ring(documents(spark, rows[::-1]))
        .withColumn("next", lead_in_ring("text"))
        .filter("NOT guest")
    )
    texts = [text for _, text in rows]
    assert sorted(map(tuple, ring_df.select("text", "next").collect())) == sorted(
        zip(texts, texts[1:] + texts[:1])
    )
