import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, read_texts_by_id
from tillcast.llm import plans
from tillcast.llm.sharding import (
    assign_reducers,
    sample_contingency_row,
    shard_rows,
    shard_table,
    write_shards,
)
from tillcast.session import session_settings


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_assigns_each_document_a_unique_shard_slot(spark, corpus):
    rows = plans.shuffled_shards(spark, corpus).collect()
    texts = read_texts_by_id(corpus)
    assert_balanced_and_contiguous(rows, 24)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected


def test_shard_assignment_is_independent_of_input_partitioning(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3001, numPartitions=5).write.parquet(path)
    sharded_df = shard_table(spark, path, 4, receivers=20)
    baseline_rows = sorted(sharded_df.collect())
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            sorted(shard_table(spark, path, 4, receivers=20).collect()) == baseline_rows
        )
    assert_balanced_and_contiguous(baseline_rows, 4)
    assert np.abs(np.corrcoef(np.array(baseline_rows).T)[0, 1:]).max() < 0.08
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=0")).count() == 751


def test_sharding_preserves_duplicates_nulls_and_extra_columns(spark):
    docs_df = documents(spark, [(None, None)] * 7 + [(1, "a")] * 3).withColumnRenamed(
        "n_chars", "SHARD"
    )
    rows = shard_rows(docs_df, 24).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert Counter(row.doc_id for row in rows) == {None: 7, 1: 3}
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def test_reducer_assignments_are_uniformly_distributed():
    assignment_counts = Counter(
        tuple(assign_reducers(np.arange(5), 5, 3, seed)) for seed in range(1500)
    )
    assert len(assignment_counts) == 30
    # The 99.9th percentile of chi-squared with 29 degrees of freedom.
    assert sum((count - 50) ** 2 / 50 for count in assignment_counts.values()) < 58.3


def test_contingency_table_has_exact_marginals_and_expected_variance_for_billions_of_rows():
    sizes = np.array([900_000_000, 1_200_000_000, 600_000_000])
    matrix = np.array(
        [
            sample_contingency_row(sizes, sizes, partition, seed=1)
            for partition in range(3)
        ]
    )
    assert matrix.sum(axis=0).tolist() == matrix.sum(axis=1).tolist() == sizes.tolist()
    partition_sizes = np.array([10_000, 4_000_000_000 - 10_000])
    reducer_sizes = np.array([1_000_000_000, 3_000_000_000])
    samples = [
        sample_contingency_row(partition_sizes, reducer_sizes, 0, seed)[0]
        for seed in range(600)
    ]
    assert np.mean(samples) == pytest.approx(2500, abs=6)
    assert np.var(samples) == pytest.approx(1875, rel=0.2)
