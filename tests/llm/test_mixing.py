import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    count_shuffles,
    read_texts_by_id,
)
from tillcast.llm import plans
from tillcast.llm.columns import word_count
from tillcast.llm.mixing import MixConfig, mix_documents, plan_copies
from tillcast.session import session_settings


def test_source_shortfall_is_redistributed():
    config = MixConfig({"big": 1, "middle": 2, "small": 3, None: 1, "absent": 5})
    targets = config.targets(
        {"big": 840, "middle": 150, "small": 10, None: 0, "unweighted": 0}
    )
    assert targets == {"big": 520, "middle": 450, "small": 30, None: 0, "unweighted": 0}


def test_source_weights_are_assigned_in_code_point_order(spark, corpus):
    docs = plans.read_documents(spark, corpus)
    texts = read_texts_by_id(corpus)
    rows = (
        plans.source_mix(spark, corpus)
        .join(docs.select("doc_id", "source"), "doc_id")
        .collect()
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = MixConfig({"Z": 1, "a": 2, "b": 3, None: 1}).targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        assert row.taken <= 3 * row.size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_exponentially_tilted_rates_meet_targets_and_preserve_language_distribution(
    spark,
):
    rng = random.Random(0)
    english_share = {"web": 0.8, "books": 0.3, "rare": 0.5, "banned": 0.5}
    sources = ["web"] * 6000 + ["books"] * 2500 + ["rare"] * 100 + ["banned"] * 100
    rows = [
        (
            doc_id,
            None,
            "en" if rng.random() < english_share[source] else None,
            source,
            rng.randint(0, 900),
        )
        for doc_id, source in enumerate(sources)
    ]
    config = MixConfig({"web": 1, "books": 1, "rare": 1}, hold=["lang"])
    plan = (
        plan_copies(documents(spark, rows), col("n_chars"), config)
        .toArrow()
        .to_pandas()
        .fillna({"lang": "none"})
    )
    plan["taken"] = plan["size"] * plan.copies
    by_source = plan.groupby("source")
    by_language = plan.groupby("lang")
    assert by_source.taken.sum().to_dict() == pytest.approx(
        by_source.target.first().to_dict(), rel=1e-3
    )
    assert by_language.taken.sum().to_dict() == pytest.approx(
        by_language["size"].sum().to_dict(), rel=0.05
    )
    rates = plan.groupby(["source", "lang"]).rate.first()
    assert rates["web", "en"] / rates["web", "none"] == pytest.approx(
        rates["books", "en"] / rates["books", "none"]
    )
    assert rates["web", "en"] > 1.3 * rates["web", "none"]
    assert set(rates["rare"]) == {3} and set(rates["banned"]) == {0}
    assert ((plan.copies - plan.rate).abs() < 1).all()

    reversed_input_counts = (
        mix_documents(documents(spark, rows[::-1]), col("n_chars"), config)
        .groupBy("doc_id")
        .count()
    )
    assert dict(reversed_input_counts.collect()) == {
        doc_id: copies for doc_id, copies in zip(plan.doc_id, plan.copies) if copies
    }


def test_source_targets_override_language_constraint_and_edge_case_rows_are_copied_intact(
    spark,
):
    rows = (
        [(1, "a", "en", "web", 10)] * 6
        + [(None, None, None, None, 10)] * 2
        + [(3, "c", "en", "other", None)]
    )
    config = MixConfig({"web": 1, None: 1}, hold=["lang"])
    mixed_rows = mix_documents(documents(spark, rows), col("n_chars"), config).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 4, None: 4}
    assert all(
        row[name] == name for row in mixed_rows for name in CONFLICTING_COLUMN_NAMES
    )


def test_mixing_does_not_shuffle_documents(spark, corpus):
    mixed_df = mix_documents(
        plans.read_documents(spark, corpus),
        word_count(),
        MixConfig({"a": 1, "b": 2, "Z": 1, None: 1}),
    )
    assert count_shuffles(mixed_df) == 0


def test_skewed_key_is_spread_across_partitions_and_meets_target(spark):
    is_duplicate = col("id") % 2 == 0
    docs = spark.range(0, 24_000, numPartitions=24).select(
        when(~is_duplicate, col("id")).alias("doc_id"),
        when(is_duplicate, "mirror").otherwise("web").alias("source"),
        when(is_duplicate, 40).otherwise(col("id") % 97).alias("words"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_df = plan_copies(docs, col("words"), MixConfig({"mirror": 1, "web": 2}))
        plan = plan_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert len(plan) == 24_000 and plan.task.value_counts().max() < 6_000
    assert ((plan.copies - plan.rate).abs() < 1).all()
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby("source")
    abs_error = (by_source.taken.sum() - by_source.target.first()).abs()
    assert abs_error["mirror"] <= 40 / 2 and abs_error["web"] <= 96 / 2
