import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    apply_random_edits,
    documents,
    generate_prose,
    make_document_rows,
    run_sql,
    count_shuffles,
    write_corpus,
)
from tests.support import assert_rows_equal
from tillcast.joins import create_literal_df
from tillcast.llm import near_duplicates, plans
from tillcast.llm.components import find_connected_components
from tillcast.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillcast.llm.statements import NEAR_DUPLICATES_SQL
from tillcast.llm.texts import Texts


def test_groups_match_all_pairs_comparison(spark, corpus):
    assert_rows_equal(
        plans.near_duplicates(spark, corpus), run_sql(NEAR_DUPLICATES_SQL, corpus)
    )


def test_no_edges_are_lost_when_near_threshold_group_spans_many_blocks(spark, tmp_path):
    base_text = generate_prose(120, seed=1)
    words = [f"w{i}" for i in range(400)]
    cluster = [
        apply_random_edits(base_text, edits=2 + i % 3, seed=i) for i in range(150)
    ]
    chain = [" ".join(words[start : start + 93]) for start in range(0, 300, 10)]
    nearby_cluster = [
        apply_random_edits(apply_random_edits(base_text, 7, seed=-1), 1, seed=i)
        for i in range(30)
    ]
    texts = [*cluster, *chain, *nearby_cluster, *[cluster[0]] * 100]
    random.Random(0).shuffle(texts)
    tables_dir = write_corpus(tmp_path, make_document_rows(texts))
    minhash = TensoredMinHash(shingle_words=4, block_shingles=4_000)
    expected = run_sql(NEAR_DUPLICATES_SQL, tables_dir)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    assert_rows_equal(
        find_near_duplicate_groups(plans.read_documents(spark, tables_dir), minhash),
        expected,
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(200, seed=1)
    expected_rows = [
        (2, text),
        (None, text),
        (5, None),
        (6, ""),
        (7, generate_prose(200, seed=2)),
    ]
    docs = documents(
        spark,
        [
            (9, apply_random_edits(text, 1, seed=1)),
            (2, text),
            (4, text.replace("k", "K")),
            *expected_rows,
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), documents(spark, expected_rows).collect()
    )


def test_deduplicates_without_shuffle_when_retained_ids_are_unique(spark):
    text = generate_prose(200, seed=1)
    expected_rows = [
        (2, text),
        (None, text),
        (5, None),
        (7, generate_prose(200, seed=2)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                (9, apply_random_edits(text, 1, seed=1)),
                (4, text),
                (4, text),
                *expected_rows,
            ],
        )
    )
    assert count_shuffles(deduplicated_df) == 0
    assert_rows_equal(deduplicated_df, documents(spark, expected_rows).collect())


def test_lsh_collision_rate_matches_theoretical_rate():
    minhash = TensoredMinHash(shingle_words=1)
    num_pairs = 1500
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 28))
        for pair in range(num_pairs)
        for start in (0, 12)
    ]
    sketches = near_duplicates._compute_sketches(Texts.of(pa.array(texts)), minhash)
    half_keys = sketches.field("halves").values.to_numpy().reshape(num_pairs, 2, 2, -1)
    collisions = (half_keys[:, 0] == half_keys[:, 1]).any(axis=2).all(axis=1)
    assert 1 - collisions.mean() == pytest.approx(minhash.miss_rate(16 / 40), abs=0.04)


def test_connected_components_label_chains_and_stars_with_min_node_id(spark):
    chain_nodes = random.Random(0).sample(range(10, 70), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((500, leaf) for leaf in range(100, 130)),
    ]
    components = find_connected_components(
        create_literal_df(spark, edges, "node long, other long"), links_per_task=25
    )
    assert dict(components.collect()) == dict.fromkeys(chain_nodes, 10) | dict.fromkeys(
        [500, *range(100, 130)], 100
    )
