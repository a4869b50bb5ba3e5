import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_prose, read_texts_by_id, token_ids
from tillcast.llm import packing, plans
from tillcast.llm.packing import (
    PackingConfig,
    karmarkar_karp_partition,
    assign_to_windows,
    pack_documents,
)
from tillcast.llm.tokenizing import Vocabulary

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def test_packs_every_token_exactly_once_with_high_fill_rate(spark, corpus):
    pieces = plans.packed_pieces(spark, corpus).collect()
    tokens_by_doc = {
        doc_id: np.array(token_ids(WORD_LEVEL_TOKENIZER, text) + [2], "<u4")
        for doc_id, text in read_texts_by_id(corpus).items()
    }
    doc_offsets, window_lengths = Counter(), Counter()
    for piece in sorted(pieces):
        doc_tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(doc_tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            doc_tokens[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == window_lengths[piece.sequence_id]
        window_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(window_lengths.values()) <= 4096
    assert sum(window_lengths.values()) / (4096 * len(window_lengths)) > 0.97


def test_packs_null_and_duplicate_rows_and_pads_windows(spark):
    rows = [(None, "no id"), (1, None), *[(2, generate_prose(3, seed=1))] * 20]
    windows = pack_documents(
        documents(spark, rows),
        Vocabulary(spark, WORD_LEVEL_TOKENIZER),
        PackingConfig(32, 2, pad_id=9),
    ).collect()
    doc_counts = Counter(
        piece.doc_id
        for window in windows
        for piece in window.pieces
        if piece.start == 0
    )
    assert doc_counts == {None: 1, 1: 1, 2: 20}
    for window in windows:
        num_tokens = sum(piece.length for piece in window.pieces)
        assert np.frombuffer(window.ids, "<u4")[num_tokens:].tolist() == [9] * (
            32 - num_tokens
        )


@pytest.mark.parametrize(
    ("partitions", "is_moved"), [(1, True), (6, False), (40, True)]
)
def test_rebalances_only_when_partitions_are_too_few_or_too_small(
    spark, monkeypatch, partitions, is_moved
):
    monkeypatch.setattr(packing, "ENCODING_BYTES", 1_000)
    docs = spark.range(0, 100, numPartitions=partitions).selectExpr(
        "id AS doc_id", "repeat('a', 100) AS text"
    )
    assert (packing._rebalance_if_needed(docs) is not docs) == is_moved


@pytest.mark.parametrize("count", [1, 2, 5, 40, 90])
def test_karmarkar_karp_matches_reference_implementation(count):
    lengths = random.Random(count).sample(range(1, 10**9), 70)
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(
            sorted(
                left_sum + right_sum
                for left_sum, right_sum in zip(left, reversed(right))
            )
        )
    subsets = karmarkar_karp_partition(lengths, count)
    assert sorted(load for load, _ in subsets) == [
        load for load in partitions[0] if load
    ]
    assert all(load == sum(lengths[i] for i in indices) for load, indices in subsets)


def test_window_count_increases_until_all_pieces_fit():
    assert [load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert len(assign_to_windows([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(assign_to_windows([8, 7, 6, 5, 4], capacity=15)) == 3


def test_documents_are_split_only_to_avoid_wasted_capacity():
    pieces, windows = packing._plan_windows(
        np.array([60, 40, 70, 30, 200] * 20), PackingConfig(100, 2)
    )
    assert (len(pieces), len(windows)) == (120, 80)
    assert len(packing._plan_windows(np.full(200, 51), PackingConfig(100, 2))[1]) <= 105
