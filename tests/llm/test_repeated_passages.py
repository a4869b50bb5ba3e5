import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_prose,
    read_texts_by_id,
)
from tests.support import assert_rows_equal
from tillcast.llm import minimizers, plans
from tillcast.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tillcast.llm.repeated_passages import remove_repeated_passages


def reference_remove_passages(rows, length):
    """Yield the expected (doc_id, text, spans, kept) for each row by brute-force lookup of every byte window."""
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        data = (text or "").encode()
        for offset in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def test_removal_matches_brute_force_reference(spark, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_remove_passages(
            read_texts_by_id(corpus).items(), 50
        )
    ]
    assert_rows_equal(plans.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize("length, max_group_bytes", [(50, 1_500), (5, 10**6)])
def test_handles_boilerplate_duplicate_ids_and_split_multibyte_characters(
    spark, length, max_group_bytes
):
    boilerplate = generate_prose(25, seed=-2)
    same_id_passage = generate_prose(30, seed=-3)
    rows = [
        (i, generate_prose(6, i) + boilerplate + generate_prose(6, 1000 + i))
        for i in range(200)
    ]
    rows += [
        (300, same_id_passage + same_id_passage),
        (300, "?" + same_id_passage),
        (300, "?" + same_id_passage),
        (None, boilerplate),
        (301, None),
        (302, ""),
    ]
    rows += [
        (400, "x" * 49 + "é"),
        (401, "x" * 49 + "è"),
        (402, "x" * 49),
        (403, "y" * 25),
        (404, "y" * 25),
    ]
    result_rows = remove_repeated_passages(
        documents(spark, rows), length, max_group_bytes
    ).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_rows_equal(actual, reference_remove_passages(rows, length))
    assert all(result_rows[0][name] == name for name in CONFLICTING_COLUMN_NAMES)


def test_lcp_array_matches_common_prefix_lengths_capped_at_threshold():
    for seed in range(60):
        rng, symbols = random.Random(seed), []
        for sentinel in range(6):
            symbols += [
                *rng.choices((6, 7, 261)[: 1 + seed % 3], k=rng.randint(0, 30)),
                sentinel,
            ]
        suffix_array = build_suffix_array(np.array(symbols, np.int32), 6)
        assert suffix_array.tolist() == sorted(
            range(len(symbols)), key=lambda offset: symbols[offset:]
        )
        prefix_lengths = [
            len(os.path.commonprefix([symbols[left:], symbols[right:]]))
            for left, right in pairwise(suffix_array)
        ]
        assert (
            build_lcp_array(np.array(symbols)[suffix_array - 1], 7).tolist()
            == np.minimum([0, *prefix_lengths], 7).tolist()
        )


def test_identical_windows_share_a_group_with_small_task_buffers(monkeypatch):
    monkeypatch.setattr(minimizers, "_HELD", 60)
    texts = [
        (
            generate_prose(9, i) + generate_prose(12, -1) + generate_prose(9, i // 2)
        ).encode()
        for i in range(600)
    ]
    table = pa.table(
        {"doc_id": range(600), "variant": np.zeros(600, np.int32), "text": texts}
    )
    occurrences = pa.Table.from_batches(
        minimizers._bucket_occurrences(table.to_batches(100), length=50, buckets=3)
    )
    groups_by_window = defaultdict(list)
    for bucket in range(3):
        bucket_batches = occurrences.filter(
            occurrences["bucket"].to_numpy() == bucket
        ).to_batches(1)
        for row in pa.Table.from_batches(
            minimizers._group_shared_minimizers(bucket_batches)
        ).to_pylist():
            for offset in range(row["start"], row["start"] + row["windows"]):
                groups_by_window[texts[row["doc_id"]][offset : offset + 50]].append(
                    row["group"]
                )
    assert all(len(set(group_ids)) == 1 for group_ids in groups_by_window.values())
    assert len(groups_by_window[generate_prose(12, -1).encode()[:50]]) >= 600
