"""Shared fixtures for corpus table directories."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_document_rows,
    read_texts_by_id,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, sample_tables) -> str:
    """Write a corpus of edge-case and realistic texts with exact duplicates, near-duplicates and shared passages."""
    texts = list(read_texts_by_id(sample_tables).values())[:150]
    duplicates = [
        apply_random_edits(text, edits=i % 9, seed=i)
        for i, text in enumerate(texts[:40])
    ]
    spliced = [texts[i][:301] + texts[i + 1][77:] for i in range(50, 60)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_document_rows(
            [*EDGE_CASE_TEXTS, *texts, *duplicates, *spliced, *EDGE_CASE_TEXTS]
        ),
    )
