import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tillcast.joins import create_literal_df
from tillcast.llm import plans, quality_classifier
from tillcast.llm.quality_classifier import fit_knn_model
from tillcast.llm.texts import Texts


def test_held_out_documents_are_classified_accurately(spark, sample_tables):
    scored_df = plans.quality_scores(spark, sample_tables)
    rows = (
        scored_df.join(spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.quality == 1]) >= 0.98
    assert np.mean([row.predicted for row in rows if row.quality == 0]) <= 0.1


def test_scores_match_exact_knn_weighted_vote(spark):
    # Every third text is deliberately corrupted, and some labels are deliberately wrong.
    texts = [
        (
            generate_prose(80, seed)
            if seed % 3
            else generate_prose(80, seed).upper().replace(" ", "!! ")
        )
        for seed in range(90)
    ]
    docs = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]
    )
    labels = [(seed, int(seed % 3 > 0) ^ (seed % 7 == 0)) for seed in range(92)] + [
        (None, 1),
        (3, None),
        (999, 0),
    ]
    model = fit_knn_model(
        docs,
        create_literal_df(spark, labels, "doc_id long, label int"),
        max_labelled=60,
    )
    assert 58 <= len(model.labels) <= 60
    for text, score in docs.select("text", model.score()).collect():
        term_counts = quality_classifier._count_terms(Texts.of(pa.array([text or ""])))
        vector = (
            quality_classifier._apply_term_weights(term_counts, model.term_weights)[0]
            @ model.basis
        )
        if not term_counts.any():
            assert score == 0
            continue
        similarities, votes = np.array(
            sorted(zip(model.vectors @ vector / np.linalg.norm(vector), model.labels))[
                -9:
            ]
        ).T
        assert score == pytest.approx(
            np.average(votes, weights=similarities.clip(0) ** model.sharpness), abs=1e-3
        )


def test_model_without_labels_rejects_only_null_or_blank_texts(spark):
    docs = documents(spark, [(1, "some words"), (2, None), (3, " ")])
    model = fit_knn_model(docs, create_literal_df(spark, [], "doc_id long, label int"))
    assert dict(docs.select("doc_id", model.score()).collect()) == {1: 1, 2: 0, 3: 0}
