"""Tests for secret detection. All keys and passwords in this file are fake."""

import base64
import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_prose, make_document_rows, write_corpus
from tillcast.joins import create_literal_df
from tillcast.llm import plans
from tillcast.llm.secret_findings import generate_seed_findings
from tillcast.llm.secret_model import (
    Network,
    fit_secret_model,
    to_texts_and_spans,
    train,
)


@pytest.fixture(scope="module")
def plain_documents(spark):
    return documents(spark, [(seed, generate_prose(150, seed)) for seed in range(300)])


@pytest.fixture(scope="module")
def model(plain_documents):
    return fit_secret_model(generate_seed_findings(plain_documents))


def test_rule_spans_match_hand_computed_values(spark, tmp_path):
    expected = {
        '😀é Token = "' + "ab12" * 4 + '"': "assign:3:28,hex:12:28",
        "API_KEY:'made.up=value' passwd=elevenchars": "assign:0:22",
        "AKIA" + "X7" * 7 + " and AKIA" + "X" * 13: "access:0:18",
        "f" * 15 + " " + "0" * 16: "hex:16:32",
        "secret=token = madeupmadeupmadeup": "",
        "ſecret = madeupmadeup": "",
        None: "",
    }
    rows = sorted(
        plans.secret_spans(
            spark, write_corpus(tmp_path, make_document_rows(expected))
        ).collect()
    )
    for row, rule_spans in zip(rows, expected.values(), strict=True):
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("model")
            )
            == rule_spans
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(rule_spans.count, ("assign", "access", "hex"))
        )


def test_recall_and_calibration_on_unseen_findings(plain_documents, model):
    findings = generate_seed_findings(plain_documents, seed=1).collect()
    probabilities = model.probabilities(
        *to_texts_and_spans([finding[:3] for finding in findings])
    )
    is_secret = np.array([finding.secret for finding in findings])
    assert (probabilities[is_secret] >= model.threshold).mean() >= 0.97
    assert (probabilities[~is_secret] >= model.threshold).mean() <= 0.02
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)


def test_training_requires_both_classes(spark):
    schema = "before string, candidate string, after string, secret boolean"
    findings = create_literal_df(
        spark,
        [(None, "a", None, False), ("", None, "", True), ("", "b", "", None)],
        schema,
    )
    with pytest.raises(ValueError, match="two secrets"):
        fit_secret_model(findings)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(129, size=(4, 68))
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    network = Network(
        *(
            weights.astype(np.float64)
            for weights in train(windows, labels, seed=0, steps=1)
        )
    )

    def compute_loss(net):
        logits = net.logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)
