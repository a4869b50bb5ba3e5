import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tests.llm.corpus import documents, generate_prose, run_sql
from tests.support import assert_rows_equal, evaluate
from tillcast.joins import create_literal_df
from tillcast.llm import plans
from tillcast.llm.host_rules import (
    estimate_beta_prior,
    extract_host,
    evaluate_documents,
    filter_documents,
    compute_text_metrics,
)
from tillcast.llm.statements import RULE_VERDICTS_SQL


def test_rule_verdicts_match_reference_sql(spark, corpus):
    assert_rows_equal(
        plans.rule_verdicts(spark, corpus), run_sql(RULE_VERDICTS_SQL, corpus)
    )


def test_text_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "é é é é", "<b>\n \n<b>\n \n<b> ", None]
    expected = [(7, 7, 0, 0, 6), (4, 4, 0, 0, 4), (3, 9, 6, 1, 0), (0, 0, 0, 0, 0)]
    assert (
        list(
            map(
                tuple,
                evaluate(spark, compute_text_metrics("value"), StringType(), texts),
            )
        )
        == expected
    )


def test_drops_passing_documents_from_bad_hosts_but_not_low_volume_hosts(spark):
    counts = {"spam": (45, 5), "unlucky": (1, 1), None: (30, 2)} | {
        f"good{n}": (n % 4, 30) for n in range(12)
    }
    valid_text = generate_prose(60, seed=1)
    rows = [
        (1, text, "en", host)
        for host, (failures, passes) in counts.items()
        for text in ["short"] * failures + [valid_text] * passes
    ]
    docs = documents(spark, rows)
    expected_rows = [row for row in rows if row[1] == valid_text and row[3] != "spam"]
    assert_rows_equal(
        evaluate_documents(docs, col("source")).filter("kept").select("host"),
        [row[3:] for row in expected_rows],
    )
    assert_rows_equal(
        filter_documents(docs, col("source")), documents(spark, expected_rows).collect()
    )


def test_estimates_beta_prior_from_host_failure_counts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = create_literal_df(
        spark,
        zip(doc_counts.tolist(), failures.tolist()),
        "documents long, failures long",
    )
    assert estimate_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://news.example.org./",
        "not a url",
        None,
    ]
    assert evaluate(spark, extract_host("value"), StringType(), urls) == [
        "example.org",
        "news.example.org",
        None,
        None,
    ]
