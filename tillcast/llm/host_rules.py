"""Document-level quality rules and host-level filtering.

If most of a host's documents fail the rules, even those that pass are suspect. Failure rates are noisy for small
hosts, so each rate is shrunk towards a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sqrt,
    try_parse_url,
)

from tillcast.joins import broadcast_if_small, null_safe_join, salted_join
from tillcast.llm.columns import nest_row, unnest_row
from tillcast.llm.tasks import apply_text_udf
from tillcast.llm.texts import Texts, count_per_segment, in_repeated_window
from tillcast.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

# These bounds keep the prior's effective sample size between 1 and 9,999 documents.
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-4, 0.5


@dataclass(frozen=True)
class HostRules:
    """Quality thresholds for documents and hosts.

    A document fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its words
    are in repeated trigrams. A host is rejected if its posterior mean failure rate exceeds ``max_host_rate`` and is
    also more than ``evidence`` posterior standard deviations above the corpus-wide rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.5
    evidence: float = 2.0

    def fails(self, metrics: Column) -> Column:
        """Return whether a document violates any rule, given its :func:`compute_text_metrics` result."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or trailing dot, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def compute_text_metrics(text: Column | str = "text") -> Column:
    """Return a struct of quality metrics for the full text, all 0 for null.

    The fields count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line,
    and words that belong to a repeated word trigram.
    """
    return apply_text_udf(
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
        text,
    )


def evaluate_documents(
    docs: DataFrame, host: Column, rules: HostRules = HostRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``METRIC_COLUMNS``, ``base_failed``, ``host_rate`` and ``kept`` for each row.

    A document is kept unless it fails a rule or its host is rejected. If the host is null, only document rules apply.
    """
    metrics = docs.select(
        "doc_id", host.alias("host"), compute_text_metrics().alias("measures")
    )
    failed = rules.fails(col("measures")).alias("base_failed")
    rule_results = materialize(
        metrics.select("doc_id", "host", "measures.*", failed), "rule-results"
    )
    host_results = evaluate_hosts(rule_results, rules).select(
        "host", "host_rate", "rejected"
    )
    joined = salted_join(rule_results, host_results, ["host"], "left")
    return joined.withColumn(
        "kept", ~col("base_failed") & ~col("rejected").eqNullSafe(True)
    ).drop("rejected")


def filter_documents(
    docs: DataFrame, host: Column, rules: HostRules = HostRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps. Metrics are computed twice to avoid shuffling text."""
    nested = nest_row(docs, host=host, base_failed=rules.fails(compute_text_metrics()))
    rejected_hosts = evaluate_hosts(nested, rules).filter("rejected").select("host")
    rejected_hosts = broadcast_if_small(
        rejected_hosts, octet_length(col("host").cast("string")) + 32
    )
    return unnest_row(
        null_safe_join(nested, rejected_hosts, ["host"], "left_anti").filter(
            ~col("base_failed")
        ),
        {},
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: HostRules = HostRules()
) -> DataFrame:
    """Aggregate ``base_failed`` by ``host``, returning ``documents``, ``failures``, ``host_rate`` and ``rejected``."""
    grouped = rule_results.filter(col("host").isNotNull()).groupBy("host")
    aggregations = count("*").alias("documents"), count_if("base_failed").alias(
        "failures"
    )
    host_counts = materialize(grouped.agg(*aggregations), "hosts")
    prior_mean, prior_strength = estimate_beta_prior(host_counts)
    posterior_strength = col("documents") + prior_strength
    rate = (col("failures") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    rejected = (rate > rules.max_host_rate) & (
        rate - rules.evidence * stddev > prior_mean
    )
    return host_counts.withColumns({"host_rate": rate, "rejected": rejected})


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments (Kleinman, 1973)."""
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    sums = [
        F.sum(term)
        for term in (size, failures, size * size, failures * failures / size)
    ]
    n_hosts, n_docs, n_failed, size_squares, rate_squares = host_counts.agg(
        count("*"), *sums
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    correlation = 0.0
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_squared = (rate_squares - n_failed * mean) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - size_squares / n_docs - (n_hosts - 1)
        )
    return mean, 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1


def _compute_batch_metrics(texts: Texts) -> pa.Array:
    words = texts.words()
    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds]
    )
    counts = [
        np.diff(words.bounds),
        word_bytes - count_per_segment(texts.data & 0xC0 == 0x80, texts.bounds),
        count_per_segment(_IS_SYMBOL[texts.data], texts.bounds),
        np.array([_count_duplicate_lines(text) for text in texts], np.int64),
        count_per_segment(
            in_repeated_window(texts.hashes(words), words.bounds, 3), words.bounds
        ),
    ]
    return pa.StructArray.from_arrays(counts, METRIC_COLUMNS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
