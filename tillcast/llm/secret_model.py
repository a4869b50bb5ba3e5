"""A character-level convolutional network that classifies candidate strings as secret or benign.

The input is a candidate with the bytes before and after it. Bytes are embedded and passed through a 1D convolution.
The activations are max- and mean-pooled over each of the three regions and fed to one hidden layer.
Held-out findings are then used to calibrate the output (Platt, 1999) and select the decision threshold.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillcast.llm.texts import (
    Spans,
    Texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Input window widths in bytes: left context, candidate and right context.
BEFORE, INSIDE, AFTER = 20, 40, 8

_EMBEDDING = 12
_FILTER_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_WINDOW_SLICES = (
    slice(0, BEFORE - 2),
    slice(BEFORE - 2, BEFORE + INSIDE - 2),
    slice(BEFORE + INSIDE - 2, None),
)
# Token id 0 is padding, and all non-ASCII bytes map to the last id.
_VOCAB_SIZE = 129
_BATCH, _STEPS, _LEARNING_RATE = 64, 700, 0.01


class Network(NamedTuple):
    """The weights of the layers, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of a secret for each input window."""
        batch_starts = range(0, max(len(windows), 1), 256)
        return np.concatenate(
            [
                self._layers(windows[start : start + 256])[-1] @ self.output
                for start in batch_starts
            ]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean cross-entropy loss."""
        patches, activations, pooled, hidden = self._layers(windows)
        d_logits = (_sigmoid(hidden @ self.output) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden.T).reshape(
            len(windows), len(_WINDOW_SLICES), 2, _FILTERS
        )
        d_activations = np.empty_like(activations)
        row_idx, filter_idx = np.ogrid[: len(windows), :_FILTERS]
        for region_idx, region in enumerate(_WINDOW_SLICES):
            d_activations[:, region] = (
                d_pooled[:, region_idx, 1:] / activations[:, region].shape[1]
            )
            d_activations[
                row_idx,
                region.start + activations[:, region].argmax(axis=1),
                filter_idx,
            ] += d_pooled[:, region_idx, 0]
        d_activations = (d_activations * (activations > 0)).reshape(-1, _FILTERS)
        d_patches = (d_activations @ self.filters.T).reshape(
            len(windows), -1, _FILTER_WIDTH, _EMBEDDING
        )
        d_embedded = np.zeros((*windows.shape, _EMBEDDING), d_patches.dtype)
        for offset in range(_FILTER_WIDTH):
            d_embedded[:, offset : offset + d_patches.shape[1]] += d_patches[
                :, :, offset
            ]
        d_embedding_cols = [
            np.bincount(windows.ravel(), d_col, _VOCAB_SIZE)
            for d_col in d_embedded.reshape(-1, _EMBEDDING).T
        ]
        return Network(
            embedding=np.column_stack(d_embedding_cols),
            filters=patches.T @ d_activations,
            filter_bias=d_activations.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=hidden.T @ d_logits,
        )

    def _layers(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        batch_size, width = windows.shape
        embedded = self.embedding[windows].reshape(batch_size, width * _EMBEDDING)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ]
        patches = patches.reshape(-1, len(self.filters))
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        activations = activations.reshape(
            batch_size, width - _FILTER_WIDTH + 1, _FILTERS
        )
        pooled = np.hstack(
            [
                pool(activations[:, region], axis=1)
                for region in _WINDOW_SLICES
                for pool in (np.max, np.mean)
            ]
        )
        return (
            patches,
            activations,
            pooled,
            np.maximum(pooled @ self.hidden + self.hidden_bias, 0),
        )


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration parameters and decision threshold."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, texts: Texts, spans: Spans) -> np.ndarray:
        """Return the probability that each span is a secret, using the maximum logit over a long span's windows."""
        windows, window_offsets = extract_context_windows(texts, spans)
        return _sigmoid(
            self.slope
            * np.maximum.reduceat(self.network.logits(windows), window_offsets[:-1])
            + self.intercept
        )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 10_000,
    seed: int = 0,
) -> SecretModel:
    """Train a model on rows of ``before``, ``candidate``, ``after`` and the boolean label ``secret``.

    At most ``max_findings`` distinct rows are sampled uniformly by hash. Rows without a candidate or a label are
    dropped, and null context is treated as empty. A quarter of each class is held out. The threshold is the highest
    value, capped at 0.5, expected to achieve ``min_recall`` on new secrets distributed like the held-out ones.
    """
    text_cols = [
        coalesce(name, lit("")).alias(name) for name in ("before", "candidate", "after")
    ]
    valid_df = findings.select(*text_cols, col("secret").cast("boolean")).filter(
        "candidate <> '' AND secret IS NOT NULL"
    )
    rows = (
        valid_df.distinct()
        .orderBy(xxhash64(lit(seed), *valid_df.columns))
        .take(max_findings)
    )
    labels = np.array([row.secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 2:
        raise ValueError(
            "Training needs at least two secrets and two harmless findings"
        )
    is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 4 == 1

    windows, window_offsets = extract_context_windows(
        *to_texts_and_spans([row[:3] for row in rows])
    )
    finding_ids = offsets_to_segment_ids(window_offsets)
    network = train(
        windows[~is_holdout[finding_ids]],
        labels[finding_ids][~is_holdout[finding_ids]],
        seed,
    )
    logits = np.maximum.reduceat(network.logits(windows), window_offsets[:-1])[
        is_holdout
    ]
    slope, intercept = _fit_platt_scaling(logits, labels[is_holdout])
    # A new secret scores below the k-th lowest of n held-out secrets with probability k / (n + 1).
    positive_scores = np.sort(_sigmoid(slope * logits[labels[is_holdout]] + intercept))
    rank = min(
        max(math.floor((len(positive_scores) + 1) * (1 - min_recall)), 1),
        len(positive_scores),
    )
    return SecretModel(
        network, slope, intercept, min(0.5, float(positive_scores[rank - 1]))
    )


def to_texts_and_spans(findings: list[tuple[str, str, str]]) -> tuple[Texts, Spans]:
    """Convert each (before, candidate, after) tuple to a text with one span covering the candidate."""
    texts = Texts.of(pa.array(["".join(finding) for finding in findings]))
    before_lengths, candidate_lengths = np.array(
        [[len(part.encode()) for part in finding[:2]] for finding in findings]
    ).T
    starts = texts.bounds[:-1] + before_lengths
    return texts, Spans(
        starts, starts + candidate_lengths, np.arange(len(findings) + 1)
    )


def extract_context_windows(
    texts: Texts, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return input windows that fully cover each span, and the offsets that group the windows by span."""
    window_counts = -((spans.starts - spans.ends) // INSIDE)
    span_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = spans.starts[span_ids]
    ends = spans.ends[span_ids]
    text_ids = offsets_to_segment_ids(spans.bounds)[span_ids]
    # The last window of a long span overlaps the previous one to avoid padding.
    window_starts = np.maximum(
        starts,
        np.minimum(starts + INSIDE * concat_ranges(0, window_counts), ends - INSIDE),
    )

    def read_padded(
        offsets: np.ndarray, width: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        indices = offsets[:, None] + np.arange(width)
        return (
            np.minimum(texts.data.take(indices, mode="clip"), _VOCAB_SIZE - 1)
            * (low[:, None] <= indices)
            * (indices < high[:, None])
        )

    before = read_padded(starts - BEFORE, BEFORE, texts.bounds[text_ids], starts)
    after = read_padded(ends, AFTER, ends, texts.bounds[text_ids + 1])
    return np.hstack(
        [before, read_padded(window_starts, INSIDE, starts, ends), after]
    ), lengths_to_offsets(window_counts)


def train(
    windows: np.ndarray, labels: np.ndarray, seed: int, steps: int = _STEPS
) -> Network:
    """Train a network with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)

    def init_weights(input_dim: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, math.sqrt(1 / input_dim), (input_dim, *output_dims))

    # Initialise characters of the same class with similar embeddings.
    embedding = rng.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING))
    for dim, char_class in enumerate(
        (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            string.punctuation,
        )
    ):
        embedding[list(char_class.encode()), dim] += 1.5
    filters = init_weights(_FILTER_WIDTH * _EMBEDDING, _FILTERS)
    hidden = init_weights(2 * len(_WINDOW_SLICES) * _FILTERS, _HIDDEN)
    initial_weights = (
        embedding,
        filters,
        np.zeros(_FILTERS),
        hidden,
        np.zeros(_HIDDEN),
        init_weights(_HIDDEN),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(
            windows[batch_idx], labels[batch_idx].astype(np.float32)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return a logistic fit's slope and intercept. Platt's label smoothing keeps them finite for separable classes."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probabilities - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
