"""Document quality scoring using k-nearest neighbours in a latent semantic (LSA) space.

Each word contributes three terms: its hashed spelling, its shape (first and last character class, and length) and
whether it repeats. The counts are weighted by inverse document frequency and projected onto the top singular
vectors of the labelled documents. The labelled vectors are broadcast and compared with every document by blocked
matrix multiplication, so the neighbour search is exact. Scoring needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tillcast.llm.tasks import apply_text_udf
from tillcast.llm.texts import Texts, in_repeated_window, offsets_to_segment_ids

# Characters not listed here, including all non-ASCII bytes, share a class with the lowercase letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(i * (chr(byte) in chars) for i, chars in enumerate(_CHAR_CLASSES, 1))
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = (2, 4, 16)

# Number of terms and weight of each feature group: spelling, shape, repetition.
_FEATURE_GROUP_SIZES = (
    256,
    (len(_CHAR_CLASSES) + 1) ** 2 * (len(_LENGTH_BIN_EDGES) + 1),
    3,
)
_FEATURE_GROUP_WEIGHTS = (0.4, 1.0, 1.0)
_FEATURE_GROUP_OFFSETS = np.cumsum([0, *_FEATURE_GROUP_SIZES])

_BLOCK_PRODUCTS = 2**20


@dataclass(frozen=True)
class KnnModel:
    """A k-NN model: unit ``vectors`` of the labelled documents, plus the term weights and basis to embed new texts."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the mean label (0 to 1) of the nearest neighbours, weighted by cosine similarity ** sharpness.

        A text with no words, or no positive similarity to any labelled text, scores 0. A model fitted without labels
        has no basis for rejection, so it scores 1 for any text that has words.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.vote(_count_terms(texts))),
            "double",
            text,
        )

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Return a score for each row of the document-term count matrix."""
        if not len(self.labels):
            return counts.any(axis=1).astype(np.float64)
        queries = _l2_normalize(
            _apply_term_weights(counts, self.term_weights) @ self.basis
        )
        k = min(self.neighbours, len(self.labels))
        block_size = max(1, _BLOCK_PRODUCTS // len(self.labels))
        scores = np.zeros(len(queries))
        for start in range(0, len(queries), block_size):
            block = slice(start, start + block_size)
            similarities = queries[block] @ self.vectors.T
            nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
            weights = (
                np.take_along_axis(similarities, nearest, axis=1)
                .astype(np.float64)
                .clip(0)
                ** self.sharpness
            )
            total_weight = weights.sum(axis=1)
            np.divide(
                (weights * self.labels[nearest]).sum(axis=1),
                total_weight,
                out=scores[block],
                where=total_weight > 0,
            )
        return scores


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 16.0,
) -> KnnModel:
    """Fit a k-NN model on the ``docs`` that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_labelled`` documents are sampled uniformly by id hash, which bounds the data collected and
    broadcast. Null ids, null labels and texts without words are ignored. A document or text with several labels
    becomes a single training example with the mean label.
    """
    matched_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    mean_labels = matched_labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    sample = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = labelled.select(
        "doc_id",
        "label",
        apply_text_udf(_serialize_term_counts, "binary").alias("counts"),
    )
    examples = features.groupBy("doc_id", "label").agg(F.max("counts").alias("counts"))
    training_table = (
        examples.groupBy("counts")
        .agg(avg("label").alias("label"))
        .toArrow()
        .sort_by("counts")
    )

    counts = (
        Texts.of(training_table["counts"])
        .data.view(np.float32)
        .reshape(-1, _FEATURE_GROUP_OFFSETS[-1])
    )
    has_words = counts.any(axis=1)
    counts = counts[has_words]
    training_labels = training_table["label"].to_numpy()[has_words]
    term_weights = np.log(
        1 + (1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))
    ).astype(np.float32)
    weighted = _apply_term_weights(counts, term_weights)
    _, singular_vectors = np.linalg.eigh(weighted.T @ weighted)
    basis = np.ascontiguousarray(singular_vectors[:, -dimensions:])
    return KnnModel(
        term_weights,
        basis,
        _l2_normalize(weighted @ basis),
        training_labels,
        neighbours,
        sharpness,
    )


def _count_terms(texts: Texts) -> np.ndarray:
    words = texts.words()
    hashes = texts.lower().hashes(words)
    text_index = offsets_to_segment_ids(words.bounds)
    spelling = (hashes % np.uint64(_FEATURE_GROUP_SIZES[0])).view(np.int64)
    boundary_classes = (
        _BYTE_TO_CHAR_CLASS[texts.data[words.starts]] * (len(_CHAR_CLASSES) + 1)
        + _BYTE_TO_CHAR_CLASS[texts.data[words.ends - 1]]
    )
    shape = boundary_classes * (len(_LENGTH_BIN_EDGES) + 1) + sum(
        words.ends - words.starts >= edge for edge in _LENGTH_BIN_EDGES
    )
    # 0 = not repeated, 1 = part of a phrase repeated within the text, 2 = same as the previous word.
    repetition = in_repeated_window(hashes, words.bounds, 3).astype(np.int64)
    repetition[1:][
        (hashes[1:] == hashes[:-1]) & (text_index[1:] == text_index[:-1])
    ] = 2
    feature_groups = [
        np.bincount(text_index * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for terms, size in zip((spelling, shape, repetition), _FEATURE_GROUP_SIZES)
    ]
    return np.hstack(feature_groups).astype(np.float32)


def _serialize_term_counts(texts: Texts) -> pa.Array:
    return pa.array([row.tobytes() for row in _count_terms(texts)], pa.binary())


def _apply_term_weights(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    feature_groups = np.split(
        np.sqrt(counts) * term_weights, _FEATURE_GROUP_OFFSETS[1:-1], axis=1
    )
    return np.hstack(
        [
            weight * _l2_normalize(group)
            for group, weight in zip(feature_groups, _FEATURE_GROUP_WEIGHTS)
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
