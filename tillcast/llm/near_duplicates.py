"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets a left and a right set of half keys, each built from a few minhashes. Every (left, right) pair
is the key of one LSH table, so 16 + 16 half keys give 256 tables from 96 minhashes instead of 1,536 (Andoni and
Indyk, 2006). Documents that collide in a table are candidates, and are verified by exact Jaccard similarity.

Candidate pairs are never materialized. Candidates are compared within tiles (bounded-size groups of documents),
and each tile emits only the edges that merge its components. The steps are:

1. Deduplicate identical shingle sets, and drop half keys that occur in only one set before pairing them.
2. Assign candidates with the same anchor id to one tile, or to overlapping tiles if the group is large. This finds
   nearly all edges in linear time, even for a very large group.
3. For buckets that still span several components, compare all members across components, block by block.

The result is exactly the connected components of all verified candidate pairs, regardless of tile size.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.joins import broadcast_if_small, null_safe_join
from tillcast.llm.columns import array_literal, nest_row, unnest_row
from tillcast.llm.components import relabel_nodes, find_connected_components
from tillcast.llm.tasks import apply_text_udf
from tillcast.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    lengths_to_offsets,
    count_per_segment,
    mix64,
    concat_ranges,
    window_hashes,
)
from tillcast.sources.workspace import materialize

# Fixed cost added to each document's shingle count, which limits the number of short documents per block.
_DOCUMENT_OVERHEAD = 200
# 64-bit words in the candidate bitmap (maximum) and in each half-key bitmap. Saturation only adds false positives.
_BITMAP_WORDS, _HALF_BITMAP_WORDS = 2**18, 16


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter text is
    one shingle, and a text without words has none. Sets match if their Jaccard similarity is at least ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    halves_per_side: int = 16
    hashes_per_half: int = 3
    block_shingles: int = 300_000
    seed: int = 0

    def miss_rate(self, similarity: float) -> float:
        """Return the LSH false negative rate at this similarity: by default 2e-5 at 0.8 and 2e-9 at 0.9."""
        side_miss_rate = (1 - similarity**self.hashes_per_half) ** self.halves_per_side
        return 1 - (1 - side_miss_rate) ** 2


def find_near_duplicate_groups(
    docs: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Texts without words never match. Rows that share a ``doc_id`` count as one document and get the
    same component. Rows with a null id are kept and have a null component.
    """
    sketch = apply_text_udf(
        partial(_compute_sketches, method=method),
        "n_shingles long, digest binary, halves array<long>",
    )
    sketches = materialize(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    by_digest = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest", "n_shingles", "halves"
    )
    shingle_sets = materialize(
        by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
        "shingle-sets",
    )
    duplicates = null_safe_join(
        sketches.select("doc_id", "digest"),
        shingle_sets.filter("copies > 1").select("digest", "node"),
        ["digest"],
    )
    exact_edges = duplicates.filter("doc_id <> node").selectExpr(
        "doc_id AS node", "node AS other"
    )

    candidates = materialize(
        _add_block_counts(_find_candidates(shingle_sets, method), method), "suspects"
    )
    texts = materialize(_get_candidate_texts(candidates, docs), "suspect-texts")
    components = find_connected_components(
        exact_edges.union(
            _verify_candidates(_assign_anchor_tiles(candidates), texts, method)
        )
    )

    unresolved = materialize(
        _find_unresolved_candidates(candidates, components), "unsettled"
    )
    if not unresolved.isEmpty():
        extra_edges = _verify_candidates(
            _assign_cross_component_tiles(unresolved, method), texts, method
        )
        components = find_connected_components(
            extra_edges.union(components.filter("node <> component"))
        )

    singletons = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    grouped = relabel_nodes(singletons, "component_id", components)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and deduplicate repeated rows.

    Texts are shuffled only if there are too many dropped ids to broadcast, or if a retained id has several rows.
    """
    id_counts = (
        find_near_duplicate_groups(docs, method).groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(
        id_counts.filter("NOT kept OR count > 1"), "affected-ids"
    )
    dropped_ids = broadcast_if_small(
        affected_ids.filter("NOT kept").select("doc_id"), row_bytes=lit(16)
    )
    rows = nest_row(docs, doc_id=col("doc_id")).join(dropped_ids, "doc_id", "left_anti")
    if not affected_ids.filter("kept").isEmpty():
        rows = rows.withColumn("digest", sha2("row.text", 256)).dropDuplicates(
            ["doc_id", "digest"]
        )
    return unnest_row(rows, {})


def _find_candidates(shingle_sets: DataFrame, method: TensoredMinHash) -> DataFrame:
    """Return the sets that share both a left and a right half key with other sets, along with those keys.

    ``anchor`` is the smallest id that is the minimum for a half key on each side. Nearly all of a group shares it.
    """
    half_keys = shingle_sets.select(
        "node", "n_shingles", posexplode("halves").alias("index", "half")
    )
    shared_keys = (
        half_keys.groupBy("half")
        .agg(F.min("node").alias("head"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    is_left = col("index") < method.halves_per_side

    def collect_by_side(column: str) -> list[Column]:
        return [
            collect_set(when(on_side, col(column))) for on_side in (is_left, ~is_left)
        ]

    left, right = collect_by_side("half")
    anchor = coalesce(array_min(array_intersect(*collect_by_side("head"))), "node")
    weight = F.max("n_shingles") + _DOCUMENT_OVERHEAD
    by_node = null_safe_join(half_keys, shared_keys, ["half"]).groupBy("node")
    candidates = by_node.agg(
        weight.alias("weight"),
        anchor.alias("anchor"),
        left.alias("left"),
        right.alias("right"),
    )
    return candidates.filter((F.size("left") > 0) & (F.size("right") > 0))


def _get_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each candidate's ``node`` and ``text``, prefiltering with a bitmap of hashed ids to shrink the shuffle."""
    num_words = min(candidates.count() // 2 + 1, _BITMAP_WORDS)
    word_index, bit_mask = _bitmap_position(col("node"), num_words)
    nonzero_words = (
        candidates.groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    may_be_candidate = _in_bitmap(
        col("node"), array_literal(bitmap.tolist(), "long"), num_words
    )
    prefiltered = docs.select(col("doc_id").alias("node"), "text").filter(
        may_be_candidate
    )
    return prefiltered.join(candidates, "node", "left_semi").distinct()


def _add_block_counts(candidates: DataFrame, method: TensoredMinHash) -> DataFrame:
    """Add ``parts``, the number of blocks needed for the candidates that share an anchor."""
    block_counts = candidates.groupBy("anchor").agg(
        ceil(F.sum("weight") / method.block_shingles).alias("parts")
    )
    return null_safe_join(
        candidates, block_counts.filter("parts > 1"), ["anchor"], "left"
    ).fillna(1, ["parts"])


def _block_index(num_blocks_col: str, draw: int = 0) -> Column:
    return pmod(xxhash64("node", lit(draw)), num_blocks_col)


def _anchor_tile_id(draw: int = 0) -> Column:
    return xxhash64("anchor", _block_index("parts", draw))


def _assign_anchor_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to up to two tiles of its anchor, so that a large group's tiles overlap and connect."""
    tile = explode(
        array_distinct(array(_anchor_tile_id(), _anchor_tile_id(draw=1)))
    ).alias("tile")
    node = col("node")
    null_half_key = lit(None).cast("long")
    return candidates.select(
        node,
        node.alias("component"),
        node.alias("side"),
        null_half_key.alias("half"),
        tile,
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the candidates in buckets that span several components and several tiles, with their left ``half``.

    For each left half key, a small bitmap records the right half keys it forms unresolved buckets with. This allows
    some false positives, but emits each candidate once per half key instead of once per LSH table.
    """
    labelled = materialize(
        relabel_nodes(
            candidates.withColumn("component", col("node")), "component", components
        ),
        "met",
    )
    half_keys = labelled.withColumn("tile", _anchor_tile_id()).withColumn(
        "half", explode("left")
    )
    # Tensor product: one LSH table key for each pair of left and right half keys.
    buckets = half_keys.withColumn("other_half", explode("right")).groupBy(
        "half", "other_half"
    )
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("tile") < F.max("tile")
    )
    word_index, bit_mask = _bitmap_position(col("other_half"), _HALF_BITMAP_WORDS)
    bitmap = array(
        *(bit_or(when(word_index == i, bit_mask)) for i in range(_HALF_BITMAP_WORDS))
    )
    unresolved_keys = (
        buckets.agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .groupBy("half")
        .agg(bitmap.alias("bitmap"))
    )
    in_unresolved_bucket = exists(
        "right", lambda right: _in_bitmap(right, col("bitmap"), _HALF_BITMAP_WORDS)
    )
    return (
        null_safe_join(half_keys, unresolved_keys, ["half"])
        .filter(in_unresolved_bucket)
        .select("half", "node", "weight", "component")
    )


def _bitmap_position(value: Column, num_words: int) -> tuple[Column, Column]:
    bit_mask = call_function("shiftleft", lit(1).cast("long"), F.hash(value))
    return pmod(xxhash64(value), lit(num_words)).cast("int"), bit_mask


def _in_bitmap(value: Column, bitmap: Column, num_words: int) -> Column:
    word_index, bit_mask = _bitmap_position(value, num_words)
    return bitmap[word_index].bitwiseAND(bit_mask) != 0


def _assign_cross_component_tiles(
    unresolved: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Assign tiles that cover every cross-component pair, handling all tables of a left half key together.

    Members are split into blocks, and each pair of blocks forms a tile. A dominant component gets dedicated blocks
    that are not paired with each other, so a huge group is only compared with the candidates outside it.
    """
    block_size = method.block_shingles
    size = col("size")
    component_sizes = unresolved.groupBy("half", "component").agg(
        F.sum("weight").alias("size")
    )
    dominant = F.max(when(size > block_size / 2, struct(size, "component")))
    layouts = component_sizes.groupBy("half").agg(
        dominant["component"].alias("dominant"),
        ceil(zeroifnull(dominant["size"]) / block_size).alias("pure_blocks"),
        ceil((F.sum(size) - zeroifnull(dominant["size"])) / block_size).alias(
            "mixed_blocks"
        ),
    )
    is_dominant = col("component") == col("dominant")
    num_mixed = col("mixed_blocks")
    partner_block = col("partner")
    own_block = when(is_dominant, num_mixed + _block_index("pure_blocks")).otherwise(
        _block_index("mixed_blocks")
    )
    num_partners = when(is_dominant, num_mixed).otherwise(
        num_mixed + col("pure_blocks")
    )
    paired = null_safe_join(unresolved, layouts, ["half"]).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    side = when(own_block == partner_block, col("node")).otherwise(own_block)
    tile = xxhash64(
        "half", least(own_block, partner_block), greatest(own_block, partner_block)
    )
    return paired.select(
        "node", "component", side.alias("side"), "half", tile.alias("tile")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return the edges between components in each tile, verified by exact Jaccard similarity.

    Members with the same ``side`` are not compared. A tile built for a left ``half`` skips pairs that share an
    earlier half key, since those are compared in that key's tiles.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, method)

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node long, other long")
    )


def _find_tile_edges(tile: pa.Table, method: TensoredMinHash) -> pa.Table:
    shingles, offsets = _compute_shingle_sets(
        Texts.of(tile["text"]), method.shingle_words
    )
    half_keys = _compute_half_keys(shingles, offsets, method).reshape(len(tile), 2, -1)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    side = tile["side"].to_numpy()
    initial_labels = tile["component"].to_numpy().astype(np.int64)
    labels = initial_labels.copy()
    in_set = np.zeros(len(unique_shingles), bool)
    tile_half_key = tile["half"][0].as_py()
    for i in np.flatnonzero(sizes).tolist():
        candidates = np.flatnonzero(
            (labels[:i] != labels[i]) & (side[:i] != side[i]) & (sizes[:i] > 0)
        )
        key_matches = half_keys[candidates] == half_keys[i]
        belongs_to_tile = (
            tile_half_key is None
            or half_keys[i, 0, key_matches[:, 0].argmax(axis=1)] == tile_half_key
        )
        candidates = candidates[key_matches.any(axis=2).all(axis=1) & belongs_to_tile]
        if not len(candidates):
            continue
        doc_codes = codes[offsets[i] : offsets[i + 1]]
        in_set[doc_codes] = True
        hits = in_set[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_set[doc_codes] = False
        intersections = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersections
            >= method.percent * (sizes[i] + sizes[candidates] - intersections)
        ]
        labels_to_merge = np.append(labels[matches], labels[i])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = np.flatnonzero(labels != initial_labels)
    nodes, first_indices = np.unique(initial_labels[changed], return_index=True)
    return pa.table({"node": nodes, "other": labels[changed[first_indices]]})


def _compute_sketches(texts: Texts, method: TensoredMinHash) -> pa.Array:
    shingles, offsets = _compute_shingle_sets(texts, method.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    half_keys = _compute_half_keys(shingles, offsets, method)
    key_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * half_keys.shape[1], half_keys.ravel()
    )
    fields = {
        "n_shingles": np.diff(offsets),
        "digest": pa.array(digests, pa.binary()),
        "halves": key_lists,
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets that delimit the texts."""
    words = texts.words()
    word_counts = np.diff(words.bounds)
    # Zero padding stops shingles from spanning texts and completes the single shingle of a short text.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = texts.lower().hashes(
        words
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(
        count_per_segment(is_new[:-1], offsets)
    )


def _compute_half_keys(
    shingles: np.ndarray, offsets: np.ndarray, method: TensoredMinHash
) -> np.ndarray:
    """Return one row per shingle set: its left half keys followed by its right half keys."""
    num_keys = 2 * method.halves_per_side
    non_empty = np.flatnonzero(np.diff(offsets))
    hash_seeds = (
        np.arange(1, num_keys * method.hashes_per_half + 1, dtype=np.uint64)
        * ODD_MULTIPLIER
    )
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = mix64(hash_seeds + np.uint64(method.seed)).astype(np.uint32) | 1
    values = shingles.astype(np.uint32)
    signatures = np.zeros((len(hash_seeds), len(offsets) - 1), np.uint64)
    chunk_size = max(1, 2**17 // max(len(values), 1))
    for start in range(0, len(hash_seeds), chunk_size):
        chunk = slice(start, start + chunk_size)
        signatures[chunk, non_empty] = np.minimum.reduceat(
            multipliers[chunk, None] * values, offsets[non_empty], axis=1
        )
    half_keys = mix64(hash_seeds[:num_keys, None])
    for minhashes in np.split(signatures, method.hashes_per_half):
        half_keys = mix64(half_keys + minhashes)
    return np.ascontiguousarray(half_keys.T).view(np.int64)
