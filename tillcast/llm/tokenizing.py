"""Tokenization with a ``tokenizers`` vocabulary file, cached so that each distinct word is encoded only once."""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.texts import Spans, Texts, lengths_to_offsets, concat_ranges

# How much text a task encodes at a time, and the maximum total size of the distinct words it caches.
ENCODING_BYTES = 8 * 1024 * 1024
_REMEMBERED_BYTES = 8 * 1024 * 1024
# The tokenizer is fastest on batches of a few hundred words.
_BYTES_PER_CALL = 64 * 1024

# The concatenated token ids of a batch of pieces, and the token count of each piece.
_EncodedBatch = tuple[np.ndarray, np.ndarray]


def _build_byte_mask(characters: str | bytes) -> np.ndarray:
    return np.isin(
        np.arange(256),
        list(characters.encode() if isinstance(characters, str) else characters),
    )


_ALPHANUMERIC_MASK = _build_byte_mask(string.ascii_letters + string.digits)
_VISIBLE_ASCII_MASK = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)
_WHITESPACE_MASK = _build_byte_mask(" \n")
_WORD_DELIMITER_MASK = _build_byte_mask(" \n.,;:!?#$%&*")
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")

_PLAIN_WORD_PATTERN = r"^ \pL+$"
_PROBE_TEXT = "It's 3.14, isn't it?!  Two\n\nlines: <|endoftext|> ΟΔΟΣ. é\u0301 \u0301x\u00a0 \n東京 a*b#c$d%e&f;\tend \n "


class Vocabulary:
    """A tokenizer file that is read once and broadcast, so that executors need no access to it.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text but no other special tokens."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Splits texts into pieces at word boundaries, encodes the uncached pieces, and reassembles the token ids.

    Tokenizers that pre-tokenize into words before merging bytes produce the same ids for the pieces as for the
    whole text. If a probe text shows that the tokenizer does not, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = (
            np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        )
        # The cached pieces, seeded with the empty piece; their token ids; and their cache indices sorted by hash.
        self.known = pa.array([b""], pa.large_binary())
        self.ids = np.zeros(0, self.id_type)
        self.bounds = np.zeros(2, np.int64)
        self.hashes = np.zeros(1, np.uint64)
        self.places = np.zeros(1, np.int32)
        self.by_word = self._splits_at_word_ends()
        self.end_mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_marked = self._marked_tokens()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        chunks = [chunk for _, chunk in texts.chunks()]
        batches = (
            [_split_at_word_boundaries(chunk) for chunk in chunks]
            if self.by_word
            else chunks
        )
        cache_indices = self._numbers([batch.to_arrow() for batch in batches])
        ids, lengths = [], []
        for chunk, batch, indices in zip(
            chunks,
            batches,
            np.split(cache_indices, np.cumsum([len(batch) for batch in batches])),
        ):
            starts = self.bounds[indices]
            counts = self.bounds[indices + 1] - starts
            ids.append(self.ids[concat_ranges(starts, counts)])
            lengths.append(
                np.diff(
                    lengths_to_offsets(counts)[
                        np.searchsorted(batch.bounds, chunk.bounds)
                    ]
                )
            )
        self._forget_surplus()
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _splits_at_word_ends(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pieces = _split_at_word_boundaries(Texts.of(pa.array([_PROBE_TEXT])))
        if pre_tokenizer is None:
            return False
        words = [
            word
            for piece in pieces
            for word, _ in pre_tokenizer.pre_tokenize_str(piece.decode())
        ]
        ids_match = (
            self._encode_new(pieces)[0].tolist()
            == self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        return ids_match and words == [
            word for word, _ in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        ]

    def _marked_tokens(self) -> np.ndarray:
        """Return a mask of the token ids that end a word, or that start one if there is no end-of-word suffix."""
        vocab = self.tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocab.values(), default=0) + 1, bool)
        # Byte-level vocabularies represent a space as Ġ.
        has_marker = [
            token.endswith(self.end_mark) if self.end_mark else token.startswith("Ġ")
            for token in vocab
        ]
        is_boundary[list(vocab.values())] = has_marker
        return is_boundary

    def _numbers(self, pieces: list[pa.Array]) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any that are missing."""
        dict_chunks = pa.chunked_array(pieces).dictionary_encode().chunks
        if not dict_chunks:
            return np.zeros(0, np.int32)
        distinct = dict_chunks[-1].dictionary
        # The hash lookup only finds a candidate entry. Compare the bytes to confirm a cache hit.
        hashes = _hashes(Texts.of(distinct))
        cache_indices = np.empty(len(distinct), np.int32)
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        cache_indices[order] = self.places.take(positions, mode="clip")
        is_miss = np.array(pc.not_equal(self.known.take(cache_indices), distinct))

        misses = np.flatnonzero(is_miss)
        is_plain = np.array(
            pc.match_substring_regex(
                distinct.take(misses).view(pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )
        is_plain &= self.by_word
        for indices, encode in (
            (misses[~is_plain], self._encode_new),
            (misses[is_plain], self._encode_plain),
        ):
            cache_indices[indices] = len(self.known) + np.arange(len(indices))
            self._learn(distinct.take(indices), encode)
        insert_mask = is_miss[order]
        self.hashes = np.insert(
            self.hashes, positions[insert_mask], hashes[order[insert_mask]]
        )
        self.places = np.insert(
            self.places, positions[insert_mask], cache_indices[order[insert_mask]]
        )
        return cache_indices[
            np.concatenate([chunk.indices.to_numpy() for chunk in dict_chunks])
        ]

    def _learn(
        self, pieces: pa.Array, encode: Callable[[Texts], _EncodedBatch]
    ) -> None:
        ids, counts = zip(
            *(encode(chunk) for _, chunk in Texts.of(pieces).chunks(_BYTES_PER_CALL))
        )
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate([self.ids, *ids])
        self.bounds = np.concatenate(
            [self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(counts))]
        )

    def _encode_new(self, pieces: Texts) -> _EncodedBatch:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, self.id_type), counts

    def _encode_plain(self, words: Texts) -> _EncodedBatch:
        """Encode plain words (a space followed by letters) as one text, and split the ids at word-boundary tokens.

        This is twice as fast as encoding them separately. Each word has at least one boundary token, so if there
        are as many boundary tokens as words, each has exactly one.
        """
        (encoding,) = self.tokenizer.encode_batch_fast(
            [words.data.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        boundaries = np.flatnonzero(self.is_marked[ids])
        if len(boundaries) != len(words):
            return self._encode_new(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self.end_mark
            else np.diff(boundaries, append=len(ids))
        )

    def _forget_surplus(self) -> None:
        """Trim the cache to its size limit, evicting the newest entries because frequent words appear early."""
        num_kept = (
            np.searchsorted(Texts.of(self.known).bounds, _REMEMBERED_BYTES, "right") - 1
        )
        self.known, self.ids, self.bounds = (
            self.known[:num_kept],
            self.ids[: self.bounds[num_kept]],
            self.bounds[: num_kept + 1],
        )
        self.hashes, self.places = (
            self.hashes[self.places < num_kept],
            self.places[self.places < num_kept],
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this process's encoder. Spark reuses Python workers, so its cache persists across tasks."""
    return _CachingEncoder(definition)


def _hashes(pieces: Texts) -> np.ndarray:
    nonempty = np.flatnonzero(np.diff(pieces.bounds))
    hashes = np.zeros(len(pieces), np.uint64)
    hashes[nonempty] = pieces.hashes(
        Spans(
            pieces.bounds[nonempty],
            pieces.bounds[nonempty + 1],
            np.array([0, len(nonempty)]),
        )
    )
    return hashes


def _split_at_word_boundaries(texts: Texts) -> Texts:
    """Split before whitespace that follows non-whitespace and punctuation that follows a word, keeping all bytes."""
    data = texts.data
    positions = np.flatnonzero(_WORD_DELIMITER_MASK[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    after_visible = (
        _VISIBLE_ASCII_MASK[prev_bytes]
        | (prev_bytes >= 0x80) & ~_MULTIBYTE_SPACE_MASK[data[positions - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        _ALPHANUMERIC_MASK[prev_bytes]
        | _WHITESPACE_MASK[data[positions]] & after_visible
    )
    is_boundary[texts.bounds] = True
    return Texts(data, np.flatnonzero(is_boundary))
