import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_texts_by_id,
    token_ids,
)
from tests.support import assert_rows_equal
from tillcast.joins import create_literal_df
from tillcast.llm import plans, token_store, tokenizing
from tillcast.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from tillcast.llm.texts import Texts
from tillcast.llm.token_store import TokenStore
from tillcast.llm.tokenizing import Vocabulary

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(
        Texts.of(pa.array(texts, pa.string())), end_id=70_000
    )
    return [text_tokens.tolist() for text_tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3_000)
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0    　́.,!'#<|>aZ7éΣİ東😀",
        "'s",
        "<|endoftext|>",
    ]
    vocabulary = Vocabulary(spark, name)
    rng = random.Random(0)
    random_texts = [
        ["".join(rng.choices(fragments, k=25)) for _ in range(500)] for _ in range(3)
    ]
    for texts in [[None], *random_texts, EDGE_CASE_TEXTS, [""]]:
        assert encode_texts(vocabulary, texts) == [
            token_ids(name, text) + [70_000] for text in texts
        ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_encodes_unicode_words_correctly_despite_hash_collisions(
    spark, name, monkeypatch
):
    monkeypatch.setattr(
        tokenizing, "_hashes", lambda pieces: np.diff(pieces.bounds).astype(np.uint64)
    )
    vocabulary = Vocabulary(spark, name)
    rng = random.Random(1)
    for alphabet in ("abcXYZ", "aéñßÖ", "ΟΔΣςЖя東ー한", "aİǅẞªʰ", "abcXYZ"):
        words = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(2_000)
        ]
        texts = [
            " ".join(words[start : start + 40]) for start in range(0, len(words), 40)
        ]
        assert encode_texts(vocabulary, texts) == [
            token_ids(name, text) + [70_000] for text in texts
        ]


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_words(
    spark, tmp_path
):
    path = str(tmp_path / "phrases.json")
    Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")])).save(path)
    actual = encode_texts(Vocabulary(spark, path), ["qq q q", " q", " qq", None])
    assert actual == [[0, 2, 2, 0, 70_000], [1, 0, 70_000], [1, 0, 0, 70_000], [70_000]]


def test_token_ids_round_trip_in_document_order(spark, corpus):
    expected, offset = [], 0
    for doc_id, text in sorted(read_texts_by_id(corpus).items()):
        ids = np.array(token_ids(BYTE_LEVEL_TOKENIZER, text) + [0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(plans.stored_tokens(spark, corpus), expected)


def test_file_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_FILE", 10)
    store = TokenStore(spark, str(tmp_path))
    docs_df = documents(spark, [(doc_id,) for doc_id in range(120)])
    store.write(docs_df, Vocabulary(spark, BYTE_LEVEL_TOKENIZER), end_id=0)
    assert len(list(tmp_path.glob("*.zst"))) == 12
    assert_rows_equal(
        store.read().select("doc_id", "start"),
        [(doc_id, doc_id) for doc_id in range(120)],
    )


def test_only_requested_documents_are_read(spark, tmp_path):
    rows = [
        (None, "no id"),
        *((doc_id, generate_prose(40, doc_id)) for doc_id in range(60)),
        (30, None),
        (30, None),
    ]
    docs_df = documents(spark, rows)
    vocabulary = Vocabulary(spark, BYTE_LEVEL_TOKENIZER)
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(docs_df, vocabulary, end_id=0, files=3)
    stored_rows = store.read().collect()
    assert len(stored_rows) == len(rows) and stored_rows[0][:2] == (None, 0)
    with pytest.raises(AnalysisException):
        store.write(docs_df, vocabulary, end_id=0)

    # Deliberately corrupt the first frame of each file, and add an orphan file to simulate a failed task attempt.
    for file in (tmp_path / "token store").glob("*.zst"):
        file.write_bytes(bytes(8) + file.read_bytes()[8:])
    Path(tmp_path, "token store", "tokens-000001-lost.zst").write_bytes(b"half")
    requested_ids_df = create_literal_df(
        spark, [(30,), (30,), (59,), (-8,), (1000,), (None,)], "doc_id long"
    )
    assert_rows_equal(
        store.read(requested_ids_df),
        [row for row in stored_rows if row.doc_id in (30, 59)],
    )


def test_token_file_is_valid_zstandard_and_corruption_is_detected():
    stream = pa.BufferOutputStream()
    ids = np.random.default_rng(0).integers(2**16, size=(3, 20), dtype=np.uint16)
    writer = TokenFileWriter(stream, level=3)
    for doc_id, row in enumerate(ids):
        writer.add(doc_id, row)
    writer.finish()
    content = bytearray(stream.getvalue())
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
        == ids.tobytes()
    )
    content[20] ^= 1
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.ids(1).tolist() == ids[1].tolist()
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.ids(0)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            TokenFileReader(pa.BufferReader(truncated))
