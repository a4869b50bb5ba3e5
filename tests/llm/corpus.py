"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType
from tokenizers import Tokenizer

from tests.support import make_arrow_table, make_df
from tillcast.schemas import build_schema

DOCUMENTS = build_schema(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS = build_schema(doc_id=LongType(), quality=LongType())

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row node group groups variant host salt place digest address _metadata a.b".split()
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "an",
    "su",
    "re",
    "vo",
    "dé",
    "pa",
    "ul",
    "nor",
    "es",
    "ti",
    "gü",
)


def generate_prose(num_words: int, seed: int) -> str:
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice((". ", ". ", ".\n")))
        num_words -= sentence_length
    return "".join(sentences).rstrip()


def apply_random_edits(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two  Words",
    "É é é   ́x\x00 \x1c東京タワー 😀😀 it's",
    "a" * 5_000,
    "a" * 4_000 + "b",
    "again " * 400,
    "line one\n\nline one\n \n \nline one\r\nline one",
    "<|endoftext|> # * $ % & | < > ends.<|endoftext|>",
    generate_prose(25_000, seed=-1),
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build one document row per text, with non-contiguous ids starting below zero and some null attributes."""
    return [
        (3 * i - 5, text, ("en", "de", None)[i % 3], ("b", None, "a", "Z")[i % 4], None)
        for i, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding rows with nulls and appending the ``CONFLICTING_COLUMN_NAMES`` columns."""
    padded_rows = [(*row, *[None] * (len(DOCUMENTS) - len(row))) for row in rows]
    return (
        make_df(spark, DOCUMENTS, padded_rows)
        .coalesce(2)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def write_corpus(
    folder: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    pq.write_table(make_arrow_table(DOCUMENTS, rows), folder / "documents.parquet")
    pq.write_table(make_arrow_table(LABELS, labels), folder / "labels.parquet")
    return str(folder)


def read_texts_by_id(tables_dir: str) -> dict[int, str]:
    rows = pq.read_table(Path(tables_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def count_shuffles(df: DataFrame) -> int:
    return len(
        re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def run_sql(query: str, tables_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(str(Path(tables_dir, "documents.parquet"))).create_view(
        "documents"
    )
    return connection.sql(query).fetchall()


def token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
