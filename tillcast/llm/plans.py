"""Preconfigured pipelines that run the corpus operators on a directory of tables and return comparable reports.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``doc_id`` and
``quality``, which is 1 for a good document and 0 for a bad one.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillcast.llm.columns import utf8_bytes, word_count
from tillcast.llm.host_rules import METRIC_COLUMNS, evaluate_documents
from tillcast.llm.mixing import MAX_GROUPS, MixConfig, plan_copies
from tillcast.llm.near_duplicates import TensoredMinHash, find_near_duplicate_groups
from tillcast.llm.packing import PackingConfig, pack_documents, explode_pieces
from tillcast.llm.quality_classifier import KnnModel, fit_knn_model
from tillcast.llm.repeated_passages import remove_repeated_passages
from tillcast.llm.secret_candidates import RULES
from tillcast.llm.secret_findings import generate_seed_findings
from tillcast.llm.secret_model import fit_secret_model
from tillcast.llm.secret_scan import find_secrets
from tillcast.llm.sharding import shard_table
from tillcast.llm.token_store import TokenStore
from tillcast.llm.tokenizing import Vocabulary
from tillcast.sources.tables import ensure_parallelism, get_table_path
from tillcast.sources.workspace import materialize, session_folder

MIN_QUALITY_SCORE = 0.7


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``documents`` table from the ``tables`` directory."""
    return spark.read.parquet(get_table_path(spark, tables, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, tables: str) -> KnnModel:
    """Fit the quality classifier on the ``docs`` that have a label in ``tables`` and are not held out."""
    labels = docs.sparkSession.read.parquet(
        get_table_path(docs.sparkSession, tables, "labels")
    )
    return fit_knn_model(
        docs,
        labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def build_cyclic_weight_mix(docs: DataFrame) -> MixConfig:
    """Assign sources the repeating weights 1, 2, 3 in name order (nulls last), preserving language proportions."""
    sources = (
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .take(MAX_GROUPS + 1)
    )
    return MixConfig(
        {source: weight for (source,), weight in zip(sources, cycle((1, 2, 3)))},
        hold=["lang"],
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into windows of 4,096 word-level tokens and return each piece with its token ids and checksum."""
    windows = pack_documents(
        docs,
        Vocabulary(docs.sparkSession, "word_bpe_49k.json"),
        PackingConfig(4096, end_id=2),
    )
    pieces = explode_pieces(windows).withColumn("ids_crc32", crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 shards with equal row counts."""
    return shard_table(
        spark, get_table_path(spark, tables, "documents"), shards=24
    ).select(
        "doc_id",
        (length(utf8_bytes()).cast("long") + 8).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, tables), TensoredMinHash(shingle_words=4)
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbours classifier."""
    docs = read_documents(spark, tables)
    score = fit_quality_model(docs, tables).score()
    scored = ensure_parallelism(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that also occur in an earlier document."""
    num_bytes = length(utf8_bytes()).cast("long")
    return remove_repeated_passages(
        read_documents(spark, tables).select("doc_id", "text"), length=50
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each document piece in the training windows."""
    return build_training_pieces(read_documents(spark, tables)).drop("ids")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's rule metrics and whether it is kept, using ``source`` as the host."""
    evaluated = evaluate_documents(read_documents(spark, tables), host=col("source"))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_rate"
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write byte-level tokens to a compressed store and read back each document's offset, length and checksum."""
    store = TokenStore(spark, session_folder(spark, "tokens"))
    store.write(
        read_documents(spark, tables), Vocabulary(spark, "byte_bpe_50k.json"), end_id=0
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document under :func:`build_cyclic_weight_mix`."""
    word_counts = read_documents(spark, tables).select(
        "doc_id", "source", "lang", word_count().alias("size")
    )
    word_counts = materialize(word_counts, "word-counts")
    sampled_words = (col("size") * col("copies")).alias("taken")
    planned = plan_copies(
        word_counts, col("size"), build_cyclic_weight_mix(word_counts)
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Report secrets per document: counts and a digest of rule matches, plus all spans including model detections."""
    docs = read_documents(spark, tables)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(docs, fit_secret_model(generate_seed_findings(docs))).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
