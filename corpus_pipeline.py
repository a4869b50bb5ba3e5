"""From raw documents to packed training windows: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its output is
checkpointed before the next stage reads it, so losing an executor never recomputes more than one stage.

    spark-submit corpus_pipeline.py --tables tables --output prepared
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length

from tillcast.llm.columns import word_count
from tillcast.llm.mixing import mix_documents
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.plans import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    read_documents,
    build_cyclic_weight_mix,
    build_training_pieces,
)
from tillcast.llm.secret_findings import generate_seed_findings
from tillcast.llm.secret_model import fit_secret_model
from tillcast.llm.secret_scan import redact_secrets
from tillcast.session import build_session
from tillcast.sources.workspace import load_or_compute, session_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose k-NN quality score meets the threshold. Documents with no words are dropped."""
    return docs.filter(fit_quality_model(docs, sf_dir).score() >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. All rows are kept, including null texts."""
    redacted = redact_secrets(docs, fit_secret_model(generate_seed_findings(docs)))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so word counts match the source weights. A document appears up to three times, with the same id."""
    return mix_documents(docs, word_count(), build_cyclic_weight_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with their token ids and window positions."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Results are kept until the application ends."""
    return run_with_checkpoints(spark, sf_dir, session_folder(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output`` and skip stages that have already completed.

    An interrupted run resumes from its last checkpoint. Use a different ``output`` for different input data.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; finished ones are reused",
    )
    args = parser.parse_args(argv)
    pieces = run_with_checkpoints(
        build_session("corpus-pipeline"), args.tables, args.output
    )
    num_windows, num_tokens = pieces.agg(
        count_if(col("offset") == 0), F.sum("length")
    ).first()
    print(f"Packed {num_tokens or 0} tokens into {num_windows} windows")


if __name__ == "__main__":
    main()
