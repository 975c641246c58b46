"""Build a training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage's
output is written to Parquet and then read in full by the next stage.

Every stage passes extra columns through unchanged and returns empty output for empty input. Rows
are filtered on text content only: null or empty text, or a missing id, does not itself drop a row.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm.decontaminate import drop_contaminated
from tabvote.llm.near_dedup import drop_near_duplicates
from tabvote.llm.queries import TRAINING_MIX, read_labels
from tabvote.llm.scratch import stage_and_release
from tabvote.llm.secret_scan import redact_secrets
from tabvote.llm.toxicity import ToxicityClassifier
from tabvote.session import build_session, discarding_work_folders
from tabvote.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled subset and drop the documents it flags."""
    return (
        ToxicityClassifier()
        .fit(docs, read_labels(spark, sf_dir, "toxic"))
        .drop_toxic(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, numbering copies by ``epoch``."""
    return TRAINING_MIX.sample(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order and return the resulting documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_and_release(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean a corpus and mix its sources.")
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_dir", help="where to write the mix as Parquet; must not exist"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with discarding_work_folders(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
