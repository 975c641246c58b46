"""Queries that take ``(spark, data_dir)`` and run one operator on the directory's full tables.

For operators that output text, the query returns counts and digests instead, which are small
enough to store and compare across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.llm import identifiers
from tabvote.llm.decontaminate import find_contamination
from tabvote.llm.embedding_dedup import find_embedding_duplicates
from tabvote.llm.mixing import DataMixture, cyclic_weights
from tabvote.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tabvote.llm.quality import CoTrainer
from tabvote.llm.repeats import remove_repeats
from tabvote.llm.sanitise import sanitise
from tabvote.llm.secret_scan import PATTERN_KINDS, find_secrets
from tabvote.llm.toxicity import ToxicityClassifier
from tabvote.sources.tables import read_table

TRAINING_MIX = DataMixture(cyclic_weights([5, 2, 1]), total_share=1.5, max_epochs=2)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table as ``(doc_id, label)``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Flag the 20% of ids whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report span counts per base kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to the documents containing at least 80% of its 5-word shingles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return TRAINING_MIX.allot(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with co-training, holding out 20% for evaluation."""
    labels = read_labels(spark, data_dir, "quality").filter(~_is_held_out())
    return (
        CoTrainer()
        .score(_read_documents(spark, data_dir), labels)
        .select(
            "doc_id",
            _is_held_out(),
            "score",
            _predicted_label(),
            "content_score",
            "metadata_score",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal identifiers (PII) in each document, and terms that would reveal one."""
    return _build_span_report(
        sanitise(_read_documents(spark, data_dir)), identifiers.IDENTIFIER_KINDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicated 400-byte substrings."""
    return remove_repeats(_read_documents(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials, private keys and signed tokens in each document."""
    return _build_span_report(
        find_secrets(_read_documents(spark, data_dir)), PATTERN_KINDS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 20% for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    score = ToxicityClassifier().fit(docs, labels).score("text")
    return docs.select("doc_id", _is_held_out(), score.alias("score")).select(
        "*", _predicted_label()
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on 3-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
