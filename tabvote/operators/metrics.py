"""Binary classification metrics, computed per group. Class 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabvote.functions.numbers import ratio_or_zero
from tabvote.operators.joins import broadcast_if_small
from tabvote.operators.ordering import with_running_sums
from tabvote.session import materialize

METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "auc")

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def _confusion_counts(prediction: str, label: str) -> list[Column]:
    return [
        F.count_if((F.col(prediction) == predicted) & (F.col(label) == actual)).alias(
            cell
        )
        for cell, (predicted, actual) in _CONFUSION_CELLS.items()
    ]


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    ]


def _with_ratio_metrics(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _pair_fraction(negatives_per_positive: Column) -> Column:
    # Use doubles, because pair counts overflow 64-bit integers long before row counts do.
    positives = F.col("n_positive").cast("double")
    n_pairs = F.sum(positives) * F.sum("n_negative")
    return F.try_divide(F.sum(positives * negatives_per_positive), n_pairs)


def _auc() -> Column:
    return _pair_fraction(F.col("negatives_so_far") - F.col("n_negative") / 2).alias(
        "auc"
    )


def _aggregate_counts_and_auc(
    counts_df: DataFrame, group: Sequence[str], score: str
) -> DataFrame:
    count_cols = [name for name in counts_df.columns if name not in (*group, score)]
    cumulative_df = with_running_sums(
        counts_df, group, [score], {"negatives_so_far": "n_negative"}
    )
    return cumulative_df.groupBy(*group).agg(
        *(F.sum(name).alias(name) for name in count_cols), _auc()
    )


def classification_metrics(
    df: DataFrame, group: Sequence[str], prediction: str, label: str
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. A zero denominator gives 0."""
    return _with_ratio_metrics(
        df.groupBy(*group).agg(*_confusion_counts(prediction, label))
    )


def roc_auc(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Compute class counts and the exact ROC AUC, which is null if either class is absent.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    It is computed from cumulative counts over the distinct scores, without generating the pairs.
    """
    return _aggregate_counts_and_auc(
        df.groupBy(*group, score).agg(*_class_counts(label)), group, score
    )


def evaluate(
    df: DataFrame, group: Sequence[str], score: str, prediction: str, label: str
) -> DataFrame:
    """Compute ``n_rows``, class counts, confusion counts and all ``METRICS`` in one pass."""
    count_aggs = [*_class_counts(label), *_confusion_counts(prediction, label)]
    counts_df = df.groupBy(*group, score).agg(F.count("*").alias("n_rows"), *count_aggs)
    return _with_ratio_metrics(_aggregate_counts_and_auc(counts_df, group, score))


def roc_curve(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score threshold."""
    counts_df = df.groupBy(*group, F.col(score).alias("threshold")).agg(
        *_class_counts(label)
    )
    sum_cols = {"tp": "n_positive", "fp": "n_negative"}
    return with_running_sums(counts_df, group, [F.desc("threshold")], sum_cols).select(
        *group,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "tp_overall").alias("tpr"),
        F.try_divide("fp", "fp_overall").alias("fpr"),
    )


def approx_roc_auc(
    df: DataFrame,
    group: Sequence[str],
    probability: str,
    label: str,
    max_error: float,
    n_bins: int = 4096,
) -> DataFrame:
    """Approximate ROC AUC to within ``max_error`` using fixed-width probability bins.

    Only pairs in the same bin contribute error, at most one half each, and only if the bin has
    multiple distinct scores. Groups whose error bound exceeds ``max_error`` fall back to exact AUC.
    """
    score = F.col(probability)
    keyed_df = df.select(F.struct(*group).alias("group"), score, label)
    bin_no = F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * n_bins)
    running_negatives = F.sum("n_negative").over(
        Window.partitionBy("group").orderBy("bin_no")
    )
    error_bound = _pair_fraction(
        F.when(F.col("is_mixed"), F.col("n_negative") / 2).otherwise(0)
    )
    estimates_df = materialize(
        keyed_df.groupBy("group", bin_no.alias("bin_no"))
        .agg(*_class_counts(label), (F.min(score) < F.max(score)).alias("is_mixed"))
        .withColumn("negatives_so_far", running_negatives)
        .groupBy("group")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            _auc(),
            (F.coalesce(error_bound, F.lit(0.0)) > max_error).alias("is_crowded"),
        )
    )
    result_df = estimates_df.filter(~F.col("is_crowded")).drop("is_crowded")
    fallback_groups_df = estimates_df.filter("is_crowded").select("group")
    if not fallback_groups_df.isEmpty():
        fallback_df = keyed_df.join(
            broadcast_if_small(fallback_groups_df), "group", "semi"
        )
        result_df = result_df.unionByName(
            roc_auc(fallback_df, ["group"], probability, label)
        )
    return result_df.select("group.*", "n_positive", "n_negative", "auc")


def positive_rate_check(
    predictions_df: DataFrame,
    group: Sequence[str],
    prediction: str,
    training_rate: float | None,
    tolerance: float,
) -> DataFrame:
    """Flag whether each group's predicted positive rate is within tolerance of the training rate."""
    rates_df = predictions_df.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.avg(prediction).alias("positive_rate"),
        F.lit(training_rate).cast("double").alias("training_rate"),
    )
    rate_diff = F.abs(F.col("positive_rate") - F.col("training_rate"))
    return rates_df.withColumn("is_plausible", rate_diff <= tolerance + 1e-12)


def positive_rate(df: DataFrame, label: str) -> float | None:
    """Return the fraction of positive labels, or None if the column has no non-null values."""
    return df.agg(F.avg(label)).first()[0]
