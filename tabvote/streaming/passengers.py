"""Streaming jobs for passenger scoring, feature extraction and running statistics."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabvote.jobs.features import extract_features
from tabvote.models.scores import output_names, prediction_of, score_of
from tabvote.models.storage import load_model
from tabvote.passengers import KEY, LABEL
from tabvote.sources.store import StoredTable
from tabvote.sources.tables import report_table
from tabvote.streaming.runner import start_appending, start_foreach_batch

NUMERIC_FEATURES = ("age", "fare", "sibsp", "parch")

_STATE_UPDATE_SCHEMA = (
    "feature string, value double, is_total boolean, "
    "totals struct<n_filled bigint, n_null bigint, mean_value double, sample_stddev double>"
)


def start_predicting(
    passengers: DataFrame, model_path: str, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming passenger's score and class, using the model loaded at startup.

    The score is a probability, a majority vote's share of members, or an SVM margin.
    """
    model = load_model(passengers.sparkSession, model_path)
    output_name = output_names(model)[-1]
    outputs = [
        score_of(output_name).alias("p_survived"),
        prediction_of(output_name).alias(LABEL),
    ]
    return start_appending(
        model.transform(passengers).select(KEY, *outputs), job_dir, every
    )


def start_feature_extraction(
    passengers: DataFrame,
    imputer: PipelineModel,
    job_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming passenger's feature row. The imputer is never refitted on new data."""
    return start_appending(extract_features(imputer, passengers), job_dir, every)


class StatisticsTable(StoredTable):
    """Per-feature statistics: n_filled, n_null, mean_value, sample_stddev and mode_value."""

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select("feature", "totals.*", F.col("mode.value").alias("mode_value"))
        )

    def update(
        self, updates: DataFrame, features: Sequence[str], batch_id: int
    ) -> None:
        """Merge a batch's updated feature totals and value counts into the table.

        Counts only increase, so the mode is either the stored mode or a value in this batch.
        """
        n_filled = F.col("totals.n_filled")
        value = F.col("value")
        # Ensure every feature has a row, even before the first passenger arrives.
        zero_counts = {"n_filled": 0, "n_null": 0}
        defaults = report_table(
            self.spark,
            [(f, None, True, zero_counts) for f in features],
            _STATE_UPDATE_SCHEMA,
        )
        candidates = updates.unionByName(defaults).select(
            "feature",
            F.when(F.col("is_total"), F.col("totals")).alias("totals"),
            F.when(
                value.isNotNull(), F.struct((-n_filled).alias("rarity"), value)
            ).alias("mode"),
        )
        combined = (
            candidates.unionByName(super().read()) if self.exists() else candidates
        )
        aggregates = F.max("totals").alias("totals"), F.min("mode").alias("mode")
        self.replace(combined.groupBy("feature").agg(*aggregates), batch_id)


def statistics_table(spark: SparkSession, job_dir: str) -> StatisticsTable:
    """Return the table of statistics over all passengers processed so far."""
    return StatisticsTable(spark, f"{job_dir}/statistics")


def start_tracking_statistics(
    passengers: DataFrame,
    job_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
    every: str | None = None,
) -> StreamingQuery:
    """After each batch, store the imputation and scaling statistics for all rows seen so far.

    The state holds each feature's moments, plus the per-value counts needed for an exact mode. A
    batch only updates the counts of the values it contains.
    """
    numeric = passengers.select(
        *(F.col(name).cast("double").alias(name) for name in features)
    )
    values = numeric.unpivot([], list(features), "feature", "value")
    # Grouping sets null out the grouping column, so compute the moments from a copy.
    value_copy = F.col("number")
    totals = F.struct(
        F.count(value_copy).alias("n_filled"),
        F.count_if(value_copy.isNull()).alias("n_null"),
        F.avg(value_copy).alias("mean_value"),
        F.stddev_samp(value_copy).alias("sample_stddev"),
    )
    running_stats = (
        values.withColumn("number", F.col("value"))
        .groupingSets([["feature"], ["feature", "value"]], "feature", "value")
        .agg((F.grouping("value") == 1).alias("is_total"), totals.alias("totals"))
    )
    table = statistics_table(passengers.sparkSession, job_dir)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        table.update(updates, features, batch_id)

    return start_foreach_batch(
        running_stats, write_batch, job_dir, every, mode="update"
    )
