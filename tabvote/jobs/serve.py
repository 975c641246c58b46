"""Process a log of uploads: train models on training files and score the remaining files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.concurrency import map_concurrently
from tabvote.jobs.service import MODEL_NAME, fit_model
from tabvote.jobs.uploads import parse_passenger_files
from tabvote.models.classifiers import Classifier
from tabvote.models.scores import prediction_of
from tabvote.models.storage import is_trained, load_model, save_model
from tabvote.operators.uploads import replay_requests
from tabvote.passengers import KEY, LABEL
from tabvote.session import materialize, stage_to_parquet
from tabvote.sources.files import list_folder
from tabvote.sources.store import VersionedStore

_PREDICTION_SCHEMA = f"upload_id bigint, line_no bigint, {KEY} bigint, model_upload_id bigint, {LABEL} int"

# An accepted file must produce a model even if a column is all null. A constant adds no signal.
_NULL_COLUMN_DEFAULTS = {"age": 0.0, "fare": 0.0, "embarked": ""}


class UploadService:
    """Manage a folder with one model per accepted training file and all predictions so far.

    A run publishes its predictions and request log atomically, so each request is processed exactly
    once across restarts. Models saved by an interrupted run are reused.

    Unlike the train job, the service cannot reject a training file once it has been accepted. If
    age, fare or port is entirely null, that column is filled with a constant and has no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, classifier: Classifier | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.classifier = classifier
        self._runs = VersionedStore(spark, f"{folder}/answers")

    def model_path(self, upload_id: int) -> str:
        return f"{self.folder}/models/{upload_id}"

    def handled(self) -> DataFrame:
        """Return all processed requests with their verdict and status."""
        return self.spark.read.parquet(
            *(f"{run.path}/requests" for run in self._runs.current())
        )

    def refusals(self) -> DataFrame:
        """Return the rejected requests, with the reason in ``refusal``."""
        return self.handled().filter(F.col("refusal").isNotNull())

    def predictions(self, upload_id: int | None = None) -> DataFrame:
        """Return predictions for one or all uploads. Files are sorted by upload for data skipping."""
        folders = [f"{run.path}/predictions" for run in self._runs.current()]
        paths = [
            f"{path}/{name}"
            for path in folders
            for name in list_folder(self.spark, path)
        ]
        df = self.spark.read.schema(_PREDICTION_SCHEMA).parquet(*paths)
        return df if upload_id is None else df.filter(F.col("upload_id") == upload_id)

    def serve(self, requests: DataFrame, lines: DataFrame) -> None:
        """Process the requests, skipping any that a previous run already processed."""
        processed = self.handled() if self._runs.current() else None
        if processed is not None:
            requests = materialize(
                requests.distinct().join(processed, "upload_id", "anti")
            )
            if requests.isEmpty():
                return
        files = parse_passenger_files(lines, only=requests)
        records = files.staged_records()
        outcomes = materialize(
            _replay_new_requests(processed, files.verdicts(requests, records))
        )

        is_training = F.col("status") == "trained"
        model_id = F.when(is_training, F.col("upload_id")).otherwise(
            F.col("model_upload_id")
        )
        assignments = outcomes.filter(model_id.isNotNull()).select(
            "upload_id", "status", model_id.alias("model")
        )
        routed = files.join_by_upload(records.drop("line_text", "reason"), assignments)
        records_by_model = stage_to_parquet(
            routed, "routed", partition_by=["model", "status"]
        )
        # Each model is a separate distributed fit, so only the ids are collected to the driver.
        model_ids = [
            row.model
            for row in assignments.select("model").distinct().toLocalIterator()
        ]

        def write_run(path: str) -> None:
            map_concurrently(
                self.spark,
                lambda m: self._train_and_score(m, records_by_model, path),
                model_ids,
            )
            outcomes.write.parquet(f"{path}/requests")

        self._runs.publish(write_run, whole=False)

    def _train_and_score(
        self, model_id: int, records_by_model: DataFrame, run_path: str
    ) -> None:
        records = records_by_model.filter(F.col("model") == model_id)
        path = self.model_path(model_id)
        if not is_trained(self.spark, path):
            train_df = _fill_all_null_columns(
                records.filter(F.col("status") == "trained")
            )
            save_model(self.spark, fit_model(train_df, self.classifier), path)
        sorted_records = records.filter(F.col("status") == "predicted").orderBy(
            "upload_id", "line_no"
        )
        scored = load_model(self.spark, path).transform(sorted_records)
        output_cols = [
            F.col("model").alias("model_upload_id"),
            prediction_of(MODEL_NAME).alias(LABEL),
        ]
        predictions = scored.select("upload_id", "line_no", KEY, *output_cols)
        predictions.write.parquet(f"{run_path}/predictions/{model_id}")


def _replay_new_requests(processed: DataFrame | None, verdicts: DataFrame) -> DataFrame:
    """Return the outcomes of new requests, which may use models trained in previous runs."""
    if processed is None:
        return replay_requests(verdicts)
    trained = processed.filter(F.col("status") == "trained").select(*verdicts.columns)
    return replay_requests(verdicts.unionByName(trained)).join(
        trained, "upload_id", "anti"
    )


def _fill_all_null_columns(train_df: DataFrame) -> DataFrame:
    non_null_counts = train_df.agg(
        *(F.count(name).alias(name) for name in _NULL_COLUMN_DEFAULTS)
    ).first()
    defaults = {
        name: F.lit(value)
        for name, value in _NULL_COLUMN_DEFAULTS.items()
        if not non_null_counts[name]
    }
    return train_df.withColumns(defaults)
