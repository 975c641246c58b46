"""Evaluation job: measure a saved model's performance on held-out labelled passengers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.models.scores import explode_outputs, output_names
from tabvote.models.storage import load_model
from tabvote.operators.metrics import METRICS, evaluate
from tabvote.passengers import LABEL
from tabvote.sources.store import StoredTable


def evaluate_model(
    model_path: str,
    labelled_df: DataFrame,
    report_path: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Write and return counts and five metrics per group and ``voter`` (member or ensemble).

    Rows whose label is not 0 or 1 are excluded. The model is not refitted.
    """
    spark = labelled_df.sparkSession
    model = load_model(spark, model_path)
    scored_df = model.transform(labelled_df.filter(F.col(LABEL).isin(0, 1)))
    outputs_df = scored_df.select(
        *group_cols, LABEL, explode_outputs(output_names(model))
    )
    voters_df = outputs_df.withColumnRenamed("model_name", "voter")
    metrics_df = evaluate(
        voters_df, [*group_cols, "voter"], "score", "prediction", LABEL
    )
    report = StoredTable(spark, report_path)
    report.replace(
        metrics_df.select(
            *group_cols, "voter", "n_rows", "n_positive", "tp", "fp", *METRICS
        )
    )
    return report.read()
