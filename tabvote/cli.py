"""Command-line interface. Each command is a function taking a SparkSession and its arguments."""

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabvote import presets
from tabvote.errors import InvalidInputError, TabvoteError
from tabvote.jobs import service
from tabvote.jobs.evaluate import evaluate_model
from tabvote.jobs.explore import write_report
from tabvote.jobs.features import load_imputers, stage_datasets, write_feature_tables
from tabvote.jobs.inputs import load_labelled, load_train_and_test
from tabvote.jobs.serve import UploadService
from tabvote.jobs.study import study_and_submit
from tabvote.jobs.submit import train_and_submit
from tabvote.jobs.tune import tune_member
from tabvote.jobs.uploads import import_records, upsert_uploads
from tabvote.passengers import LABELLED_LAYOUT, UNLABELLED_LAYOUT
from tabvote.session import build_session, discarding_work_folders
from tabvote.sources.store import StoredTable
from tabvote.streaming import passengers as passenger_streams
from tabvote.streaming import scores as score_streams
from tabvote.streaming import uploads as upload_streams
from tabvote.streaming.runner import read_parquet_stream


def _print_report(lines: Iterable[dict]) -> None:
    for line in lines:
        print(json.dumps(line))


def submit(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output: str,
    tuning: bool,
    model: str | None = None,
    report: str | None = None,
) -> None:
    """Fit three classifiers, optionally tuned, and write their majority vote as one sorted file."""
    _print_report(
        train_and_submit(spark, train_csv, test_csv, output, tuning, model, report)
    )


def study(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output: str,
    model: str | None = None,
    report: str | None = None,
) -> None:
    """Tune three classifiers on the large grids and write their soft-voting predictions."""
    best_rows = study_and_submit(
        spark, train_csv, test_csv, output, model, report
    ).collect()
    _print_report(
        row.asDict() | {"settings": json.loads(row.settings)}
        for row in sorted(best_rows)
    )


def train(
    spark: SparkSession,
    train_csv: str,
    model: str,
    classifier: str | None = None,
    settings: dict | None = None,
) -> None:
    """Fit preprocessing and a classifier and save them, overwriting the previous model."""
    preset = (
        presets.CLASSIFIERS[classifier] if classifier else presets.SERVICE_CLASSIFIER
    )
    if unknown_keys := (settings or {}).keys() - vars(preset).keys():
        raise InvalidInputError(
            f"{preset} has no setting {', '.join(sorted(unknown_keys))}"
        )
    service.train(spark, train_csv, model, replace(preset, **(settings or {})))


def tune(spark: SparkSession, member: str, train_csv: str, model: str) -> None:
    """Grid-search one classifier and save the best model, overwriting the previous one."""
    search = tune_member(load_labelled(spark, train_csv), member, model)
    _print_report(point.describe() for point in search.points)


def predict(spark: SparkSession, model: str, test_csv: str, output: str) -> None:
    """Score passengers with the stored model and export the predictions."""
    service.predict(spark, model, test_csv, output)


def evaluate(spark: SparkSession, model: str, labelled_csv: str, report: str) -> None:
    """Evaluate the stored model, and each member of an ensemble, on labelled passengers."""
    metrics_df = evaluate_model(model, load_labelled(spark, labelled_csv), report)
    _print_report(row.asDict() for row in sorted(metrics_df.collect()))


def explore(spark: SparkSession, train_csv: str, output: str) -> None:
    """Write the column profile and the source table for each exploration chart."""
    write_report(load_labelled(spark, train_csv), output)


def features(spark: SparkSession, train_csv: str, test_csv: str, output: str) -> None:
    """Write feature tables for training and scoring, along with the fitted imputers."""
    write_feature_tables(load_train_and_test(spark, train_csv, test_csv), output)


def stage(spark: SparkSession, train_csv: str, test_csv: str, output: str) -> None:
    """Write both inputs as one narrow, evenly partitioned table."""
    stage_datasets(load_train_and_test(spark, train_csv, test_csv), output)


def import_uploads(spark: SparkSession, lines: str, output: str) -> None:
    """Write valid uploaded records as typed rows and quarantine invalid lines with a reason."""
    records_df = import_records(spark.read.parquet(lines), f"{output}/quarantine")
    StoredTable(spark, f"{output}/records").replace(records_df)


def merge_uploads(spark: SparkSession, requests: str, lines: str, folder: str) -> None:
    """Upsert the accepted uploads into the stored passenger table."""
    upsert_uploads(spark.read.parquet(requests), spark.read.parquet(lines), folder)


def answer_uploads(spark: SparkSession, requests: str, lines: str, folder: str) -> None:
    """Train on, score or reject each unprocessed upload."""
    UploadService(spark, folder).serve(
        spark.read.parquet(requests), spark.read.parquet(lines)
    )


def stream_predict(
    spark: SparkSession,
    model: str,
    arrivals: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Score a stream of passengers with the stored model."""
    stream_df = read_parquet_stream(spark, arrivals, UNLABELLED_LAYOUT.schema)
    passenger_streams.start_predicting(
        stream_df, model, folder, every
    ).awaitTermination()


def stream_features(
    spark: SparkSession,
    fills: str,
    arrivals: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Extract features from a stream of passengers."""
    stream_df = read_parquet_stream(spark, arrivals, UNLABELLED_LAYOUT.schema)
    imputers = load_imputers(spark, fills)
    passenger_streams.start_feature_extraction(
        stream_df, imputers, folder, every
    ).awaitTermination()


def stream_statistics(
    spark: SparkSession, arrivals: str, folder: str, every: str | None = None
) -> None:
    """Maintain running statistics over a stream of labelled passengers."""
    stream_df = read_parquet_stream(spark, arrivals, LABELLED_LAYOUT.schema)
    passenger_streams.start_tracking_statistics(
        stream_df, folder, every=every
    ).awaitTermination()


def stream_uploads(
    spark: SparkSession,
    arrivals: str,
    lines: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Validate uploads as their requests arrive, and maintain daily totals."""
    stream_df = read_parquet_stream(spark, arrivals, upload_streams.REQUEST_SCHEMA)
    upload_streams.start_validating(stream_df, lines, folder, every).awaitTermination()


def stream_votes(
    spark: SparkSession, arrivals: str, folder: str, every: str | None = None
) -> None:
    """Emit each majority vote once scores from all ensemble members have arrived."""
    stream_df = read_parquet_stream(spark, arrivals, score_streams.SCORE_SCHEMA)
    members = list(presets.BATCH_MEMBERS)
    score_streams.start_voting(stream_df, members, folder, every).awaitTermination()


def stream_latest(
    spark: SparkSession, arrivals: str, folder: str, every: str | None = None
) -> None:
    """Upsert each ensemble member's latest prediction per passenger as scores arrive."""
    stream_df = read_parquet_stream(spark, arrivals, score_streams.SCORE_SCHEMA)
    score_streams.start_upserting_predictions(
        stream_df, folder, every
    ).awaitTermination()


def stream_accuracy(
    spark: SparkSession,
    arrivals: str,
    outcomes: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Track each ensemble member's daily accuracy as scores and true labels arrive."""
    scores_df = read_parquet_stream(spark, arrivals, score_streams.SCORE_SCHEMA)
    labels_df = read_parquet_stream(spark, outcomes, score_streams.OUTCOME_SCHEMA)
    score_streams.start_tracking_accuracy(
        scores_df, labels_df, folder, every
    ).awaitTermination()


def query(
    spark: SparkSession, plan: Callable, data_dir: str, save: str | None = None
) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    result_df: DataFrame = plan(spark, data_dir)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=40)


def _true_or_false(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _json_object(text: str) -> dict:
    if not isinstance(value := json.loads(text), dict):
        raise argparse.ArgumentTypeError(f"expected a JSON object, not {text!r}")
    return value


def _plan(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            pkgutil.resolve_name(f"tabvote.plans.{module_name}:"), function_name
        )
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from None


COMMANDS = (
    submit,
    study,
    train,
    tune,
    predict,
    evaluate,
    explore,
    features,
    stage,
    import_uploads,
    merge_uploads,
    answer_uploads,
    stream_predict,
    stream_features,
    stream_statistics,
    stream_uploads,
    stream_votes,
    stream_latest,
    stream_accuracy,
    query,
)

ARGUMENTS = {
    "train_csv": {"help": "CSV file or folder of labelled passengers"},
    "test_csv": {"help": "CSV file or folder of passengers to score"},
    "output": {"help": "folder for the result, which replaces an earlier one"},
    "tuning": {"help": "true or false", "type": _true_or_false},
    "model": {"help": "folder of the stored model"},
    "labelled_csv": {
        "help": "CSV file or folder of labelled passengers that the model never saw"
    },
    "report": {"help": "folder for the tables of metrics, which replace earlier ones"},
    "classifier": {
        "help": "instead of 100 boosted trees",
        "choices": list(presets.CLASSIFIERS),
    },
    "settings": {
        "help": 'changes to its settings, such as {"max_depth": 4}',
        "type": _json_object,
    },
    "fills": {"help": "the output folder of the features command"},
    "member": {"help": "the classifier to tune", "choices": list(presets.BATCH_GRIDS)},
    "requests": {"help": "Parquet table of upload requests"},
    "lines": {"help": "Parquet table of the uploaded files' lines"},
    "folder": {"help": "folder in which the job keeps its tables and its progress"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "outcomes": {"help": "folder in which Parquet files of true labels arrive"},
    "every": {"help": "keep running with this batch interval, such as '1 minute'"},
    "plan": {"help": "module and query, such as evaluation.roc_auc", "type": _plan},
    "data_dir": {"help": "folder of <table>.parquet files or folders"},
    "save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in COMMANDS."""
    parser = argparse.ArgumentParser(prog="tabvote")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            prefix = "" if parameter.default is parameter.empty else "--"
            subparser.add_argument(prefix + parameter.name, **ARGUMENTS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exit before starting a Spark session if argument parsing fails."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark = build_session(f"tabvote {command.__name__}")
    try:
        with discarding_work_folders(spark):
            command(spark, **args)
    except TabvoteError as error:
        print(f"tabvote: {error}", file=sys.stderr)
        return 1
    return 0
