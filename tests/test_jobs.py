import json
import statistics
from dataclasses import replace
from pathlib import Path

import pytest
from tabvote.cli import COMMANDS, build_parser, main
from tabvote.jobs import explore
from tabvote.jobs.features import read_feature_table, stage_datasets
from tabvote.passengers import LABELLED_LAYOUT, UNLABELLED_LAYOUT
from tabvote.plans import uploads
from tabvote.sources.store import StoredTable
from tests.support import tables
from tests.support.compare import assert_same_rows


@pytest.fixture
def paths(odd, tmp_path):
    """Map names to paths for valid CSV inputs, a deliberately malformed CSV and unwritten outputs."""
    contents = {
        "train": tables.csv_lines(odd["passengers_train"], LABELLED_LAYOUT),
        "test": tables.csv_lines(odd["passengers_test"], list(UNLABELLED_LAYOUT)[::-1]),
        "few": tables.csv_lines(tables.passengers(1, 5), LABELLED_LAYOUT),
        "broken": tables.csv_lines(
            [tables.make_passenger(1) | {"age": "old"}], LABELLED_LAYOUT
        ),
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines))
    names = (*contents, "model", "output", "report", "stream")
    return {name: str(tmp_path / name) for name in names}


@pytest.fixture
def run(spark, paths, capsys):
    """Return a CLI runner that resolves arguments via ``paths`` and parses the JSON output."""

    def run_command(name, *arguments):
        assert (
            main([name, *(paths.get(argument, argument) for argument in arguments)])
            == 0
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["submit", "a", "b", "c"],
        ["submit", "a", "b", "c", "yes"],
        ["query", "no.such", "a"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_help_lists_every_command():
    usage = build_parser().format_help()
    assert all(command.__name__.replace("_", "-") in usage for command in COMMANDS)


def test_expected_error_is_reported_without_stack_trace(spark, paths, capsys):
    assert main(["predict", paths["model"], paths["test"], paths["output"]]) == 1
    assert "not trained" in capsys.readouterr().err


def test_query_saves_result_as_parquet(spark, run, paths, odd_dir):
    run("query", "profiling.head_rows", odd_dir, "--save", "output")
    assert spark.read.parquet(paths["output"]).count() == 100


def test_import_uploads_splits_valid_and_quarantined_records(
    spark, odd, odd_dir, run, paths
):
    run("import-uploads", f"{odd_dir}/upload_lines.parquet", "output")
    valid = StoredTable(spark, f"{paths['output']}/records").read()
    quarantined = StoredTable(spark, f"{paths['output']}/quarantine").read()
    keys = {
        (row["upload_id"], row["line_no"])
        for row in odd["upload_lines"]
        if row["line_text"]
    }
    actual = [row[:2] for row in valid.collect() + quarantined.collect()]
    assert_same_rows(actual, [key for key in keys if key[1] != 1])


def test_explore_rerun_overwrites_report(spark, odd, run, paths):
    for source in ("few", "train"):
        run("explore", source, "output")
    report = explore.read_report(spark, paths["output"])
    assert len(report) == 6 and not any(table.isEmpty() for table in report.values())
    profile = report["profile"].collect()
    assert [row.n_rows for row in profile] == [len(odd["passengers_train"])] * 12


def test_features_rerun_overwrites_feature_tables(spark, odd, run, paths):
    for source in ("few", "train"):
        run("features", source, "test", "output")
    for name in ("train", "test"):
        table = read_feature_table(spark, paths["output"], name)
        assert table.count() == len(odd[f"passengers_{name}"])
        assert ("survived" in table.columns) == (name == "train")


def test_staging_rebalances_skewed_partitions(spark, tmp_path):
    stage_datasets({"old": spark.range(5)}, str(tmp_path), ["id"])
    skewed = spark.range(300_000, numPartitions=1).union(
        spark.range(50, numPartitions=10)
    )
    staged = stage_datasets(
        {"train": skewed, "test": spark.range(100_000)}, str(tmp_path), ["id"]
    )
    assert_same_rows(
        staged.groupBy("dataset").count(), [("train", 300_050), ("test", 100_000)]
    )
    latest_path = Path(StoredTable(spark, str(tmp_path)).latest_path())
    sizes = [file.stat().st_size for file in latest_path.glob("dataset=*/*.parquet")]
    assert len(sizes) > 2 and max(sizes) < 2 * min(sizes)
