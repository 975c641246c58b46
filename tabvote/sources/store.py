"""Versioned outputs that stay readable if a run fails mid-write.

Every write goes to a new directory and is committed by creating a marker file. Nothing is renamed
or deleted, which makes this safe on object stores. A store supports one writer at a time.

A stream may write millions of versions. All but the earliest are kept in a directory tree with a
small fan-out, searched newest first, so finding the current versions takes only a few listings.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.concurrency import map_concurrently
from tabvote.operators.relational import latest_per_key
from tabvote.sources.files import create_marker, is_file, list_folder

# Maximum number of versions or subdirectories per directory.
FAN_OUT = 16
# Number of appended parts with a similar span that are compacted into one.
PARTS_PER_MERGE = 8

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)-(?:(?P<whole>whole)|part|since(?P<first>\d+))-[0-9a-f]+)\.done"
)
_VERSION_DIR_PATTERN = re.compile(r"v[0-9]+")


@dataclass(frozen=True)
class Version:
    """A committed write covering version numbers ``first`` through ``number``."""

    number: int
    first: int
    path: str

    @property
    def span(self) -> int:
        return self.number - self.first + 1


def _version_parent_dirs(number: int) -> list[str]:
    """Return a version's parent directories (depth, then leading digits), which sort by version."""
    digits = []
    while number := number // FAN_OUT:
        digits.insert(0, number % FAN_OUT)
    return [f"v{value:02d}" for value in (len(digits), *digits)] if digits else []


class VersionedStore:
    """A directory of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._chain(lambda version: version.number)

    def current(self) -> list[Version]:
        """Return the versions that have not been superseded, oldest first."""
        return self._chain(lambda version: version.first)

    def latest_path(self) -> str:
        """Return the directory of the latest committed version."""
        return self._current_paths()[-1]

    def holds_other_files(self) -> bool:
        """Return whether the path is a file or holds anything but versions, committed or not."""
        return is_file(self.spark, self.path) or not all(
            _VERSION_DIR_PATTERN.fullmatch(name)
            or _COMMIT_MARKER_PATTERN.fullmatch(f"{name.removesuffix('.done')}.done")
            for name in list_folder(self.spark, self.path)
        )

    def publish(
        self, write: Callable[[str], None], whole: bool, number: int | None = None
    ) -> None:
        """Call ``write`` with a new directory, then commit it as a version.

        With ``whole``, the version is a full snapshot that supersedes all earlier ones. Streams
        pass their batch ID as ``number``, so replaying a committed batch is a no-op.
        """
        self._publish(write, "whole" if whole else "part", number)

    def _publish(
        self, write: Callable[[str], None], kind: str, number: int | None
    ) -> None:
        next_number = max(
            (version.number + 1 for version in self._chain(lambda _: 0)), default=0
        )
        number = next_number if number is None else number
        if number < next_number:
            return
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex}"
        version_dir = "/".join([self.path, *_version_parent_dirs(number), name])
        write(version_dir)
        create_marker(self.spark, f"{version_dir}.done")

    def _current_paths(self) -> list[str]:
        paths = [version.path for version in self.current()]
        if not paths:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return paths

    def _chain(self, next_bound: Callable[[Version], int]) -> list[Version]:
        """Walk back from the latest version and return the versions visited, oldest first.

        Each step moves to the latest version numbered below ``next_bound(version)``.
        """
        list_cached = cache(partial(list_folder, self.spark))

        def find_latest(subdirs: list[str], bound: int) -> Version | None:
            directory = "/".join([self.path, *subdirs])
            for name in reversed(list_cached(directory)):
                if _VERSION_DIR_PATTERN.fullmatch(name) and [
                    *subdirs,
                    name,
                ] <= _version_parent_dirs(bound - 1):
                    if latest := find_latest([*subdirs, name], bound):
                        return latest
                elif (marker := _COMMIT_MARKER_PATTERN.fullmatch(name)) and int(
                    marker["number"]
                ) < bound:
                    first = (
                        0
                        if marker["whole"]
                        else int(marker["first"] or marker["number"])
                    )
                    return Version(
                        int(marker["number"]), first, f"{directory}/{marker['folder']}"
                    )
            return None

        chain, bound = [], 2**63
        while bound and (version := find_latest([], bound)):
            chain.append(version)
            bound = next_bound(version)
        return chain[::-1]


class StoredTable(VersionedStore):
    """A Parquet table with atomic overwrites and appends."""

    def exists(self) -> bool:
        return bool(self.current())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self._current_paths())

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        self.publish(rows.write.parquet, whole=True, number=number)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows, compacting them with the latest parts once enough have a similar span.

        With this tiered compaction, both the number of directories to read and the write
        amplification grow logarithmically with the number of appends.
        """
        remaining, to_merge, span = self.current(), [], PARTS_PER_MERGE
        while len(tier := _trailing_versions(remaining, span)) >= PARTS_PER_MERGE - 1:
            remaining, to_merge, span = (
                remaining[: -len(tier)],
                to_merge + tier,
                span * PARTS_PER_MERGE,
            )
        if to_merge:
            existing = self.spark.read.parquet(*(version.path for version in to_merge))
            rows = existing.unionByName(rows).hint("rebalance")
        self._publish(
            rows.write.parquet,
            f"since{to_merge[-1].first}" if to_merge else "part",
            number,
        )


def _trailing_versions(versions: Sequence[Version], span_limit: int) -> list[Version]:
    """Return the trailing versions whose span is below ``span_limit``, newest first."""
    return list(
        takewhile(lambda version: version.span < span_limit, reversed(versions))
    )


class StoredReport(VersionedStore):
    """A set of named Parquet tables that are overwritten in one atomic commit."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        def write_tables(path: str) -> None:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{path}/{name}"),
                tables,
            )

        self.publish(write_tables, whole=True)

    def read(self) -> dict[str, DataFrame]:
        version_dir = self.latest_path()
        names = list_folder(self.spark, version_dir)
        return {
            name: self.spark.read.parquet(f"{version_dir}/{name}") for name in names
        }


class LatestTable:
    """A stored table with the latest row per key, regardless of arrival order.

    Upserts are appended and merged on read, so their cost scales with the batch, not the table.
    Once there are ``max_parts`` parts, the next upsert compacts the table into a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        recency: Sequence[str],
        max_parts: int = 32,
    ):
        self.stored = StoredTable(spark, path)
        self.keys = keys
        self.recency = recency
        self.max_parts = max_parts

    def upsert(self, updates: DataFrame, number: int | None = None) -> None:
        if len(self.stored.current()) < self.max_parts:
            self.stored.publish(
                self._latest(updates).write.parquet, whole=False, number=number
            )
        else:
            self.stored.replace(
                self._latest(self.stored.read().unionByName(updates)), number
            )

    def read(self) -> DataFrame:
        rows = self.stored.read()
        return rows if len(self.stored.current()) == 1 else self._latest(rows)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.recency)


class TotalsTable(StoredTable):
    """A stored table of running totals by key. Each numbered batch is added exactly once."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = keys

    def add(self, increments: DataFrame, number: int) -> None:
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        rows = increments.unionByName(self.read()) if self.exists() else increments
        self.replace(rows.groupBy(*self.keys).agg(*sums), number)
