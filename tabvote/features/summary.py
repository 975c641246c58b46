"""Shared summary statistics for fitting imputers, encoders and scalers.

Counts and moments are mergeable, so a single aggregation by fold serves every step of a recipe,
both for the full table and for each cross-validation training split. High-cardinality groupings
are not collected to the driver; steps that need them are fitted on the underlying DataFrame.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabvote.concurrency import run_concurrently
from tabvote.operators.folds import FOLD

# Maximum cells per fold for a grouping to be collected to the driver and inlined into query plans.
MAX_GATHERED_CELLS = 500


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations of non-null values, plus the null count."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0
    n_null: int = 0

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        n_null = self.n_null + other.n_null
        if not self.n or not other.n:
            return replace(self if self.n else other, n_null=n_null)
        delta = other.mean - self.mean
        between_squares = delta * delta * self.n * other.n / n
        mean = self.mean + delta * other.n / n
        return Moments(n, mean, self.squares + other.squares + between_squares, n_null)

    def stddev(self, ddof: int = 0) -> float:
        """Return the standard deviation with divisor n - ddof, or 0 if it is undefined."""
        return math.sqrt(self.squares / (self.n - ddof)) if self.n > ddof else 0.0

    def filled_with(self, value: float) -> "Moments":
        return replace(self, n_null=0) + Moments(self.n_null, value)


@dataclass(frozen=True)
class Needs:
    """Statistics required to fit a step: moments, modes, and row counts per grouping set."""

    moments: tuple[str, ...] = ()
    modes: tuple[str, ...] = ()
    groupings: tuple[tuple[str, ...], ...] = ()

    def __or__(self, other: "Needs") -> "Needs":
        return Needs(
            _deduplicate(self.moments + other.moments),
            _deduplicate(self.modes + other.modes),
            _deduplicate(self.groupings + other.groupings),
        )

    @property
    def factors(self) -> tuple[str, ...]:
        return _deduplicate(
            column for grouping in self.groupings for column in grouping
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return _deduplicate(self.factors + self.moments + self.modes)


@dataclass(frozen=True)
class Cell:
    """Aggregates for the rows that share a grouping key within one fold."""

    values: dict[str, object]
    n_rows: int
    moments: dict[str, Moments]


@dataclass(frozen=True)
class Summary:
    """Table statistics used to fit steps. Each grouping's cells cover every row of the table.

    ``rows`` returns the underlying DataFrame, for groupings that were too large to collect.
    """

    cells: dict[frozenset[str], list[Cell]]
    modes: dict[str, object]
    rows: Callable[[], DataFrame]

    @property
    def n_rows(self) -> int:
        return sum(cell.n_rows for cell in next(iter(self.cells.values())))

    def has_cells_by(self, *columns: str) -> bool:
        return frozenset(columns) in self.cells

    def cells_by(self, *columns: str) -> list[Cell]:
        return self.cells[frozenset(columns)]

    def counts(self, column: str) -> Counter:
        """Return the row count for each non-null value in the column."""
        counts = Counter()
        for cell in self.cells_by(column):
            counts[cell.values[column]] += cell.n_rows
        del counts[None]
        return counts

    def moments(self, column: str) -> Moments:
        for cells in self.cells.values():
            if all(column in cell.moments for cell in cells):
                return sum((cell.moments[column] for cell in cells), Moments())
        return summarize(self.rows(), Needs(moments=(column,))).moments(column)

    def through(self, step: Transformer) -> "Summary":
        """Return a copy of the summary with the step applied lazily to ``rows``."""
        return replace(self, rows=lambda: step.transform(self.rows()))

    def filled(
        self,
        column: str,
        get_fill_value: Callable[[Cell], object],
        given: Sequence[str] = (),
    ) -> "Summary":
        """Return the summary as it would be after imputing the column's nulls.

        The fill value may depend on the ``given`` columns. Groupings without those columns cannot
        compute it, so they drop the column's moments.
        """

        def impute_cell(cell: Cell) -> Cell:
            values = dict(cell.values)
            moments = dict(cell.moments)
            column_moments = moments.pop(column, None)
            if values.keys() >= set(given):
                if column_moments is not None:
                    moments[column] = column_moments.filled_with(get_fill_value(cell))
                if column in values and values[column] is None:
                    values[column] = get_fill_value(cell)
            return Cell(values, cell.n_rows, moments)

        return replace(
            self,
            cells={
                key: list(map(impute_cell, cells)) for key, cells in self.cells.items()
            },
        )


def summarize(rows: DataFrame, needs: Needs) -> Summary:
    """Compute the requested statistics over all rows."""
    full_summary, _ = summarize_by_fold(rows, needs, n_folds=0)
    return full_summary


def summarize_by_fold(
    rows: DataFrame, needs: Needs, n_folds: int
) -> tuple[Summary, dict[int, Summary]]:
    """Return the full summary and, for each non-empty fold, a summary excluding that fold."""
    fold_col = F.col(FOLD) if n_folds else F.lit(0)
    rows = rows.select(fold_col.alias(FOLD), *needs.columns)
    held_out = [None, *range(n_folds)]
    fold_cells, modes = run_concurrently(
        rows.sparkSession,
        lambda: _collect_cells(rows, needs, MAX_GATHERED_CELLS * max(n_folds, 1)),
        lambda: _find_modes(rows, needs.modes, held_out),
    )

    def exclude_fold(excluded: int | None) -> Summary:
        cells = {
            key: [cell for fold, cell in fold_cells[key] if fold != excluded]
            for key in fold_cells
        }
        is_train = ~F.col(FOLD).eqNullSafe(excluded)
        return Summary(cells, modes[excluded], lambda: rows.filter(is_train))

    nonempty_folds = {fold for cells in fold_cells.values() for fold, _ in cells}
    return exclude_fold(None), {
        fold: exclude_fold(fold) for fold in range(n_folds) if fold in nonempty_folds
    }


def _deduplicate(items: Iterable) -> tuple:
    return tuple(dict.fromkeys(items))


def _aggregate_cells(
    rows: DataFrame, needs: Needs, groupings: Iterable[frozenset[str]]
) -> DataFrame:
    numeric_cols = [F.col(f"_{column}_number") for column in needs.moments]
    # Grouping sets null out grouping columns, so compute the moments from copies.
    input_df = rows.withColumns(
        {f"_{c}_number": F.col(c).cast("double") for c in needs.moments}
    )
    return input_df.groupingSets(
        [[FOLD, *sorted(cols)] for cols in groupings], FOLD, *needs.factors
    ).agg(
        F.struct(*((F.grouping(c) == 0).alias(c) for c in needs.factors)).alias(
            "_grouped"
        ),
        F.count("*").alias("_n_rows"),
        *(
            F.struct(F.count(x), F.avg(x), F.var_pop(x), F.min(x)).alias(
                f"_{column}_moments"
            )
            for column, x in zip(needs.moments, numeric_cols)
        ),
    )


def _collect_cells(
    rows: DataFrame, needs: Needs, max_cells: int
) -> dict[frozenset[str], list[tuple[int, Cell]]]:
    """Collect groupings with at most ``max_cells`` cells, or per-fold totals if none qualify."""
    groupings = _deduplicate(map(frozenset, needs.groupings)) or (frozenset(),)
    cells_df = _aggregate_cells(rows, needs, groupings)
    collected = cells_df.take(max_cells * len(groupings) + 1)
    if (
        max(Counter(row["_grouped"] for row in collected).values(), default=0)
        > max_cells
    ):
        sizes = cells_df.groupBy("_grouped").count().collect()
        small_groupings = (
            tuple(compress(needs.factors, mask))
            for mask, n in sorted(sizes)
            if n <= max_cells
        )
        return _collect_cells(
            rows, replace(needs, groupings=tuple(small_groupings)), max_cells
        )
    fold_cells = {grouping: [] for grouping in groupings}
    # Sort so that moments merge in a fixed order and floating-point results are reproducible.
    for row in sorted(collected, key=repr):
        values = {
            column: row[column] for column in needs.factors if row["_grouped"][column]
        }
        moments = {
            c: _moments(row[f"_{c}_moments"], row["_n_rows"]) for c in needs.moments
        }
        fold_cells[frozenset(values)].append(
            (row[FOLD], Cell(values, row["_n_rows"], moments))
        )
    return fold_cells


def _moments(aggregates: Row, n_rows: int) -> Moments:
    n, mean, variance, min_value = aggregates
    if not n:
        return Moments(n_null=n_rows)
    # Use the minimum for constant values: rounding in the mean would add false variance on merge.
    return Moments(n, mean if variance else min_value, variance * n, n_rows - n)


def _find_modes(
    rows: DataFrame, columns: Sequence[str], held_out: Sequence[int | None]
) -> dict[int | None, dict[str, object]]:
    """Compute modes on the cluster, since column cardinality is unbounded."""
    modes = defaultdict(dict)
    if not columns:
        return modes
    train_counts = [
        F.count_if(~F.col(FOLD).eqNullSafe(fold)).alias(f"_n_{fold}")
        for fold in held_out
    ]
    counts_df = rows.groupingSets([[column] for column in columns], *columns).agg(
        *train_counts
    )
    candidates = {
        (fold, column): F.when(
            F.col(column).isNotNull() & (F.col(f"_n_{fold}") > 0),
            F.struct(-F.col(f"_n_{fold}"), F.col(column).alias("value")),
        )
        for fold in held_out
        for column in columns
    }
    modes_row = counts_df.agg(
        *(F.min(candidate).value for candidate in candidates.values())
    ).first()
    for (fold, column), value in zip(candidates, modes_row):
        modes[fold][column] = value
    return modes
