"""Train multiple tree ensembles on multiple training sets in shared passes over the data.

Spark ML runs one job per tree level and model, so a grid of 28 boosted models of 100 trees on five
folds takes 84,000 jobs. Here one aggregation covers that level for every model on every fold,
reducing this to 900. Forests that differ only in depth are grown once and truncated to each depth.
Rows with the same bins and label are aggregated into a single "cell" before the first pass.

With few columns there are few cells, regardless of the row count. Up to a fixed number of cells,
tasks are split by tree instead of by cell, and all levels are grown in a single job.

Splits, residuals and scores follow Spark ML's rules. The rows are stored as an RDD of NumPy
blocks, since each pass is too short to justify the overhead of query planning.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.concurrency import map_concurrently
from tabvote.models import growth
from tabvote.models.binning import Binning, find_binnings
from tabvote.models.growth import Bins, Grove, Level, SplitRequest
from tabvote.models.scores import with_member_output_columns
from tabvote.models.training_set import TrainingSet, task_count
from tabvote.session import materialize, get_shared_root, stage_to_parquet

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(growth)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 16_384
# Each task grows whole trees as long as the cells fit in this many blocks. Above that, forests
# still use partitions of this size, since their histograms are large.
BLOCKS_PER_FOREST_PART = 16
# Maximum number of histogram bins (16 bytes each) across all nodes in one pass.
BINS_PER_PASS = 4_000_000
# Number of partial histograms each task merges during tree aggregation.
FAN_IN = 32
TREES_PER_CHECKPOINT = 10
TREES_PER_TASK = 10

_SCORING_BATCH_SIZE = 2048
# Histograms up to this fraction of BINS_PER_PASS are collected, which is faster than a shuffle.
_GATHERED_SHARE = 0.25


class BoostingConfig(Protocol):
    n_trees: int
    max_depth: int
    learning_rate: float


class BaggingConfig(Protocol):
    n_trees: int
    max_depth: int
    seed: int

    def features_per_split(self, width: int) -> int: ...


class _Blocks(NamedTuple):
    """An RDD of ``(set index, partition id, arrays)``. Each partition belongs to one training set."""

    spark: SparkSession
    records: RDD
    n_parts: int


class BinnedScorer(Transformer):
    """Adds score and predicted class columns for several models, using one function of the bins.

    Each distinct combination of bins is scored once and joined back to the rows.
    """

    def __init__(
        self,
        names: Sequence[str],
        binning: Binning,
        score_fn: Callable[[np.ndarray], np.ndarray],
    ):
        super().__init__()
        self.names = names
        self.binning = binning
        self.score = score_fn

    def _transform(self, rows: DataFrame) -> DataFrame:
        score_fn = self.score

        @F.arrow_udf("array<double>")
        def score_batch(codes: pa.Array) -> pa.Array:
            matrix = codes.flatten().to_numpy().reshape(len(codes), -1)
            batch_starts = range(0, len(matrix), _SCORING_BATCH_SIZE)
            scores = np.hstack(
                [score_fn(matrix[i : i + _SCORING_BATCH_SIZE]) for i in batch_starts]
            )
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(scores)
            return pa.ListArray.from_arrays(offsets, scores.T.ravel())

        bin_cols = {f"_bin_{i}": code for i, code in enumerate(self.binning.codes)}
        binned_df = rows.withColumns(bin_cols)
        # Repartition: cells are small but expensive to score, so Spark would use too few tasks.
        n_tasks = rows.sparkSession.sparkContext.defaultParallelism
        cells_df = binned_df.select(*bin_cols).distinct().repartition(n_tasks)
        cell_scores_df = cells_df.withColumn("_all", score_batch(F.array(*bin_cols)))
        scored_df = binned_df.join(cell_scores_df, list(bin_cols), "left")
        return with_member_output_columns(scored_df, self.names, F.col("_all")).drop(
            *bin_cols
        )


def merge_binned_scorers(stages: Sequence[Transformer]) -> list[Transformer]:
    """Merge scorers that share a binning so they need only one join, keeping all other stages."""
    scorers_by_binning = defaultdict(list)
    other_stages = []
    for stage in stages:
        (
            scorers_by_binning[id(stage.binning)]
            if isinstance(stage, BinnedScorer)
            else other_stages
        ).append(stage)
    merged_scorers = [
        BinnedScorer(
            [name for stage in group for name in stage.names],
            group[0].binning,
            partial(_stacked_scores, [stage.score for stage in group]),
        )
        for group in scorers_by_binning.values()
    ]
    return [*merged_scorers, *other_stages]


def _stacked_scores(scorers: Sequence[Callable], codes: np.ndarray) -> np.ndarray:
    return np.vstack([score_fn(codes) for score_fn in scorers])


def fit_boosted_scorers(
    models: Mapping[str, BoostingConfig], datasets: Sequence[TrainingSet], max_bins: int
) -> list[BinnedScorer]:
    """Fit every boosted model on every training set, after aggregating rows by bins and label."""
    binnings = find_binnings(datasets, max_bins)
    trees_by_set = grow_boosted_trees(list(models.values()), datasets, binnings)
    return [
        BinnedScorer(
            list(models), binning, partial(_boosted_scores, binning.bins, trees)
        )
        for binning, trees in zip(binnings, trees_by_set, strict=True)
    ]


def grow_boosted_trees(
    models: Sequence[BoostingConfig],
    datasets: Sequence[TrainingSet],
    binnings: Sequence[Binning],
) -> list[list[tuple]]:
    """Return the models' step sizes and tree levels for each training set and iteration."""

    def aggregate_cells(number: int) -> tuple[DataFrame, int]:
        data = datasets[number]
        codes = binnings[number].codes
        cells_df = materialize(data.rows.groupBy(*codes, data.label).count())
        return cells_df, cells_df.count()

    def init_block(matrix: np.ndarray, n_models: int = len(models)) -> dict:
        signs = 2.0 * matrix[:, -2] - 1
        margins = np.zeros((n_models, len(matrix)))
        return {
            "codes": matrix[:, :-2].astype(np.int32),
            "signs": signs,
            "weights": matrix[:, -1].astype(float),
            "margins": margins,
        }

    tables = map_concurrently(datasets[0].spark, aggregate_cells, range(len(datasets)))
    hyperparams = np.array([(m.n_trees, m.max_depth, m.learning_rate) for m in models])
    n_trees, max_depths, learning_rates = hyperparams.T
    # The first tree is fitted directly to the labels, with a step size of 1.
    schedule = [
        (
            max_depths * (iteration < n_trees),
            (learning_rates if iteration else 1.0) * (iteration < n_trees),
        )
        for iteration in range(int(n_trees.max()))
    ]
    if _fits_in_one_task(tables):
        n_cells = max(n_cells for _, n_cells in tables)
        blocks = _build_blocks(tables, partial(init_block, n_models=1), n_cells)
        return _boost_in_tasks(blocks, binnings, schedule, len(models))
    blocks = _build_blocks(tables, init_block, ROWS_PER_BLOCK)
    trees_by_set = [[] for _ in datasets]
    stale_rdds = []
    try:
        for iteration, (depths, step_sizes) in enumerate(schedule):
            groves = [
                _init_full_feature_trees(binning.bins, depths) for binning in binnings
            ]
            _grow_trees(blocks, groves, partial(_residuals, iteration == 0))
            while stale_rdds:
                stale_rdds.pop().unpersist()
            for trees, grove in zip(trees_by_set, groves, strict=True):
                trees.append((step_sizes, grove.levels))
            stale_rdds.append(blocks.records)
            latest_trees = [
                (binning.bins, trees[-1:])
                for binning, trees in zip(binnings, trees_by_set)
            ]
            records = blocks.records.map(partial(_update_margins, latest_trees))
            blocks = blocks._replace(
                records=records.persist(StorageLevel.MEMORY_AND_DISK)
            )
            if iteration % TREES_PER_CHECKPOINT == 0:
                blocks.records.checkpoint()
    finally:
        for records in (*stale_rdds, blocks.records):
            records.unpersist()
    return trees_by_set


def _boost_in_tasks(
    blocks: _Blocks,
    binnings: Sequence[Binning],
    schedule: Sequence[tuple],
    n_models: int,
) -> list[list[tuple]]:
    """Run one boosting task per model and training set, with the scheduled depths and step sizes."""

    def fit_dataset(number: int) -> list[tuple]:
        task_fn = partial(_boost, binnings[number].bins, schedule)
        models = _distribute_work(blocks, number, range(n_models), task_fn)
        return [
            (step_sizes, growth.concat_trees(trees))
            for (_, step_sizes), *trees in zip(schedule, *models)
        ]

    try:
        blocks.records.count()
        return map_concurrently(blocks.spark, fit_dataset, range(len(binnings)))
    finally:
        blocks.records.unpersist()


def _boost(
    bins: Bins, schedule: Sequence[tuple], arrays: dict, model: int
) -> list[list[Level]]:
    trees = []
    for depths, step_sizes in schedule:
        grove = _init_full_feature_trees(bins, depths[[model]])
        [weights], [targets] = _residuals(not trees, 0, arrays, np.arange(1))
        leaf_values = grove.grow_on(arrays["codes"], weights, targets)
        arrays = arrays | {
            "margins": arrays["margins"] + step_sizes[model] * leaf_values
        }
        trees.append(grove.levels)
    return trees


def fit_forest_scorers(
    models: Mapping[str, BaggingConfig], datasets: Sequence[TrainingSet], max_bins: int
) -> list[BinnedScorer]:
    """Fit every forest on every training set, with a row-level bootstrap sample per tree."""
    binnings = find_binnings(datasets, max_bins)
    forests_by_set = grow_forests(list(models.values()), datasets, binnings)
    return [
        BinnedScorer(
            list(models), binning, partial(_mean_scores, binning.bins, forests)
        )
        for binning, forests in zip(binnings, forests_by_set, strict=True)
    ]


def grow_forests(
    models: Sequence[BaggingConfig],
    datasets: Sequence[TrainingSet],
    binnings: Sequence[Binning],
) -> list[list[list[Level]]]:
    """Return the tree levels for each training set and forest."""
    spark = datasets[0].spark
    groves, keys_by_set, forest_specs = zip(
        *(_init_forest_trees(models, binning.bins) for binning in binnings)
    )
    # Trees with the same key share a bootstrap sample, regardless of their feature subset size.
    distinct_keys = np.unique(keys_by_set[0])
    sample_indices = [
        np.searchsorted(distinct_keys, tree_keys) for tree_keys in keys_by_set
    ]

    def aggregate_cells(number: int) -> tuple[DataFrame, int]:
        cells_df = stage_to_parquet(
            _aggregate_bootstrap_counts(
                datasets[number], binnings[number], distinct_keys
            ),
            "cells",
        )
        return cells_df, cells_df.count()

    def init_block(matrix: np.ndarray, n_samples: int = len(distinct_keys)) -> dict:
        codes, labels, sample_counts = np.split(
            matrix, [-n_samples - 1, -n_samples], axis=1
        )
        return {
            "codes": codes.astype(np.int32),
            "labels": labels.ravel().astype(np.uint8),
            "draws": sample_counts.T.astype(
                np.min_scalar_type(sample_counts.max()), order="C"
            ),
        }

    tables = map_concurrently(spark, aggregate_cells, range(len(datasets)))
    blocks = _build_blocks(tables, init_block, ROWS_PER_BLOCK * BLOCKS_PER_FOREST_PART)
    n_jobs = math.ceil(
        spark.sparkContext.defaultParallelism / blocks.records.getNumPartitions()
    )
    try:
        if _fits_in_one_task(tables):
            return _grow_forests_in_tasks(blocks, groves, sample_indices, forest_specs)
        _grow_trees(
            blocks, groves, partial(_bootstrap_sample, sample_indices), _is_pure, n_jobs
        )
    finally:
        blocks.records.unpersist()
    return [
        _extract_forests(grove.levels, specs)
        for grove, specs in zip(groves, forest_specs, strict=True)
    ]


def _fits_in_one_task(tables: Sequence[tuple[DataFrame, int]]) -> bool:
    return all(
        n_cells <= ROWS_PER_BLOCK * BLOCKS_PER_FOREST_PART for _, n_cells in tables
    )


def _distribute_work(
    blocks: _Blocks, number: int, work_items: Sequence, task_fn: Callable
) -> list:
    """Run ``task_fn(arrays, work_item)`` in one task per item, on all cells of a small training set."""

    def run_task(pairs: Iterable[tuple]) -> list:
        records, (work_item, *_) = zip(*pairs, strict=True)
        set_blocks = [arrays for _, _, arrays in records]
        arrays = {
            name: np.concatenate(
                [block[name] for block in set_blocks], axis=0 if name == "codes" else -1
            )
            for name in set_blocks[0]
        }
        return [task_fn(arrays, work_item)]

    sc = blocks.spark.sparkContext
    n_tasks = len(work_items)
    pairs = blocks.records.cartesian(sc.parallelize(list(work_items), n_tasks))
    return sc.runJob(
        pairs, run_task, list(range(number * n_tasks, (number + 1) * n_tasks))
    )


def _grow_forests_in_tasks(
    blocks: _Blocks,
    groves: Sequence[Grove],
    samples: Sequence[np.ndarray],
    readings: Sequence[list[tuple]],
) -> list[list[list[Level]]]:
    """Grow and prune a batch of trees per task, so only finished trees are sent to the driver."""

    def fit_dataset(number: int) -> list[list[Level]]:
        grove = groves[number]
        tree_batches = np.array_split(
            np.arange(grove.n_open), math.ceil(grove.n_open / TREES_PER_TASK)
        )
        task_fn = partial(_grow_tree_batch, grove, samples[number], readings[number])
        batch_results = _distribute_work(blocks, number, tree_batches, task_fn)
        return [
            growth.concat_trees(forest) for forest in zip(*batch_results, strict=True)
        ]

    blocks.records.count()
    return map_concurrently(blocks.spark, fit_dataset, range(len(groves)))


def _grow_tree_batch(
    grove: Grove,
    samples: np.ndarray,
    readings: Sequence[tuple],
    arrays: dict,
    trees: np.ndarray,
) -> list[list[Level]]:
    """Grow a batch of consecutive trees and return those belonging to each forest."""
    batch = [grove.only(tree) for tree in trees]
    for tree, sample_idx in zip(batch, samples[trees], strict=True):
        tree.grow_on(
            arrays["codes"], arrays["draws"][sample_idx], arrays["labels"], _is_pure
        )
    batch_specs = [
        (tree_indices[np.isin(tree_indices, trees)] - trees[0], depth)
        for tree_indices, depth in readings
    ]
    return _extract_forests(
        growth.concat_trees([tree.levels for tree in batch]), batch_specs
    )


def _aggregate_bootstrap_counts(
    data: TrainingSet, binning: Binning, tree_keys: np.ndarray
) -> DataFrame:
    """Sum each tree's row-level bootstrap counts, grouped by bins and label.

    A cell that spans several batches is emitted once per batch, which spreads out skewed cells.
    """
    cell_cols = [f"c{i}" for i in range(len(binning.codes) + 1)]
    output_cols = [*cell_cols, *(f"n{i}" for i in range(len(tree_keys)))]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, row_keys = (column.to_numpy() for column in batch.columns)
            cells = np.array(columns, dtype=np.int64)
            cell_starts = np.flatnonzero(np.diff(cells, prepend=-1).any(axis=0))
            sample_counts = (
                growth.bootstrap_counts(key, row_keys)[0] for key in tree_keys[:, None]
            )
            sums = (
                np.add.reduceat(counts, cell_starts, dtype=np.int64)
                for counts in sample_counts
            )
            yield pa.record_batch([*cells[:, cell_starts], *sums], output_cols)

    binned_df = data.rows.select(*binning.codes, data.label, F.xxhash64(data.key)).toDF(
        *cell_cols, "key"
    )
    partitioned_df = binned_df.repartitionByRange(
        task_count(data.spark, data.n_rows), *cell_cols, "key"
    )
    schema = ", ".join(f"{name} long" for name in output_cols)
    return partitioned_df.sortWithinPartitions(F.xxhash64(*cell_cols)).mapInArrow(
        aggregate_batches, schema
    )


def _build_blocks(
    tables: Sequence[tuple[DataFrame, int]],
    start: Callable[[np.ndarray], dict],
    min_rows: int,
) -> _Blocks:
    """Convert ``(integer DataFrame, row count)`` pairs to cached blocks in a deterministic order."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack(
                [column.to_numpy() for column in batch.columns], 1, dtype=np.int64
            )
            for offset in range(0, len(matrix), ROWS_PER_BLOCK):
                arrays = start(matrix[offset : offset + ROWS_PER_BLOCK])
                yield pa.record_batch({"block": [pickle.dumps(arrays)]})

    def deserialize_blocks(
        number: int, partition_id: int, rows: Iterable[tuple]
    ) -> Iterator[tuple]:
        return ((number, partition_id, pickle.loads(block)) for (block,) in rows)

    spark = tables[0][0].sparkSession
    get_shared_root(spark)
    rdds = []
    for set_idx, (df, n_rows) in enumerate(tables):
        df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        n_partitions = task_count(spark, n_rows, min_rows, n_sharing=len(tables))
        sorted_df = df.repartition(n_partitions, *df.columns).sortWithinPartitions(
            *df.columns
        )
        blocks_df = sorted_df.mapInArrow(serialize_blocks, "block binary")
        rdds.append(
            blocks_df.rdd.mapPartitionsWithIndex(partial(deserialize_blocks, set_idx))
        )
    records = spark.sparkContext.union(rdds).persist(StorageLevel.MEMORY_AND_DISK)
    return _Blocks(spark, records, max(rdd.getNumPartitions() for rdd in rdds))


def _grow_trees(
    blocks: _Blocks,
    groves: Sequence[Grove],
    sample_fn: Callable[[int, dict, np.ndarray], tuple[np.ndarray, np.ndarray]],
    is_pure: Callable[[np.ndarray], np.ndarray] | None = None,
    n_jobs: int = 1,
) -> None:
    """Fully grow each training set's trees, dividing each level's nodes among ``n_jobs`` jobs."""

    def find_splits(nodes: slice) -> list[tuple]:
        requests = {
            i: g.request(nodes) for i, g in enumerate(groves) if g.n_open > nodes.start
        }
        return _answer(blocks, requests, sample_fn)

    max_batch_size = max(
        1, BINS_PER_PASS // max(len(grove.bins.column) for grove in groves)
    )
    while n_open := max(grove.n_open for grove in groves):
        batch_size = min(max_batch_size, math.ceil(n_open / n_jobs))
        node_batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, n_open, batch_size)
        ]
        results_by_set = defaultdict(list)
        for set_idx, result in chain(
            *map_concurrently(blocks.spark, find_splits, node_batches, n_jobs)
        ):
            results_by_set[set_idx].append(result)
        for set_idx, batch_results in results_by_set.items():
            splits, means, is_split = map(
                np.concatenate, zip(*batch_results, strict=True)
            )
            can_grow = is_split & ~is_pure(means) if is_pure else is_split
            groves[set_idx].add_level(splits, means, can_grow)


def _answer(
    blocks: _Blocks, requests: dict[int, SplitRequest], sample_fn: Callable
) -> list[tuple]:
    """Find splits in one aggregation by summing per-partition histograms for each training set."""

    def build_histograms(records: Iterable[tuple]) -> Iterable[tuple]:
        sums = {}
        for set_idx, partition_id, arrays in records:
            if request := requests.get(set_idx):
                histograms = request.histograms(
                    arrays["codes"], partial(sample_fn, set_idx, arrays)
                )
                sums[set_idx, partition_id] = (
                    sums[set_idx, partition_id] + histograms if sums else histograms
                )
        return sums.items()

    sums, n_partitions = blocks.records.mapPartitions(build_histograms), blocks.n_parts
    n_bins = sum(
        len(request.trees) * len(request.bins.column) for request in requests.values()
    )
    if n_partitions > 1 and n_bins * n_partitions <= BINS_PER_PASS * _GATHERED_SHARE:
        totals = defaultdict(float)
        for (set_idx, _), histograms in sums.collect():
            totals[set_idx] += histograms
        return [
            (set_idx, requests[set_idx].choose(histograms))
            for set_idx, histograms in totals.items()
        ]
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums = sums.map(
            lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
        ).reduceByKey(
            np.add,
            (max(requests) + 1) * n_partitions,
            lambda key, n=n_partitions: key[0] * n + key[1],
        )
    return sums.map(
        lambda item: (item[0][0], requests[item[0][0]].choose(item[1]))
    ).collect()


def _init_full_feature_trees(bins: Bins, max_depths: np.ndarray) -> Grove:
    """Create trees that consider every feature at every split."""
    features_per_split = np.full(len(max_depths), bins.n_features)
    return Grove(
        bins, max_depths, features_per_split, np.zeros(len(max_depths), dtype=np.uint64)
    )


def _residuals(
    is_first: bool, _: int, arrays: dict, models: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sample weights and regression targets for each model's next tree.

    The first tree fits the labels y, encoded as -1 or 1. Later trees fit the negative gradient of
    the logistic loss 2 log(1 + exp(-2 y F)).
    """
    signs = arrays["signs"]
    margins = arrays["margins"][models]
    targets = signs + margins if is_first else 2 * (signs - np.tanh(margins))
    return np.tile(arrays["weights"], (len(models), 1)), targets


def _margins(bins: Bins, trees: Sequence[tuple], codes: np.ndarray) -> np.ndarray:
    return sum(
        step_sizes[:, None]
        * growth.predict(bins, levels, np.arange(len(step_sizes)), codes)
        for step_sizes, levels in trees
    )


def _update_margins(newest: Sequence[tuple], record: tuple) -> tuple:
    set_idx, partition_id, arrays = record
    margins = arrays["margins"] + _margins(*newest[set_idx], arrays["codes"])
    return set_idx, partition_id, arrays | {"margins": margins}


def _boosted_scores(
    bins: Bins, trees: Sequence[tuple], codes: np.ndarray
) -> np.ndarray:
    return (1 + np.tanh(_margins(bins, trees, codes))) / 2


def _init_forest_trees(
    forests: Sequence[BaggingConfig], bins: Bins
) -> tuple[Grove, np.ndarray, list[tuple]]:
    """Return the deduplicated trees, their keys, and each forest's tree indices and depth."""
    depths: dict[tuple[int, int, int], int] = {}
    trees_by_forest = []
    for forest in forests:
        features_per_split = forest.features_per_split(bins.n_features)
        trees_by_forest.append(
            [(forest.seed, features_per_split, i) for i in range(forest.n_trees)]
        )
        depths |= {
            tree: max(forest.max_depth, depths.get(tree, 0))
            for tree in trees_by_forest[-1]
        }
    index_by_tree = {tree: idx for idx, tree in enumerate(depths)}
    seeds, features_per_split, tree_numbers = np.array(list(depths)).T
    tree_keys = growth.hash_with_salts(seeds << 32 | tree_numbers, np.zeros(1)).ravel()
    forest_specs = [
        (np.array([index_by_tree[tree] for tree in trees]), forest.max_depth)
        for forest, trees in zip(forests, trees_by_forest, strict=True)
    ]
    return (
        Grove(bins, np.array(list(depths.values())), features_per_split, tree_keys),
        tree_keys,
        forest_specs,
    )


def _bootstrap_sample(
    samples: Sequence[np.ndarray], number: int, arrays: dict, trees: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return arrays["draws"][samples[number][trees]], np.tile(
        arrays["labels"], (len(trees), 1)
    )


def _is_pure(means: np.ndarray) -> np.ndarray:
    return means % 1 == 0


def _extract_forests(
    levels: Sequence[Level], readings: Sequence[tuple]
) -> list[list[Level]]:
    """Select each forest's trees, truncated to its maximum depth and pruned."""
    depths = {depth for _, depth in readings}
    levels_by_depth = {
        depth: growth.prune_redundant_splits(levels[: max(1, depth)])
        for depth in depths
    }
    return [
        growth.select_trees(levels_by_depth[depth], trees) for trees, depth in readings
    ]


def _mean_scores(
    bins: Bins, forests: Sequence[list[Level]], codes: np.ndarray
) -> np.ndarray:
    predictions = (
        growth.predict(bins, f, np.arange(len(f[0].splits)), codes) for f in forests
    )
    return np.array(
        [sum(leaf_values) / len(leaf_values) for leaf_values in predictions]
    )
