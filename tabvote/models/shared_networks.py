"""Train multiple multilayer perceptrons on multiple training sets in shared passes over the data.

Spark ML's perceptron does not support sample weights, so it reads every feature of every row in
each iteration of each fit. Here duplicate feature vectors are aggregated into row counts and
positive label counts, which preserves the mean loss, and a single job sums the gradients of all
networks on all folds.

The weights use Spark ML's layout, since Spark ML initialises them and stores the fitted model.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, batched, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.concurrency import ResultCache, map_concurrently
from tabvote.features.encode import FEATURES
from tabvote.models.scores import with_member_output_columns
from tabvote.models.solvers import gradient_descent, l_bfgs
from tabvote.models.training_set import TARGET, TrainingSet, task_count
from tabvote.operators.relational import union_all
from tabvote.session import stage_to_parquet

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of partial gradients each task merges during tree aggregation.
FAN_IN = 32
MIN_VECTORS_PER_TASK = 20_000

# Sized so that a chunk's activations fit in a CPU core's cache.
_VECTORS_PER_CHUNK = 768
_BATCHES_PER_BLOCK = 5
# exp(a) + exp(b) is finite and positive as long as |a| and |b| stay within this bound.
_MAX_EXPONENT = 700
# A unit with this bias and no other weights outputs exactly 1, the next layer's bias input.
_BIAS_UNIT_LOGIT = 50.0


class NetworkConfig(Protocol):
    hidden_layers: Sequence[int]
    max_iterations: int
    solver: str
    step_size: float
    seed: int


class _FactoredVectors(NamedTuple):
    """A block's vectors, each decomposed into the sum of a head and a tail.

    The tail is the highest-cardinality numeric feature and the head is the remaining features.
    There are far fewer distinct heads and tails than vectors. ``places`` holds each vector's head
    index and tail index.
    """

    head_chunks: list[tuple]
    tail_slot: int
    tails: np.ndarray
    places: np.ndarray


class NetworkScorer(Transformer):
    """Adds score and predicted class columns for networks given as layer sizes and weights.

    Runs the forward pass on a batch of rows at once, whereas Spark ML scores one row at a time.
    """

    def __init__(
        self, data: TrainingSet, networks: Mapping[str, tuple[list[int], np.ndarray]]
    ):
        super().__init__()
        self.numbers = data.numbers
        self.widths = data.block_widths
        self.networks = networks

    def _transform(self, rows: DataFrame) -> DataFrame:
        numeric_cols = list(self.numbers)
        widths = self.widths
        networks = list(self.networks.values())

        @F.arrow_udf("array<double>")
        def score_batch(*columns: pa.Array) -> pa.Array:
            scores = _predict_probabilities(
                networks,
                *_sparse_entries(pa.table(columns, list(widths)), widths, numeric_cols),
            )
            offsets = np.arange(len(scores) + 1, dtype=np.int32) * len(networks)
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        input_cols = (self.numbers.get(name, F.col(name)) for name in widths)
        return with_member_output_columns(
            rows, list(self.networks), score_batch(*input_cols)
        )


def fit_network(
    network: NetworkConfig, data: TrainingSet
) -> MultilayerPerceptronClassificationModel:
    """Fit a single network and return it as a Spark ML model that can be saved."""
    [[weights]] = train_networks([network], [data])
    return _model(data, network, weights)


def fit_network_scorers(
    networks: Mapping[str, NetworkConfig], datasets: Sequence[TrainingSet]
) -> list[NetworkScorer]:
    """Fit every network on every training set and return one scorer per set."""
    scorers = []
    for data, weights in zip(
        datasets, train_networks(list(networks.values()), datasets), strict=True
    ):
        layers = (_layer_sizes(data, network) for network in networks.values())
        scorers.append(
            NetworkScorer(data, dict(zip(networks, zip(layers, weights), strict=True)))
        )
    return scorers


def train_networks(
    networks: Sequence[NetworkConfig], datasets: Sequence[TrainingSet]
) -> list[list[np.ndarray]]:
    """Return the fitted weights, indexed by training set and then by network.

    The training sets must have the same columns, but their encoded widths may differ.
    """
    spark = datasets[0].spark
    fit_keys = [
        (set_idx, net_idx)
        for set_idx in range(len(datasets))
        for net_idx in range(len(networks))
    ]
    fitted_weights, init_cache = {}, ResultCache()

    def get_initial_weights(fit_key: tuple[int, int]) -> np.ndarray:
        data = datasets[fit_key[0]]
        network = networks[fit_key[1]]
        cache_key = network.seed, *_layer_sizes(data, network)
        return init_cache.get(
            cache_key, lambda: _model(data, network, None).weights.toArray()
        )

    layers, solvers = {}, {}
    for fit_key, weights in zip(
        fit_keys, map_concurrently(spark, get_initial_weights, fit_keys), strict=True
    ):
        network = networks[fit_key[1]]
        if network.solver == "gd":
            solvers[fit_key] = gradient_descent(
                weights, network.max_iterations, network.step_size
            )
        else:
            solvers[fit_key] = l_bfgs(weights, network.max_iterations)
        layers[fit_key] = _layer_sizes(datasets[fit_key[0]], network)

    blocks = _build_blocks(datasets)
    evaluations = dict.fromkeys(fit_keys)
    try:
        while evaluations:
            requests = {}
            for fit_key, evaluation in evaluations.items():
                try:
                    requests[fit_key] = layers[fit_key], solvers[fit_key].send(
                        evaluation
                    )
                except StopIteration as stop:
                    fitted_weights[fit_key] = stop.value
            sums = _summed(blocks, requests) if requests else {}
            means = {
                fit_key: total / datasets[fit_key[0]].n_rows
                for fit_key, total in sums.items()
            }
            evaluations = {
                fit_key: (mean[0], mean[1:]) for fit_key, mean in means.items()
            }
    finally:
        blocks.unpersist()
    return [
        [fitted_weights[set_idx, net_idx] for net_idx in range(len(networks))]
        for set_idx in range(len(datasets))
    ]


def _layer_sizes(data: TrainingSet, network: NetworkConfig) -> list[int]:
    return [data.width, *network.hidden_layers, 2]


def _model(
    data: TrainingSet, network: NetworkConfig, weights: np.ndarray | None
) -> MultilayerPerceptronClassificationModel:
    """Build a Spark ML model with the given weights, or with seeded initial weights if None.

    Fitting for zero iterations returns the initial weights unchanged.
    """
    estimator = MultilayerPerceptronClassifier(
        layers=_layer_sizes(data, network),
        maxIter=0,
        solver=network.solver,
        stepSize=network.step_size,
        seed=network.seed,
    )
    if weights is not None:
        estimator.setInitialWeights(Vectors.dense(weights))
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), data.width))
    dummy_df = data.spark.range(1, numPartitions=1).withColumns(
        {TARGET: F.lit(0.0), FEATURES: zero_vector}
    )
    return estimator.fit(dummy_df)


def _build_blocks(datasets: Sequence[TrainingSet]) -> RDD:
    """Build a cached RDD of ``(set index, block)`` records in a deterministic order.

    Each partition holds a portion of every training set.
    """
    numeric_cols = list(datasets[0].numbers)
    categorical_cols = [
        name for name in datasets[0].block_widths if name not in numeric_cols
    ]
    counts_df = union_all(
        data.rows.withColumns({"_set": F.lit(set_idx), **data.numbers})
        .groupBy("_set", *categorical_cols, *numeric_cols)
        .agg(F.count("*").alias("_n_rows"), F.sum(data.label).alias("_n_positive"))
        for set_idx, data in enumerate(datasets)
    )
    counts_df = stage_to_parquet(counts_df, "vectors")
    n_vectors, *cardinalities = counts_df.agg(
        F.count("*"), *map(F.approx_count_distinct, numeric_cols)
    ).first()
    numeric_cols = [
        name for _, name in sorted(zip(cardinalities, numeric_cols), reverse=True)
    ]
    sort_cols = ["_set", *categorical_cols, *numeric_cols]
    n_partitions = task_count(datasets[0].spark, n_vectors, MIN_VECTORS_PER_TASK)
    widths = [data.block_widths for data in datasets]

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            set_indices = table["_set"].to_numpy()
            for set_idx in np.unique(set_indices).tolist():
                block = _build_block(
                    table.filter(set_indices == set_idx), widths[set_idx], numeric_cols
                )
                yield pa.record_batch({"block": [pickle.dumps((set_idx, block))]})

    # Co-locate vectors with the same tail, but salt skewed keys that exceed 5% of a partition.
    tail_cols = ["_set", *numeric_cols[:1]]
    skewed_keys_df = counts_df.groupBy(*tail_cols).agg(F.count("*").alias("_n_sharing"))
    skewed_keys_df = skewed_keys_df.filter(
        F.col("_n_sharing") > n_vectors / n_partitions / 20
    )
    salt = F.when(F.col("_n_sharing").isNotNull(), F.xxhash64(*sort_cols))
    partitioned_df = counts_df.join(
        F.broadcast(skewed_keys_df), tail_cols, "left"
    ).repartition(n_partitions, *tail_cols, salt)
    blocks_df = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        serialize_blocks, "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _sparse_entries(
    table: pa.Table, widths: Mapping[str, int], numeric_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature index and value matrices, with a row per input column and a final bias row."""
    ones = np.ones(len(table), dtype=np.int64)
    indices = []
    values = []
    for (name, width), offset in zip(
        widths.items(), accumulate(widths.values(), initial=0)
    ):
        column = table[name].to_numpy()
        indices.append(offset * ones if name in numeric_cols else offset + column)
        values.append(column if name in numeric_cols else column < width)
    return np.array([*indices, sum(widths.values()) * ones]), np.array(
        [*values, ones], dtype=float
    )


def _build_block(
    table: pa.Table, widths: Mapping[str, int], numeric_cols: Sequence[str]
) -> tuple:
    """Return the vectors' dense chunks, their counts and, if it saves work, their factored form."""
    indices, values = _sparse_entries(table, widths, numeric_cols)
    factored = (
        _factor_vectors(indices, values, list(widths).index(numeric_cols[0]))
        if numeric_cols
        else None
    )
    if np.array_equal(values, values.astype(np.float32)):
        values = values.astype(np.float32)
    counts = np.array([table["_n_rows"], table["_n_positive"]], dtype=np.int64)
    return (
        list(_iter_dense_chunks(indices, values)),
        counts.astype(np.min_scalar_type(counts.max())),
        factored,
    )


def _factor_vectors(
    indices: np.ndarray, values: np.ndarray, tail_col: int
) -> tuple | None:
    """Return the fields of ``_FactoredVectors``, using ``tail_col`` as the tail.

    Returns None if too few heads and tails repeat for factoring to be worthwhile.
    """
    tails, tail_indices = np.unique(values[tail_col], return_inverse=True)
    heads = np.array(
        [np.delete(matrix, tail_col, axis=0) for matrix in (indices, values)]
    )
    keys = np.ascontiguousarray(np.vstack(heads).T)
    _, unique_indices, head_indices = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), True, True
    )
    if len(unique_indices) + len(tails) > 0.75 * len(keys):
        return None
    factor_indices = np.array(
        [head_indices, tail_indices], dtype=np.min_scalar_type(len(keys))
    )
    head_chunks = list(
        _iter_dense_chunks(
            heads[0][:, unique_indices].astype(np.int64), heads[1][:, unique_indices]
        )
    )
    return head_chunks, indices[tail_col, 0], tails, factor_indices


def _iter_dense_chunks(indices: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    """Yield each chunk's non-zero feature indices and a dense matrix of those features.

    A chunk has few non-zero features when the vectors are sorted by their categorical columns.
    """
    for offset in range(0, indices.shape[1], _VECTORS_PER_CHUNK):
        chunk_slice = np.s_[:, offset : offset + _VECTORS_PER_CHUNK]
        nonzero = np.nonzero(values[chunk_slice])
        active_features, row_indices = np.unique(
            indices[chunk_slice][nonzero], return_inverse=True
        )
        matrix = np.zeros(
            (len(active_features), values[chunk_slice].shape[1]), dtype=values.dtype
        )
        matrix[row_indices, nonzero[1]] = values[chunk_slice][nonzero]
        yield active_features, matrix


def _summed(blocks: RDD, requests: Mapping[tuple, tuple]) -> dict[tuple, np.ndarray]:
    """Sum each fit's loss and gradient over its training set in one deterministic pass."""

    def sum_partition(partition_id: int, records: Iterable[tuple]) -> list[tuple]:
        sums = defaultdict(float)
        for set_idx, block in records:
            for fit_key, (layers, weights) in requests.items():
                if fit_key[0] == set_idx:
                    sums[fit_key] += _loss_and_gradient(layers, weights, *block)
        return [(partition_id, sums)]

    partial_sums = blocks.mapPartitionsWithIndex(sum_partition)
    while (n_partitions := partial_sums.getNumPartitions()) > FAN_IN:
        groups = partial_sums.groupBy(
            lambda item: item[0] // FAN_IN, math.ceil(n_partitions / FAN_IN)
        )
        partial_sums = groups.mapValues(_sum_in_order)
    return _sum_in_order(partial_sums.collect())


def _sum_in_order(parts: Iterable[tuple[int, dict]]) -> dict:
    totals = defaultdict(float)
    for _, sums in sorted(parts, key=lambda item: item[0]):
        for fit_key, partial_sum in sums.items():
            totals[fit_key] += partial_sum
    return totals


def _weight_matrices(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Return a view of each layer's weights, with a row per input and a final bias row."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(layers)]
    segments = np.split(weights, list(accumulate(map(math.prod, shapes))))
    return [segment.reshape(shape) for segment, shape in zip(segments, shapes)]


def _unpack_weights(
    layers: Sequence[int], weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the negated hidden weights, with a bias unit added per layer, and the margin weights."""
    *hidden_weights, output_weights = _weight_matrices(layers, weights)
    hidden_weights = [
        -np.hstack([matrix, np.zeros((len(matrix), 1))]) for matrix in hidden_weights
    ]
    for matrix in hidden_weights:
        matrix[-1, -1] = -_BIAS_UNIT_LOGIT
    # A two-class softmax depends only on the difference between its logits.
    return hidden_weights, output_weights[:, 1] - output_weights[:, 0]


def _sigmoid_layer(
    inputs: np.ndarray, negated_weights: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Compute the sigmoid activations for each input row, writing them into ``buffer``."""
    activations = np.matmul(inputs, negated_weights, out=buffer)
    with np.errstate(over="ignore"):
        np.exp(activations, out=activations)
    activations += 1
    return np.divide(1, activations, out=activations)


def _predict_probabilities(
    networks: Sequence[tuple], indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the probability of class 1, with a row per vector and a column per network."""
    n_vectors = indices.shape[1]
    # Pad the last chunk to full size, since BLAS may sum a shorter one in a different order.
    padding = (0, 0), (0, -n_vectors % _VECTORS_PER_CHUNK)
    chunks = list(_iter_dense_chunks(np.pad(indices, padding), np.pad(values, padding)))
    margins = np.empty((len(networks), len(chunks), _VECTORS_PER_CHUNK))
    for network_margins, (layers, weights) in zip(margins, networks):
        hidden_weights, margin_weights = _unpack_weights(layers, weights)
        buffers = [
            np.empty((_VECTORS_PER_CHUNK, matrix.shape[1])) for matrix in hidden_weights
        ]
        for chunk_idx, (active_inputs, vectors) in enumerate(chunks):
            activations = vectors.T
            for matrix, buffer in zip(hidden_weights, buffers):
                activations = _sigmoid_layer(activations, matrix[active_inputs], buffer)
                active_inputs = slice(None)
            network_margins[chunk_idx] = np.einsum(
                "vu,u->v", activations, margin_weights[active_inputs]
            )
    return np.exp(-np.logaddexp(0, -margins.reshape(len(networks), -1).T[:n_vectors]))


def _precompute_exponentials(
    factored: _FactoredVectors, negated_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Precompute exp(-h) and exp(t) for each unit in the first hidden layer.

    h and t are the contributions of each head and tail to the unit's logit. The activation is
    exp(t) / (exp(t) + exp(-h)), so no exponential has to be computed per vector.
    Returns None if an exponential could overflow.
    """
    heads = np.vstack(
        [chunk.T @ negated_weights[indices] for indices, chunk in factored.head_chunks]
    )
    tail_weights = -negated_weights[factored.tail_slot]
    max_abs_exponent = max(
        heads.max(),
        -heads.min(),
        np.abs(factored.tails).max() * np.abs(tail_weights).max(),
    )
    if not max_abs_exponent < _MAX_EXPONENT:
        return None
    tails = np.outer(factored.tails, tail_weights)
    return np.exp(heads, out=heads), np.exp(tails, out=tails)


def _factored_sigmoid_layer(
    exponentials: tuple, factor_indices: np.ndarray, buffers: np.ndarray
) -> np.ndarray:
    for table, row_indices, buffer in zip(exponentials, factor_indices, buffers):
        table.take(row_indices, axis=0, out=buffer, mode="clip")
    heads, tails = buffers
    heads += tails
    return np.divide(tails, heads, out=heads)


def _loss_and_gradient(
    layers: Sequence[int],
    weights: np.ndarray,
    chunks: Iterable[tuple],
    counts: np.ndarray,
    factored: tuple | None,
) -> np.ndarray:
    """Return a flat array of the block's total cross-entropy loss followed by its gradient."""
    hidden_weights, margin_weights = _unpack_weights(layers, weights)
    factored = factored and _FactoredVectors(*factored)
    exponentials = (
        _precompute_exponentials(factored, hidden_weights[0])
        if factored and hidden_weights
        else None
    )
    buffers = [
        np.empty((2, _VECTORS_PER_CHUNK, matrix.shape[1])) for matrix in hidden_weights
    ]
    # The margin weights scale the last hidden layer's deltas identically for every vector, so
    # apply them to that layer's weights and gradient instead.
    scales = [*(1.0 for _ in hidden_weights[1:]), margin_weights]
    backprop_weights = [
        (-matrix * scale).T for matrix, scale in zip(hidden_weights, scales)
    ]
    loss = 0.0
    margin_grad = np.zeros_like(margin_weights)
    hidden_grads = list(map(np.zeros_like, hidden_weights))
    offset = 0
    for active_features, vectors in chunks:
        inputs = [vectors.astype(float).T]
        size = vectors.shape[1]
        chunk_slice = np.s_[:, offset : offset + size]
        offset = offset + size
        for layer_idx, (matrix, buffer) in enumerate(zip(hidden_weights, buffers)):
            if exponentials and not layer_idx:
                inputs.append(
                    _factored_sigmoid_layer(
                        exponentials, factored.places[chunk_slice], buffer[:, :size]
                    )
                )
            else:
                active_weights = matrix if layer_idx else matrix[active_features]
                inputs.append(
                    _sigmoid_layer(inputs[-1], active_weights, buffer[0, :size])
                )
        active_inputs = slice(None) if hidden_weights else active_features
        (n_rows, n_positive), margins = (
            counts[chunk_slice].astype(float),
            inputs[-1] @ margin_weights[active_inputs],
        )
        log_sum_exp = np.logaddexp(0, margins)
        loss += n_rows @ log_sum_exp - n_positive @ margins
        residuals = n_rows * np.exp(margins - log_sum_exp) - n_positive
        margin_grad[active_inputs] += residuals @ inputs[-1]
        if not hidden_weights:
            continue
        deltas = inputs.pop()
        deltas -= np.square(deltas, out=buffers[-1][1, :size])
        # With one hidden layer, it is cheaper to scale the inputs by the residuals than the deltas.
        scaled = deltas if len(hidden_weights) > 1 else inputs[0]
        scaled *= residuals[:, None]
        for layer_idx in range(len(hidden_weights) - 1, 0, -1):
            activations = inputs[layer_idx]
            hidden_grads[layer_idx] += activations.T @ deltas
            deltas = np.matmul(
                deltas,
                backprop_weights[layer_idx],
                out=buffers[layer_idx - 1][1, :size],
            )
            deltas *= activations
            deltas *= np.subtract(1, activations, out=activations)
        hidden_grads[0][active_features] += inputs[0].T @ deltas
    gradients = [(grad * scale)[:, :-1] for grad, scale in zip(hidden_grads, scales)]
    return np.concatenate([loss, *gradients, np.outer(margin_grad, [-1, 1])], axis=None)
