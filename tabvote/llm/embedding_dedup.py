"""Find near-duplicate embeddings with an exact tiled comparison along the principal axes.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and moves most
of their norm into the leading coordinates. Two optimizations then prune pairs without losing recall:

- Matching vectors lie within a fixed distance, so only neighbouring cells of a grid over the
  leading coordinates are compared.
- Within a tile, dot products are accumulated a few coordinates at a time. The remainder is at most
  the product of the two suffix norms, and a pair is pruned once it cannot reach the threshold.

Vectors without dominant axes fall into few cells. The number of tiles then grows quadratically with
the number of distinct vectors, as an exact result requires, but the size of each task is unchanged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import Columns, map_partitions
from tabvote.llm.components import connected_components, merge_roots, with_component
from tabvote.llm.tiles import assign_tiles, map_tiles, split_tile
from tabvote.session import stage_to_parquet

GRID_AXES = 2
N_STEPS = 4
STRIP_ROWS = 64
# Switch from dense matrix products to per-pair products below this fraction of remaining pairs.
SPARSE_SHARE = 1 / 32
# Far above rounding error. Pairs this close to the threshold are rechecked on the original vectors.
BOUND_TOLERANCE = 1e-9


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, block_values: int = 1 << 18
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Vectors match if their double-precision cosine similarity is at least ``threshold``. ``n_links``
    counts the other rows that match directly. ``component_id`` is the minimum id in the connected
    component, and that vector is kept. A tile compares two blocks of about ``block_values`` values.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Nor do
    vectors of different dimensions. Duplicate rows match each other. A row with a null id has no
    matches and no component, and is kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    grouped = df.filter(is_valid).groupBy("embedding")
    vector_counts = grouped.agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    # The hash distinguishes different vectors that share an id.
    distinct_vectors = stage_to_parquet(
        vector_counts.withColumn("variant", F.xxhash64("embedding")), "originals"
    )

    axes = _compute_principal_axes(distinct_vectors)
    tiled = assign_tiles(
        _assign_grid_cells(distinct_vectors, axes, threshold),
        F.size("embedding"),
        block_values,
    )
    schema = "id long, variant long, n_links long, other long"
    matches = stage_to_parquet(
        map_tiles(tiled, partial(_compare_tile, axes, threshold), schema), "links"
    )

    degrees = matches.groupBy("id", "variant").agg(F.sum("n_links").alias("n_links"))
    with_degrees = distinct_vectors.join(degrees, ["id", "variant"], "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    valid_df = stage_to_parquet(
        df.filter(is_valid)
        .join(with_degrees, "embedding")
        .select(
            F.col("vec_id").alias("id"),
            n_links.alias("n_links"),
            F.col("id").alias("other"),
        ),
        "linked",
    )
    components = connected_components(
        matches.select("id", "other").union(valid_df.drop("n_links"))
    )
    invalid_df = df.filter(~is_valid).select("vec_id", F.lit(0))
    return with_component(valid_df.drop("other").union(invalid_df), components).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two so squares cannot overflow."""
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return second-moment eigenvectors as columns, using vectors of the most common dimension."""
    dim = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if dim is None:
        return np.eye(0)

    def sum_second_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        yield np.arange(total.size), total.ravel()

    embeddings = vectors.filter(F.size("embedding") == dim).select("embedding")
    partial_sums = map_partitions(
        embeddings, sum_second_moments, "cell long, value double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(sums["value"].to_numpy().reshape(dim, dim)).eigenvectors[
        :, ::-1
    ]


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the vectors and, if their dimension matches, project them onto the principal axes."""
    return (
        _normalize_rows(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _normalize_rows(matrix)
    )


def _assign_grid_cells(
    vectors: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Assign each vector to its grid cell and replicate it as ``settled`` to half the neighbours."""
    cell_size = math.sqrt(2 - 2 * (threshold - BOUND_TOLERANCE))

    @F.arrow_udf("array<long>")
    def compute_cell(column: pa.Array) -> pa.Array:
        dims = pc.list_value_length(column).to_numpy()
        leading_coords = np.zeros((len(column), GRID_AXES))
        for dim in np.unique(dims):
            projected = _project_onto_axes(
                _to_scaled_matrix(column.filter(dims == dim)), axes
            )
            leading_coords[dims == dim, :dim] = projected[:, :GRID_AXES]
        return pa.array(
            np.floor(leading_coords / cell_size).astype(np.int64).tolist(),
            pa.list_(pa.int64()),
        )

    def build_membership(offset: tuple[int, ...]) -> Column:
        cell = (F.col("cell")[axis] + delta for axis, delta in enumerate(offset))
        group = F.xxhash64(F.size("embedding"), *cell)
        return F.struct(group.alias("group"), F.lit(any(offset)).alias("settled"))

    offsets = [
        o for o in product((-1, 0, 1), repeat=GRID_AXES) if o >= (0,) * GRID_AXES
    ]
    with_cells = stage_to_parquet(
        vectors.withColumn("cell", compute_cell("embedding")), "cells"
    )
    return with_cells.select(
        *vectors.columns, F.inline(F.array(*map(build_membership, offsets)))
    )


@dataclass(frozen=True)
class _PruningStep:
    """Factors whose product adds a range of coordinates to the bound and updates its suffix term."""

    left: np.ndarray
    right: np.ndarray


def _build_pruning_steps(left: np.ndarray, right: np.ndarray) -> list[_PruningStep]:
    def build_factor(
        projected: np.ndarray, start: int, end: int, sign: int
    ) -> np.ndarray:
        columns = [projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1)]
        if start:
            columns.append(sign * np.linalg.norm(projected[:, start:], axis=1))
        return np.column_stack(columns)

    splits = np.unique(np.linspace(0, left.shape[1], N_STEPS + 1).astype(int))
    return [
        _PruningStep(build_factor(left, a, b, 1), build_factor(right, a, b, -1))
        for a, b in pairwise(splits)
    ]


def _find_candidate_pairs(
    steps: list[_PruningStep], row_slice: slice, min_cosine: float
) -> tuple[np.ndarray, ...]:
    """Return rows, columns and cosines of the slice's pairs whose bound stays >= ``min_cosine``."""
    first_step, *remaining_steps = steps
    bounds = first_step.left[row_slice] @ first_step.right.T
    while (
        np.count_nonzero(is_candidate := bounds >= min_cosine)
        > SPARSE_SHARE * bounds.size
        and remaining_steps
    ):
        step = remaining_steps.pop(0)
        bounds += step.left[row_slice] @ step.right.T
    candidates = np.flatnonzero(is_candidate)
    rows, columns = np.divmod(candidates, bounds.shape[1])
    rows = rows + row_slice.start
    bounds = bounds.ravel()[candidates]
    for step in remaining_steps:
        bounds += np.einsum("ij,ij->i", step.left[rows], step.right[columns])
        is_candidate = bounds >= min_cosine
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        bounds = bounds[is_candidate]
    return rows, columns, bounds


def _compare_tile(axes: np.ndarray, threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return each matched vector with its match count and minimum reachable id within the tile."""
    left, right, is_diagonal = split_tile(tile)
    if not (len(left) and len(right)):
        return ()
    matrix = _to_scaled_matrix(tile["embedding"])
    copy_counts = tile["copies"].to_numpy()
    projected = _project_onto_axes(matrix, axes)
    norms = np.linalg.norm(matrix, axis=1)
    steps = _build_pruning_steps(projected[left], projected[right])
    n_links = np.zeros(len(tile), dtype=np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(left), STRIP_ROWS):
        row_slice = slice(start, start + STRIP_ROWS)
        rows, columns, cosines = _find_candidate_pairs(
            steps, row_slice, threshold - BOUND_TOLERANCE
        )
        src, dst = left[rows], right[columns]
        near_threshold = cosines < threshold + BOUND_TOLERANCE
        dot_products = np.einsum(
            "ij,ij->i", matrix[src[near_threshold]], matrix[dst[near_threshold]]
        )
        cosines[near_threshold] = dot_products / (
            norms[src[near_threshold]] * norms[dst[near_threshold]]
        )
        is_match = (cosines >= threshold) & ((src < dst) | (not is_diagonal))
        src, dst = src[is_match], dst[is_match]
        np.add.at(n_links, src, copy_counts[dst])
        np.add.at(n_links, dst, copy_counts[src])
        merge_roots(roots, src, dst)
    ids = tile["id"].to_numpy()
    has_match = n_links > 0
    return (
        ids[has_match],
        tile["variant"].to_numpy()[has_match],
        n_links[has_match],
        ids[roots[has_match]],
    )
