"""Connected components: distributed for large graphs, and in-memory union-find within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.session import stage_to_parquet


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges ``(id, other)``, return each id with its component's minimum id as ``other``.

    The minimum id itself gets no row. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so a chain converges in a logarithmic number of iterations. Neighbours are aggregated and
    joined, never collected into lists, so adaptive execution can split skewed nodes across tasks.
    """
    edges = stage_to_parquet(_canonicalize_edges(raw_edges), "edges")
    while not _is_star_forest(edges):
        edges = stage_to_parquet(
            _canonicalize_edges(_small_star(_large_star(edges))), "edges"
        )
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``. An isolated node is its own component."""
    joined = df.join(components, "id", "left")
    return joined.select(*df.columns, F.coalesce("other", "id").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("id", "other").alias("id"), F.least("id", "other").alias(
        "other"
    )
    return edges.filter(F.col("id") != F.col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("id").alias("node")).agg(
        F.min("other").alias("smallest")
    )
    return stage_to_parquet(min_neighbours, "neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _find_min_neighbours(edges), F.col("other") == F.col("node"), "left"
    )
    return joined.select("id", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges), F.col("id") == F.col("node"))
    source_id = F.when(F.col("other") == F.col("smallest"), F.col("id")).otherwise(
        F.col("other")
    )
    return joined.select(source_id.alias("id"), F.col("smallest").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller id has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "id")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("n") > 1)).count() == 0


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the index pairs in place. ``roots`` maps each index to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
