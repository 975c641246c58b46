"""Partitioning of pairwise comparisons within arbitrarily large groups into bounded-size tasks.

Group members are hashed into blocks, and a tile is a pair of blocks. Only members are shuffled,
never pairs; the task that processes a tile decides which of its members to compare.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import Columns, iter_groups, map_partitions
from tabvote.session import stage_to_parquet

TILE_KEYS = ("group", "left_block", "right_block")
TILE_SCHEMA = "group long, left_block long, right_block long, block long"


def assign_tiles(members: DataFrame, load: Column, block_load: int) -> DataFrame:
    """Replicate each member ``(group, id, settled, ...)`` to its tiles.

    Each pair of members in a group is covered by exactly one tile, unless both are ``settled``.
    Those pairs need no comparison, so a mostly settled group has roughly linear cost. The total
    ``load`` per block is approximately ``block_load``.
    """
    is_settled = F.col("settled")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_settled, 0).otherwise(load)) / block_load).alias(
            "n_open"
        ),
        F.ceil(F.sum(F.when(is_settled, load).otherwise(0)) / block_load).alias(
            "n_settled"
        ),
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    id_hash = F.xxhash64("id")
    block = F.when(is_settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(
            stage_to_parquet(block_counts.filter(n_open > 0), "block-counts"), "group"
        )
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_partners - 1))
        )
        .select(
            "group",
            F.least("block", "partner").alias("left_block"),
            F.greatest("block", "partner").alias("right_block"),
            "block",
            *members.drop("group", "settled").columns,
        )
    )


def map_tiles(
    tiles: DataFrame, tile_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``tile_fn`` to the members of each tile, sorted by ID."""
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "id")
    return map_partitions(
        sorted_tiles,
        lambda batches: map(tile_fn, iter_groups(batches, TILE_KEYS)),
        schema,
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of the left and right blocks, and whether they are the same block."""
    blocks = tile["block"].to_numpy()
    left = tile["left_block"][0].as_py()
    right = tile["right_block"][0].as_py()
    return (
        np.flatnonzero(blocks == left),
        np.flatnonzero(blocks == right),
        left == right,
    )
