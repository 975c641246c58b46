"""Row numbers and running aggregates over groups of any size.

A window partitioned by group processes each group in a single task. These operators instead
range-partition on both the grouping and ordering columns, splitting a large group into slices
across tasks. Each slice is processed independently, then combined with an aggregate of the
preceding slices.

Rows with equal group and order values land in the same slice, so pre-aggregate frequent ties.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabvote.operators.joins import broadcast_if_small
from tabvote.session import materialize

Order = Sequence[str | Column]

_SLICE = "_slice"
_POSITION = "_position"


def _range_partition(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    # Range bounds are sampled. Checkpoint so that both consumers and any retries see the same ones.
    sorted_df = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    helper_cols = {
        _SLICE: F.struct(
            F.struct(*group).alias("group"), F.spark_partition_id().alias("number")
        ),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(helper_cols))


def _slice_windows():
    group_window = Window.partitionBy(f"{_SLICE}.group")
    return group_window, group_window.orderBy(f"{_SLICE}.number").rowsBetween(
        Window.unboundedPreceding, -1
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    partitioned_df = _range_partition(rows, group, order)
    _, preceding_window = _slice_windows()
    n_preceding = F.coalesce(F.sum("n").over(preceding_window), F.lit(0))
    offsets_df = (
        partitioned_df.groupBy(_SLICE)
        .agg(F.count("*").alias("n"), F.min(_POSITION).alias("first"))
        .select(_SLICE, (n_preceding - F.col("first") + 1).alias("_offset"))
    )
    joined_df = partitioned_df.join(broadcast_if_small(offsets_df), _SLICE)
    return joined_df.select(
        *rows.columns, (F.col(_POSITION) + F.col("_offset")).alias(output_col)
    )


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    columns: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = _range_partition(rows, group, order)
    group_window, preceding_window = _slice_windows()
    # Only groups that span partitions need adjusting, so this has at most two rows per partition.
    adjustments_df = (
        partitioned_df.groupBy(_SLICE)
        .agg(*(aggregate(source).alias(name) for name, source in columns.items()))
        .select(
            _SLICE,
            F.count("*").over(group_window).alias("_n_slices"),
            *(
                aggregate(name).over(preceding_window).alias(f"_{name}_before")
                for name in columns
            ),
            *(
                aggregate(name).over(group_window).alias(f"_{name}_overall")
                for name in columns
            ),
        )
        .filter(F.col("_n_slices") > 1)
    )
    ordered_window = Window.partitionBy(_SLICE).orderBy(_POSITION)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = []
    for name, source in columns.items():
        running = combine(
            aggregate(source).over(running_window), F.col(f"_{name}_before")
        )
        overall = F.coalesce(f"_{name}_overall", aggregate(source).over(slice_window))
        output_cols += [running.alias(name), overall.alias(f"{name}_overall")]
    return partitioned_df.join(F.broadcast(adjustments_df), _SLICE, "left").select(
        *rows.columns, *output_cols
    )


def with_running_sums(
    rows: DataFrame, group: Sequence[str], order: Order, columns: Mapping[str, str]
) -> DataFrame:
    """For each ``name: source``, add the inclusive running sum and group total ``name_overall``."""
    return _with_running_aggregate(
        rows, group, order, columns, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_maxima(
    rows: DataFrame, group: Sequence[str], order: Order, columns: Mapping[str, str]
) -> DataFrame:
    """For each ``name: source``, add the non-null running max and group max ``name_overall``."""
    return _with_running_aggregate(rows, group, order, columns, F.max, F.greatest)
