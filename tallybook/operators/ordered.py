"""Running totals and lag-style window operations that scale to groups of any size, up to a whole table.

A regular window processes each group in a single task. This module samples the rows to detect large groups and
range-partitions them into slices of similar size. Each slice is windowed independently and then merged with an
offset: the aggregate of the preceding slices in its group. The offset table has one row per slice, regardless
of input size. Sampling only affects partitioning, never the result.

`order` lists ascending sort columns that must uniquely identify a row within its group. The input is scanned up
to three times (for boundaries, offsets and the result), so checkpoint it first if it is expensive to compute.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallybook.operators.relational import lookup_join, with_computed
from tallybook.session import get_parallelism

SLICES_PER_TASK = 8
MAX_SLICE_BOUNDARIES = 32_768

_SLICE = "_slice"


class _Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


class _SliceBoundaries(NamedTuple):
    """A sorted array literal of boundary sort keys, its length, and a predicate matching rows in large groups."""

    positions: Column
    length: int
    in_large_group: Column


_SUM = _Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
_MAX = _Aggregator(F.max, greatest)


def with_running_totals(
    df: DataFrame, order: Sequence[str], group: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Add the cumulative sum of each expression within its group, including the current row."""
    return _with_running_aggregate(
        df, order, group, _SUM, exprs, up_to=Window.currentRow
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    return with_running_totals(df, order, group, **{output_col: lit(1)})


def with_preceding_max(
    df: DataFrame, order: Sequence[str], group: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Add the maximum of each expression over the preceding rows in its group (null for the first row)."""
    return _with_running_aggregate(df, order, group, _MAX, exprs, up_to=-1)


def with_previous(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the previous row's `order` and `also` columns (null for the first row)."""
    return with_preceding_max(df, order, group, previous=struct(*order, *also))


def _with_running_aggregate(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str],
    aggregator: _Aggregator,
    exprs: dict[str, Column],
    up_to: int,
) -> DataFrame:
    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, up_to)
        )
        return input_df.withColumns(
            {
                name: aggregator.aggregate(expr).over(window)
                for name, expr in exprs.items()
            }
        )

    sort_key = struct(*group, *order)
    boundaries = _sample_slice_boundaries(df, sort_key, group)
    if boundaries.length == 0:
        return apply_window(df, *group)

    offset_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = (
        aggregator.aggregate(col(name)).over(offset_window).alias(f"_carried_{name}")
        for name in exprs
    )
    sliced = _with_slice(df, sort_key, boundaries)
    offsets = (
        sliced.filter(boundaries.in_large_group)
        .groupBy(_SLICE, *group)
        .agg(*(aggregator.aggregate(expr).alias(name) for name, expr in exprs.items()))
        .select(_SLICE, *group, *offset_cols)
    )
    return lookup_join(
        apply_window(sliced, _SLICE, *group), broadcast(offsets), [_SLICE, *group]
    ).select(
        *df.columns,
        *(
            aggregator.merge(col(f"_carried_{name}"), col(name)).alias(name)
            for name in exprs
        ),
    )


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, group: Sequence[str]
) -> _SliceBoundaries:
    """Choose boundaries by sampling one row per hash bucket. Groups sampled more than once are considered large."""
    num_buckets = (
        min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICE_BOUNDARIES)
        - 1
    )
    group_id = xxhash64(*group) if group else lit(0)
    samples = (
        df.select(sort_key.alias("position"), xxhash64(sort_key).alias("lot"))
        .groupBy(pmod("lot", lit(num_buckets)))
        .agg(min_by("position", "lot").alias("position"))
        .select("position.*")
        .orderBy(sort_key)
        .limit(num_buckets)
        .select(group_id, to_json(sort_key))
        .collect()
    )
    large_groups = {
        gid for gid, count in Counter(gid for gid, _ in samples).items() if count > 1
    }
    bounds = [key_json for gid, key_json in samples if gid in large_groups]
    array_type = ArrayType(df.select(sort_key).schema[0].dataType)
    return _SliceBoundaries(
        from_json(lit(f"[{','.join(bounds)}]"), array_type),
        len(bounds),
        group_id.isin(sorted(large_groups)),
    )


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: _SliceBoundaries
) -> DataFrame:
    """Add the slice index: the number of boundaries below the row's sort key, or 0 outside large groups.

    The binary search is unrolled into column expressions so that Spark can generate code for it.
    """
    slice_index = col("_below")
    indexed = df.withColumns({"_large": boundaries.in_large_group, "_below": lit(0)})
    for step in (
        1 << power for power in reversed(range(boundaries.length.bit_length()))
    ):
        is_past_boundary = col("_large") & (
            get(boundaries.positions, slice_index + (step - 1)) < sort_key
        )
        indexed = indexed.withColumn(
            "_below", slice_index + when(is_past_boundary, step).otherwise(0)
        )
    return with_computed(indexed, **{_SLICE: slice_index}).drop("_large", "_below")
