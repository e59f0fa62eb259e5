"""Skew-tolerant window functions.

A Spark window sorts each group in a single task. `scan_groups` splits hot keys into consecutive blocks,
runs the window per block, and adjusts each block's results using small aggregates of the other blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnlake.operators.joins import join_on
from txnlake.operators.skew import (
    SPLIT_POINTS,
    with_bucket_index,
    find_hot_keys,
    max_split_points,
)

_POSITION = "_place"
_BLOCK = "_block"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed block by block."""

    # The window function evaluated within a single block.
    in_block: Callable[[WindowSpec], Column]
    # The per-block aggregate that other blocks need to adjust their results.
    summary: Column
    # Computes the carry from other blocks, given the summaries and a window over the group's blocks.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the in-block value with the carry, which is null when there is nothing to carry over.
    combine: Callable[[Column, Column], Column]


def _sum_preceding_blocks(summary: Column, blocks: WindowSpec) -> Column:
    return F.sum(summary).over(blocks.rowsBetween(Window.unboundedPreceding, -1))


def _add(own: Column, carry: Column) -> Column:
    return F.coalesce(own + carry, own, carry)


def _coalesce_with_carry(own: Column, carry: Column) -> Column:
    return F.coalesce(own, carry)["value"]


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lambda rows: F.row_number().over(rows).cast("long"),
        F.count("*"),
        _sum_preceding_blocks,
        _add,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the group's total row count."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        in_block=lambda rows: F.count("*").over(rows.rowsBetween(*full_frame)),
        summary=F.count("*"),
        carry=lambda summary, blocks: F.sum(summary).over(
            blocks.rowsBetween(*full_frame)
        ),
        combine=lambda own, carry: F.coalesce(carry, own),
    )


def running_sum(column: str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row; null until the first non-null value.

    The precision of a decimal sum is unspecified, so cast the result to the required type.
    """

    def in_block(rows: WindowSpec) -> Column:
        return F.sum(column).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return WindowMeasure(in_block, F.sum(column), _sum_preceding_blocks, _add)


def _offset_measure(
    column: str, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from a missing row.
    wrapped = F.struct(F.col(column).alias("value"))
    return WindowMeasure(
        in_block=lambda rows: offset_fn(wrapped).over(rows),
        summary=boundary_agg(wrapped, _POSITION),
        carry=lambda summary, blocks: offset_fn(summary).over(blocks),
        combine=_coalesce_with_carry,
    )


def lag(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value; null for the group's first row."""
    return _offset_measure(column, F.lag, F.max_by)


def lead(column: str) -> WindowMeasure:
    """Return a measure for the next row's value; null for the group's last row."""
    return _offset_measure(column, F.lead, F.min_by)


def _apply_window_measures(
    rows: DataFrame, window: WindowSpec, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.in_block(window) for name, measure in measures.items()}
    )


def scan_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Compute the same result as `scan_groups` with a plain window. Each group must fit in a single task."""
    windowed_df = _apply_window_measures(
        rows, Window.partitionBy(*keys).orderBy(*order_by), measures
    )
    return windowed_df.withColumns(
        {
            name: measure.combine(F.col(name), F.lit(None))
            for name, measure in measures.items()
        }
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within a group. The input is shuffled once but scanned several times, so
    materialize it first if it is expensive to compute. Pass only the required columns: the block lookup
    is fast only with whole-stage codegen, which Spark disables for very wide rows.
    """
    hot_keys_df = find_hot_keys(rows, keys, order_by)
    if hot_keys_df is None:
        return scan_small_groups(rows, keys, order_by, **measures)

    with_splits_df = join_on(rows, hot_keys_df, keys).withColumn(
        _POSITION, F.struct(*order_by)
    )
    bucketed_df = with_bucket_index(
        with_splits_df, SPLIT_POINTS, _POSITION, max_split_points(rows), _BLOCK
    )

    # One row per block of a hot key, so at most twice the number of split points.
    summaries_df = (
        bucketed_df.filter(F.col(SPLIT_POINTS).isNotNull())
        .groupBy(*keys, _BLOCK)
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
    )
    blocks = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_cols = {name: f"_carried_{name}" for name in measures}
    carries_df = summaries_df.select(
        *keys,
        _BLOCK,
        *[
            measure.carry(F.col(name), blocks).alias(carry_cols[name])
            for name, measure in measures.items()
        ],
    )

    windowed_df = _apply_window_measures(
        bucketed_df.drop(SPLIT_POINTS, _POSITION),
        Window.partitionBy(*keys, _BLOCK).orderBy(*order_by),
        measures,
    )
    return (
        join_on(windowed_df, F.broadcast(carries_df), [*keys, _BLOCK])
        .withColumns(
            {
                name: measure.combine(F.col(name), F.col(carry_cols[name]))
                for name, measure in measures.items()
            }
        )
        .drop(_BLOCK, *carry_cols.values())
    )
