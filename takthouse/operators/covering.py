"""Point-in-interval lookups without a range join.

When many intervals overlap, a bucketed range join produces a row for every point and open interval. Instead, each
interval is split on the coarsest grid whose cells are no longer than the interval, so every segment touches a cell
boundary. A segment that reaches the right boundary covers all later points in the cell; any other segment covers all
earlier ones. Two running aggregates per cell then resolve all of its points. Each point is looked up once per grid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from takthouse.functions.clock import MICROSECOND, time_slot_index
from takthouse.functions.exact import integer_divide
from takthouse.operators.skew import join_aggregate

# Cell widths in microseconds, from about 2.4 hours down to 2 microseconds, where every timestamp is on a boundary.
GRID_WIDTHS = tuple(2**bits for bits in range(33, 0, -4))


def with_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    *,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    interval_id: str,
) -> DataFrame:
    """Add `covering_count` and `covering_id`: the count and minimum id of the intervals containing each point.

    An interval contains the points with matching `keys` between `start` and `end`, inclusive. Nulls never match.
    """
    indexed_points = points.withColumn("_at", time_slot_index(col(at), MICROSECOND))
    probes = indexed_points.dropna(subset=[*keys, at]).select(
        *keys,
        "_at",
        explode(lit(list(GRID_WIDTHS))).alias("_width"),
        lit(True).alias("_asked"),
    )
    segments = _split_intervals_by_cell(
        intervals.filter(col(start) <= col(end)), keys, start, end, interval_id
    )

    events = (
        segments.unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, "_width", "_at")
        .agg(
            F.max("_asked").alias("_asked"),
            *_count_and_min("_opening"),
            *_count_and_min("_closing"),
        )
        .withColumn("_cell", integer_divide(col("_at"), col("_width")))
    )
    cell_window = Window.partitionBy(*keys, "_width", "_cell").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = cell_window.orderBy("_at")
    desc_window = cell_window.orderBy(desc("_at"))
    count = F.sum("_opening_count").over(asc_window) + F.sum("_closing_count").over(
        desc_window
    )
    min_id = least(
        F.min("_opening_least").over(asc_window),
        F.min("_closing_least").over(desc_window),
    )
    coverage = (
        events.withColumns({"_count": count, "_least": min_id})
        .filter("_asked AND _count > 0")
        .groupBy(*keys, "_at")
        .agg(
            F.sum("_count").alias("covering_count"),
            F.min("_least").alias("covering_id"),
        )
    )
    return (
        join_aggregate(indexed_points, coverage, [*keys, "_at"], "left")
        .fillna({"covering_count": 0})
        .drop("_at")
    )


def _split_intervals_by_cell(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, interval_id: str
) -> DataFrame:
    """Return one segment per interval and cell, either running from `_at` to the right boundary or ending at `_at`."""
    first = col("_first")
    last = col("_last")
    width = col("_width")
    coarsest_width = coalesce(
        *(when(last - first >= size, size) for size in GRID_WIDTHS),
        lit(GRID_WIDTHS[-1]),
    )
    cells = (
        intervals.withColumns(
            {
                "_first": time_slot_index(col(start), MICROSECOND),
                "_last": time_slot_index(col(end), MICROSECOND),
            }
        )
        .withColumn("_width", coarsest_width)
        .withColumn("_edge", explode(sequence(first - first % width, last, width)))
    )
    reaches_right_edge = last >= col("_edge") + width - 1
    return cells.select(
        *keys,
        "_width",
        when(reaches_right_edge, greatest(first, "_edge")).otherwise(last).alias("_at"),
        when(reaches_right_edge, col(interval_id)).alias("_opening"),
        when(~reaches_right_edge, col(interval_id)).alias("_closing"),
    )


def _count_and_min(column: str) -> tuple[Column, Column]:
    return F.count(column).alias(f"{column}_count"), F.min(column).alias(
        f"{column}_least"
    )
