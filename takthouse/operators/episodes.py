"""Gaps-and-islands detection that avoids sorting an entire series in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, when

from takthouse.functions.clock import MINUTE, time_slot_index


def find_episodes(
    ticks: DataFrame, flag_column: str, *, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return one row per maximal run of consecutive flagged ticks with no gap longer than `max_gap`.

    `ticks` must have one row per key and `ts`. The result has the keys, `first_ts`, `last_ts` and `tick_count`.

    Runs are first detected within time blocks of `max_gap` (at least a minute). Only runs containing a block's first
    or last tick can cross its boundary, so at most two per block enter the per-key window that merges them.
    """
    block_width = max(MINUTE, max_gap)
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_ts")
    tick_segments = ticks.select(
        *keys,
        flag_column,
        time_slot_index(col("ts"), block_width).alias("_block"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("tick_count"),
    ).withColumns(
        {
            "_opens_block": lag("last_ts").over(block_window).isNull(),
            "_closes_block": lead("first_ts").over(block_window).isNull(),
            "_continues": lag(flag_column).over(block_window)
            & _is_within_gap(max_gap, block_window),
        }
    )
    block_segments = _merge_adjacent_segments(
        tick_segments.filter(col(flag_column)), keys, block_window
    )

    is_at_boundary = col("_opens_block") | col("_closes_block")
    regrouped = block_segments.withColumn(
        "_block", when(is_at_boundary, -1).otherwise(col("_block"))
    )
    is_continuation = (
        col("_opens_block")
        & lag("_closes_block").over(block_window)
        & _is_within_gap(max_gap, block_window)
    )
    episodes = _merge_adjacent_segments(
        regrouped.withColumn("_continues", is_continuation), keys, block_window
    )
    return episodes.select(*keys, "first_ts", "last_ts", "tick_count")


def _is_within_gap(max_gap: timedelta, window: WindowSpec) -> Column:
    return col("first_ts") - lag("last_ts").over(window) <= lit(max_gap)


def _merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Merge each segment flagged `_continues` into the preceding segment."""
    new_run_start = when(~col("_continues").eqNullSafe(True), col("first_ts"))
    run_start = F.max(new_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        segments.withColumn("first_ts", run_start)
        .groupBy(*keys, "_block", "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("tick_count").alias("tick_count"),
            F.max("_opens_block").alias("_opens_block"),
            F.max("_closes_block").alias("_closes_block"),
        )
    )
