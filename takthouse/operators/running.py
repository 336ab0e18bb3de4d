"""Skew-resistant running aggregates.

A window partitioned by key sorts all of a key's rows in one task. These operators split each key into blocks of
adjacent rows, process the blocks in parallel, and pass only one summary row per block through the per-key window.
The caller supplies the block expression, which must be non-null and non-decreasing in the key's sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, shiftright, struct

ID_BLOCK_BITS = 16


def id_block(unique_id: Column) -> Column:
    """Return the block expression for rows ordered by a sequential id. Each block has at most 65,536 rows."""
    return shiftright(unique_id, ID_BLOCK_BITS)


def sum_before(
    df: DataFrame,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    name: str,
    total: str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add `name`, the sum of `value` over the key's preceding rows (0 for the first), and optionally the key's `total`.

    `lookup` must have one row per key. It is inner-joined to the block summaries rather than to individual rows, which
    saves a shuffle of the rows and avoids skew in that join.
    """
    partials = _with_two_level_aggregates(df, value, F.sum, keys, order, block, lookup)
    result = partials.withColumn(
        name, coalesce("_earlier_blocks", lit(0)) + coalesce("_earlier_rows", lit(0))
    )
    return (result.withColumnRenamed("_all_blocks", total) if total else result).drop(
        *_WORK_COLUMNS
    )


def max_before(
    df: DataFrame,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    name: str,
) -> DataFrame:
    """Add `name`, the maximum `value` over the key's preceding rows (null for the first)."""
    partials = _with_two_level_aggregates(df, value, F.max, keys, order, block)
    return partials.withColumn(name, greatest("_earlier_blocks", "_earlier_rows")).drop(
        *_WORK_COLUMNS
    )


def sum_steps(
    df: DataFrame,
    step_fn: Callable[[Column, Column], Mapping[str, Column]],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum measures over pairs of consecutive rows, returning one row per key and block.

    `step_fn(previous, current)` takes two structs of the `order` columns and returns named measures. Each pair counts
    towards the current row's block, however far back the previous row is. `also` lists extra per-block aggregates.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(*order)
    lagged_rows = df.withColumn("_row", struct(*order)).withColumn(
        "_previous", lag("_row").over(block_window)
    )
    measures = step_fn(col("_previous"), col("_row"))
    blocks = lagged_rows.groupBy(*keys, block).agg(
        F.min("_row").alias("_row"),
        F.max("_row").alias("_last"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        *also,
    )
    lagged_blocks = blocks.withColumn(
        "_previous", lag("_last").over(Window.partitionBy(*keys).orderBy(block))
    )
    sums = {
        name: coalesce(name, lit(0)) + coalesce(measure, lit(0))
        for name, measure in measures.items()
    }
    return lagged_blocks.withColumns(sums).drop("_row", "_previous", "_last")


_WORK_COLUMNS = ("_block", "_value", "_earlier_blocks", "_earlier_rows", "_all_blocks")


def _with_two_level_aggregates(
    df: DataFrame,
    value: Column,
    agg_fn: Callable[[str], Column],
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    lookup: DataFrame | None = None,
) -> DataFrame:
    df = df.withColumns({"_block": block, "_value": value})
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        df.groupBy(*keys, "_block")
        .agg(agg_fn("_value").alias("_value"))
        .select(
            *keys,
            "_block",
            agg_fn("_value").over(preceding_window).alias("_earlier_blocks"),
            agg_fn("_value").over(full_window).alias("_all_blocks"),
        )
    )
    if lookup is not None:
        blocks = blocks.join(lookup, list(keys))
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(blocks, [*keys, "_block"]).withColumn(
        "_earlier_rows", agg_fn("_value").over(block_window)
    )
