"""Aggregate the 15-minute windows that overlap an interval, using only equi-joins.

An inequality join on the overlap condition runs as a nested loop over every interval-window pair. Instead, windows
are pre-aggregated per 15-minute slot and rolled up into longer spans, and each distinct interval is decomposed into
the longest spans that fit. Cost scales with the sum of the input sizes rather than their product, and is nearly
independent of interval length.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from takthouse.functions.clock import MICROSECOND, time_slot_index
from takthouse.operators.skew import join_aggregate

# Each span covers 2**bits 15-minute slots: 15 minutes, 4 hours and about 11 days.
SPAN_BITS = (0, 4, 10)


def with_overlap_summary(
    intervals: DataFrame,
    windows: DataFrame,
    aggregates: Sequence[Column],
    *,
    start: str,
    end: str,
    keys: Sequence[str] = (),
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add to each interval a summary of the windows with matching `keys` that begin before `end` and end after `start`.

    `windows` has the keys, a 15-minute-aligned `window_start` and the summary columns. `aggregates` must merge partial
    summaries and preserve their column names. Intervals with no overlapping windows get nulls.

    `intervals` is evaluated twice. If it is expensive to compute, pass a cheaper `superset` for the first evaluation.
    """
    per_slot = (
        windows.groupBy(*keys, "window_start")
        .agg(*aggregates)
        .withColumn("_slot", time_slot_index(col("window_start")))
    )
    enclosing_spans = [
        struct(lit(bits).alias("_bits"), shiftright("_slot", bits).alias("_span"))
        for bits in SPAN_BITS
    ]
    per_span = (
        per_slot.select("*", inline(array(*enclosing_spans)))
        .groupBy(*keys, "_bits", "_span")
        .agg(*aggregates)
    )

    slot_bounds = {
        "_from": time_slot_index(col(start)),
        "_until": time_slot_index(col(end) - lit(MICROSECOND)) + 1,
    }
    interval_keys = [*keys, *slot_bounds]
    spans = (
        (intervals if superset is None else superset)
        .select(*keys, *(bound.alias(name) for name, bound in slot_bounds.items()))
        .distinct()
        .select(*interval_keys, inline(_covering_runs()))
        .filter("_low < _high")
        .selectExpr(
            *interval_keys, "_bits", "explode(sequence(_low, _high - 1)) AS _span"
        )
    )
    summaries = (
        spans.join(per_span, [*keys, "_bits", "_span"])
        .groupBy(*interval_keys)
        .agg(*aggregates)
    )
    return join_aggregate(
        intervals.withColumns(slot_bounds), summaries, interval_keys, "left"
    ).drop(*slot_bounds)


@cache
def _covering_runs() -> Column:
    """Return runs [`_low`, `_high`) of equal-sized spans that cover the slots [`_from`, `_until`) exactly once."""
    start_slot = col("_from")
    end_slot = col("_until")

    def get_span_bounds(bits: int) -> tuple[Column, Column]:
        return shiftright(start_slot + (2**bits - 1), bits), shiftright(end_slot, bits)

    def build_run(bits: int, low: Column, high: Column) -> Column:
        return struct(lit(bits).alias("_bits"), low.alias("_low"), high.alias("_high"))

    runs = [build_run(SPAN_BITS[-1], *get_span_bounds(SPAN_BITS[-1]))]
    for bits, coarser_bits in zip(SPAN_BITS, SPAN_BITS[1:]):
        low, high = get_span_bounds(bits)
        covered_start, covered_end = (
            shiftleft(bound, coarser_bits - bits)
            for bound in get_span_bounds(coarser_bits)
        )
        runs += [
            build_run(bits, low, least(covered_start, high)),
            build_run(bits, greatest(covered_start, covered_end), high),
        ]
    return array(*runs)
