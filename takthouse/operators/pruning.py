"""Keeping the history out of a job that is about a few recent ids.

A join of a small load with a large table shuffles the whole table, unless the load happens to be small enough to
broadcast. Ids are issued in sequence, so those of one load lie in a few short ranges. As a filter, these ranges let
Parquet skip most of the table and keep the rest out of the shuffle. They only ever let too much through, never too
little, so no result depends on them.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from takthouse.operators.running import max_before

# Ids are summed up by neighbourhood, and those by region. Neither a region nor the list of regions exceeds 2**22 rows.
NEIGHBOURHOOD_BITS, REGION_BITS = 20, 42
MAX_RANGES = 16
MAX_ID = 2**63 - 1


def id_ranges(wanted: DataFrame, column: str) -> list[tuple[int, int]]:
    """A few closed ranges that hold every value of an integer column, parted at the widest gaps between the values."""
    neighbourhoods = wanted.dropna(subset=column).groupBy(
        shiftright(col(column).cast("long"), NEIGHBOURHOOD_BITS)
    )
    extents = neighbourhoods.agg(F.min(column), F.max(column)).toDF(
        "neighbourhood", "lowest", "highest"
    )
    closing = wanted.sparkSession.range(0, 1, numPartitions=1).select(
        lit(MAX_ID), lit(None), lit(None)
    )
    region = shiftright("neighbourhood", REGION_BITS - NEIGHBOURHOOD_BITS)
    gaps = max_before(
        extents.union(closing),
        col("highest"),
        keys=[],
        order=["neighbourhood"],
        block=region,
        name="previous",
    )
    # The gaps before the first id and after the last have no width, and are always taken.
    width = col("lowest").cast("double") - col("previous")
    widest = gaps.orderBy(width.desc_nulls_first(), "neighbourhood").select(
        "neighbourhood", "previous", "lowest"
    )
    return [
        (gap.lowest, following.previous)
        for gap, following in pairwise(sorted(widest.take(MAX_RANGES + 1)))
    ]


def in_ranges(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Whether `column` lies in one of the closed ranges, in a form that Parquet can apply."""
    return reduce(
        or_,
        (col(column).between(lowest, highest) for lowest, highest in ranges),
        lit(False),
    )


def build_id_range_filter(wanted: DataFrame, column: str) -> Column:
    """A filter that passes all of `wanted`'s values in `column`, and usually few others. Building it runs a job."""
    return in_ranges(column, id_ranges(wanted, column))
