"""Aggregations with fixed-size state that can be merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    percentile_approx,
    regr_sxy,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    xxhash64,
)

# A quantile's rank error is at most the number of values divided by QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The theta sketch keeps the 2**14 smallest hashes. Counts are exact below that cardinality, with ~0.8% error above it.
SKETCH_BITS = 14


def quantiles(column: str, percentiles: Sequence[int]) -> list[Column]:
    """Compute approximate quantiles from a single sketch, aliased like `p01` and `p95`. Each is an observed value."""
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]


def approx_distinct(*columns: Column | str) -> Column:
    """Estimate the number of distinct value combinations. Row order and duplicates do not affect the result."""
    return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), SKETCH_BITS))


def pooled_sum_of_squares(count: Column, total: Column, sum_sq_dev: Column) -> Column:
    """Combine per-subgroup statistics into the sum of squared deviations from the overall mean.

    The between-group term is the sum of `count * (group_mean - overall_mean) ** 2`. It is computed with co-moments,
    which Spark accumulates from deviations. Subtracting raw sums of squares would cause catastrophic cancellation
    when the variance is small.
    """
    group_mean = try_divide(total, count)
    overall_mean = try_divide(F.sum(total), F.sum(count))
    return (
        F.sum(sum_sq_dev)
        + regr_sxy(total, group_mean)
        - overall_mean * regr_sxy(count, group_mean)
    )
