"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from takthouse.operators.pruning import build_id_range_filter

SHUFFLE_PARTITIONS_UPPER_BOUND = 2**24


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df`, which may have hot keys, to an aggregate over the same keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's own shuffle.
    An aggregate is already partitioned by the keys, so it would not be shuffled. Coalescing it to more partitions than
    it has moves no data, but discards its known output partitioning and so forces that shuffle.
    """
    return df.join(
        aggregate_df.coalesce(SHUFFLE_PARTITIONS_UPPER_BOUND), list(keys), how
    )


def semi_join_skewed(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `df` with a match in `keys_df`. The first key must be an id. Both sides may be skewed."""
    candidates = df.filter(build_id_range_filter(keys_df, keys[0]))
    return join_aggregate(
        candidates, keys_df.select(*keys).distinct(), keys, "left_semi"
    )
