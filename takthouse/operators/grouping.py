"""Memory-bounded aggregation over high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_BUCKETS = 4096
MIN_ROWS_PER_TASK = 500_000
MOST_ROWS_PER_TASK = 4_000_000
# Spark streams shuffle output to disk up to this many partitions. Above it, each map task buffers its rows.
TARGET_TASKS = 200


def aggregate_by_near_unique_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*key).agg(*aggregates)`, optimized for nearly unique keys.

    A plain groupBy holds every key of an input split in memory for a partial aggregation that saves nothing, then
    sizes post-shuffle partitions by compressed bytes, a poor proxy for key count. This function repartitions by row
    count before aggregating. Rows are counted eagerly per hash bucket, which also detects hot keys: a bucket exceeding
    the mean by a partition's worth of rows has few keys, so it uses a plain groupBy to benefit from partial aggregation.
    """
    bucket = pmod(xxhash64(*key), lit(HASH_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    required_partitions = math.ceil(
        max(
            min(total_rows / MIN_ROWS_PER_TASK, TARGET_TASKS),
            total_rows / MOST_ROWS_PER_TASK,
        )
    )
    num_partitions = max(
        required_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > total_rows / HASH_BUCKETS + total_rows / num_partitions
        ]
    )
    repartitioned = rows.filter(~is_hot).repartition(num_partitions, *key)
    return (
        repartitioned.groupBy(*key)
        .agg(*aggregates)
        .union(rows.filter(is_hot).groupBy(*key).agg(*aggregates))
    )
