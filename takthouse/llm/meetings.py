"""Tiled equi-join that passes rows to NumPy in bounded blocks without materializing the row pairs.

Each row is on the build side (`host`), the probe side (`guest`) or both. Every host is paired exactly once with every
guest that has the same join key. Most keys fit in a single tile pair. A skewed key is split into host tiles and guest
tiles, and each tile pair is compared independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from takthouse.session import materialize, ship_package

_TILE_PAIR_KEYS = ("key", "host_tile", "guest_tile")


def compare_tile_pairs(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
    *,
    hosts_per_tile: int,
    guests_per_tile: int,
) -> DataFrame:
    """Apply `compare` to every tile pair and return its output. `df` is read twice, so it should be cheap to compute.

    `df` must have the join key `key`, a `node` column whose hash assigns rows to tiles, the `host` and `guest` flags,
    and any columns `compare` needs. `compare` receives a batch of complete tile pairs and their row offsets: the start
    of each pair, followed by the end of the last.
    """
    ship_package(df.sparkSession)
    tile_counts = df.groupBy("key").agg(
        ceil(count_if("host") / hosts_per_tile).alias("host_tiles"),
        ceil(count_if("guest") / guests_per_tile).alias("guest_tiles"),
    )
    skewed_keys = materialize(
        tile_counts.filter(greatest("host_tiles", "guest_tiles") > 1), "crowded-keys"
    )
    host_tiles = greatest("host_tiles", lit(1))
    guest_tiles = greatest("guest_tiles", lit(1))
    host_salt = pmod(xxhash64("node"), host_tiles)
    guest_salt = pmod(xxhash64("node"), guest_tiles)
    host_pairs = _assign_tile_pairs(
        "host", guest_tiles, lambda tile: host_salt * guest_tiles + tile
    )
    guest_pairs = _assign_tile_pairs(
        "guest", host_tiles, lambda tile: tile * guest_tiles + guest_salt
    )
    pair_ids = when(col("host_tiles").isNull(), array(lit(0))).otherwise(
        array_union(host_pairs, guest_pairs)
    )
    host_tile = floor(col("seat") / guest_tiles)
    guest_tile = col("seat") % guest_tiles
    tile_columns = {
        "host_tile": host_tile,
        "guest_tile": guest_tile,
        "host": col("host") & (host_tile == host_salt),
        "guest": col("guest") & (guest_tile == guest_salt),
    }
    tiled = (
        df.join(skewed_keys, "key", "left")
        .withColumn("seat", explode(pair_ids))
        .withColumns(tile_columns)
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_tile_pair(batches):
            yield from compare(batch, bounds)

    sorted_df = (
        tiled.drop("host_tiles", "guest_tiles", "seat")
        .repartition(*_TILE_PAIR_KEYS)
        .sortWithinPartitions(*_TILE_PAIR_KEYS)
    )
    return sorted_df.mapInArrow(compare_partition, schema)


def flagged_row_indices(batch: pa.RecordBatch, flag_column: str) -> np.ndarray:
    """Return the indices of the rows where a boolean column, such as `host`, is true."""
    return np.flatnonzero(batch[flag_column].to_numpy(zero_copy_only=False))


def _assign_tile_pairs(
    side: str, num_other_tiles: Column, to_pair_id: Callable[[Column], Column]
) -> Column:
    return when(
        col(side), transform(sequence(lit(0), num_other_tiles - 1), to_pair_id)
    ).otherwise(array())


def _rebatch_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_PAIR_KEYS], axis=0
        )
        bounds = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending = [rows[bounds[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
