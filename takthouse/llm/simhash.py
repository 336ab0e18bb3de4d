"""Near-duplicate text detection with SimHash, using pivot distance tables to prune candidate pairs before verification.

By the triangle inequality, if two fingerprints are within Hamming distance `d`, their distances to any third
fingerprint differ by at most `d`. Each fingerprint gets a row of distances to fixed pivots. A pair is pruned if its
rows differ by more than `d` in any column, and the exact Hamming distance is computed only for the remaining pairs.

Pivot distances concentrate around 32, so they are unsuitable as partition keys. Bit blocks are used instead: fingerprints
within distance `d` differ in at most `d` blocks, so they share a join key for at least one combination of the other
blocks. Neither step introduces false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.llm.components import UnionFind, with_component_ids
from takthouse.llm.meetings import compare_tile_pairs, flagged_row_indices
from takthouse.llm.ragged import (
    lengths_to_offsets,
    map_text_batches,
    segment_ids,
    concat_ranges,
    segment_reduce,
    slice_by_size,
)
from takthouse.llm.workers import prepare_workers
from takthouse.operators.skew import join_aggregate
from takthouse.session import materialize

BITS = 64
HASH_SEED = 42
# Four tables of eight pivots. About 1% of unrelated pairs pass each table's filter.
PIVOTS = np.random.default_rng(HASH_SEED).integers(
    0, 2**BITS, size=(4, 8), dtype=np.uint64
)
# Use longer join keys when more than this many unrelated fingerprints would share a key.
FALSE_CANDIDATES_PER_KEY = 128
PAIRS_PER_BATCH = 1 << 18


def simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint` (a signed long), `root` and `component_id`.
    Fingerprints are linked if their Hamming distance is at most `max_distance`. `root` is the component's smallest
    fingerprint, and `component_id` its smallest non-null `doc_id`. Null and blank texts have fingerprint zero and are
    linked like any other.

    Duplicate rows are preserved in the output, but fingerprints are deduplicated before pairwise comparison.
    `tile_rows` is the approximate number of rows on each side of a tile pair and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 4:
        raise InvalidArgumentError(
            f"Shingles need a word, and the distance must be from 0 to {BITS // 4 - 1} bits."
        )
    prepare_workers(documents.sparkSession)
    hashed = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), simhash("text", shingle_words)
    )
    hashed = materialize(hashed.toDF("doc_id", "text_hash", "node"), "fingerprints")
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = with_component_ids(nodes, _find_links(nodes, max_distance, tile_rows))
    clustered = join_aggregate(hashed, components, ["node"], "inner")
    return clustered.select(
        "doc_id", "text_hash", col("node").alias("fingerprint"), "root", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component, choosing the smallest `doc_id` (nulls last) and preserving all columns."""
    clustered = simhash_components(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    min_id_rows = clustered.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical = min_id_rows.groupBy("root").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash")
    )
    # Use plain non-null keys so that the join and the window share one shuffle of the texts.
    id_columns = {"has_id": isnotnull("doc_id"), "id": coalesce("doc_id", lit(0))}
    join_keys = [*id_columns, "text_hash"]
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    rows = rows.withColumns(id_columns).join(
        canonical.withColumns(id_columns), join_keys
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("id"))
    return (
        rows.withColumn("repetition", row_number)
        .filter("repetition = 1")
        .select("row.*")
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle is a single shingle.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    More blocks give more masks with more bits each. Uses the fewest blocks that keep the expected number of unrelated
    fingerprints per key within `FALSE_CANDIDATES_PER_KEY`.
    """
    num_blocks = max_distance + 1
    while num_fingerprints > FALSE_CANDIDATES_PER_KEY * 2 ** (
        BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    word_lists = [
        text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    word_counts = np.array([len(words) for words in word_lists], np.int64)
    buffer = b"".join(b" ".join(words) + b" " for words in word_lists if words)
    word_starts = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1]
    )

    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_word_idx = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    shingles = map(buffer.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    ).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        votes = segment_reduce(np.add, (hashes >> bit) & 1, shingle_counts)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _find_links(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    masks = (
        np.array(key_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    with_masks = nodes.select("node", explode(lit(masks)).alias("mask"))
    join_key = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    rows = with_masks.select(
        join_key.alias("key"), "node", lit(True).alias("host"), lit(True).alias("guest")
    )
    compare = partial(_link_close_pairs, max_distance=max_distance)
    return compare_tile_pairs(
        rows,
        compare,
        "node long, other long",
        hosts_per_tile=tile_rows,
        guests_per_tile=tile_rows,
    )


def _link_close_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    nodes = batch["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    distance_tables = [
        np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
        for pivots in PIVOTS
    ]

    # Sort the build side by tile pair and distance to the first pivot, so each probe row's candidates are contiguous.
    sort_keys = segment_ids(np.diff(bounds)) * 2 * BITS + distance_tables[0][:, 0]
    build_idx = flagged_row_indices(batch, "host")
    probe_idx = flagged_row_indices(batch, "guest")
    build_idx = build_idx[np.argsort(sort_keys[build_idx])]
    starts = np.searchsorted(
        sort_keys[build_idx], sort_keys[probe_idx] - max_distance, "left"
    )
    counts = (
        np.searchsorted(
            sort_keys[build_idx], sort_keys[probe_idx] + max_distance, "right"
        )
        - starts
    )

    union_find = UnionFind(nodes)
    for part in slice_by_size(counts, PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                build_idx[concat_ranges(starts[part], counts[part])],
                np.repeat(probe_idx[part], counts[part]),
            ]
        )
        pairs = pairs[:, nodes[pairs[0]] < nodes[pairs[1]]]
        for table in distance_tables:
            pairs = pairs[
                :, np.abs(table[pairs[0]] - table[pairs[1]]).max(axis=1) <= max_distance
            ]
        union_find.link(
            *pairs[
                :,
                np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                <= max_distance,
            ]
        )
    roots = union_find.roots()
    yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
