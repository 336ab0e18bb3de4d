"""Find near-duplicate embeddings: spherical-cap filters generate candidates, and exact cosine similarity verifies them.

Similar vectors share many filters, and a group of duplicates appears in all of its filters, so the join on filters
avoids enumerating pairs:

- Identical vectors are deduplicated to a single row with a count.
- Each vector has one primary bucket (`home`), its largest filter. If it shares any filter with a vector whose primary
  bucket is larger, it probes that bucket once. Each pair is therefore verified in only one bucket, and the join
  shuffles ids instead of vectors.
- Members within half the threshold angle of their bucket's first member form its core. By the triangle inequality they
  all match each other, so a large group of near-duplicates costs only one cosine computation per vector.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.llm.cap_filters import CapFilters
from takthouse.llm.components import UnionFind, with_component_ids
from takthouse.llm.meetings import compare_tile_pairs, flagged_row_indices
from takthouse.llm.ragged import to_list_array
from takthouse.llm.vectors import as_matrix, is_valid_vector, norms, normalize_rows
from takthouse.operators.skew import join_aggregate
from takthouse.session import materialize, ship_package


def embedding_components(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.998,
    tile_rows: int = 1024,
    seed: int = 42
) -> DataFrame:
    """Cluster `embeddings` (`vec_id`, `embedding`), returning `vec_id`, `n_links` and `component_id` for each row.

    `n_links` counts the other rows found with cosine similarity of at least `min_cosine`, and `component_id` is the
    smallest id in the row's connected component. Pairs below the threshold are never linked. Pairs at the threshold
    are found with probability `recall`, closer pairs with higher probability, and identical vectors always.

    Vectors with no defined direction match nothing. Duplicate rows count as separate copies, and null ids are ignored
    when choosing a component id. `tile_rows` only limits per-task memory.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise InvalidArgumentError(
            "The cosine and the recall must lie between 0 and 1."
        )
    ship_package(embeddings.sparkSession)
    # Use a 128-bit hash as the join key from input rows to distinct vectors, so that the join shuffles no vectors.
    digest = when(
        is_valid_vector("vector"),
        struct(*(xxhash64(lit(salt), "vector") for salt in range(2))),
    )
    hashed = embeddings.select("vec_id", col("embedding").alias("vector")).withColumn(
        "digest", digest
    )
    distinct = hashed.filter(isnotnull("digest")).groupBy("digest", "vector")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )
    count, dimension = distinct.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()

    entries = _shared_filters(
        distinct, CapFilters.calibrated(count, dimension, min_cosine, recall, seed)
    )
    members = _assign_bucket_members(entries, distinct, dimension, min_cosine)
    verify = partial(
        _verify_candidate_pairs, dimension=dimension, min_cosine=min_cosine
    )
    build_side = members.withColumns({"host": lit(True), "guest": ~col("core")}).drop(
        "core"
    )
    candidates = build_side.unionByName(_visits(entries, distinct)).withColumn(
        "two_sided", col("host") & col("guest")
    )
    verified = compare_tile_pairs(
        candidates,
        verify,
        "node long, other long, partners long",
        hosts_per_tile=tile_rows,
        guests_per_tile=tile_rows,
    )
    links = materialize(verified.unionByName(_links_in_cores(members)), "vector-links")

    match_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_ids(
        distinct.drop("vector").join(match_counts, "node", "left"), links
    )
    n_links = coalesce("partners", lit(0)) + coalesce("copies", lit(1)) - 1
    return join_aggregate(hashed, components, ["digest"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _shared_filters(distinct: DataFrame, filters: CapFilters) -> DataFrame:
    """Return one row per `node` and `filter` it shares with another node, with the node's primary bucket (`home`)."""

    @arrow_udf("array<long>")
    def match_filters(vectors: pa.Array) -> pa.Array:
        rows, filter_ids = filters.passed(
            normalize_rows(as_matrix(vectors, filters.dimension))
        )
        return to_list_array(filter_ids, np.bincount(rows, minlength=len(vectors)))

    entries = materialize(
        distinct.select("node", explode(match_filters("vector")).alias("filter")),
        "filter-entries",
    )
    bucket_sizes = (
        entries.groupBy("filter").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    primary_bucket = F.max(struct("crowd", "filter")).over(Window.partitionBy("node"))
    shared = join_aggregate(entries, bucket_sizes, ["filter"], "inner").select(
        "node", "filter", primary_bucket.alias("home")
    )
    return materialize(shared, "shared-filters")


def _assign_bucket_members(
    entries: DataFrame, distinct: DataFrame, dimension: int, min_cosine: float
) -> DataFrame:
    """Assign each vector the `key` of its primary bucket and flag whether it belongs to that bucket's `core`."""
    cosine_of_half_angle = math.sqrt((1 + min_cosine) / 2)

    @arrow_udf("boolean")
    def is_in_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        cosines = np.vecdot(
            normalize_rows(as_matrix(vectors, dimension)),
            normalize_rows(as_matrix(centres, dimension)),
        )
        return pa.array(cosines > cosine_of_half_angle + 1e-9)

    assignments = entries.filter(col("filter") == col("home.filter")).select(
        "node", col("filter").alias("key")
    )
    centre_nodes = assignments.groupBy("key").agg(F.min("node").alias("node"))
    centres = centre_nodes.join(distinct, "node").select(
        "key", col("vector").alias("centre")
    )
    members = (
        assignments.join(distinct, "node")
        .join(centres, "key")
        .withColumn("core", is_in_core("vector", "centre"))
    )
    return materialize(
        members.select("key", "node", "vector", "copies", "core"), "home-members"
    )


def _visits(entries: DataFrame, distinct: DataFrame) -> DataFrame:
    """Join on filters to emit a probe (`guest`) row per vector and `key` of each larger bucket it must probe."""
    buckets_by_filter = entries.select(
        "filter", col("home").alias("visited")
    ).distinct()
    targets = join_aggregate(entries, buckets_by_filter, ["filter"], "inner").filter(
        col("visited") > col("home")
    )
    probes = (
        targets.select(col("visited.filter").alias("key"), "node")
        .distinct()
        .join(distinct, "node")
    )
    return probes.drop("digest", "first_id").withColumns(
        {"host": lit(False), "guest": lit(True)}
    )


def _links_in_cores(members: DataFrame) -> DataFrame:
    core_members = members.filter("core")
    core_stats = core_members.groupBy("key").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    links = join_aggregate(core_members, core_stats, ["key"], "inner").withColumn(
        "partners", col("total") - col("copies")
    )
    return links.filter("partners > 0").select("node", "other", "partners")


def _verify_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, dimension: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched row's match count, including duplicates, and one edge that keeps its component connected."""
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    vectors = as_matrix(batch["vector"], dimension)
    two_sided = batch["two_sided"].to_numpy(zero_copy_only=False)
    magnitudes = norms(vectors)
    match_counts = np.zeros(len(batch), np.int64)
    union_find = UnionFind(nodes)
    build_rows, probe_rows = (
        flagged_row_indices(batch, role) for role in ("host", "guest")
    )
    for build, probe in zip(
        *(
            np.split(rows, np.searchsorted(rows, bounds[1:-1]))
            for rows in (build_rows, probe_rows)
        )
    ):
        is_match = (
            vectors[build]
            @ vectors[probe].T
            / np.outer(magnitudes[build], magnitudes[probe])
            >= min_cosine
        )
        if is_match.any():
            # Pairs of non-core members are compared twice, with their sides swapped, so keep only one ordering.
            is_match &= ~np.outer(two_sided[build], two_sided[probe]) | (
                nodes[build, None] < nodes[probe]
            )
            match_counts[build] += is_match @ copies[probe]
            match_counts[probe] += copies[build] @ is_match
            build_matches, probe_matches = np.nonzero(is_match)
            union_find.link(build[build_matches], probe[probe_matches])
    yield pa.record_batch(
        {"node": nodes, "other": union_find.roots(), "partners": match_counts}
    ).filter(match_counts > 0)
