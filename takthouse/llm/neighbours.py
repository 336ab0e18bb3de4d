"""Approximate nearest neighbour search by cosine similarity, using a kd-tree over Gaussian random projections.

The Gaussian is 2-stable: under `m` projections, a squared distance is multiplied by a chi-square variable with `m`
degrees of freedom. Each query verifies candidates in order of increasing projected distance. It terminates early once
any row better than its k-th best would already have been found with the requested confidence (Sun et al., 2014).

The top of the tree is fitted on a sample and partitions all rows into cells, and each task builds the subtree for its
cell. A query first searches the cell that contains it, then only the cells that its stopping condition has not pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.llm.kdtree import KdTree
from takthouse.llm.meetings import compare_tile_pairs
from takthouse.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    slice_by_size,
)
from takthouse.llm.vectors import as_matrix, is_valid_vector, norms, normalize_rows
from takthouse.session import materialize, ship_package

LEAF_ROWS = 128
# Per-task memory limits: vector components of indexed rows, queries, and (query, leaf) pairs.
VALUES_PER_CELL = 1 << 22
QUERIES_PER_TILE = 2048
VISITS_PER_BATCH = 1 << 18
# Sentinel below any cosine similarity, used as the k-th best score until a query has k results.
NO_SCORE = -np.inf
# Exceeds the floating-point difference between two ways of computing the same cosine similarity.
ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 0.98,
    projections: int = 10,
    sample_rows: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    Both inputs must have `vec_id` and `embedding`. The output has `query_id`, a 1-based `rank`, `vec_id` and the exact
    cosine similarity as `score`. Each true neighbour is found with probability at least `confidence`.

    Ties are broken by the smaller id, and a query never matches its own id. Exact duplicate rows are deduplicated;
    distinct rows that share an id have their results merged. Rows with a null id or a vector that has no direction are
    ignored. Cell boundaries are fitted on a sample of about `sample_rows` rows.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise InvalidArgumentError(
            "k and projections must be positive, and the confidence between 0 and 1."
        )
    ship_package(rows.sparkSession)
    # Among identical vectors, only the k + 1 with the smallest ids can appear in any query's top k.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("node"))
    points = (
        _select_valid_vectors(rows)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    points = materialize(points.distinct(), "indexed-vectors")
    queries = materialize(_select_valid_vectors(queries).distinct(), "query-vectors")
    dimension = points.union(queries).agg(F.max(size("vector"))).first()[0] or 1

    directions = np.random.default_rng(seed).standard_normal((dimension, projections))
    search = _NeighbourSearch(
        k, directions, chi_square_quantile(confidence, projections)
    )
    num_points = max(points.count(), 1)
    rows_per_cell = max(
        min(32 * math.isqrt(num_points), VALUES_PER_CELL // dimension), LEAF_ROWS
    )
    sample = points.filter(
        pmod(xxhash64("node"), lit(math.ceil(num_points / sample_rows))) == 0
    )
    cells = search.fit_cells(sample, num_points / rows_per_cell)
    build_side = points.select(
        search.own_cell(cells).alias("key"),
        "node",
        "vector",
        lit(NO_SCORE).alias("to_beat"),
    )

    def search_cells(cell_id: Column, query_df: DataFrame) -> DataFrame:
        probe_side = query_df.select(cell_id.alias("key"), "node", "vector", "to_beat")
        join_input = build_side.withColumn("host", lit(True)).union(
            probe_side.withColumn("host", lit(False))
        )
        return compare_tile_pairs(
            join_input.withColumn("guest", ~col("host")),
            search.in_cells,
            "query_id long, vec_id long, score double",
            hosts_per_tile=rows_per_cell,
            guests_per_tile=QUERIES_PER_TILE,
        )

    first_pass = search_cells(
        search.own_cell(cells), queries.withColumn("to_beat", lit(NO_SCORE))
    )
    first_pass = materialize(_top_k_per_query(first_pass, k), "first-neighbours")
    kth_best = first_pass.filter(col("rank") == k).select(
        col("query_id").alias("node"), "score"
    )
    probes = queries.join(kth_best, "node", "left").withColumn(
        "to_beat", coalesce("score", lit(NO_SCORE))
    )
    return _top_k_per_query(
        first_pass.drop("rank").union(
            search_cells(explode(search.other_cells(cells)), probes)
        ),
        k,
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at `probability`, computed by numerical integration."""
    edges = np.linspace(0, math.sqrt(degrees_of_freedom) + 10, 100_001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (degrees_of_freedom - 1) * np.log(midpoints) - midpoints**2 / 2
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return float(np.interp(probability, cumulative / cumulative[-1], edges[1:]) ** 2)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_rows.select(
        col("vec_id").cast("long").alias("node"), col("embedding").alias("vector")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    directions: np.ndarray
    quantile: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.directions))

    def project(self, vectors: pa.Array) -> np.ndarray:
        # Avoid a matrix product: its rounding can vary by batch, putting the same row on either side of a split.
        return np.vecdot(
            normalize_rows(self.matrix(vectors))[:, None, :],
            np.ascontiguousarray(self.directions.T),
        )

    def stopping_distance(self, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance at which the chi-square test ends a search, given the k-th best score."""
        return self.quantile * (2 - 2 * min_scores + ROUNDING_TOLERANCE)

    def fit_cells(self, sample: DataFrame, num_cells: float) -> KdTree:
        @arrow_udf("array<double>")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                self.project(vectors).ravel(),
                np.full(len(vectors), self.directions.shape[1]),
            )

        table = (
            sample.select("node", project_vectors("vector").alias("point"))
            .toArrow()
            .sort_by("node")
        )
        points = (
            table["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.directions.shape[1])
        )
        return KdTree.fit(points, min(num_cells, len(points)))

    def own_cell(self, cells: KdTree) -> Column:
        @arrow_udf("long")
        def locate_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(cells.locate(self.project(vectors)))

        return locate_cell("vector")

    def other_cells(self, cells: KdTree) -> Column:
        def find_cells_in_range(points: np.ndarray, min_scores: np.ndarray) -> pa.Array:
            rows, cell_ids, _ = cells.leaves_within(
                points, self.stopping_distance(min_scores)
            )
            is_other = cell_ids != cells.locate(points)[rows]
            return to_list_array(
                cell_ids[is_other][np.argsort(rows[is_other])],
                np.bincount(rows[is_other], minlength=len(points)),
            )

        @arrow_udf("array<long>")
        def find_candidate_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            points = self.project(vectors)
            scores = min_scores.to_numpy()
            slices = slice_by_size(np.full(len(points), cells.leaves), VISITS_PER_BATCH)
            return pa.concat_arrays(
                [find_cells_in_range(points[part], scores[part]) for part in slices]
            )

        return find_candidate_cells("vector", "to_beat")

    def in_cells(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(bounds):
            tile_pair = batch[start:end]
            points, queries = tile_pair.filter(tile_pair["host"]), tile_pair.filter(
                tile_pair["guest"]
            )
            if len(points) and len(queries):
                cell = _Cell(self, points.sort_by("node"))
                query_costs = np.full(
                    len(queries), cell.tree.leaves + 4 * len(self.directions)
                )
                yield from (
                    cell.answer(queries[part])
                    for part in slice_by_size(query_costs, VISITS_PER_BATCH)
                )


class _Cell:
    """A local kd-tree over the rows of one cell, with the rows sorted by leaf."""

    def __init__(self, search: _NeighbourSearch, rows: pa.RecordBatch):
        points = search.project(rows["vector"])
        self.search = search
        self.tree = KdTree.fit(points, len(rows) / LEAF_ROWS)
        leaf_ids = self.tree.locate(points)
        self.rows = _Block.of(search, rows)[np.argsort(leaf_ids)]
        self.leaf_starts = lengths_to_offsets(
            np.bincount(leaf_ids, minlength=self.tree.leaves)
        )

    def answer(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top k in this cell, scanning leaves nearest first until its stopping condition is met."""
        queries = _Block.of(self.search, batch)
        min_scores = batch["to_beat"].to_numpy()
        top_k = _TopKBuffer(len(batch), self.search.k)
        max_distances = self.search.stopping_distance(min_scores)
        for leaf, active_idx, distances in self._visits(queries.points, max_distances):
            active_idx = active_idx[distances <= max_distances[active_idx]]
            if not len(active_idx):
                continue
            query_idx, ids, scores = leaf.verify(
                queries[active_idx], max_distances[active_idx], min_scores[active_idx]
            )
            if len(query_idx):
                top_k.offer(active_idx[query_idx], ids, scores)
                min_scores = np.maximum(min_scores, top_k.scores[:, -1])
                max_distances = self.search.stopping_distance(min_scores)
        query_ids = np.repeat(queries.ids, self.search.k)
        results = {
            "query_id": query_ids,
            "vec_id": top_k.ids.ravel(),
            "score": top_k.scores.ravel(),
        }
        return pa.record_batch(results).filter(results["score"] > NO_SCORE)

    def _visits(
        self, points: np.ndarray, max_distances: np.ndarray
    ) -> Iterator[tuple["_Block", np.ndarray, np.ndarray]]:
        """Yield a leaf's rows, the indices of the queries scheduled to scan it, and their squared distances to it.

        Each query scans its nearest leaves in rounds of 1, 2, 4 and so on, so that many queries can share a leaf scan.
        """
        query_idx, leaf_ids, distances = self.tree.leaves_within(points, max_distances)
        nearest_first = np.lexsort((leaf_ids, distances, query_idx))
        query_idx = query_idx[nearest_first]
        leaf_ids = leaf_ids[nearest_first]
        distances = distances[nearest_first]
        _, rounds = np.frexp(positions_in_runs(query_idx) + 1)
        visit_keys = rounds * self.tree.leaves + leaf_ids
        visit_order = np.argsort(visit_keys)
        for group in np.split(
            visit_order, np.flatnonzero(np.diff(visit_keys[visit_order])) + 1
        ):
            start, end = self.leaf_starts[leaf_ids[group[0]] :][:2]
            yield self.rows[start:end], query_idx[group], distances[group]


@dataclass(frozen=True)
class _Block:
    """A block of vectors with their ids, norms and projected points."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, search: _NeighbourSearch, rows: pa.RecordBatch) -> "_Block":
        vectors = search.matrix(rows["vector"])
        return cls(
            rows["node"].to_numpy(),
            vectors,
            norms(vectors),
            search.project(rows["vector"]),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(
            self.ids[rows], self.vectors[rows], self.lengths[rows], self.points[rows]
        )

    def verify(
        self, queries: "_Block", max_distances: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row id and cosine similarity of each match in this block.

        A row matches if it is within the query's stopping distance and scores at least as high as its k-th best.
        Matrix products select the candidate pairs. Their rounding depends on the block, so the few selected pairs are
        rescored individually.
        """
        squared_norms = np.vecdot(queries.points, queries.points)[:, None] + np.vecdot(
            self.points, self.points
        )
        in_range = (
            squared_norms - 2 * queries.points @ self.points.T <= max_distances[:, None]
        )
        min_dots = np.outer(
            (min_scores - ROUNDING_TOLERANCE) * queries.lengths, self.lengths
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(in_range & (queries.vectors @ self.vectors.T >= min_dots)),
            len(self.ids),
        )
        probes = queries[query_idx]
        candidates = self[row_idx]
        scores = np.vecdot(probes.vectors, candidates.vectors) / (
            probes.lengths * candidates.lengths
        )
        is_match = (scores >= min_scores[query_idx]) & (probes.ids != candidates.ids)
        return query_idx[is_match], candidates.ids[is_match], scores[is_match]


class _TopKBuffer:
    """The running top k results for each query, sorted by descending score."""

    def __init__(self, num_queries: int, k: int):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), NO_SCORE)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.ids.shape[1]
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, k)])
        ids = np.append(ids, self.ids[updated_idx])
        scores = np.append(scores, self.scores[updated_idx])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[positions_in_runs(query_idx[order]) < k]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_k].reshape(
            -1, k
        ), scores[top_k].reshape(-1, k)
