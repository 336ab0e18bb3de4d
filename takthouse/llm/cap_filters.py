"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector passes it if their inner product meets a fixed threshold (the cap height).
A code splits a randomly rotated space into blocks and samples a few hundred codewords per block. Each combination of
one codeword per block defines a direction. A code therefore has millions of filters, but the few that a vector passes
can be list-decoded from its per-block scores.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from takthouse.llm.ragged import lengths_to_offsets, concat_ranges
from takthouse.llm.vectors import normalize_rows

MAX_CODEWORDS_PER_BLOCK = 256
# Lower-dimensional vectors are embedded in this many dimensions, where similar vectors still collide in small caps.
MIN_SPACE_DIMENSION = 64
# A vector passes one filter per code on average. This many directions per vector keeps random collisions rare.
DIRECTIONS_PER_VECTOR = 64
# Code size is reduced until pairs at the similarity threshold collide in a single code with at least this probability.
MIN_COLLISION_PROBABILITY = 0.05
TRIAL_CODES, TRIAL_PAIRS = 4, 1024


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of `words ** blocks` directions each. Only these parameters are sent to executors."""

    dimension: int
    blocks: int
    words: int
    codes: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        num_vectors: int,
        dimension: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Calibrate filters for `num_vectors` vectors so that a pair at `min_cosine` collides with probability `recall`.

        More similar pairs are more likely to collide. The codes are randomly rotated, so this holds for any dataset.
        """
        num_directions = max(
            DIRECTIONS_PER_VECTOR * num_vectors, MAX_CODEWORDS_PER_BLOCK
        )
        while True:
            num_blocks = max(
                math.ceil(math.log(num_directions, MAX_CODEWORDS_PER_BLOCK)), 2
            )
            trial = cls(
                dimension,
                num_blocks,
                math.ceil(num_directions ** (1 / num_blocks)),
                TRIAL_CODES,
                seed,
            )
            collision_prob = replace(trial, dimension=trial.space).catch_per_code(
                min_cosine
            )
            if collision_prob >= MIN_COLLISION_PROBABILITY:
                return replace(
                    trial,
                    codes=math.ceil(
                        math.log(1 - recall) / math.log(1 - collision_prob)
                    ),
                )
            num_directions /= 2

    @property
    def space(self) -> int:
        """Dimension of the rotated space, rounded up to a multiple of the block count."""
        return self.blocks * math.ceil(
            max(self.dimension, MIN_SPACE_DIMENSION) / self.blocks
        )

    @property
    def height(self) -> float:
        """Minimum inner product required to pass a filter."""
        return _cap_height(self.space, share=1 / self.words**self.blocks)

    def codebook(self, code: int) -> np.ndarray:
        """Return codewords with shape (blocks, words, dimension). A direction is the sum of one codeword per block."""
        return _codebook(self, code)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indexes and the ids of the filters they pass, sorted by row."""
        unit_vectors = unit_vectors.astype(np.float32)
        rows, filter_ids = np.concatenate(
            [self._list_decode(unit_vectors, code) for code in range(self.codes)],
            axis=1,
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def catch_per_code(self, cosine: float) -> float:
        """Estimate the per-code collision probability from random vector pairs with the given cosine similarity."""
        left, noise = normalize_rows(
            np.random.default_rng(self.seed).standard_normal(
                (2, TRIAL_PAIRS, self.dimension)
            )
        )
        noise = normalize_rows(noise - np.vecdot(noise, left)[:, None] * left)
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        shared_filters = set(zip(*self.passed(left))) & set(zip(*self.passed(right)))
        collisions = {
            (pair_index, filter_id // self.words**self.blocks)
            for pair_index, filter_id in shared_filters
        }
        return len(collisions) / (TRIAL_PAIRS * self.codes)

    def _list_decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codeword combinations block by block, pruning prefixes that cannot reach the threshold."""
        codewords = self.codebook(code).reshape(-1, self.dimension)
        scores = (unit_vectors @ codewords.T).reshape(
            len(unit_vectors), self.blocks, self.words
        )
        max_scores = scores.max(axis=2)
        passing_rows = np.flatnonzero(max_scores.sum(axis=1) >= self.height)
        scores = scores[passing_rows]
        max_scores = max_scores[passing_rows]
        slack = max_scores.sum(axis=1) - self.height
        rows, filter_ids, remaining_slack = (
            np.arange(len(passing_rows)),
            np.full(len(passing_rows), code),
            slack,
        )
        for block in range(self.blocks):
            candidate_rows, candidate_codewords = np.nonzero(
                scores[:, block] >= (max_scores[:, block] - slack)[:, None]
            )
            candidate_counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            branch_counts = candidate_counts[rows]
            codeword_ids = candidate_codewords[
                concat_ranges(lengths_to_offsets(candidate_counts)[rows], branch_counts)
            ]
            rows, filter_ids, remaining_slack = (
                np.repeat(array, branch_counts)
                for array in (rows, filter_ids, remaining_slack)
            )
            remaining_slack = remaining_slack - (
                max_scores[rows, block] - scores[rows, block, codeword_ids]
            )
            feasible = remaining_slack >= 0
            rows, filter_ids, remaining_slack = (
                rows[feasible],
                (filter_ids * self.words + codeword_ids)[feasible],
                remaining_slack[feasible],
            )
        return passing_rows[rows], filter_ids


@lru_cache(maxsize=128)
def _codebook(filters: CapFilters, code: int) -> np.ndarray:
    rng = np.random.default_rng([filters.seed, code + 1])
    rotation, _ = np.linalg.qr(rng.standard_normal((filters.space, filters.dimension)))
    codewords = normalize_rows(
        rng.standard_normal(
            (filters.blocks, filters.words, filters.space // filters.blocks)
        )
    )
    rotated = codewords @ rotation.reshape(filters.blocks, -1, filters.dimension)
    return (rotated / math.sqrt(filters.blocks)).astype(np.float32)


@lru_cache
def _cap_height(dimension: int, share: float) -> float:
    """Return the inner product threshold for a cap covering the fraction `share` of the unit sphere's surface."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(share, cumulative_area / cumulative_area[-1], heights))
