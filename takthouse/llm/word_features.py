"""Word tokenization with offsets, and per-word feature hashing."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np

from takthouse.llm.ragged import code_points, lengths_to_offsets, slice_by_size

# A word's stems are the full word plus its prefixes, which its inflected forms share. The suffix and length features
# distinguish unrelated words with a common prefix.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
ENDING_LENGTH = 3
STEMS = len(PREFIX_LENGTHS) + 1
FEATURES = STEMS + 2
# The polynomial hash base, and a multiplier that mixes the hash into the high bits. Any large odd numbers work.
BASE, SPREAD = 0x100000001B3, 0x9E3779B97F4A7C15
CHARS_PER_BATCH = 1 << 19


class Words:
    """Lowercased runs of Unicode letters, marks and digits. Offsets are in code points, relative to each text."""

    def __init__(self, texts: list[str]):
        self._letters = _lowercase_table()[code_points([text + " " for text in texts])]
        self._edges = np.flatnonzero(np.diff(self._letters > 0, prepend=False)).reshape(
            -1, 2
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(self._edges[:, 0], text_starts))
        self.starts, self.ends = self._edges.T - np.repeat(
            text_starts[:-1], self.per_text
        )

    @cached_property
    def stems(self) -> np.ndarray:
        """Signed 64-bit stem hashes, one row per word. The first column is the hash of the full word."""
        return np.concatenate(
            [hashes[:, :STEMS] for hashes in self._hashes_in_parts()]
        ).view(np.int64)

    def features(self, bits: int) -> Iterator[np.ndarray]:
        """Yield feature indices below `2 ** bits`, one row per word, in chunks that stay small even for long texts."""
        return (
            (hashes >> (64 - bits)).astype(np.int32)
            for hashes in self._hashes_in_parts()
        )

    def _hashes_in_parts(self) -> Iterator[np.ndarray]:
        for chunk in slice_by_size(
            np.diff(self._edges[:, 1], prepend=0), CHARS_PER_BATCH
        ):
            bounds = self._edges[chunk]
            start, end = (bounds[0, 0], bounds[-1, 1]) if len(bounds) else (0, 0)
            yield _polynomial_hashes(self._letters[start:end], *(bounds.T - start))


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        np.uint32,
    )


def _polynomial_hashes(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes modulo 2**64. With prefix sums, each substring costs one subtract and one multiply."""
    powers, inverses = (
        np.cumprod(np.full(len(chars), base, np.uint64))
        for base in (BASE, pow(BASE, -1, 2**64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * powers)])
    prefixes = [
        (starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS
    ]
    spans = [
        (starts, ends),
        *prefixes,
        (np.maximum(ends - ENDING_LENGTH, starts), ends),
    ]
    values = [(sums[end] - sums[start]) * inverses[start] for start, end in spans] + [
        (ends - starts).astype(np.uint64)
    ]
    return np.stack(
        [
            (value * BASE + feature_idx) * np.uint64(SPREAD)
            for feature_idx, value in enumerate(values)
        ]
    ).T
