"""Ragged array helpers: variable-length segments stored in one flat array for vectorized processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

TEXT_BYTES_PER_BATCH = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the flat array, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc`, such as `np.add` or `np.minimum`. Empty segments yield zero."""
    reduced = np.zeros(len(lengths), values.dtype)
    reduced[lengths > 0] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return reduced


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. `keys` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each totalling at most `target_size` excluding its first item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[1:] // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def code_points(texts: list[str]) -> np.ndarray:
    """Return the Unicode code points of all texts as one flat array."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Column:
    """Apply `func` to a text column in batches of about `batch_bytes` bytes to bound worker memory.

    Texts are never split. `func` receives nulls as empty strings and invalid UTF-8 as replacement characters.
    """

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)
        return pa.concat_arrays([func(texts[part]) for part in slices])

    return apply_in_batches(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 so that Python can always decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))
