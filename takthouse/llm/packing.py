"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window chunks and a remainder. Chunks are then packed
longest first, each into the open window with the least remaining capacity that fits it. Documents are partitioned into
shards of a few thousand. Shards are packed independently, and each leaves its last window partly empty.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.llm.ragged import (
    segment_ids,
    concat_ranges,
    sanitize_text,
    slice_by_size,
)
from takthouse.llm.tokenizing import ID_TYPE, SharedEncoder
from takthouse.llm.workers import prepare_workers

DOCUMENTS_PER_SHARD = 4096
TEXT_BYTES_PER_BATCH = 2 << 20


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    window: int,
    end_id: int,
    by_word: bool = False,
    shard: Column | None = None,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) and split them into chunks of at most `window` tokens.

    Returns `shard`, `doc_id`, `start`, `length`, `doc_tokens` and `ids`. `end_id` is appended to every document, so a
    null or empty text yields one token. Duplicate rows are treated as separate documents. `ids` holds little-endian
    unsigned 32-bit integers. `shard` is a non-negative integer below 2**31 that determines which documents may share a
    window; it defaults to hash partitioning on `doc_id`. For `by_word`, see `Encoder`.
    """
    if window < 1:
        raise InvalidArgumentError("A window must hold at least one token.")
    prepare_workers(documents.sparkSession)
    if shard is None:
        shard = pmod(
            xxhash64("doc_id"),
            lit(max(math.ceil(documents.count() / DOCUMENTS_PER_SHARD), 1)),
        )
    texts = documents.select(
        shard.cast("long"), col("doc_id").cast("long"), sanitize_text("text")
    )
    encoder = SharedEncoder(documents.sparkSession, tokenizer_path, by_word)
    return texts.toDF("shard", "doc_id", "text").mapInArrow(
        partial(_tokenize_and_chunk, encoder=encoder, window=window, end_id=end_id),
        "shard long, doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, *, window: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence.

    Sequence ids increase with the shard but are not consecutive. Requires `shard`, `doc_id`, `start` and `length`;
    other columns pass through. Spark sorts the chunks, so a task only holds the ids of one shard's open windows in
    memory.
    """
    prepare_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    sorted_chunks = chunks.repartition("shard").sortWithinPartitions(
        "shard", desc("length"), "doc_id", "start"
    )
    template = chunks.withColumns(
        {"sequence_id": lit(None).cast("long"), "offset": lit(None).cast("long")}
    )
    return sorted_chunks.mapInArrow(partial(_place, window=window), template.schema)


def assemble_sequences(
    packed_chunks: DataFrame, *, window: int, pad_id: int
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `lengths` for the attention mask.

    Each sequence is padded to the window size unless its length is a power of two, which can be batched unpadded.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("tokens")
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, (padded_length * ID_TYPE.itemsize).cast("int"), lit(_as_bytes(pad_id))
    )
    assembled = sequences.select(
        "sequence_id", padded_ids, "pieces.doc_id", "pieces.length"
    )
    return assembled.toDF("sequence_id", "ids", "doc_ids", "lengths")


class BestFitIndex:
    """An index of open windows by remaining capacity, with a segment tree for best-fit lookups.

    Leaf `r` stores `r` if some window has exactly that capacity left, and 0 otherwise. Each internal node stores the
    maximum of its subtree.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening a new one if none fits. Return the window id and offset."""
        if not 0 < length <= self._window:
            raise InvalidArgumentError(
                f"A piece of {length} tokens does not go in a window of {self._window}."
            )
        if self._most_room[1] < length:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            capacity = self._least_room_for(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def _as_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID_TYPE).tobytes()


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: SharedEncoder, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    end_token = _as_bytes(end_id)
    window_bytes = window * ID_TYPE.itemsize
    for batch in batches:
        for part in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_BATCH
        ):
            encoded = [
                ids + end_token for ids in encoder.here().encode(batch["text"][part])
            ]
            token_counts = (
                np.array([len(ids) for ids in encoded], np.int64) // ID_TYPE.itemsize
            )
            chunk_counts = (token_counts + window - 1) // window
            doc_idx = segment_ids(chunk_counts)
            starts = window * concat_ranges(np.zeros_like(token_counts), chunk_counts)
            chunks = [
                ids[offset : offset + window_bytes]
                for ids in encoded
                for offset in range(0, len(ids), window_bytes)
            ]
            yield pa.record_batch(
                {
                    "shard": batch["shard"][part].take(doc_idx),
                    "doc_id": batch["doc_id"][part].take(doc_idx),
                    "start": starts,
                    "length": np.minimum(token_counts[doc_idx] - starts, window),
                    "doc_tokens": token_counts[doc_idx],
                    "ids": pa.array(chunks, pa.binary()),
                }
            )


def _place(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    current_shard = None
    open_windows = BestFitIndex(window)
    for batch in batches:
        sequence_ids, offsets = np.zeros((2, len(batch)), np.int64)
        for row_idx, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                open_windows = BestFitIndex(window)
            window_id, offsets[row_idx] = open_windows.place(length)
            sequence_ids[row_idx] = shard << 32 | window_id
        yield batch.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
