"""Exact token counts for a SentencePiece BPE vocabulary, using vectorized merges over batches of pre-tokens.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each iteration, every pre-token merges its
lowest-ranked pair (leftmost on ties). Once a pre-token has no mergeable pairs, its count is recorded and it is removed.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from takthouse.errors import InvalidArgumentError
from takthouse.llm.ragged import (
    code_points,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    segment_reduce,
)
from takthouse.llm.workers import prepare_workers

SPACE_MARK = "\u2581"
NO_RANK, NO_SYMBOL = 1 << 30, -1
BATCH_BYTES = 1 << 20
# Vectorized merging is quadratic in sequence length, so the rare longer sequences use an equivalent heap-based merge.
MAX_VECTORIZED_LENGTH = 256
# The first code points that need 2, 3 and 4 bytes in UTF-8.
UTF8_LIMITS = (0x80, 0x800, 0x10000)
PROBE_TEXT = "Unquestionably,  the Zwischenergebnis of 1,024 réévaluations:\n\t漢字 \U0001f9ec\U0001f9ec <s> abracadabra"


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Count the tokens in each full text, matching `sentencepiece` without BOS or EOS tokens. Null texts count as 0.

    The model must be BPE with byte fallback. The model file is only needed on the driver.
    """
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(model_path))
    return map_text_batches(
        lambda texts: pa.array(vocabulary.value.count(texts.to_pylist())),
        text,
        "long",
        BATCH_BYTES,
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge tables. Symbols are piece ids; an out-of-vocabulary character maps to `size + its code point`."""

    processor: SentencePieceProcessor
    size: int
    symbol_of_character: np.ndarray
    # Sorted mergeable symbol pairs, their merged piece ids and ranks, and the character bigrams found within pieces.
    pairs: np.ndarray
    products: np.ndarray
    ranks: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        size = processor.get_piece_size()
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(i): i
            for i in range(size)
            if not any(check(i) for check in reserved_checks)
        }
        char_to_symbol = size + np.arange(0x110000, dtype=np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            char_to_symbol[ord(piece)] = ids[piece]
        symbols = {
            char: int(char_to_symbol[ord(char)]) for char in set("".join(ids))
        } | ids

        splits = [
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        ]
        merges = [
            (_pack_pair(symbols[a], symbols[b]), ids[a + b])
            for a, b in splits
            if a in symbols and b in symbols
        ]
        pairs, merged_ids = np.array(sorted(merges)).T.copy()
        _, piece_ranks = np.unique(
            [-processor.get_score(i) for i in range(size)], return_inverse=True
        )
        bigrams = np.unique([_pack_pair(ord(a[-1]), ord(b[0])) for a, b in splits])
        vocabulary = cls(
            processor,
            size,
            char_to_symbol,
            pairs,
            merged_ids,
            piece_ranks[merged_ids],
            bigrams,
        )

        spans_words = any(b[0] == SPACE_MARK != a[-1] for a, b in splits)
        probes = [PROBE_TEXT, *PROBE_TEXT.split()]
        if spans_words or vocabulary.count(probes).tolist() != [
            len(processor.encode(probe)) for probe in probes
        ]:
            raise InvalidArgumentError(
                f"{path} is not a BPE model with byte fallback whose pieces stay within words."
            )
        return vocabulary

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        words, words_per_text = _split_words(
            [self.processor.normalize(text).encode() for text in texts]
        )
        encoded_words = words.dictionary_encode()
        token_counts = self._count_words(encoded_words.dictionary.to_pylist())
        return segment_reduce(
            np.add, token_counts[encoded_words.indices.to_numpy()], words_per_text
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        """Return the token count of each word.

        Words are split at character bigrams that occur in no piece, which keeps pre-tokens short in unspaced scripts.
        """
        characters = code_points(words).astype(np.int64)
        word_lengths = np.array([len(word) for word in words], np.int64)
        is_start = ~_lookup_sorted(
            self.neighbours, _pack_pair(np.roll(characters, 1), characters)
        )[1]
        is_start[lengths_to_offsets(word_lengths)[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(characters))

        symbols = self.symbol_of_character[characters].astype(np.int64)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        counts = np.zeros(len(starts), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[concat_ranges(starts[is_short], lengths[is_short])],
            lengths[is_short],
        )
        for idx in np.flatnonzero(~is_short):
            counts[idx] = self._merge_from_heap(
                symbols[starts[idx] : starts[idx] + lengths[idx]].tolist()
            )
        return segment_reduce(
            np.add,
            counts,
            segment_reduce(np.add, is_start.astype(np.int64), word_lengths),
        )

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lengths), np.int64)
        active_idx = np.arange(len(lengths))
        # Each pair's rank and merged piece id are stored at the index of its left symbol.
        ranks, merged_ids = self._merges(symbols, np.roll(symbols, -1))
        while len(active_idx):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_RANK
            best_merges = np.minimum.reduceat(
                _pack_pair(ranks, np.arange(len(ranks))), offsets[:-1]
            )
            done = best_merges >> 32 == NO_RANK
            final_symbols = symbols[concat_ranges(offsets[:-1][done], lengths[done])]
            counts[active_idx[done]] = segment_reduce(
                np.add, self._tokens_per_symbol(final_symbols), lengths[done]
            )

            left = best_merges[~done] & 0xFFFFFFFF
            symbols[left] = merged_ids[left]
            keep_mask = np.repeat(~done, lengths)
            keep_mask[left + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged_ids = merged_ids[keep_mask]
            active_idx = active_idx[~done]
            lengths = lengths[~done] - 1
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][~done]
            for changed_idx in (left - 1, left):
                next_symbols = symbols.take(changed_idx + 1, mode="wrap")
                ranks[changed_idx], merged_ids[changed_idx] = self._merges(
                    symbols[changed_idx], next_symbols
                )
        return counts

    def _merge_from_heap(self, symbols: list[int]) -> int:
        # Symbols form a doubly linked list. NO_SYMBOL marks both ends and every removed symbol, and never merges.
        symbols = [NO_SYMBOL, *symbols, NO_SYMBOL]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            pair = _pack_pair(symbols[left], symbols[next_idx[left]])
            if merge := self._merge_of_pair.get(pair):
                heapq.heappush(heap, (merge[0], left, pair, merge[1]))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_idx[left]
            if _pack_pair(symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged_id, NO_SYMBOL
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return self._tokens_per_symbol(
            np.array([symbol for symbol in symbols if symbol != NO_SYMBOL])
        ).sum()

    @cached_property
    def _merge_of_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.products.tolist()))
        )

    def _merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, found = _lookup_sorted(self.pairs, _pack_pair(left, right))
        return np.where(found, self.ranks[indices], NO_RANK), self.products[indices]

    def _tokens_per_symbol(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's token count: 1 for a piece, or the UTF-8 byte length for a byte-fallback character."""
        return 1 + np.searchsorted(UTF8_LIMITS, symbols - self.size, "right")


def _pack_pair(left, right):
    return left << 32 | right


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = table[:-1].searchsorted(keys)
    return indices, table[indices] == keys


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of `SPACE_MARK`. Return the words and the word count of each text."""
    data = b"".join(texts)
    marker = SPACE_MARK.encode()
    values = np.frombuffer(data, np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    marker_idx = np.flatnonzero(
        (values[:-2] == marker[0])
        & (values[1:-1] == marker[1])
        & (values[2:] == marker[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        marker_idx[np.diff(marker_idx, prepend=marker_idx[:1]) != len(marker)]
    ] = True
    is_boundary[lengths_to_offsets(sizes)] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, lengths_to_offsets(sizes)))
