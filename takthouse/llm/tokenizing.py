"""Encode full texts as token IDs using a tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from takthouse.errors import InvalidArgumentError

ID_TYPE = np.dtype("<u4")
# Word cache limits. A full cache uses about 110 MB per Python worker.
REMEMBERED_WORDS = 690_000
LONGEST_REMEMBERED_WORD = 32
TEXTS_PER_CALL = 256
SPACING_PROBE = "One  two,\tthree's\n4 "


class Encoder:
    """Encodes texts as little-endian uint32 token IDs, without adding special tokens.

    A tokenizer that discards whitespace gives a word the same IDs regardless of its position. With `by_word`, each
    word is encoded once and cached, which is several times faster and produces the same IDs.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_batch = partial(
            tokenizer.encode_batch_fast, add_special_tokens=False
        )
        self._by_word = by_word
        self._known: dict[str, bytes] = {}
        if by_word and self.encode(pa.array([SPACING_PROBE])) != self._ask_tokenizer(
            [SPACING_PROBE]
        ):
            raise InvalidArgumentError(
                "This tokenizer encodes white space, so it cannot work word by word."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._ask_tokenizer(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.array(
            self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _recall(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._ask_tokenizer([words[index] for index in cache_misses])
        ):
            encoded[index] = ids
            if (
                len(words[index]) <= LONGEST_REMEMBERED_WORD
                and len(self._known) < REMEMBERED_WORDS
            ):
                self._known[words[index]] = ids
        return encoded

    def _ask_tokenizer(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), TEXTS_PER_CALL)
            for encoding in self._encode_batch(texts[start : start + TEXTS_PER_CALL])
        ]


class SharedEncoder:
    """Provides an `Encoder` on every executor. The tokenizer file is broadcast, so only the driver needs a copy."""

    def __init__(self, spark: SparkSession, path: str, by_word: bool):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _encoder(tokenizer_json, by_word)
        self._definition: Broadcast[str] = spark.sparkContext.broadcast(tokenizer_json)
        self._by_word = by_word

    def here(self) -> Encoder:
        """Return this worker's encoder, which is cached across tasks."""
        # Spark already runs one task per core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _encoder(self._definition.value, self._by_word)


_encoder = lru_cache(maxsize=1)(Encoder)
