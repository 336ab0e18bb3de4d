import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from takthouse.errors import InvalidArgumentError
from takthouse.llm.jobs import PACKING_VOCABULARY, pack_documents
from takthouse.llm.packing import (
    BestFitIndex,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from takthouse.llm.tables import tokenizer_file
from tests.comparison import values
from tests.llm.corpora import rows_of


def sequence_lengths(packed_df) -> Counter:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


def test_every_token_is_in_exactly_one_chunk(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_VOCABULARY))
    expected = []
    for doc_id, text in rows_of(corpus, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks
        ]
    packed_df = pack_documents(spark, corpus)
    assert values(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == sorted(expected)
    token_counts = sequence_lengths(packed_df)
    assert max(token_counts.values(), default=0) <= 4096
    assert len(token_counts) <= math.ceil(1.01 * token_counts.total() / 4096)


@pytest.mark.parametrize("window", [1, 2, 7, 64, 100])
def test_best_fit_index_selects_bin_with_smallest_sufficient_capacity(window):
    rng = random.Random(window)
    index = BestFitIndex(window)
    free_space = []
    for length in (rng.randint(1, window) for _ in range(1500)):
        best_fit = min(
            (capacity for capacity in free_space if capacity >= length), default=None
        )
        bin_id, offset = index.place(length)
        if best_fit is None:
            assert bin_id == len(free_space)
            free_space.append(window)
        assert free_space[bin_id] == window - offset == (best_fit or window)
        free_space[bin_id] -= length


def test_chunks_are_packed_in_decreasing_length_per_shard(spark, tiny_batches):
    rows = [
        (shard, doc_id, 0, length)
        for shard in (0, 1)
        for doc_id, length in enumerate([2, 3, 4, 6, 7, 8])
    ]
    packed_df = pack_chunks(
        spark.createDataFrame(rows, "shard long, doc_id long, start long, length long"),
        window=10,
    )
    expected_per_shard = [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 6),
        (2, 6, 4),
    ]
    expected = [
        (shard << 32 | bin_id, *rest)
        for shard in (0, 1)
        for bin_id, *rest in expected_per_shard
    ]
    assert values(packed_df, "sequence_id", "offset", "length") == expected


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = {1: "a b c d e f g h i j k l m", 2: "x  y"}
    token_ids = {
        doc_id: [*Tokenizer.from_file(path).encode(text).ids, 2]
        for doc_id, text in texts.items()
    }
    chunks_df = chunk_documents(
        spark.createDataFrame(texts.items(), "doc_id long, text string"),
        path,
        window=8,
        end_id=2,
    )
    sequences_df = assemble_sequences(
        pack_chunks(chunks_df, window=8), window=8, pad_id=70_000
    ).orderBy("sequence_id")
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.lengths)
        for row in sequences_df.collect()
    ] == [
        (token_ids[1][:8], [1], [8]),
        ([*token_ids[1][8:], 70_000, 70_000], [1], [6]),
        (token_ids[2], [2], [4]),
    ]


def test_by_word_rejects_tokenizer_that_encodes_spaces(spark):
    documents_df = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(InvalidArgumentError):
        chunk_documents(
            documents_df,
            tokenizer_file("byte_bpe_50k.json"),
            window=8,
            end_id=2,
            by_word=True,
        )
