import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from takthouse.llm.jobs import COUNTING_VOCABULARY, count_tokens
from takthouse.llm.tables import tokenizer_file
from takthouse.llm.token_counts import MAX_VECTORIZED_LENGTH, Vocabulary
from tests.comparison import values
from tests.llm.corpora import rows_of


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(COUNTING_VOCABULARY))


def test_counts_match_sentencepiece(spark, corpus, library):
    texts = [
        (doc_id, text or "")
        for doc_id, text in rows_of(corpus, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    )
    actual = values(
        count_tokens(spark, corpus), "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == [(*row, row[2] > 4096) for row in expected]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁\r\n\t=-.*aethns<>/"), max_size=6))
def test_counts_match_sentencepiece_for_arbitrary_batches(library, vocabulary, texts):
    assert vocabulary.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "letters", [" ", "a", "ab", "the", "=-", "abcdefghijklmnopqrstuvwxyz", "проверка"]
)
def test_long_pre_token_counts_match_sentencepiece_on_vectorized_and_heap_paths(
    library, vocabulary, letters
):
    lengths = [*range(MAX_VECTORIZED_LENGTH - 20, MAX_VECTORIZED_LENGTH + 20), 20_000]
    texts = [
        "".join(random.Random(length).choices(letters, k=length)) for length in lengths
    ]
    assert vocabulary.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_concatenated_piece_pairs(library, vocabulary):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts = [
        left + right
        for left, right in zip(pieces, random.Random(1).sample(pieces, len(pieces)))
    ]
    assert vocabulary.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]
