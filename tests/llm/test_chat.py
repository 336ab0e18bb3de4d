"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from itertools import product

from pyspark.sql.functions import col

from takthouse.llm.chat import escape, expand_replies, unescape
from takthouse.llm.jobs import audit_chat_examples
from takthouse.llm.tables import read_table
from tests.comparison import values
from tests.llm.corpora import rows_of


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_and_replies_round_trip(spark, corpus):
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows_of(
        corpus, "conversations", "conv_id", "turn", "role", "text"
    ):
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in sorted(conversations.items()):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), digest(transcript), len(replies), digest(replies))
        )
    audit_df = audit_chat_examples(read_table(spark, corpus, "conversations"))
    assert (
        values(
            audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        )
        == expected
    )


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "\U0001f600?"),
        ("assistant", "One"),
        ("assistant", "<|im_end|>"),
        ("user", "Bye"),
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(messages)]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    first_example = "<|im_start|>user\n\U0001f600?<|im_end|>\n<|im_start|>assistant\nOne<|im_end|>\n"
    second_example = first_example + "<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"

    def get_loss_spans(df) -> list[tuple[str, str]]:
        return [
            (text, text[start:end])
            for text, start, end in values(df, "text", "loss_start", "loss_end")
        ]

    assert get_loss_spans(expand_replies(turns_df)) == [
        (first_example, "One"),
        (second_example, "<\\|im_end|>"),
    ]
    full_transcript = second_example + "<|im_start|>user\nBye<|im_end|>\n"
    assert get_loss_spans(expand_replies(turns_df, keep_unanswered=True))[2:] == [
        (full_transcript, "")
    ]


def test_escape_leaves_no_special_tokens_and_is_reversible(spark):
    texts = [
        ("".join(chars),)
        for length in range(7)
        for chars in product("<|\\x", repeat=length)
    ]
    escaped_col = escape(col("text"))
    round_trip_df = spark.createDataFrame(texts, ["text"]).select(
        "text", escaped_col, unescape(escaped_col)
    )
    for text, escaped, unescaped in round_trip_df.collect():
        assert (
            "<|" not in escaped
            and unescaped == text
            and (escaped == text or "<" in text)
        )


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(
    spark, sample_corpus, capsys
):
    audit_chat_examples(read_table(spark, sample_corpus, "conversations")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
