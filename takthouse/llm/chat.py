"""Build chat training examples, one per assistant reply, using only built-in DataFrame functions.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent special-token
injection, one backslash is inserted wherever `<` and `|` are separated by zero or more backslashes. Nothing else is
changed, so removing that backslash restores the original text. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Output size is quadratic in conversation length, so longer conversations are split across multiple tasks.
TURNS_PER_TASK = 512


def expand_replies(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply in `turns` (`conv_id`, `turn`, `role`, `text`), with all earlier turns as context.

    Returns `conv_id`, `n_turns` (in this example), `is_whole` (the example covers the full conversation), `text`, and
    the loss mask: the zero-based code point range [`loss_start`, `loss_end`), which covers only the reply.
    With `keep_unanswered`, a conversation that does not end with a reply gets an extra example with an empty mask.

    Turns are ordered by `turn`, nulls last, then by role and text. A null role or text is treated as empty, duplicate
    rows count as separate turns, and rows with a null `conv_id` form one conversation. Each example is stored as a
    single column value, so a conversation must fit in one.
    """
    role = coalesce("role", lit("")).alias("role")
    text = coalesce("text", lit("")).alias("text")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    conversations = turns.groupBy("conv_id").agg(
        sorted_turns.alias("turns"), lit(1).alias("first")
    )
    if (
        not turns.groupBy("conv_id")
        .count()
        .filter(col("count") > TURNS_PER_TASK)
        .isEmpty()
    ):
        conversations = _split_long_conversations(conversations)

    def build_example_spec(turn: Column, index: Column) -> Column:
        n_turns = col("first") + index
        is_reply = turn.role == trained_role
        is_whole = n_turns == size("turns")
        loss_chars = when(is_reply, length(escape(turn.text))).otherwise(0)
        spec = struct(
            n_turns.alias("n_turns"),
            is_whole.alias("is_whole"),
            loss_chars.alias("loss_chars"),
        )
        return when(is_reply | (is_whole & lit(keep_unanswered)), spec)

    specs = transform(F.slice("turns", "first", TURNS_PER_TASK), build_example_spec)
    formatted = conversations.select(
        "conv_id",
        transform("turns", _format_turn).alias("written"),
        specs.alias("endings"),
    )
    examples = formatted.select("conv_id", "written", inline(array_compact("endings")))
    examples = examples.withColumn(
        "text", concat_ws("", F.slice("written", 1, col("n_turns")))
    )
    loss_end = length("text") - len(TURN_END)
    loss_start = loss_end - col("loss_chars")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example into an array of turns with their original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = url_decode(substr(turn[0], lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(turn[1]).alias("text"))

    formatted_turns = array_remove(split(text, re.escape(TURN_END)), "")
    return transform(
        transform(formatted_turns, lambda turn: split(turn, "\n", 2)), parse_turn
    )


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Replicate each long conversation once per chunk of turns, starting at `first`. Short ones are not reshuffled."""
    is_long = size("turns") > TURNS_PER_TASK
    chunk_starts = explode(sequence(lit(1), size("turns"), lit(TURNS_PER_TASK)))
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", chunk_starts)
        .repartition("conv_id", "first")
    )
    return conversations.filter(~is_long).union(chunks)


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn.role),
        lit("\n"),
        escape(turn.text),
        lit(TURN_END),
    )
