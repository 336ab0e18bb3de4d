"""Mix data sources to target weights that vary during training, using only built-in DataFrame functions.

A source's schedule gives its weight at evenly spaced points from the start to the end of training, with linear
interpolation in between. Its integral is the source's overall weight. Its cumulative integral, scaled to the source's
target, is the demand: the number of words consumed from that source by a given time. Each source's documents are read
in shuffled order over successive epochs, and a document is scheduled at the time the demand reaches its midpoint. Its
position is the total demand across all sources at that time. If the next document would overshoot the target, shorter
documents are used to top up the remainder.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    element_at,
    every,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    map_concat,
    map_contains_key,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    try_mod,
    when,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.operators.running import sum_before
from takthouse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Number of documents considered for topping up a target, starting with the first one that would overshoot it.
TOP_UP_CANDIDATES = 64
# Range partitions use the minimum size until there are enough of them to saturate a cluster, then grow in size.
FEWEST_WORDS_PER_RANGE = 1 << 20
MOST_WORDS_PER_RANGE = 1 << 25
ENOUGH_RANGES = 4096


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Plan the training mix, returning one row per row of `documents`.

    The output columns are `document` (a struct of the input columns), `size`, `source_size`, `target` and `positions`.
    `positions` has one entry for each time the document is sampled: the number of words trained on up to that point.
    Its column metadata stores the total training word count under `words`.

    `schedules` has one row per `source`, with a `schedule` of at least two weights. All schedules must have the same
    length. A total of `budget` times the corpus size is allocated across the sources. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed. Documents are never split, and a source
    deviates from its target by at most half the size of the shortest document it skipped.

    `size` defaults to the word count of `text`, and a null size counts as 0. Duplicate rows count as separate
    documents, and null is treated as a regular source. Sources with no schedule, zero weight or no words are not
    sampled. The result is deterministic.
    """
    if budget < 0 or max_epochs < 1:
        raise InvalidArgumentError(
            "The budget cannot be negative, and at least one epoch must be allowed."
        )
    steps = _count_schedule_steps(schedules)
    # Split each source's shuffled documents into blocks, keeping both the block size and the block count small.
    sort_key = xxhash64(lit(seed), "doc_id")
    keyed_docs = documents.select(
        struct("*").alias("document"),
        struct("source").alias("key"),
        shiftright(
            sort_key, 64 - max(math.isqrt(documents.count()).bit_length(), 1)
        ).alias("block"),
        sort_key.alias("lot"),
        coalesce(word_count("text") if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    sizes = materialize(keyed_docs.drop("document"), "document-sizes")
    totals = F.sum("size").alias("size"), count_if(col("size") > 0).alias(
        "block_documents"
    )
    blocks = (
        sizes.groupBy("key", "block")
        .agg(*totals)
        .withColumn("before_block", _cumulative_size_before(["key"], ["block"]))
    )
    blocks = materialize(
        blocks.withColumnRenamed("size", "block_size"), "source-blocks"
    )
    sources = _with_demand(
        _compute_source_targets(blocks, schedules, steps, budget, max_epochs)
    )
    sources = materialize(
        sources.join(
            _select_top_ups(sizes, blocks.join(sources, "key")), "key", "left"
        ),
        "source-demand",
    )
    blocks = blocks.join(sources, "key")

    half_size = col("size") / 2
    target = col("target")
    midpoints = array(
        *(
            col("start") + half_size + epoch * col("source_size")
            for epoch in range(max_epochs)
        )
    )
    within_target = F.filter(
        midpoints, lambda words: (words < target) & (words + half_size <= target)
    )
    scheduled_midpoints = array_compact(
        array_append(within_target, try_element_at("top_ups", "start"))
    )
    total_rates, total_demand = _total_demand(sources, steps)
    times = transform(scheduled_midpoints, _step_at_demand)
    positions = transform(
        times, lambda time: _demand_at(time, lit(total_rates), lit(total_demand))
    )
    positions = positions.alias("positions", metadata={"words": total_demand[-1]})
    return _with_epoch_offsets(keyed_docs, blocks).select(
        "document", "size", "source_size", "target", positions
    )


def training_order(plan: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Return one row per `document` and `position`, range-partitioned and sorted so output files follow training order.

    Positions are word offsets, so equal-width `ranges` hold equal amounts of text and their bounds need no sampling.
    This saves a scan of the text and produces the same files on every run and cluster. Ties are broken by id.
    """
    words = max(plan.schema["positions"].metadata["words"], 1)
    if ranges is None:
        ranges = math.ceil(
            max(
                min(words / FEWEST_WORDS_PER_RANGE, ENOUGH_RANGES),
                words / MOST_WORDS_PER_RANGE,
            )
        )
    partition_id = least(col("position") * (ranges / words), lit(ranges - 1)).cast(
        "int"
    )
    # Select the array first: Spark drops it by ordinal, which would shift when nested document fields are pruned.
    exploded = plan.select("positions", "document").select(
        explode("positions").alias("position"), "document"
    )
    return exploded.repartitionById(ranges, partition_id).sortWithinPartitions(
        "position", "document.doc_id"
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in `documents`, ordered by code point with nulls last."""
    sort_order = asc_nulls_last("source")
    sources = documents.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(sources.withColumn("range", spark_partition_id()), "sources")
    indexed = sum_before(
        sources, lit(1), keys=[], order=[sort_order], block=col("range"), name="turn"
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule = schedule_array[col("turn") % len(schedules)]
    return materialize(
        indexed.select("source", schedule.alias("schedule")), "schedules"
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def _count_schedule_steps(schedules: DataFrame) -> int:
    is_valid = coalesce(
        forall("schedule", lambda weight: (weight >= 0) & (weight < math.inf)),
        lit(False),
    )
    length = array_size("schedule")
    duplicate_count_expr = count("*") - count_distinct(struct("source"))
    summary = schedules.agg(
        every(is_valid), F.min(length), F.max(length), duplicate_count_expr
    )
    all_valid, min_length, max_length, duplicate_count = summary.first()
    if all_valid is None:
        return 1
    if not all_valid or min_length != max_length or min_length < 2 or duplicate_count:
        raise InvalidArgumentError(
            "Each source takes one schedule, all with equally many finite weights of 0 or more."
        )
    return min_length - 1


def _cumulative_size_before(keys: list[str], order: list[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _with_epoch_offsets(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to its block and add `start`, the row's word offset within one epoch of its source."""
    start = col("before_block") + _cumulative_size_before(
        ["key", "block"], ["lot", "size"]
    )
    return df.join(blocks, ["key", "block"]).withColumn("start", start)


def _select_top_ups(sizes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Select the documents that fill the remainder of each source's target in its last epoch.

    `top_ups` maps each selected document's `start` to the demand at which it is scheduled. Candidates that fit are
    selected greedily, longest first. The shortest remaining candidate is then added if at least half of it fits.
    """
    target = col("target")
    longest_first = sort_array(collect_list(struct("size", "start")), asc=False)
    sources = _top_up_candidates(sizes, blocks).groupBy("key", "target")
    sources = sources.agg(
        longest_first.alias("choices"), F.min("words_before").alias("words")
    )

    def add_if_fits(min_fraction: float, acc: Column, candidate: Column) -> Column:
        fits = (
            acc.words + min_fraction * candidate.size <= target
        ) & ~map_contains_key(acc.due, candidate.start)
        scheduled = map_concat(
            acc.due, create_map(candidate.start, acc.words + candidate.size / 2)
        )
        return when(
            fits,
            struct((acc.words + candidate.size).alias("words"), scheduled.alias("due")),
        ).otherwise(acc)

    initial = struct("words", create_map().cast("map<long, double>").alias("due"))
    selected = aggregate("choices", initial, partial(add_if_fits, 1.0))
    return sources.select(
        "key",
        aggregate(reverse("choices"), selected, partial(add_if_fits, 0.5)).due.alias(
            "top_ups"
        ),
    )


def _top_up_candidates(sizes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the first few documents that end past their source's target, sorting only the blocks that contain them."""
    target = col("target")
    by_source = Window.partitionBy("key")
    last_epoch_start = target - try_mod(target, col("source_size"))
    block_start = last_epoch_start + col("before_block")
    preceding = by_source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior_count = coalesce(
        F.sum(when(block_start > target, col("block_documents"))).over(preceding),
        lit(0),
    )
    overflow_blocks = blocks.filter(
        block_start + col("block_size") > target
    ).withColumn("passed", prior_count)

    boundary_docs = _with_epoch_offsets(
        sizes, overflow_blocks.filter(col("passed") < TOP_UP_CANDIDATES)
    )
    boundary_docs = boundary_docs.withColumn(
        "words_before", last_epoch_start + col("start")
    )
    candidates = boundary_docs.filter(
        (col("size") > 0) & (col("words_before") + col("size") > target)
    )
    rank = row_number().over(by_source.orderBy("start"))
    return candidates.withColumn("turn", rank).filter(col("turn") <= TOP_UP_CANDIDATES)


def _compute_source_targets(
    blocks: DataFrame, schedules: DataFrame, steps: int, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, cumulative schedule `integral` and `target` word count."""
    sources = blocks.groupBy("key").agg(F.sum("block_size").alias("source_size"))
    sources = sources.join(
        schedules.select(struct("source").alias("key"), "schedule"), "key", "left"
    )
    sources = sources.withColumn(
        "schedule", coalesce("schedule", array_repeat(lit(0.0), steps + 1))
    )
    sources = materialize(
        sources.withColumn("integral", _running_integral(col("schedule"))),
        "source-weights",
    )
    weight = element_at("integral", -1)
    cap = col("source_size") * max_epochs
    words, max_weight = sources.agg(F.sum("source_size"), F.max(weight)).first()
    # Scale by a power of two to bring all weights below 1 while preserving their ratios exactly.
    weight = weight / 2.0 ** math.frexp(max_weight or 1)[1]
    words_per_weight = _solve_words_per_weight(
        sources, weight, cap, budget * (words or 0)
    )
    return sources.withColumn("target", least(cap, words_per_weight * weight))


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, words: float
) -> float:
    """Solve for the words per unit weight at which the targets sum to `words`, or as close as the caps allow.

    Uses water-filling: each iteration redistributes the remaining budget among the uncapped sources, which may cap
    more of them. An iteration needs only two sums, regardless of the number of sources. Weights are summed as
    decimals so that the result does not depend on row order.
    """
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = F.sum(when(is_capped, cap).otherwise(0)), F.sum(
            when(~is_capped, weight).cast("decimal(38, 26)")
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_level := (words - capped_words) / float(uncapped_weight)) <= level
        ):
            return level
        level = next_level


def _running_integral(weights: Column) -> Column:
    def integrate_step(integral: Column, step: Column) -> Column:
        return array_append(
            integral, integral[step] + (weights[step] + weights[step + 1]) / 2
        )

    return aggregate(sequence(lit(0), F.size(weights) - 2), lit([0.0]), integrate_step)


def _with_demand(sources: DataFrame) -> DataFrame:
    """Scale each schedule to words, giving the per-step `rates` and cumulative `demand` at every step boundary."""
    scale = coalesce(try_divide("target", element_at("integral", -1)), lit(0.0))
    rates, demand = (
        transform(name, lambda value: value * scale)
        for name in ("schedule", "integral")
    )
    return sources.select(
        "key", "source_size", "target", rates.alias("rates"), demand.alias("demand")
    )


def _total_demand(sources: DataFrame, steps: int) -> tuple[list[float], list[float]]:
    """Sum the rates and demand across all sources, using decimals so that the result does not depend on row order."""

    def sum_elementwise(name: str) -> Column:
        return array(
            *(
                F.sum(col(name)[step].cast("decimal(28, 9)"))
                for step in range(steps + 1)
            )
        )

    rates, demand = sources.agg(
        sum_elementwise("rates"), sum_elementwise("demand")
    ).first()
    return [float(rate or 0) for rate in rates], [float(words or 0) for words in demand]


def _step_at_demand(words: Column) -> Column:
    """Return the fractional step at which the source's demand reaches `words`. Demand is quadratic within a step."""
    step_boundaries = F.slice("demand", 2, F.size("demand") - 2)
    step = F.size(F.filter(step_boundaries, lambda boundary: boundary <= words))
    rate = col("rates")[step]
    remaining = words - col("demand")[step]
    final_rate = sqrt(
        greatest(
            rate * rate + 2 * (col("rates")[step + 1] - rate) * remaining, lit(0.0)
        )
    )
    return step + coalesce(try_divide(2 * remaining, rate + final_rate), lit(0.0))


def _demand_at(time: Column, rates: Column, demand: Column) -> Column:
    step = least(floor(time), F.size(rates) - 2).cast("int")
    fraction = time - step
    return demand[step] + fraction * (
        rates[step] + fraction * (rates[step + 1] - rates[step]) / 2
    )
