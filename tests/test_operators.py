"""Tests that compare the operators with brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from takthouse.functions.clock import QUARTER_HOUR
from takthouse.operators import grouping
from takthouse.operators.covering import GRID_WIDTHS, with_covering_intervals
from takthouse.operators.episodes import find_episodes
from takthouse.operators.hierarchy import build_closure_table
from takthouse.operators.overlap import with_overlap_summary
from takthouse.operators.pruning import MAX_RANGES, id_ranges, build_id_range_filter
from takthouse.operators.running import id_block, max_before, sum_before, sum_steps
from takthouse.operators.screening import ValidatedRows
from tests.comparison import values
from tests.plants import MICROSECOND, MINUTE, parse_ts


@pytest.fixture(scope="module")
def ledger() -> list[tuple]:
    """Return (key, id, amount) rows skewed toward one key, with negative and positive ids spanning many blocks."""
    rng = random.Random(3)
    ids = rng.sample(range(-500_000, 500_000), 400)
    return [
        (rng.choice("aaaabc"), row_id, rng.choice([None, -5, 0, 3, 2**40]))
        for row_id in ids
    ] + [("d", 2**62, 1)]


def get_preceding_amounts(ledger, key, before_id=2**63) -> list[int]:
    return [
        amount
        for row_key, row_id, amount in ledger
        if row_key == key and row_id < before_id and amount is not None
    ]


def test_sum_before(spark, ledger):
    result_df = sum_before(
        spark.createDataFrame(ledger, "key string, id long, amount long"),
        col("amount"),
        keys=["key"],
        order=["id"],
        block=id_block(col("id")),
        name="ahead",
        total="total",
        lookup=spark.createDataFrame(
            [(key, key.upper()) for key in "abdz"], "key string, label string"
        ),
    )
    assert sorted(result_df.columns) == [
        "ahead",
        "amount",
        "id",
        "key",
        "label",
        "total",
    ]
    assert values(result_df, "id", "ahead", "total", "label") == sorted(
        (
            row_id,
            sum(get_preceding_amounts(ledger, key, row_id)),
            sum(get_preceding_amounts(ledger, key)),
            key.upper(),
        )
        for key, row_id, _ in ledger
        if key != "c"
    )


def test_max_before(spark, ledger):
    df = spark.createDataFrame(ledger, "key string, id long, amount long")
    result_df = max_before(
        df,
        col("amount"),
        keys=["key"],
        order=["id"],
        block=id_block(col("id")),
        name="most",
    )
    expected = [
        (row_id, max(get_preceding_amounts(ledger, key, row_id), default=None))
        for key, row_id, _ in ledger
    ]
    assert values(result_df, "id", "most") == sorted(expected)


def test_sum_steps_assigns_each_delta_to_block_of_current_row(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 4), ("a", 35), ("a", 36), ("b", 12)],
        "key string, position int",
    )
    result_df = sum_steps(
        df.withColumn("decade", floor(col("position") / 10)),
        lambda previous, current: {
            "walked": current["position"] - previous["position"]
        },
        keys=["key"],
        order=["position"],
        block="decade",
    )
    assert values(result_df, "key", "decade", "walked") == [
        ("a", 0, 3),
        ("a", 3, 32),
        ("b", 1, 0),
    ]


@pytest.mark.parametrize("max_gap", [5 * MINUTE, 100 * MINUTE])
def test_find_episodes(spark, max_gap):
    rng, ticks = random.Random(4), []
    for key, flag_probability in (("a", 0.5), ("b", 0.97), ("c", 1.0)):
        ts = parse_ts("20:00")
        for _ in range(300):
            ts += rng.choice(
                [max_gap + MICROSECOND, 30 * max_gap]
                + [max_gap, MINUTE, MICROSECOND] * 20
            )
            ticks.append((key, ts, rng.random() < flag_probability))

    expected = []
    for (key, flagged), run in groupby(ticks, lambda tick: (tick[0], tick[2])):
        for index, (_, ts, _) in enumerate(run if flagged else ()):
            if index and ts - expected[-1][2] <= max_gap:
                expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
            else:
                expected.append((key, ts, ts, 1))

    df = spark.createDataFrame(ticks, "key string, ts timestamp_ntz, flagged boolean")
    result_df = find_episodes(df, "flagged", keys=["key"], max_gap=max_gap)
    assert values(result_df, "key", "first_ts", "last_ts", "tick_count") == expected


@pytest.mark.parametrize("keys", [[], ["line"]])
def test_overlap_counts_every_window_once(spark, keys):
    rng, origin = random.Random(5), parse_ts("00:00")
    windows = [
        (line, origin + n * QUARTER_HOUR, rng.randrange(10**9))
        for line in (1, 2)
        for n in range(0, 3000, line)
    ]
    intervals = []
    for interval_id in range(300):
        start = (
            origin
            + rng.randrange(-50, 3000) * QUARTER_HOUR
            + rng.choice([0, 1, -1, 400_000_000]) * MICROSECOND
        )
        length = (
            rng.choice([-20, -1, 0, 0, 1, 2, 15, 16, 17, 33, 1024, 2500]) * QUARTER_HOUR
        )
        intervals.append(
            (
                interval_id,
                rng.choice([1, 2, 3]),
                start,
                start + length + rng.choice([0, 1, -1]) * MINUTE,
            )
        )

    def sum_overlapping_weights(line, start, end):
        candidates = (window for window in windows if not keys or window[0] == line)
        return (
            sum(
                weight
                for _, window_start, weight in candidates
                if window_start < end and window_start + QUARTER_HOUR > start
            )
            or None
        )

    result_df = with_overlap_summary(
        spark.createDataFrame(
            [*intervals, (300, 1, None, origin)],
            "n int, line int, s timestamp_ntz, e timestamp_ntz",
        ),
        spark.createDataFrame(
            windows, "line int, window_start timestamp_ntz, weight long"
        ),
        [F.sum("weight").alias("weight")],
        start="s",
        end="e",
        keys=keys,
    )
    assert values(result_df, "n", "weight") == [
        (n, sum_overlapping_weights(*rest)) for n, *rest in intervals
    ] + [(300, None)]


def test_covering_intervals_at_every_grid_width(spark):
    rng, intervals = random.Random(6), []
    for width in (1, *GRID_WIDTHS):
        for length in (-width, 0, width - 1, width, 3 * width + 1, 16 * width - 1) * 4:
            start = parse_ts("12:00") + rng.randint(-4 * width, 4 * width) * MICROSECOND
            intervals.append(
                (
                    rng.randrange(10**9),
                    rng.choice([1, 1, 2]),
                    start,
                    start + length * MICROSECOND,
                )
            )
    boundaries = [boundary for *_, start, end in intervals for boundary in (start, end)]
    points = list(
        enumerate(
            (rng.choice([1, 1, 2]), boundary + n * MICROSECOND)
            for boundary in boundaries
            for n in (-1, 0, 1)
        )
    )

    def summarize_covering_intervals(line, ts):
        ids = [
            interval_id
            for interval_id, interval_line, start, end in intervals
            if interval_line == line and start <= ts <= end
        ]
        return len(ids), min(ids, default=None)

    null_end_interval = (-1, 1, parse_ts("12:00") - timedelta(days=9), None)
    result_df = with_covering_intervals(
        spark.createDataFrame(
            [(-1, None, parse_ts("12:00")), *((n, *p) for n, p in points)],
            "n int, line int, ts timestamp_ntz",
        ),
        spark.createDataFrame(
            [*intervals, null_end_interval],
            "id long, line int, s timestamp_ntz, e timestamp_ntz",
        ),
        keys=["line"],
        at="ts",
        start="s",
        end="e",
        interval_id="id",
    )
    expected = [
        (-1, 0, None),
        *((n, *summarize_covering_intervals(*point)) for n, point in points),
    ]
    assert values(result_df, "n", "covering_count", "covering_id") == expected


def test_closure_table_handles_deep_hierarchy_cycles_and_missing_parent(spark):
    chain = [(n, n - 1 if n else None) for n in range(130)]
    nodes_df = spark.createDataFrame(
        [*chain, (200, 201), (201, 200), (300, 300), (400, 404)], "node int, parent int"
    )
    assert values(
        build_closure_table(nodes_df, "node", "parent"), "node", "ancestor", "distance"
    ) == [
        *((n, ancestor, n - ancestor) for n in range(130) for ancestor in range(n + 1)),
        *[
            (200, 200, 0),
            (200, 201, 1),
            (201, 200, 1),
            (201, 201, 0),
            (300, 300, 0),
            (400, 400, 0),
            (400, 404, 1),
        ],
    ]


def test_validation_reports_first_failed_rule(spark):
    validated = ValidatedRows(
        spark.range(1, 7), {"EVEN": col("id") % 2 == 0, "THIRD": col("id") % 3 == 0}
    )
    assert values(validated.accepted, "id") == [1, 5]
    assert values(validated.refused, "id", "reason") == [
        (2, "EVEN"),
        (3, "THIRD"),
        (4, "EVEN"),
        (6, "EVEN"),
    ]


def test_id_ranges_split_on_large_gaps(spark):
    ids_df = spark.createDataFrame(
        [(-5,), (7,), (9,), (None,), (2**40,), (2**40 + 3,)], "id long"
    )
    assert id_ranges(ids_df, "id") == [(-5, -5), (7, 9), (2**40, 2**40 + 3)]
    assert id_ranges(ids_df.limit(0), "id") == []


@pytest.mark.parametrize("count", [100, 50_001])
def test_id_ranges_cover_all_sparse_ids(spark, count):
    ids_df = spark.range(count).select(xxhash64("id").alias("id"))
    assert len(id_ranges(ids_df, "id")) == MAX_RANGES
    assert ids_df.filter(build_id_range_filter(ids_df, "id")).count() == count


@pytest.mark.parametrize(
    "flood",
    [[], [("a", 7)] * 5000, [(None, None)] * 5000],
    ids=["none", "one_key", "null_key"],
)
def test_near_unique_keys_are_counted_exactly(spark, flood):
    rng = random.Random(5)
    keys = [
        (rng.choice(["a", "A", "", None]), rng.choice([None, *range(2000)]))
        for _ in range(3000)
    ] + flood
    df = spark.createDataFrame(keys, "name string, number long")
    key_counts = grouping.aggregate_by_near_unique_key(
        df, df.columns, F.count("*")
    ).collect()
    assert Counter(map(tuple, key_counts)) == Counter(
        (*key, count) for key, count in Counter(keys).items()
    )


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_near_unique_keys_per_task_stay_bounded_as_table_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(grouping, "MOST_ROWS_PER_TASK", 1000)
    counts_df = grouping.aggregate_by_near_unique_key(
        spark.range(count), ["id"], F.count("*")
    )
    keys_per_task = values(
        counts_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(keys_per_task) == count and max(keys_per_task) < 1200
