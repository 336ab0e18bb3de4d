"""Edge case tests for column expressions."""

import random
import statistics
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from takthouse.errors import InvalidArgumentError
from takthouse.functions import clock, exact, labels
from takthouse.functions.periods import TimeRange, period_start, resolve_time
from takthouse.functions.schemas import create_literal_df
from takthouse.functions.statistics import pooled_sum_of_squares
from tests.plants import parse_ts


def evaluate_expression(spark, expression, sql_type: str, inputs) -> dict:
    """Evaluate a single-column expression and return a mapping from each input to its result."""
    df = create_literal_df(spark, ({"x": value} for value in inputs), {"x": "string"})
    return dict(
        zip(
            inputs,
            (
                row[0]
                for row in df.select(expression(col("x").cast(sql_type))).collect()
            ),
        )
    )


def round_half_away_from_zero(value: Fraction) -> int:
    return int(value + Fraction(1 if value > 0 else -1, 2))


def test_ratios_match_exact_fractions(spark):
    rng = random.Random(1)
    rounding_boundaries = [
        (sign * (10**15 // 200 + offset), 10**15)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    pairs = rounding_boundaries + [
        (rng.randint(-(10**6), 10**6), rng.choice([-400, -2, 2, 7, 200]))
        for _ in range(300)
    ]
    df = create_literal_df(
        spark, ({"n": n, "d": d} for n, d in pairs), {"n": "bigint", "d": "bigint"}
    )
    n, d = col("n"), col("d")
    results = df.select(
        exact.exact_ratio(n, d, 2),
        exact.rounded_divide(exact.widen_integer(n) * 10**10, d),
    ).collect()
    assert [tuple(row) for row in results] == [
        (
            Decimal(round_half_away_from_zero(Fraction(100 * n, d))).scaleb(-2),
            round_half_away_from_zero(Fraction(n * 10**10, d)),
        )
        for n, d in pairs
    ]


def test_zero_divisor_returns_null_ratio_and_zero_percent(spark):
    assert evaluate_expression(
        spark, lambda d: exact.exact_ratio(lit(1), d, 2), "int", ["0"]
    ) == {"0": None}
    assert evaluate_expression(
        spark, lambda d: exact.exact_percent(lit(1), d), "int", ["0"]
    ) == {"0": 0}


def test_handover_hours_belong_to_night_shift(spark):
    shift_by_time = {
        "07:00:00": 2,
        "07:29:59.999999": 2,
        "07:30:00": 1,
        "16:29:59.999999": 1,
        "16:30:00": 2,
        "00:00:00": 2,
    }
    expected = {
        f"2024-03-10 {time}": shift for time, shift in shift_by_time.items()
    } | {None: None}
    assert (
        evaluate_expression(spark, clock.shift_id, "timestamp_ntz", expected)
        == expected
    )


def test_quarter_hour_start_ignores_session_timezone_and_handles_pre_epoch_times(spark):
    expected = {
        "2024-03-10 02:44:59.999999": parse_ts("2024-03-10 02:30"),
        "2024-03-10 02:45:00": parse_ts("2024-03-10 02:45"),
        "1969-12-31 23:59:59": parse_ts("1969-12-31 23:45"),
    }
    assert (
        evaluate_expression(spark, clock.quarter_hour_start, "timestamp_ntz", expected)
        == expected
    )


def test_converts_to_and_from_date_key(spark):
    assert evaluate_expression(
        spark, clock.date_id, "timestamp_ntz", ["2024-02-29 23:59:59"]
    ) == {"2024-02-29 23:59:59": 20240229}
    assert evaluate_expression(spark, clock.date_from_id, "int", ["20241231"]) == {
        "20241231": date(2024, 12, 31)
    }


def test_parse_utc_handles_iso_formats_and_invalid_input(spark):
    expected = {
        "2024-03-01T15:00:00.25+07:00": parse_ts("08:00:00.25"),
        "2024-03-01T02:30:00-0530": parse_ts("08:00"),
        "2024-03-01 09:00+01": parse_ts("08:00"),
        "2024-03-01T08:00:00.000001Z": parse_ts("08:00:00.000001"),
        " 2024-03-10 02:30:00 ": parse_ts("2024-03-10 02:30"),
        "2024-03-01": parse_ts("00:00"),
        **dict.fromkeys(
            [
                "n/a",
                "",
                "2024",
                "now",
                "2024-02-30 08:00:00",
                "2024-03-01 08:00:00 Asia/Bangkok",
                None,
            ]
        ),
    }
    assert evaluate_expression(spark, clock.parse_utc, "string", expected) == expected


@pytest.mark.parametrize(
    ("expression", "sql_type", "expected"),
    [
        (labels.line_code, "bigint", {"7": "L07", "42": "L42", "123": "L12"}),
        (
            labels.process_type,
            "string",
            {"pasting, cos": "ASSEMBLY", " Formation": "FORMATION", "Wrap": "UNKNOWN"},
        ),
        (
            labels.capacity_class,
            "string",
            {"160AH": "Standard", "100AH/75AH": "Premium", "60ah": "Unknown"},
        ),
        (
            labels.adherence_status,
            "decimal(9,2)",
            {"5": "ON_TIME", "15": "MINOR_LATE", "15.01": "LATE", None: "LATE"},
        ),
    ],
)
def test_labels(spark, expression, sql_type, expected):
    assert evaluate_expression(spark, expression, sql_type, expected) == expected


@pytest.mark.parametrize("spread", [0.0, 1e-5, 50.0])
def test_pooled_sum_of_squares_is_numerically_stable_for_large_means(spark, spread):
    rng = random.Random(2)
    groups = [
        [100_000.1 + rng.uniform(0, spread) for _ in range(size)]
        for size in (1, 1, 3, 16, 200)
    ]
    summaries = [
        {
            "n": len(group),
            "sum": sum(group),
            "squares": statistics.pvariance(group) * len(group),
        }
        for group in groups
    ]
    df = create_literal_df(
        spark, [*summaries, {}], {"n": "bigint", "sum": "double", "squares": "double"}
    ).repartition(3)
    pooled = df.agg(
        pooled_sum_of_squares(col("n"), col("sum"), col("squares"))
    ).first()[0]
    values = [value for group in groups for value in group]
    assert pooled == pytest.approx(
        statistics.pvariance(values) * len(values), rel=1e-4, abs=1e-15
    )


@pytest.mark.parametrize(
    ("period", "first_day"),
    [
        ("Today", 20240303),
        ("This week", 20240226),
        ("Last 7 days", 20240225),
        ("Last 30 days", 20240202),
        ("?", 20240225),
    ],
)
def test_period_start_as_of_sunday(period, first_day):
    assert period_start(period, date(2024, 3, 3)) == first_day


def test_time_range_expands_to_quarter_hour_boundaries_in_utc():
    utc_plus_7 = timezone(timedelta(hours=7))
    assert TimeRange(
        datetime(2024, 3, 1, 17, 7, tzinfo=utc_plus_7), parse_ts("10:31")
    ).in_whole_intervals() == TimeRange(parse_ts("10:00"), parse_ts("10:45"))
    assert TimeRange(end=parse_ts("10:30")).in_whole_intervals() == TimeRange(
        end=parse_ts("10:30")
    )


def test_time_range_ending_at_midnight_excludes_next_day():
    leap_day = TimeRange.days(date(2024, 2, 29), date(2024, 2, 29))
    assert [leap_day.touches_day(key) for key in (20240228, 20240229, 20240301)] == [
        False,
        True,
        False,
    ]


def test_time_range_rejects_end_before_start():
    with pytest.raises(InvalidArgumentError):
        TimeRange(parse_ts("10:00"), parse_ts("09:00"))


def test_resolves_relative_and_absolute_times():
    assert resolve_time("-90m", now=parse_ts("10:00")) == parse_ts("08:30")
    assert resolve_time("-1w", now=parse_ts("10:00")) == resolve_time(
        "2024-02-23T10:00"
    )
