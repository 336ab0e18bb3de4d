"""Tests for reports against hand-calculated results from a small plant dataset."""

from datetime import date
from decimal import Decimal

import pytest

from takthouse.errors import InvalidArgumentError
from takthouse.reports import adherence, defects, oee, orders, pages
from tests.comparison import values
from tests.plants import MINUTE, parse_ts, write_raw_tables

TODAY = {"as_of": date(2024, 3, 1), "period": "Today"}
# Each batch has its own order, planned for one hour.
# Fields: batch/order ID, model ID, line ID, planned quantity, produced quantity, start time, duration in minutes.
RUNS = [
    (1, 1, 1, 100, 90, "08:00", 60),
    (2, 2, 1, 100, 50, "09:00", 70),
    (3, 1, 2, 100, 120, "20:00", 80),
    (4, 1, 10, 0, 5, "08:00", 10),
    (5, 1, 1, 100, 100, "2024-02-29 08:00", 65),
]


@pytest.fixture(scope="module")
def plant(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("worked"),
        production_order=[
            (n, model_id, 100, parse_ts("07:00"), parse_ts("08:00"))
            for n, model_id, *_ in RUNS
        ],
        production_batch=[
            (n, n, *rest, parse_ts(start), parse_ts(start) + duration * MINUTE)
            for n, _, *rest, start, duration in RUNS
        ],
        qc_record=[
            (1, 1, 10, 8, 2, parse_ts("09:05")),
            (2, 2, 10, 10, 0, parse_ts("10:15")),
            (3, 3, 0, 0, 0, parse_ts("21:30")),
        ],
        qc_defect=[(1, "LEAK", 3), (1, "CRACK", 3), (2, "ALONE", 2), (3, "LEAK", 12)],
        downtime_event=[
            (1, 1, None, "JAM", parse_ts("08:10"), parse_ts("08:40")),
            (2, 1, None, "WASH", parse_ts("09:10"), parse_ts("09:40")),
            (3, 4, None, "JAM", parse_ts("20:00"), parse_ts("21:30")),
        ],
    )


def test_oee_handles_zero_or_missing_denominators_and_is_not_clamped(spark, plant):
    assert values(
        oee.oee_daily(spark, plant, **TODAY),
        "line_id",
        "availability",
        "performance",
        "quality",
    ) == [
        (1, 0.75, 0.7, 0.9),
        (2, -0.5, 1.2, 0),
        (10, 0, 0, 0),
    ]


def test_model_filter_applies_to_performance_and_quality_but_not_availability(
    spark, plant
):
    panels = pages.oee_panels(
        spark, plant, **TODAY, line_id=1, shift_code="DAY", model_id=1
    )
    for metrics_df in (panels.headline, panels.trend):
        [row] = values(
            metrics_df,
            "group_count",
            "availability_pct",
            "performance_pct",
            "quality_pct",
            "oee_pct",
        )
        assert row == pytest.approx((1, 75, 90, 80, 54))
    assert values(panels.pareto, "defect_code", "pct_of_total") == [
        ("CRACK", 50),
        ("LEAK", 50),
    ]
    assert values(panels.top_defects, "rank_no", "defect_code", "cum_pct") == [
        (1, "CRACK", 50),
        (2, "LEAK", 100),
    ]


def test_defect_is_attributed_to_inspection_shift(spark, plant):
    night_shift_df = defects.defect_pareto(spark, plant, shift_code="NIGHT")
    assert values(night_shift_df, "defect_code", "total_qty_affected") == [("LEAK", 12)]


def test_status_filter_is_applied_before_computing_metrics(spark, plant):
    assert values(
        adherence.worst_batches(spark, plant, status="ON_TIME"), "rank_no", "batch_id"
    ) == [(1, 5), (2, 1)]
    assert values(
        adherence.slippage_trend(spark, plant, status="ON_TIME"), "avg_slippage_min"
    ) == [2.5]
    totals_df = adherence.adherence_kpis(spark, plant, status="LATE").filter(
        "line_choice || model_choice = 'AllAll'"
    )
    assert values(totals_df, "total_batches", "late_pct") == [(2, 100)]
    assert values(
        orders.selectable_orders(spark, plant, **TODAY, line_id=1), "order_id"
    ) == [1, 2]


def test_all_filters_apply_to_every_schedule_panel(spark, plant):
    panels = pages.schedule_panels(
        spark, plant, **TODAY, status="LATE", line_id=2, model_id=1
    )
    assert values(panels.items, "panel", "item", "pct_of_page", "avg_slippage_min") == [
        (panel, item, 100, 20)
        for panel, item in [
            ("ORDER", "3"),
            ("STATUS", "LATE"),
            ("TREND", "2024-03-01"),
            ("WORST", "3"),
        ]
    ]
    assert sum(values(panels.histogram, "batch_count")) == 1


def test_histogram_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    spark, plant
):
    histogram_df = adherence.slippage_histogram(spark, plant, bins=4).filter(
        "status_choice = 'All'"
    )
    assert values(histogram_df, "bin_low", "batch_count") == [
        (Decimal(edge), 1) for edge in (0, 5, 10, 15)
    ]


def test_timeline_breaks_planned_start_ties_by_batch_id(spark, tmp_path):
    quantities = {5: 0, 2**20: 0, 2**40: 10, 2**41: -10, 2**42: 10, 2**43: 0}
    batches = [
        (batch_id, 1, 1, planned_qty, 1, parse_ts("08:00"), parse_ts("08:05"))
        for batch_id, planned_qty in quantities.items()
    ]
    plant = write_raw_tables(
        tmp_path,
        production_order=[(1, 1, 10, parse_ts("08:00"), parse_ts("09:00"))],
        production_batch=batches,
    )
    timeline = values(orders.batch_timeline(spark, plant), "seq_no", "batch_id")
    assert timeline == list(enumerate([5, 2**20, 2**40, 2**42, 2**41, 2**43], start=1))


def test_period_filter_requires_as_of_date(spark, plant):
    with pytest.raises(InvalidArgumentError, match="as-of"):
        oee.oee_daily(spark, plant, "Today")
