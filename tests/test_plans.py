"""Tests for the query plan properties that reports need to scale to large tables."""

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from takthouse.functions.periods import TimeRange
from takthouse.models import features
from takthouse.operators import grouping
from takthouse.operators.skew import join_aggregate
from takthouse.plans import extracts
from takthouse.quality import constraints, feed
from takthouse.reports import adherence, downtime, oee, orders, states
from takthouse.sources.source import open_source
from tests.plants import MINUTE, parse_ts, make_reading, write_raw_tables


@pytest.fixture(scope="module")
def large(spark) -> Iterator[SparkSession]:
    """Yield the Spark session with automatic broadcast joins disabled to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan(capsys):
    def get_plan_text(df: DataFrame) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_plan_text


@pytest.mark.parametrize(
    "report",
    [
        oee.oee_daily,
        adherence.schedule_adherence,
        orders.shift_coverage,
        features.batch_features,
        features.batch_features_own_line,
        downtime.downtime_batch_attribution,
        feed.sensor_completeness,
    ],
)
def test_reports_avoid_nested_loop_joins_forced_broadcasts_and_python_udfs(
    large, sample_plant, plan, report
):
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|EvalPython|Pandas",
        plan(report(large, sample_plant)),
    )


def test_batch_features_push_down_metric_filter(large, sample_plant, plan):
    pushed_filters = re.findall(
        "PushedFilters: .*station_1.*",
        plan(features.batch_features(large, sample_plant)),
    )
    assert pushed_filters and all(
        "vibration_g" in filters and "machine_state_num" not in filters
        for filters in pushed_filters
    )


def test_key_check_shuffles_readings_to_fixed_partition_count_without_partial_aggregation(
    large, tmp_path, plan
):
    readings = [
        make_reading("A-1", "temperature_c", parse_ts("08:00") + n * MINUTE, 1.0)
        for n in range(2000)
    ]
    plan_text = plan(
        constraints.check_keys_and_nulls(
            large, write_raw_tables(tmp_path, sensor_reading=readings)
        )
    )
    [(columns, shuffle_origin)] = re.findall(
        r": \[(.*)\]\nArguments: hashpartitioning\(measurement.*\), (\w+)", plan_text
    )
    assert "count" not in columns and shuffle_origin == "REPARTITION_BY_NUM"


@pytest.mark.parametrize(
    ("report", "unneeded"), [(states.batch_state_durations, "notes")]
)
def test_unused_columns_are_pruned(large, sample_plant, plan, report, unneeded):
    assert unneeded not in plan(report(large, sample_plant))


def test_lookups_of_accepted_rows_become_inner_joins(large, sample_plant, plan):
    assert "LeftOuter" not in plan(oee.oee_daily(large, sample_plant))


def test_batch_rows_are_not_shuffled_by_order_id_alone(large, sample_plant, plan):
    plan_text = plan(orders.gantt_rows(large, sample_plant))
    shuffles = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", plan_text
    )
    batch_shuffle_keys = {keys for columns, keys in shuffles if "batch_id" in columns}
    assert (
        "order_id, _block" in batch_shuffle_keys
        and "order_id" not in batch_shuffle_keys
    )


def test_worst_batches_avoids_global_sort(large, sample_plant, plan):
    plan_text = plan(adherence.worst_batches(large, sample_plant))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    ("extract", "column"),
    [(extracts.batches, "order_id"), (extracts.findings, "qc_id")],
)
def test_incremental_extract_pushes_range_filter_to_every_scan(
    large, sample_plant, plan, extract, column
):
    one_day = TimeRange.days(date(2024, 3, 1), date(2024, 3, 1))
    plan_text = plan(extract(open_source(large, sample_plant), one_day).accepted)
    filtered_scans = re.findall(
        rf"PushedFilters: .*GreaterThanOrEqual\(({column}|inspected_at),", plan_text
    )
    assert len(filtered_scans) == plan_text.count("ReadSchema")


def test_join_aggregate_splits_skewed_partition(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan(joined_df)


def test_hot_key_among_near_unique_keys_is_aggregated_before_shuffle(
    spark, monkeypatch, plan
):
    monkeypatch.setattr(grouping, "MOST_ROWS_PER_TASK", 5000)
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key"
    )
    counts_df = grouping.aggregate_by_near_unique_key(skewed_df, ["key"], count("*"))
    assert dict(counts_df.collect())[0] == 36_001
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(.*)\)", plan(counts_df)
    )
    assert 4000 <= sum(map(float, shuffle_row_counts)) < 4100
