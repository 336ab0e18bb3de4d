"""Tests for approximate results: sketches are checked against exact values, and models against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from takthouse.definitions import get_definition
from takthouse.functions.clock import MICROSECOND, QUARTER_HOUR
from takthouse.models import defect_rate, forecast, seasonal
from takthouse.quality.feed import sensor_feed_cardinality
from takthouse.reports.adherence import slippage_quantiles
from takthouse.sources.source import table_path
from takthouse.warehouse.loads import load_fact_sensor
from tests.comparison import assert_same_rows, run_sql, values
from tests.plants import parse_ts, make_reading, write_raw_tables

SERIES_KEY = ["machine_code", "metric_name"]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_sql(name: str, source_folder: str) -> pd.DataFrame:
    return run_sql(get_definition(name), source_folder).to_pandas()


def make_series(machine: str, metric: str, samples) -> list[tuple]:
    return [
        make_reading(machine, metric, parse_ts("00:00") + step * QUARTER_HOUR, float(y))
        for step, y in enumerate(samples)
    ]


@pytest.mark.parametrize("plant", ["sample_plant", "awkward_plant"])
@pytest.mark.parametrize(
    ("report", "statement", "keys", "column"),
    [
        (slippage_quantiles, "production_fact", ["line_id"], "slippage_min"),
    ],
)
def test_approx_quantiles_are_within_rank_tolerance(
    request, spark, plant, report, statement, keys, column
):
    folder = request.getfixturevalue(plant)
    groups = {
        key: list(rows[column])
        for key, rows in run_reference_sql(statement, folder)
        .dropna(subset=column)
        .groupby(keys)
    }
    results = report(spark, folder).collect()
    assert {row[: len(keys)]: row[len(keys)] for row in results} == {
        key: len(group) for key, group in groups.items()
    }
    for row in results:
        group = sorted(groups[row[: len(keys)]])
        for name in {"p01", "p50", "p90", "p95", "p99"}.intersection(row.asDict()):
            rank = int(name[1:]) / 100 * len(group)
            tolerance = 0.002 * len(group) + 1
            assert group.index(row[name]) <= rank + tolerance
            assert group.index(row[name]) + group.count(row[name]) >= rank - tolerance


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    readings_df = spark.range(200_000).selectExpr(
        "concat('M', id % 300) AS machine_code",
        "concat('m', id % 7) AS metric_name",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL '0.1' SECOND * id AS ts",
        "1d AS value",
        "'station_1' AS measurement",
    )
    readings_path = table_path(str(tmp_path), "sensor_reading")
    readings_df.write.parquet(readings_path)
    [baseline] = sensor_feed_cardinality(spark, str(tmp_path)).collect()
    assert baseline[1:] == (200_000, 300, 2_100, pytest.approx(200_000, rel=0.03))
    readings_df.where("metric_name < 'm3'").repartition(3).write.parquet(
        readings_path, "append"
    )
    [with_duplicates] = sensor_feed_cardinality(spark, str(tmp_path)).collect()
    assert (
        with_duplicates.row_count > baseline.row_count
        and with_duplicates[2:] == baseline[2:]
    )


def test_small_distinct_counts_are_exact(spark, awkward_plant):
    exact_sql = f"""SELECT ts::DATE AS reading_date, count(DISTINCT machine_code) AS approx_machines,
                       count(DISTINCT (machine_code, metric_name)) AS approx_series, count(*) AS approx_points
                FROM ({get_definition("sensor_points")}) GROUP BY ALL"""
    assert_same_rows(
        sensor_feed_cardinality(spark, awkward_plant),
        run_sql(exact_sql, awkward_plant),
        ignoring=["row_count"],
    )


def test_seasonal_model_recovers_seasonality_and_trend_despite_gaps_and_outliers():
    def true_signal(steps):
        return (
            50
            + steps / 500
            + 6 * np.sin(2 * np.pi * steps / 96)
            + 2 * np.cos(2 * np.pi * steps / 672)
        )

    rng = np.random.default_rng(1)
    steps = np.append(np.sort(rng.choice(np.arange(-2879, 0), 400, replace=False)), 0)
    observed = (
        true_signal(steps)
        + rng.normal(0, 0.3, len(steps))
        + 40 * (rng.random(len(steps)) < 0.02)
    )
    future_steps = np.arange(1, 97)
    predicted, lower, upper = seasonal.fit(steps, observed).predict(future_steps)
    assert np.abs(predicted - true_signal(future_steps)).max() < 0.4
    assert 0.9 < np.median(upper - lower) < 1.8


def test_single_series_forecast_matches_full_run_and_replaces_only_its_model(
    spark, warehouse, tmp_path
):
    readings = make_series(
        "A-1", "current_a", 30 + np.sin(np.arange(40))
    ) + make_series("A-2", "cycle_count", range(29))
    load_fact_sensor(
        spark, write_raw_tables(tmp_path, sensor_reading=readings), warehouse.folder
    )
    as_of = parse_ts("00:00").date()
    page_df = forecast.forecast_page(spark, warehouse.folder, as_of)
    counts_df = page_df.groupBy(
        "machine_code", "kind", "status", "critical_threshold"
    ).count()
    assert values(counts_df, *counts_df.columns) == [
        ("A-1", "FORECAST", "READY", 60, 24),
        ("A-1", "HISTORY", "READY", 60, 40),
        ("A-2", "HISTORY", "TOO_SHORT", None, 29),
    ]
    single_series_df = forecast.forecast_page(
        spark, warehouse.folder, as_of, machine_code="A-1", metric="current_a"
    )
    assert_same_rows(single_series_df, page_df.where("machine_code = 'A-1'"))
    models_by_trained_at = values(
        forecast.stored_models(spark, warehouse.folder), "trained_at", "machine_code"
    )
    assert [code for _, code in models_by_trained_at] == ["A-2", "A-1"]


@pytest.mark.parametrize(
    "job",
    [
        slippage_quantiles,
        sensor_feed_cardinality,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_plant, job):
    assert job(spark, empty_plant).collect() == []


@pytest.mark.parametrize("share_in_training", [0.0, 0.7], ids=["one batch", "many"])
def test_defect_rate_model_scores_all_held_out_edge_case_batches(
    spark, awkward_plant, share_in_training
):
    examples = run_reference_sql("batch_features", awkward_plant).merge(
        run_reference_sql("production_fact", awkward_plant), on="batch_id"
    )
    train_before = (
        examples.end_time.quantile(share_in_training, "lower").to_pydatetime()
        + MICROSECOND
    )
    train_mask = examples.end_time < train_before
    predictions = to_pandas(
        defect_rate.defect_rate_model(spark, awkward_plant, train_before=train_before)
    )
    assert sorted(predictions.qc_id) == sorted(examples.qc_id[~train_mask])
    assert predictions.predicted_pct.between(0, 100).all()
    assert np.allclose(
        predictions.baseline_pct,
        examples.defect_rate_pct[train_mask].astype(float).mean(),
    )
