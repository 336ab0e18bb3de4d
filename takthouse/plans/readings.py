"""Deduplicate raw sensor readings into points and aggregate them into 15-minute windows.

A reading is a raw row from the feed. A point is a distinct machine, metric, timestamp and value: the feed contains
duplicates, which must not be counted twice. A series is the points of one machine and metric.

The feed is by far the largest table, so readings are shuffled by their series ids, and the names are joined back
after aggregation.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    second,
    size,
    struct,
    when,
    window,
)

from takthouse.catalog import METRIC_NAMES, PRODUCTION_FEED
from takthouse.functions.clock import QUARTER_HOUR, quarter_hour_start
from takthouse.functions.labels import metric_attribute, metric_name
from takthouse.functions.periods import ALL_TIME, TimeRange
from takthouse.operators.screening import ValidatedRows
from takthouse.sources.source import Source

SERIES = ("machine_code", "metric_name")
SERIES_IDS = ("machine_id", "metric_id")


def named_readings(feed: DataFrame, measurement: str = PRODUCTION_FEED) -> DataFrame:
    """Return the readings of one measurement that have a non-null machine code and metric name."""
    return feed.filter(
        (col("measurement") == measurement)
        & isnotnull("machine_code")
        & isnotnull("metric_name")
    )


def valid_readings(feed: DataFrame, measurement: str = PRODUCTION_FEED) -> DataFrame:
    """Return the named readings with a finite value, including duplicates and unknown names."""
    # Spark sorts NaN above infinity, so these two comparisons exclude it as well.
    return named_readings(feed, measurement).filter(
        (col("value") > float("-inf")) & (col("value") < float("inf"))
    )


def registered_readings(
    source: Source,
    metrics: Sequence[str] = METRIC_NAMES,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Return the valid production readings of registered machines for the given metrics and time range."""
    predicate = col("metric_name").isin(
        [name for name in METRIC_NAMES if name in metrics]
    ) & time_range.holds(col("ts"))
    return validate_series_names(
        valid_readings(source["sensor_reading"]).filter(predicate), source
    ).rows.filter(isnotnull("machine_id"))


def validate_series_names(df: DataFrame, source: Source) -> ValidatedRows:
    """Look up the machine and metric ids of readings or windows, rejecting rows with unknown names."""
    joined_df = df.join(
        source["machine"].select("machine_code", "machine_id"), "machine_code", "left"
    )
    rejection_conditions = {
        "UNKNOWN_METRIC": ~col("metric_name").isin(*METRIC_NAMES),
        "UNKNOWN_MACHINE": isnull("machine_id"),
    }
    return ValidatedRows(
        joined_df.withColumn(
            "metric_id", metric_attribute(col("metric_name"), "metric_id")
        ),
        rejection_conditions,
    )


def get_unknown_name_rows(validated: ValidatedRows) -> DataFrame:
    """Return the rows rejected by `validate_series_names`, once per unknown name, with `kind` and `unknown_name`."""
    name_structs = [
        struct(
            lit(kind).alias("kind"),
            when(isnull(f"{kind}_id"), col(column)).alias("unknown_name"),
        )
        for kind, column in (("machine", "machine_code"), ("metric", "metric_name"))
    ]
    return validated.refused.select("*", inline(array(*name_structs))).filter(
        isnotnull("unknown_name")
    )


def replace_ids_with_names(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Replace `machine_id` with `machine_code` and, if present, `metric_id` with `metric_name`."""
    replacements = {
        "machine_id": col("machine_code"),
        "metric_id": metric_name(col("metric_id")).alias("metric_name"),
    }
    joined_df = df.join(machines.select("machine_id", "machine_code"), "machine_id")
    return joined_df.select(
        *(replacements.get(column, column) for column in df.columns)
    )


def add_series_attributes(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Add `machine_code`, `metric_name` and the machine's `line_id`, keeping the id columns."""
    joined_df = df.join(
        machines.select("machine_id", "machine_code", "line_id"), "machine_id"
    )
    return joined_df.withColumn("metric_name", metric_name(col("metric_id")))


def is_within_grace_period(grace_period: timedelta = timedelta(0)) -> Column:
    """Return whether a reading arrived before its window's end plus `grace_period`. A null `received_at` is on time."""
    deadline = quarter_hour_start(col("ts")) + lit(QUARTER_HOUR + grace_period)
    return isnull("received_at") | (col("received_at") < deadline)


def points(readings: DataFrame, series_keys: Sequence[str] = SERIES_IDS) -> DataFrame:
    """Deduplicate readings. Duplicates are combined before the shuffle, and a hot series is spread over all tasks."""
    return readings.select(*series_keys, "ts", "value").distinct()


def window_start(duration: timedelta = QUARTER_HOUR) -> Column:
    """Return the start of the clock-aligned tumbling window that contains `ts`."""
    return window("ts", f"{duration.total_seconds():.0f} seconds").start.alias(
        "window_start"
    )


def window_statistics() -> list[Column]:
    """Return the mean, minimum, maximum and count aggregates for the points of a window."""
    return [
        avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count("*").alias("sample_count"),
    ]


def aggregate_windows(
    readings: DataFrame, series_keys: Sequence[str] = SERIES_IDS
) -> DataFrame:
    """Compute the mean, minimum, maximum and count of points per series and 15-minute window, omitting empty windows.

    The feed is shuffled once, as a set of points per window and second of the minute, so duplicates are combined
    map-side. A machine that reports once a minute produces a single set, so the next shuffle has one row per window.
    For a high-frequency machine, the second acts as a salt that spreads each window over sixty sets.
    """
    # Adding zero normalizes -0.0 to 0.0, which `collect_set` would otherwise treat as distinct values.
    point = struct("ts", (col("value") + 0.0).alias("value"))
    point_sets_df = readings.groupBy(*series_keys, window_start(), second("ts")).agg(
        collect_set(point).value.alias("values")
    )
    sample_count = F.sum(size("values"))
    windows_df = point_sets_df.groupBy(*series_keys, "window_start").agg(
        (
            F.sum(aggregate("values", lit(0.0), lambda acc, value: acc + value))
            / sample_count
        ).alias("avg_value"),
        F.min(array_min("values")).alias("min_value"),
        F.max(array_max("values")).alias("max_value"),
        sample_count.alias("sample_count"),
    )
    return windows_df.withColumn("window_end", col("window_start") + lit(QUARTER_HOUR))


def aggregate_windows_by_name(readings: DataFrame, source: Source) -> DataFrame:
    """Aggregate windows by name for known and unknown series in one pass. Only unknown series shuffle their names."""
    is_unknown = isnull("machine_id") | isnull("metric_id")
    unknown_name_columns = {
        f"unknown_{name}": when(is_unknown, col(name)) for name in SERIES
    }
    windows_df = aggregate_windows(
        validate_series_names(readings, source).rows.withColumns(unknown_name_columns),
        [*SERIES_IDS, *unknown_name_columns],
    )
    return (
        windows_df.join(
            source["machine"].select("machine_id", "machine_code"), "machine_id", "left"
        )
        .withColumn("machine_code", coalesce("machine_code", "unknown_machine_code"))
        .withColumn(
            "metric_name",
            coalesce(metric_name(col("metric_id")), "unknown_metric_name"),
        )
        .drop(*SERIES_IDS, *unknown_name_columns)
    )
