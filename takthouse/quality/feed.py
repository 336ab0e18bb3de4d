"""Sensor feed health metrics: time range, schema drift, cardinality, completeness and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from takthouse.functions.clock import (
    DAY,
    MICROSECOND,
    QUARTER_HOUR,
    SECOND,
    elapsed,
    time_slot_index,
    slot_start,
)
from takthouse.functions.statistics import approx_distinct
from takthouse.plans import readings
from takthouse.plans.readings import SERIES, SERIES_IDS
from takthouse.plans.star import Star
from takthouse.sources.source import open_source
from takthouse.warehouse.store import open_star

WINDOWS_PER_DAY = DAY // QUARTER_HOUR


def sensor_time_extent(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each measurement's first and last timestamp, row count and day count, to plan loads and backfills."""
    per_day_df = (
        open_source(spark, source_folder)["sensor_reading"]
        .groupBy("measurement", readings.window_start(DAY))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("row_count"),
        )
    )
    return per_day_df.groupBy("measurement").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("row_count").alias("row_count"),
        count("*").alias("day_count"),
    )


def sensor_schema_drift(spark: SparkSession, source_folder: str) -> DataFrame:
    """Report unknown metric and machine names, and how many strict 15-minute runs each would cause to fail."""
    source = open_source(spark, source_folder)
    unknown_df = readings.get_unknown_name_rows(
        readings.validate_series_names(
            readings.named_readings(source["sensor_reading"]), source
        )
    )
    return unknown_df.groupBy("kind", "unknown_name").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct(time_slot_index(col("ts"))).alias("interval_count"),
    )


def sensor_feed_cardinality(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count rows and approximate distinct machines, series and points per day, to cheaply detect outages or spikes."""
    valid_df = readings.valid_readings(
        open_source(spark, source_folder)["sensor_reading"]
    )
    return valid_df.groupBy(col("ts").cast("date").alias("reading_date")).agg(
        count("*").alias("row_count"),
        approx_distinct("machine_code").alias("approx_machines"),
        approx_distinct(*SERIES).alias("approx_series"),
        approx_distinct(*SERIES, "ts", "value").alias("approx_points"),
    )


def sensor_completeness(
    spark: SparkSession, data: str | Star, expected_samples: int = 15
) -> DataFrame:
    """Compare actual and expected sample counts per series and day.

    A series is expected to report in every window from its first to its last.
    """
    window_start = col("window_start")
    observed_df = (
        open_star(spark, data)
        .sensor_windows()
        .groupBy(*SERIES, time_slot_index(window_start, DAY).alias("seen_day"))
        .agg(
            time_slot_index(F.min(window_start)).alias("first_slot"),
            time_slot_index(F.max(window_start)).alias("last_slot"),
            count("*").alias("windows_seen"),
            count_if(col("sample_count") < expected_samples).alias("windows_short"),
            F.sum("sample_count").alias("sample_count"),
        )
    )
    # Fill date gaps: each day with data also generates rows for the missing days that follow it.
    series_window = Window.partitionBy(*SERIES)
    last_fill_day = coalesce(
        lead("seen_day").over(series_window.orderBy("seen_day")) - 1, col("seen_day")
    )
    gap_filled_df = observed_df.withColumns(
        {
            "first_slot": F.min("first_slot").over(series_window),
            "last_slot": F.max("last_slot").over(series_window),
            "days": sequence("seen_day", last_fill_day),
        }
    ).withColumn("day", explode("days"))

    day = col("day")
    expected_windows = least(
        col("last_slot") + 1, (day + 1) * WINDOWS_PER_DAY
    ) - greatest("first_slot", day * WINDOWS_PER_DAY)
    return gap_filled_df.select(
        *SERIES,
        slot_start(day, DAY).cast("date").alias("reading_date"),
        expected_windows.alias("windows_due"),
        *(
            when(day == col("seen_day"), col(column)).otherwise(0).alias(column)
            for column in ("windows_seen", "windows_short", "sample_count")
        ),
    ).withColumn(
        "completeness", col("sample_count") / (col("windows_due") * expected_samples)
    )


def late_readings_report(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count points that arrived after their window ended, and windows that need a backfill, per machine and day."""
    source = open_source(spark, source_folder)
    per_window_df = (
        readings.registered_readings(source)
        .groupBy(*SERIES_IDS, "ts", "value")
        .agg(F.min(coalesce("received_at", "ts")).alias("arrival"))
        .select("*", readings.window_start())
        .groupBy(*SERIES_IDS, "window_start")
        .agg(
            count("*").alias("points"),
            count_if(col("arrival") >= col("window_start") + lit(QUARTER_HOUR)).alias(
                "late"
            ),
            F.max(elapsed(col("ts"), col("arrival"))).alias("delay"),
        )
    )
    per_day_df = per_window_df.groupBy(
        "machine_id", col("window_start").cast("date").alias("reading_date")
    ).agg(
        F.sum("points").alias("point_count"),
        F.sum("late").alias("late_points"),
        count_if(col("late") > 0).alias("windows_affected"),
        count_if(col("late") == col("points")).alias("windows_missed"),
        (F.max("delay") / (SECOND // MICROSECOND)).alias("max_delay_sec"),
    )
    return readings.replace_ids_with_names(per_day_df, source["machine"])
