"""Low-cost windowed sensor aggregates for live dashboards that can tolerate dropping late data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, window

from takthouse.functions.clock import (
    MICROSECOND,
    date_id,
    elapsed,
    timestamp_ntz_literal,
)
from takthouse.plans import readings
from takthouse.sources.source import open_source
from takthouse.streaming.runner import CATCH_UP, Pace, read_stream, run_stream
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse

EPOCH = datetime(1970, 1, 1)


def stream_sensor_preview(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
    grace: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain and return watermarked 15-minute windows, with bounded state and without storing raw readings.

    A reading more than `grace` behind the latest event time may be dropped, so the result depends on arrival order.
    Use `stream_sensor_facts` when every reading must be included.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    table = warehouse[layout.PREVIEW_WINDOWS]
    sensor_stream = read_stream(spark, source_folder, "sensor_reading", pace)
    source = open_source(spark, source_folder).replacing(sensor_reading=sensor_stream)

    # Watermarks need a timezone-aware timestamp. Convert via epoch microseconds so the session timezone has no effect.
    with_event_time = readings.registered_readings(source).withColumn(
        "ts", timestamp_micros(elapsed(timestamp_ntz_literal(EPOCH), col("ts")))
    )
    start_ntz = timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros(
        "window_start"
    )
    windows = (
        readings.points(
            with_event_time.withWatermark("ts", f"{grace.total_seconds():.0f} seconds")
        )
        .groupBy(*readings.SERIES_IDS, window("ts", "15 minutes"))
        .agg(*readings.window_statistics())
        .withColumn("window_start", col("window.start"))
        .withColumns({"window_start": start_ntz, "date_id": date_id(start_ntz)})
    )
    named_windows = readings.replace_ids_with_names(windows, source["machine"])
    run_stream(
        named_windows,
        lambda updates, token: table.upsert(updates, token=token),
        warehouse,
        "preview",
        pace,
    )
    return table.read().drop("date_id")
