"""Batch state durations derived from the status event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from takthouse.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    time_slot_index,
)
from takthouse.functions.labels import map_lookup
from takthouse.operators.running import sum_steps
from takthouse.sources.source import open_source

# Maps status codes to batch states. Unmapped codes default to "other".
STATES = {
    "CREATED": "waiting",
    "STARTED": "running",
    "RESUMED": "running",
    "PAUSED": "paused",
    "HELD": "held",
}
STOPPING_STATUSES = ("PAUSED", "HELD")


def batch_state_durations(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the minutes each batch spent in each state. A status lasts until the next event in timestamp order."""
    states = [*dict.fromkeys(STATES.values()), "other"]

    def compute_durations(previous: Column, current: Column) -> dict[str, Column]:
        duration = elapsed(previous["event_ts"], current["event_ts"])
        return {state: when(previous["state"] == state, duration) for state in states}

    events = open_source(spark, source_folder)["batch_status_event"].select(
        "batch_id",
        "event_ts",
        time_slot_index(col("event_ts"), HOUR).alias("hour"),
        map_lookup(col("status_code"), STATES).otherwise("other").alias("state"),
        col("status_code").isin(*STOPPING_STATUSES).alias("stops"),
    )
    per_hour = sum_steps(
        events,
        compute_durations,
        keys=["batch_id"],
        order=["event_ts", "state"],
        block="hour",
        also=[count_if("stops").alias("stops")],
    )
    state_minutes = [
        (F.sum(state) / (MINUTE // MICROSECOND)).alias(f"{state}_min")
        for state in states
    ]
    return per_hour.groupBy("batch_id").agg(
        *state_minutes, F.sum("stops").alias("stop_count")
    )
