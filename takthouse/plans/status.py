"""Aggregate the status event log into the current state of each batch.

Each state tracks the ids of its source events, so merging is commutative and associative. The batch job merges all
events at once; the streaming job merges each micro-batch into the stored states.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from takthouse.catalog import FINISHING_STATUSES


def events_to_states(events: DataFrame) -> DataFrame:
    """Convert each event to a partial batch state based on that event alone."""
    is_start = col("status_code") == "STARTED"
    is_finish = col("status_code").isin(*FINISHING_STATUSES)
    return events.select(
        "batch_id",
        "status_code",
        col("event_id").alias("last_event_id"),
        when(is_start, col("event_ts")).alias("start_time"),
        when(is_start, col("event_id")).alias("start_event_id"),
        when(is_finish, col("event_ts")).alias("end_time"),
        when(is_finish, col("event_id")).alias("end_event_id"),
        lit(1).cast("bigint").alias("event_count"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one per batch, keeping the last status, first start and last finish by event id."""
    return states.groupBy("batch_id").agg(
        max_by("status_code", "last_event_id").alias("status_code"),
        F.max("last_event_id").alias("last_event_id"),
        min_by("start_time", "start_event_id").alias("start_time"),
        F.min("start_event_id").alias("start_event_id"),
        max_by("end_time", "end_event_id").alias("end_time"),
        F.max("end_event_id").alias("end_event_id"),
        F.sum("event_count").alias("event_count"),
    )


def apply_status_events(batches: DataFrame, events: DataFrame) -> DataFrame:
    """Update batches from the event log. The batch table's start time and the log's end time take precedence."""
    states_df = merge_states(events_to_states(events)).selectExpr(
        "batch_id",
        "status_code",
        "event_count",
        "start_time AS logged_start",
        "end_time AS logged_end",
    )
    return (
        batches.join(states_df, "batch_id", "left")
        .fillna({"status_code": "CREATED", "event_count": 0})
        .withColumn("start_time", coalesce("start_time", "logged_start"))
        .withColumn("end_time", coalesce("logged_end", "end_time"))
        .drop("logged_start", "logged_end")
    )
