"""Downtime reports: Pareto analysis by reason, batch attribution and detection of unlogged stops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from takthouse.functions.clock import HOUR, time_slot_index
from takthouse.operators.covering import with_covering_intervals
from takthouse.operators.episodes import find_episodes
from takthouse.operators.running import max_before
from takthouse.plans import readings
from takthouse.plans.star import Star
from takthouse.session import materialize
from takthouse.sources.source import open_source
from takthouse.warehouse.store import open_star


def downtime_pareto(spark: SparkSession, data: str | Star) -> DataFrame:
    """Rank each machine's downtime reasons by total downtime minutes."""
    per_reason = (
        open_star(spark, data)
        .downtime.groupBy("machine_id", "reason_code", "is_planned")
        .agg(
            count("*").alias("event_count"),
            F.sum("duration_min").cast("decimal(18,2)").alias("total_min"),
        )
    )
    machine_window = Window.partitionBy("machine_id")
    minutes = col("total_min").cast("double")
    return per_reason.withColumns(
        {
            "mean_min": minutes / col("event_count"),
            "pct_of_machine": coalesce(
                try_divide(minutes * 100, F.sum("total_min").over(machine_window)),
                lit(0.0),
            ),
            "rank_no": row_number().over(
                machine_window.orderBy(desc("total_min"), "reason_code")
            ),
        }
    )


def downtime_batch_attribution(spark: SparkSession, source_folder: str) -> DataFrame:
    """Attribute each downtime event to a batch.

    Use the recorded batch if there is one, otherwise the oldest batch running on the line when the event started.
    """
    source = open_source(spark, source_folder)
    events = source["downtime_event"].join(
        source["machine"].select("machine_id", "line_id"), "machine_id", "left"
    )
    events_with_batches = with_covering_intervals(
        events,
        source["production_batch"],
        keys=["line_id"],
        at="start_ts",
        start="start_time",
        end="end_time",
        interval_id="batch_id",
    )
    basis = (
        when(isnotnull("batch_id"), "RECORDED")
        .when(isnotnull("covering_id"), "ACTIVE")
        .otherwise("NONE")
    )
    return events_with_batches.select(
        "event_id",
        "line_id",
        col("covering_count").alias("active_batches"),
        coalesce("batch_id", "covering_id").alias("batch_id"),
        basis.alias("basis"),
    )


def machine_stop_episodes(
    spark: SparkSession, source_folder: str, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Detect stops in each machine's state readings and flag those that overlap a closed downtime event."""
    source = open_source(spark, source_folder)
    machine_states = (
        readings.registered_readings(source, ["machine_state_num"])
        .groupBy("machine_id", "ts")
        .agg(F.max(col("value") == 0).alias("stopped"))
    )
    stops = materialize(
        find_episodes(machine_states, "stopped", keys=["machine_id"], max_gap=max_gap),
        "stops",
    )

    # A stop overlaps an event if max(end_ts) over the events started by its `last_ts` is at or after its `first_ts`.
    events = source["downtime_event"].withColumnRenamed("start_ts", "at")
    logged_intervals = events.groupBy("machine_id", "at").agg(
        F.max("end_ts").alias("end")
    )
    timeline = max_before(
        stops.withColumn("at", col("last_ts")).unionByName(
            logged_intervals, allowMissingColumns=True
        ),
        col("end"),
        keys=["machine_id"],
        order=["at", asc_nulls_first("first_ts")],
        block=time_slot_index(col("at"), HOUR),
        name="logged_until",
    )
    is_logged = coalesce(col("logged_until") >= col("first_ts"), lit(False))
    flagged_stops = timeline.filter(isnotnull("first_ts")).select(
        *stops.columns, is_logged.alias("is_logged")
    )
    return readings.replace_ids_with_names(flagged_stops, source["machine"])
