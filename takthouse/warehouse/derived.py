"""Copies of source tables enriched with derived columns. The source tables are not modified."""

from pyspark.sql import DataFrame, SparkSession

from takthouse.plans import extracts, status
from takthouse.sources.source import open_source
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse


def sync_batch_status(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Apply status events to the batch table, store the result, and return each batch's status, start and end time."""
    source = open_source(spark, source_folder)
    table = Warehouse(spark, warehouse_folder)[layout.BATCH_WITH_STATUS]
    table.replace(
        status.apply_status_events(
            source["production_batch"], source["batch_status_event"]
        )
    )
    return table.read().select(
        "batch_id", "status_code", "start_time", "end_time", "event_count"
    )


def downtime_durations(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store and return each downtime event with its duration in minutes, which is null for open events."""
    table = Warehouse(spark, warehouse_folder)[layout.DOWNTIME_WITH_DURATION]
    table.replace(
        extracts.with_downtime_minutes(
            open_source(spark, source_folder)["downtime_event"]
        )
    )
    return table.read().select(
        "event_id", "machine_id", "start_ts", "end_ts", "duration_min"
    )
