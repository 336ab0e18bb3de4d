"""Track the current state of each batch from the stream of status events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from takthouse.operators.skew import semi_join_skewed
from takthouse.plans import status
from takthouse.session import materialize
from takthouse.streaming.runner import CATCH_UP, Pace, read_stream, run_stream
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse
from takthouse.warehouse.table import id_partition


def stream_batch_status(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return each batch's current status, start time and end time. Events are ordered by event ID."""
    warehouse = Warehouse(spark, warehouse_folder)
    table = warehouse[layout.LIVE_BATCH_STATUS]

    def with_id_range(df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", id_partition(col("batch_id")))

    def process_micro_batch(micro_batch: DataFrame, token: str) -> None:
        states = with_id_range(status.merge_states(micro_batch))
        if not table.is_empty():
            new_states = materialize(states, "batch-states")
            existing_states = semi_join_skewed(table.read(), new_states, ["batch_id"])
            states = with_id_range(
                status.merge_states(existing_states.unionByName(new_states))
            )
        table.upsert(states, token=token)

    events = read_stream(spark, source_folder, "batch_status_event", pace)
    run_stream(
        status.events_to_states(events),
        process_micro_batch,
        warehouse,
        "batch_status",
        pace,
    )
    return table.read().drop("start_event_id", "end_event_id", "id_range")
