"""Extract production records for a time range.

Each accepted row is tagged with `interval_start`, the start of its clock-aligned 15-minute interval.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from takthouse.functions.clock import minutes_between, quarter_hour_start
from takthouse.functions.periods import ALL_TIME, TimeRange
from takthouse.operators.pruning import build_id_range_filter
from takthouse.operators.running import id_block, sum_before
from takthouse.operators.screening import ValidatedRows
from takthouse.sources.source import Source

# Raw source table for each fact table.
SOURCE_TABLE_BY_FACT = {
    "production": "production_batch",
    "quality": "qc_record",
    "defect": "qc_defect",
    "downtime": "downtime_event",
}


class Extract(NamedTuple):
    """Rows to stage, and orphan rows rejected with a `reason` because a required parent record is missing."""

    accepted: DataFrame
    refused: DataFrame | None = None


def batches(source: Source, during: TimeRange = ALL_TIME) -> Extract:
    """Extract batches that ended in the range, with their order's model, schedule and cumulative planned quantities.

    `order_total_qty` and `order_prior_qty` are computed over all the order's batches, even open or out-of-range ones.
    """
    ended_in_range = isnotnull("end_time") & during.holds(col("end_time"))
    all_batches = _cast_to_bigint(source["production_batch"], "qty_planned", "qty_out")
    completed_batches = all_batches.filter(ended_in_range)
    order_filter = (
        build_id_range_filter(completed_batches, "order_id")
        if during.is_bounded
        else lit(True)
    )
    column_renames = {
        "planned_start": "order_planned_start",
        "planned_end": "order_planned_end",
    }
    orders = (
        source["production_order"]
        .filter(order_filter)
        .drop("qty_ordered")
        .withColumnsRenamed(column_renames)
    )
    enriched = sum_before(
        all_batches.filter(order_filter),
        col("qty_planned"),
        keys=["order_id"],
        order=["batch_id"],
        block=id_block(col("batch_id")),
        name="order_prior_qty",
        total="order_total_qty",
        lookup=orders,
    )
    orphans = (
        completed_batches.join(orders, "order_id", "left")
        .filter("model_id IS NULL")
        .withColumn("reason", lit("NO_ORDER"))
    )
    return Extract(
        _with_interval_start("end_time", enriched.filter(ended_in_range)), orphans
    )


def inspections(source: Source, during: TimeRange = ALL_TIME) -> Extract:
    """Extract inspections performed in the range, without validation."""
    qc_records = source["qc_record"].filter(during.holds(col("inspected_at")))
    return Extract(
        _with_interval_start(
            "inspected_at",
            _cast_to_bigint(qc_records, "qty_inspected", "qty_passed", "qty_failed"),
        )
    )


def findings(source: Source, during: TimeRange = ALL_TIME) -> Extract:
    """Extract defect findings for inspections in the range, with the inspection timestamp and batch id.

    A finding with no matching inspection has no timestamp, so it is reported as rejected only if the range has no start.
    """
    in_range = during.holds(col("inspected_at"))
    qc_records = source["qc_record"].select("qc_id", "batch_id", "inspected_at")
    defects = _cast_to_bigint(source["qc_defect"], "qty_affected").drop("notes")
    if during.start:
        defects = defects.filter(
            build_id_range_filter(qc_records.filter(in_range), "qc_id")
        )
    validated = ValidatedRows(
        defects.join(qc_records, "qc_id", "left"), {"NO_QC": isnull("inspected_at")}
    )
    accepted = _with_interval_start("inspected_at", validated.accepted.filter(in_range))
    return Extract(accepted, None if during.start else validated.refused)


def stops(source: Source, during: TimeRange = ALL_TIME) -> Extract:
    """Extract downtime events that ended in the range, with their line, planned flag and duration in minutes."""
    enriched = (
        with_downtime_minutes(source["downtime_event"])
        .filter(isnotnull("end_ts") & during.holds(col("end_ts")))
        .join(
            source["machine"].select("machine_id", "machine_code", "line_id"),
            "machine_id",
            "left",
        )
        .join(
            source["event_reason"].select("reason_code", "is_planned"),
            "reason_code",
            "left",
        )
    )
    validated = ValidatedRows(
        enriched, {"NO_MACHINE": isnull("line_id"), "NO_REASON": isnull("is_planned")}
    )
    return Extract(
        _with_interval_start("end_ts", validated.accepted), validated.refused
    )


EXTRACTOR_BY_FACT = {
    "production": batches,
    "quality": inspections,
    "defect": findings,
    "downtime": stops,
}


def with_downtime_minutes(events: DataFrame) -> DataFrame:
    """Add `duration_min`, which is null while the event is open."""
    return events.withColumn(
        "duration_min", minutes_between(col("start_ts"), col("end_ts"))
    )


def with_interval_prior_quantity(
    completed_batches: DataFrame, output_column: str
) -> DataFrame:
    """Add the planned quantity of preceding batches in the same order, as a single-interval load would compute it."""
    return sum_before(
        _with_interval_start("end_time", completed_batches),
        col("qty_planned"),
        keys=["order_id", "interval_start"],
        order=["batch_id"],
        block=id_block(col("batch_id")),
        name=output_column,
    )


def _with_interval_start(timestamp_column: str, df: DataFrame) -> DataFrame:
    return df.withColumn("interval_start", quarter_hour_start(col(timestamp_column)))


def _cast_to_bigint(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: col(name).cast("bigint") for name in columns})
