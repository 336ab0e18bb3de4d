"""Build fact rows from extracted rows: measures, date and shift keys, and dimension lookups.

Fact rows carry both dimension surrogate keys and source ids, so reports by id need no join.
"""

from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from takthouse.functions.clock import (
    MICROSECOND,
    clock_seconds_between,
    date_id,
    elapsed,
    shift_id,
    time_slot_index,
)
from takthouse.functions.exact import exact_ratio, rounded_divide, widen_integer
from takthouse.operators.pruning import build_id_range_filter
from takthouse.operators.screening import ValidatedRows
from takthouse.sources.source import Source


class Dimensions(Protocol):
    """The dimension tables used for surrogate key lookups."""

    line: DataFrame
    model: DataFrame
    machine: DataFrame
    defect_type: DataFrame


def build_record_fact(
    fact_name: str, extracted_df: DataFrame, source: Source, dimensions: Dimensions
) -> ValidatedRows:
    """Build the named fact from extracted production records. Batches are looked up in `source`."""
    if fact_name in ("quality", "defect"):
        return {"quality": quality, "defect": defect}[fact_name](
            extracted_df, batch_lookup(source), dimensions
        )
    return {"production": production, "downtime": downtime}[fact_name](
        extracted_df, dimensions
    )


def production(batches: DataFrame, dimensions: Dimensions) -> ValidatedRows:
    """Build the production fact: one row per closed batch, with its planned schedule, slippage and yield.

    An order's planned duration is allocated to its batches in FIFO order, in proportion to their planned quantity.
    Slippage compares durations: a batch that starts late but takes its planned duration has zero slippage.
    """
    return validate_closed_batches(
        batches.withColumns(_production_measures()), dimensions
    )


def validate_closed_batches(
    batches: DataFrame, dimensions: Dimensions
) -> ValidatedRows:
    """Filter to closed batches and validate the keys and values that the production fact requires."""
    closed_df = _with_line_and_model(batches.filter(isnotnull("end_time")), dimensions)
    return ValidatedRows(
        closed_df, _rejection_conditions("NO_LINE", "NO_MODEL", "NO_START", "NO_QTY")
    )


@cache
def _production_measures() -> dict[str, Column]:
    planned_qty = col("qty_planned")
    total_qty = col("order_total_qty")
    prior_qty = col("order_prior_qty")
    run_seconds = clock_seconds_between(col("start_time"), col("end_time"))
    weighted_plan_seconds = (
        widen_integer(
            clock_seconds_between(col("order_planned_start"), col("order_planned_end"))
        )
        * planned_qty
    )
    return {
        "date_id": date_id(col("end_time")),
        "shift_id": shift_id(col("start_time")),
        "duration_min": exact_ratio(run_seconds, lit(60), 2),
        "yield_rate": exact_ratio(col("qty_out"), planned_qty, 4),
        "batch_planned_start": planned_time(prior_qty),
        "batch_planned_end": planned_time(prior_qty + planned_qty),
        "planned_min": exact_ratio(weighted_plan_seconds, total_qty * 60, 2),
        "slippage_min": exact_ratio(
            widen_integer(run_seconds) * total_qty - weighted_plan_seconds,
            total_qty * 60,
            2,
        ),
    }


def planned_time(cumulative_qty: Column) -> Column:
    """Return when an order is planned to reach `cumulative_qty`, to the microsecond; null if its total is zero."""
    planned_start = col("order_planned_start")
    planned_duration = elapsed(planned_start, col("order_planned_end"))
    return planned_start + lit(MICROSECOND) * rounded_divide(
        widen_integer(planned_duration) * cumulative_qty, col("order_total_qty")
    )


def batch_lookup(source: Source) -> DataFrame:
    """Return a lookup of all batches with the attributes that inspections and findings need."""
    with_model_df = source["production_batch"].join(
        source["production_order"], "order_id", "left"
    )
    return with_model_df.select(
        "batch_id", "line_id", "model_id", "start_time", "end_time"
    )


def prune_source_to_batches(df: DataFrame, source: Source) -> Source:
    """Prune the source by id range, dropping most of the batches and orders that `df` does not reference."""
    batches = source["production_batch"].filter(build_id_range_filter(df, "batch_id"))
    orders = source["production_order"].filter(
        build_id_range_filter(batches, "order_id")
    )
    return source.replacing(production_batch=batches, production_order=orders)


def join_closed_batches(
    df: DataFrame, batches: DataFrame, dimensions: Dimensions
) -> ValidatedRows:
    """Join rows to their batch's line and model, accepting them only if the batch is closed.

    If `batches` has a `qc_id` column, it holds the version of the batch to validate each inspection against.
    """
    join_keys = [key for key in ("qc_id", "batch_id") if key in batches.columns]
    joined_df = _with_line_and_model(df.join(batches, join_keys, "left"), dimensions)
    return ValidatedRows(
        joined_df,
        _rejection_conditions(
            "NO_BATCH", "BATCH_OPEN", "NO_ORDER", "NO_LINE", "NO_MODEL"
        ),
    )


def quality(
    inspections: DataFrame, batches: DataFrame, dimensions: Dimensions
) -> ValidatedRows:
    """Build the quality fact: one row per inspection, with the inspection's date and its batch's starting shift."""
    validated = join_closed_batches(inspections, batches, dimensions)
    fact_df = validated.rows.withColumns(
        {
            "date_id": date_id(col("inspected_at")),
            "shift_id": shift_id(col("start_time")),
            "defect_rate_pct": defect_rate_pct(),
        }
    )
    return ValidatedRows(fact_df, validated.faults | _rejection_conditions("NO_START"))


def defect_rate_pct() -> Column:
    """Return failed units as a percentage of inspected units; null if none were inspected."""
    return exact_ratio(col("qty_failed") * 100, col("qty_inspected"), 2)


def inspected_in_batch_interval() -> Column:
    """Return whether an inspection is in the same 15-minute interval, and so the same extract, as its batch's end."""
    return time_slot_index(col("inspected_at")) == time_slot_index(col("end_time"))


def defect(
    findings: DataFrame, batches: DataFrame, dimensions: Dimensions
) -> ValidatedRows:
    """Build the defect fact: one row per finding, dated by its inspection."""
    validated = join_closed_batches(findings, batches, dimensions)
    with_type_df = validated.rows.join(
        leaf_defect_types(dimensions), "defect_code", "left"
    )
    return ValidatedRows(
        with_type_df.withColumn("date_id", date_id(col("inspected_at"))),
        validated.faults | _rejection_conditions("NOT_LEAF"),
    )


def leaf_defect_types(dimensions: Dimensions) -> DataFrame:
    """Return the leaves of the defect hierarchy, which are the only valid defect types for a finding."""
    return dimensions.defect_type.filter("is_leaf = 'Y'").select(
        "defect_code", "defect_id"
    )


def downtime(stops: DataFrame, dimensions: Dimensions) -> ValidatedRows:
    """Build the downtime fact: one row per closed stop, attributed entirely to its starting date and shift."""
    fact_df = (
        stops.filter(isnotnull("end_ts"))
        .join(dimensions.line.select("line_id", "line_key"), "line_id", "left")
        .join(
            dimensions.machine.select("machine_id", "machine_key"), "machine_id", "left"
        )
        .withColumns(
            {"date_id": date_id(col("start_ts")), "shift_id": shift_id(col("start_ts"))}
        )
    )
    return ValidatedRows(fact_df, _rejection_conditions("NO_LINE", "NO_MACHINE"))


def build_sensor_fact(windows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the sensor fact: one row per window. Windows must have passed `validate_series_names`, which adds ids."""
    joined_df = windows.join(
        dimensions.machine.select("machine_id", "machine_key"), "machine_id"
    )
    return joined_df.withColumn("date_id", date_id(col("window_start")))


# Maps each rejection reason to the column that triggers it when null.
_REQUIRED_COLUMN_BY_REASON = {
    "NO_BATCH": "line_id",
    "BATCH_OPEN": "end_time",
    "NO_ORDER": "model_id",
    "NO_LINE": "line_key",
    "NO_MODEL": "model_key",
    "NO_MACHINE": "machine_key",
    "NO_START": "start_time",
    "NO_QTY": "qty_out",
    "NOT_LEAF": "defect_id",
}


def _rejection_conditions(*reasons: str) -> dict[str, Column]:
    return {reason: isnull(_REQUIRED_COLUMN_BY_REASON[reason]) for reason in reasons}


def _with_line_and_model(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    with_line_df = df.join(
        dimensions.line.select("line_id", "line_key"), "line_id", "left"
    )
    return with_line_df.join(
        dimensions.model.select("model_id", "model_key"), "model_id", "left"
    )
