"""Order reports: batch timelines, Gantt chart rows, order progress and shift coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from takthouse.catalog import DAY_SHIFT, MINOR_LATE_LIMIT_MIN, SHIFTS
from takthouse.functions.clock import elapsed
from takthouse.functions.labels import first_matching_label, selector_filter
from takthouse.operators.running import id_block, sum_before
from takthouse.plans.star import DerivedStar, Star
from takthouse.reports.adherence import get_batches_with_adherence
from takthouse.session import materialize
from takthouse.sources.source import open_source
from takthouse.warehouse.store import open_star

UNITS_PER_BLOCK = 1_000_000


def batch_timeline(
    spark: SparkSession, data: str | Star, order_id: int | None = None
) -> DataFrame:
    """Return planned and actual batch times for one or all orders, numbered in planned sequence within each order.

    Any number of batches can share a planned start, so they are first counted in buckets of adjacent ids.
    """
    time_cols = [
        "batch_planned_start",
        "batch_planned_end",
        "start_time",
        "end_time",
        "slippage_min",
    ]
    bucket = struct(
        "batch_planned_start",
        id_block(col("batch_id")).alias("ids"),
        _planned_start_block().alias("stretch"),
    )
    filtered = open_star(spark, data).production.filter(
        selector_filter(col("order_id"), order_id)
    )
    batches = materialize(
        filtered.select("order_id", "batch_id", bucket.alias("lot"), *time_cols),
        "planned-batches",
    )
    bucket_sizes = batches.groupBy("order_id", "lot").count()
    offsets = sum_before(
        bucket_sizes,
        col("count"),
        keys=["order_id"],
        order=["lot"],
        block=col("lot.stretch"),
        name="ahead",
    )
    seq_no = col("ahead") + row_number().over(
        Window.partitionBy("order_id", "lot").orderBy("batch_id")
    )
    numbered = batches.join(offsets, ["order_id", "lot"]).select(
        "order_id", seq_no.alias("seq_no"), "batch_id", *time_cols
    )
    return numbered.withColumnsRenamed(
        {"start_time": "actual_start", "end_time": "actual_end"}
    )


def gantt_rows(
    spark: SparkSession, data: str | Star, order_id: int | None = None
) -> DataFrame:
    """Return a planned and an actual Gantt bar per batch for one or all orders, flagging late batches."""

    def build_bar(
        phase: str, start_col: str, end_col: str, bar_class: Column
    ) -> Column:
        bounds = col(start_col).alias("bar_start"), col(end_col).alias("bar_end")
        return struct(
            lit(phase).alias("phase"), "order_id", *bounds, bar_class.alias("bar_class")
        )

    actual_bar_class = when(
        col("slippage_min") > MINOR_LATE_LIMIT_MIN, "LATE"
    ).otherwise("OK")
    bars = array(
        build_bar("PLANNED", "batch_planned_start", "batch_planned_end", lit("PLAN")),
        build_bar("ACTUAL", "start_time", "end_time", actual_bar_class),
    )
    batches = open_star(spark, data).production.filter(
        selector_filter(col("order_id"), order_id)
    )
    return batches.select("batch_id", inline(bars)).filter(isnotnull("bar_start"))


def selectable_orders(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Aggregate the finished batches that match the filters by order, including output and late batch count."""
    batches = get_batches_with_adherence(
        open_star(spark, data, period, as_of), line_id, model_id, status
    )
    return batches.groupBy("order_id").agg(
        count("*").alias("batch_count"),
        F.sum("qty_out").alias("qty_out"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        count_if(col("adherence_status") == "LATE").alias("late_batches"),
    )


def order_progress(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the output to date and the late and open batch counts for each order with a finished batch."""
    source = open_source(spark, source_folder)
    finished_totals = selectable_orders(spark, DerivedStar(source))
    open_by_order = (
        source["production_batch"].filter(isnull("end_time")).groupBy("order_id")
    )
    return (
        source["production_order"]
        .select("order_id", col("qty_ordered").cast("bigint"), "planned_end")
        .join(finished_totals, "order_id")
        .join(open_by_order.agg(count("*").alias("open_batches")), "order_id", "left")
        .fillna({"open_batches": 0})
    )


def shift_coverage(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count the orders and batches that start in each shift, over the date range of planned order starts.

    The calendar starts one day early because that day's night shift extends into the first day. Orders and batches
    that start during a handover hour are not counted.
    """
    source = open_source(spark, source_folder)
    orders = source["production_order"].selectExpr(
        "planned_start AS begins", "true AS is_order"
    )
    batches = source["production_batch"].selectExpr(
        "start_time AS begins", "false AS is_order"
    )
    midnight = col("shift_date").cast("timestamp_ntz")
    shift_bounds = {
        shift.shift_code: (midnight + lit(shift.start), midnight + lit(shift.end))
        for shift in SHIFTS
    }

    first_day = date_sub(F.min("begins").cast("date"), 1)
    last_day = F.max("begins").cast("date")
    shifts = [
        struct(
            lit(code).alias("shift_code"),
            start.alias("shift_start"),
            end.alias("shift_end"),
        )
        for code, (start, end) in shift_bounds.items()
    ]
    calendar = (
        orders.agg(sequence(first_day, last_day).alias("days"))
        .select(explode("days").alias("shift_date"))
        .select("shift_date", inline(array(*shifts)))
    )

    event_ts = col("begins")
    shift_code = first_matching_label(
        {
            code: (event_ts >= start) & (event_ts < end)
            for code, (start, end) in shift_bounds.items()
        }
    )
    counts = (
        orders.union(batches)
        .withColumn("shift_date", (event_ts - lit(DAY_SHIFT.start)).cast("date"))
        .groupBy("shift_date", shift_code.alias("shift_code"))
        .agg(
            count_if("is_order").alias("order_count"),
            count_if(~col("is_order")).alias("batch_count"),
        )
    )
    return calendar.join(counts, ["shift_date", "shift_code"], "left").fillna(0)


def _planned_start_block() -> Column:
    """Return a block index that increases with the planned start, one per about `UNITS_PER_BLOCK` planned units.

    If an order has no duration or quantity, all its batches tie on planned start, so fall back to the batch id.
    """
    order_start = col("order_planned_start")
    order_duration = F.abs(elapsed(order_start, col("order_planned_end")))
    blocks_per_microsecond = try_divide(
        F.abs("order_total_qty") / UNITS_PER_BLOCK, order_duration
    )
    time_block = floor(
        elapsed(order_start, col("batch_planned_start")) * blocks_per_microsecond
    )
    return coalesce(time_block, id_block(col("batch_id")))
