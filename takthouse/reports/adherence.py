"""Schedule adherence reports comparing planned and actual batch duration. Filters apply before any aggregation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    posexplode,
    row_number,
    when,
)

from takthouse.catalog import ADHERENCE_STATUSES, ALL
from takthouse.functions.exact import integer_divide
from takthouse.functions.labels import (
    adherence_status,
    cube_label,
    selector_filter,
    combined_selector_filter,
    shift_attribute,
)
from takthouse.functions.schemas import create_literal_df
from takthouse.functions.statistics import quantiles
from takthouse.plans.star import Star
from takthouse.warehouse.store import open_star


def get_batches_with_adherence(
    star: Star,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the production fact rows that match the filters, with an `adherence_status` column added."""
    batches = star.production.withColumn(
        "adherence_status", adherence_status(col("slippage_min"))
    )
    return batches.filter(
        combined_selector_filter(line_id, model_id=model_id)
        & selector_filter(col("adherence_status"), status)
    )


def schedule_adherence(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Compare planned and actual times per closed batch, optionally filtered by period, line, model or status."""
    star = open_star(spark, data, period, as_of)
    return (
        get_batches_with_adherence(star, line_id, model_id, status)
        .join(star.line.select("line_key", "line_name"), "line_key")
        .join(star.model.select("model_key", "model_code"), "model_key")
        .select(
            "batch_id",
            "order_id",
            "date_id",
            "model_code",
            "line_name",
            shift_attribute(col("shift_id"), "shift_name").alias("shift_name"),
            "qty_planned",
            "qty_out",
            "batch_planned_start",
            "batch_planned_end",
            col("start_time").alias("actual_start"),
            col("end_time").alias("actual_end"),
            "planned_min",
            col("duration_min").alias("actual_min"),
            "slippage_min",
            "adherence_status",
            "yield_rate",
        )
    )


def worst_batches(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
    top: int = 50,
) -> DataFrame:
    """Return the `top` batches ranked by slippage, highest first."""
    sort_keys = [desc_nulls_last("slippage_min"), "batch_id"]
    top_batches = (
        schedule_adherence(spark, data, period, as_of, line_id, model_id, status)
        .orderBy(*sort_keys)
        .limit(top)
    )
    ranked = top_batches.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), "*"
    )
    return ranked.drop(
        "date_id", "qty_planned", "qty_out", "batch_planned_end", "actual_end"
    )


def adherence_kpis(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the batch count and status percentages for every combination of line and model, including 'All'."""
    filtered = get_batches_with_adherence(
        open_star(spark, data, period, as_of), status=status
    )
    batches = filtered.select("line_id", "model_id", "adherence_status")
    # Add an all-null row so the cube emits a grand total even for empty input. The aggregates ignore it.
    padded = batches.union(create_literal_df(spark, [{}], dict(batches.dtypes)))
    status_pcts = [
        coalesce(
            avg((col("adherence_status") == status).cast("int")) * 100, lit(0.0)
        ).alias(f"{status.lower()}_pct")
        for status in ADHERENCE_STATUSES
    ]
    cube = padded.cube("line_id", "model_id").agg(
        (grouping("line_id") + grouping("model_id") == 2).alias("is_grand_total"),
        count("adherence_status").alias("total_batches"),
        *status_pcts,
    )
    return cube.filter("is_grand_total OR total_batches > 0").select(
        cube_label(col("line_id")).alias("line_choice"),
        cube_label(col("model_id")).alias("model_choice"),
        *cube.columns[3:],
    )


def slippage_histogram(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
    bins: int = 20,
) -> DataFrame:
    """Return slippage histograms for all batches and for each status.

    Bins have equal width and span the minimum to the maximum. The last bin includes its upper bound.
    """
    slippage = col("slippage_min")
    min_slippage = col("lowest")
    slippage_range = col("highest") - col("lowest")
    value_counts = (
        _filter_batches_with_slippage(
            get_batches_with_adherence(
                open_star(spark, data, period, as_of), line_id, model_id, status
            )
        )
        .groupBy("slippage_min")
        .count()
        # Always true. Forces both branches below to depend on the count, so Spark reuses a single shuffle.
        .filter(col("count") > 0)
        .withColumn(
            "status_choice", explode(array(lit(ALL), adherence_status(slippage)))
        )
    )
    bounds = value_counts.groupBy("status_choice").agg(
        F.min(slippage).alias("lowest"), F.max(slippage).alias("highest")
    )
    bin_index = when(
        slippage < col("highest"),
        integer_divide((slippage - min_slippage) * bins, slippage_range),
    ).otherwise(bins - 1)
    bin_counts = array(
        *(
            F.sum(when(col("index") == i, col("count")).otherwise(0))
            for i in range(bins)
        )
    )
    bin_width = slippage_range * lit(Decimal(1) / bins).cast("decimal(13,12)")
    return (
        # Safe to broadcast: `bounds` has at most four rows, one per `status_choice`.
        value_counts.join(broadcast(bounds), "status_choice")
        .withColumn("index", bin_index)
        .groupBy("status_choice", "lowest", "highest")
        .agg(bin_counts.alias("counts"))
        .select("*", posexplode("counts").alias("index", "batch_count"))
        .select(
            "status_choice",
            (col("index") + 1).alias("bin_no"),
            (min_slippage + bin_width * col("index"))
            .cast("decimal(18,4)")
            .alias("bin_low"),
            (min_slippage + bin_width * (col("index") + 1))
            .cast("decimal(18,4)")
            .alias("bin_high"),
            "batch_count",
        )
    )


def slippage_trend(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    model_id: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the mean batch slippage per planned start date."""
    avg_slippage = F.sum("slippage_min").cast("double") / count("*")
    return (
        _filter_batches_with_slippage(
            get_batches_with_adherence(
                open_star(spark, data, period, as_of), line_id, model_id, status
            )
        )
        .groupBy(col("batch_planned_start").cast("date").alias("planned_date"))
        .agg(count("*").alias("batch_count"), avg_slippage.alias("avg_slippage_min"))
    )


def slippage_quantiles(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return approximate p50, p90 and p99 slippage per line, robust to outliers such as a few batches left open."""
    per_line = _filter_batches_with_slippage(
        open_star(spark, data, period, as_of).production
    ).groupBy("line_id")
    return per_line.agg(
        count("*").alias("batch_count"), *quantiles("slippage_min", (50, 90, 99))
    )


def _filter_batches_with_slippage(batches: DataFrame) -> DataFrame:
    """Keep batches whose order has a non-zero total quantity. The rest have no plan and therefore no slippage."""
    return batches.filter(col("order_total_qty") != 0)
