"""Overall equipment effectiveness (OEE) reports: availability * performance * quality.

Reports can be filtered by line, shift and model. A model filter keeps the groups that produced that model and computes
performance and quality from its rows only. Downtime has no model, so availability is computed for the whole group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from takthouse.catalog import ALL
from takthouse.functions.clock import date_from_id
from takthouse.functions.labels import (
    cube_label,
    combined_selector_filter,
    shift_attribute,
)
from takthouse.functions.periods import PERIODS, in_period, longest_period, period_start
from takthouse.plans.star import Star
from takthouse.warehouse.store import open_star

GRAIN = ("date_id", "line_id", "shift_id")
OEE_METRICS = ("oee", "availability", "performance", "quality")


def compute_oee_by_group(
    production: DataFrame,
    quality: DataFrame,
    downtime: DataFrame,
    by_model: bool = False,
) -> DataFrame:
    """Compute OEE for each day, line and shift with production. `by_model` adds a row per `model_id` in each group.

    Planned time is the sum of the batches' planned minutes, and only unplanned downtime is subtracted from it. A ratio
    with a null or non-positive denominator is 0; values are not clamped. The facts are unioned rather than joined, so
    they are aggregated in a single shuffle.
    """
    keys = [*GRAIN, "model_id"] if by_model else list(GRAIN)
    unioned_facts = (
        production.select(*keys, "qty_out", "qty_planned", "planned_min")
        .unionByName(
            quality.select(*keys, "qty_inspected", "qty_passed"),
            allowMissingColumns=True,
        )
        .unionByName(
            downtime.filter("is_planned = 'N'").select(*GRAIN, "duration_min"),
            allowMissingColumns=True,
        )
    )
    totals = {
        "total_qty_out": F.sum("qty_out"),
        "total_qty_planned": F.sum("qty_planned"),
        "planned_min": F.sum("planned_min").cast("decimal(18,2)"),
        "downtime_min": coalesce(F.sum("duration_min"), lit(0)).cast("decimal(18,2)"),
        "total_inspected": F.sum("qty_inspected"),
        "total_passed": F.sum("qty_passed"),
    }
    grouped = (
        unioned_facts.groupingSets([keys, list(GRAIN)], *keys)
        if by_model
        else unioned_facts.groupBy(*keys)
    )
    aggregated = grouped.agg(
        *(total.alias(name) for name, total in totals.items())
    ).filter(isnotnull("total_qty_planned"))
    if by_model:
        aggregated = aggregated.withColumns(
            {name: _group_total(name) for name in ("planned_min", "downtime_min")}
        )
    availability = _safe_divide(
        col("planned_min") - col("downtime_min"), col("planned_min")
    )
    performance = _safe_divide(col("total_qty_out"), col("total_qty_planned"))
    pass_rate = _safe_divide(col("total_passed"), col("total_inspected"))
    return aggregated.select(
        *keys,
        availability.alias("availability"),
        performance.alias("performance"),
        pass_rate.alias("quality"),
        (availability * performance * pass_rate).alias("oee"),
        *totals,
    )


def oee_daily(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return OEE and its three factors per day, line and shift."""
    star = open_star(spark, data, period, as_of)
    by_model = model_id not in (None, ALL)
    filtered_facts = (
        fact.filter(combined_selector_filter(line_id, shift_code))
        for fact in (star.production, star.quality, star.downtime)
    )
    return (
        compute_oee_by_group(*filtered_facts, by_model)
        .filter(combined_selector_filter(model_id=model_id))
        .drop("model_id")
    )


def oee_trend(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return the daily unweighted mean of OEE and its factors across lines and shifts, as percentages."""
    daily_oee = oee_daily(spark, data, period, as_of, line_id, shift_code, model_id)
    return daily_oee.groupBy(date_from_id(col("date_id")).alias("full_date")).agg(
        *headline()
    )


def oee_kpis_by_period(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    periods: Sequence[str] = PERIODS,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return the four OEE KPIs per period. A period without production still gets a row, with null KPIs."""
    period_structs = [
        struct(
            lit(period).alias("period_name"),
            lit(period_start(period, as_of)).alias("start_date_id"),
            *headline(in_period(period, as_of)),
        )
        for period in periods
    ]
    daily_oee = oee_daily(
        spark,
        data,
        longest_period(periods, as_of),
        as_of,
        line_id,
        shift_code,
        model_id,
    )
    return daily_oee.agg(array(*period_structs).alias("rows")).select(inline("rows"))


def oee_by_selector(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return the OEE KPIs for every combination of line and shift, including 'All'."""
    cube = (
        oee_daily(spark, data, period, as_of, model_id=model_id)
        .cube("line_id", "shift_id")
        .agg(*headline())
    )
    return cube.filter(col("group_count") > 0).select(
        cube_label(col("line_id")).alias("line_choice"),
        cube_label(shift_attribute(col("shift_id"), "shift_code")).alias(
            "shift_choice"
        ),
        *cube.columns[2:],
    )


def headline(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the group count and the mean of each OEE metric as a percentage.

    If `condition` is given, only matching rows are aggregated.
    """
    metrics = {
        name: col(name) if condition is None else when(condition, col(name))
        for name in OEE_METRICS
    }
    means = [
        (avg(metric) * 100).alias(f"{name}_pct") for name, metric in metrics.items()
    ]
    return [count(metrics["oee"]).alias("group_count"), *means]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def _group_total(total: str) -> Column:
    return F.max(when(isnull("model_id"), col(total))).over(Window.partitionBy(*GRAIN))
