"""Plant dashboard pages: all panels for one filter selection, or metrics for every filter combination."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from takthouse.catalog import ADHERENCE_STATUSES, ALL
from takthouse.functions.labels import cube_label, shift_attribute
from takthouse.functions.periods import PERIODS, longest_period, explode_by_period
from takthouse.plans.star import Star
from takthouse.reports import adherence, defects, oee
from takthouse.session import materialize
from takthouse.warehouse.store import open_star

TOP_DEFECTS = 10
WORST_BATCHES = 50


class OeePanels(NamedTuple):
    headline: DataFrame
    trend: DataFrame
    pareto: DataFrame
    top_defects: DataFrame


class SchedulePanels(NamedTuple):
    """Schedule page panels. `items` holds the status, trend, order and worst-batch rows from `adherence_page`."""

    items: DataFrame
    histogram: DataFrame


def oee_panels(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    period: str,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> OeePanels:
    """Build the OEE and defect panels for one filter selection. All panels read the same warehouse snapshot."""
    star = open_star(spark, data)
    filters = (line_id, shift_code, model_id)
    return OeePanels(
        oee.oee_kpis_by_period(spark, star, as_of, [period], *filters),
        oee.oee_trend(spark, star, period, as_of, *filters),
        defects.defect_pareto(spark, star, period, as_of, *filters),
        defects.defect_pareto_top10(
            spark, star, as_of, [period], *filters, top=TOP_DEFECTS
        ),
    )


def schedule_panels(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    period: str,
    status: str = ALL,
    line_id: int | None = None,
    model_id: int | None = None,
) -> SchedulePanels:
    """Build the schedule panels for one filter selection. All panels read the same warehouse snapshot."""
    star = open_star(spark, data)
    histograms = adherence.slippage_histogram(
        spark, star, period, as_of, line_id, model_id, status
    )
    items = adherence_page(spark, star, as_of, [period], [status], line_id, model_id)
    return SchedulePanels(items, histograms.filter(col("status_choice") == status))


def oee_defect_page(
    spark: SparkSession, data: str | Star, as_of: date, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return OEE KPIs and top defect types for every combination of period, line, shift and model with production.

    A finding whose inspection is missing from the quality fact has no shift, so it only counts under shift 'All'.
    """
    star = open_star(spark, data, longest_period(periods, as_of), as_of)
    page_keys = ["period_name", "line_choice", "shift_choice", "model_choice"]

    def explode_by_selectors(df: DataFrame) -> DataFrame:
        by_line = explode_by_period(df, periods, as_of).withColumn(
            "line_choice", _explode_with_all_option(col("line_id"))
        )
        return by_line.withColumn(
            "shift_choice",
            _explode_with_all_option(shift_attribute(col("shift_id"), "shift_code")),
        )

    daily_oee = oee.compute_oee_by_group(
        star.production, star.quality, star.downtime, by_model=True
    )
    daily_oee = daily_oee.withColumn("model_choice", cube_label(col("model_id")))
    kpis = explode_by_selectors(daily_oee).groupBy(*page_keys).agg(*oee.headline())

    total_affected = F.sum("qty_affected").alias("qty_affected")
    findings = (
        defects.findings_with_shift(star)
        .groupBy(*oee.GRAIN, "model_id", "defect_code")
        .agg(total_affected)
    )
    findings = explode_by_selectors(findings).withColumn(
        "model_choice", _explode_with_all_option(col("model_id"))
    )
    # The collected list stays small: one entry per defect type, regardless of the number of findings.
    sorted_codes = sort_array(
        collect_list(struct(-col("qty_affected"), "defect_code"))
    ).defect_code
    top_defects = array_join(F.slice(sorted_codes, 1, TOP_DEFECTS), ",").alias(
        "top_defects"
    )
    pareto = (
        findings.groupBy(*page_keys, "defect_code")
        .agg(total_affected)
        .groupBy(*page_keys)
        .agg(total_affected, top_defects)
    )
    return (
        kpis.join(pareto, page_keys, "left")
        .withColumnRenamed("qty_affected", "defect_qty")
        .fillna({"defect_qty": 0})
    )


def adherence_page(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    periods: Sequence[str] = PERIODS,
    statuses: Sequence[str] = (ALL, *ADHERENCE_STATUSES),
    line_id: int | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return the schedule page items, with batch count and mean slippage, for every combination of period and status.

    The panels are 'STATUS', 'TREND' by planned day, 'ORDER' for the drill-down, and the 50 'WORST' batches.
    """
    star = open_star(spark, data, longest_period(periods, as_of), as_of)
    page_keys = ["period_name", "status_choice"]
    status = col("adherence_status")
    panel_items = {
        "STATUS": status,
        "TREND": col("batch_planned_start").cast("date"),
        "ORDER": col("order_id"),
    }
    item_cols = [
        item.cast("string").alias(panel) for panel, item in panel_items.items()
    ]
    batches = adherence.get_batches_with_adherence(star, line_id, model_id).select(
        "batch_id", "date_id", "slippage_min", *item_cols
    )
    page_batches = explode_by_period(
        materialize(batches, "chosen-batches"), periods, as_of
    )
    page_batches = page_batches.withColumn(
        "status_choice", _explode_with_all_option(col("STATUS"))
    )
    page_batches = page_batches.filter(col("status_choice").isin(*statuses))

    avg_slippage = (F.sum("slippage_min").cast("double") / count("slippage_min")).alias(
        "avg_slippage_min"
    )
    unpivoted = page_batches.unpivot(
        [*page_keys, "slippage_min"], list(panel_items), "panel", "item"
    ).filter(isnotnull("item"))
    totals = unpivoted.groupBy(*page_keys, "panel", "item").agg(
        count("*").alias("batch_count"), avg_slippage
    )
    rank = row_number().over(
        Window.partitionBy(*page_keys).orderBy(
            desc_nulls_last("slippage_min"), "batch_id"
        )
    )
    worst_batches = page_batches.withColumn("rank_no", rank).filter(
        col("rank_no") <= WORST_BATCHES
    )
    worst_batches = worst_batches.selectExpr(
        *page_keys,
        "'WORST' AS panel",
        "CAST(batch_id AS string) AS item",
        "rank_no",
        "1L AS batch_count",
        "CAST(slippage_min AS double) AS avg_slippage_min",
    )
    # Safe to broadcast: one row per requested period and status.
    page_sizes = broadcast(
        page_batches.groupBy(*page_keys).agg(count("*").alias("page_size"))
    )
    pct_of_page = (col("batch_count") * 100 / col("page_size")).alias("pct_of_page")
    panel_rows = worst_batches.unionByName(totals, allowMissingColumns=True).join(
        page_sizes, page_keys
    )
    return panel_rows.select(
        *page_keys,
        "panel",
        "item",
        "rank_no",
        "batch_count",
        pct_of_page,
        "avg_slippage_min",
    )


def _explode_with_all_option(value: Column) -> Column:
    """Explode into one row for `value` and one for 'All'. A null value produces only the 'All' row."""
    return explode(array_compact(array(value.cast("string"), lit(ALL))))
