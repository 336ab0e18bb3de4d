"""Defect reports: Pareto analysis, defect rates by model and hierarchy rollups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from takthouse.catalog import ALL
from takthouse.functions.exact import exact_percent
from takthouse.functions.labels import combined_selector_filter
from takthouse.functions.periods import PERIODS, longest_period, explode_by_period
from takthouse.operators.hierarchy import build_closure_table
from takthouse.plans.star import Star
from takthouse.sources.source import open_source
from takthouse.warehouse.store import open_star


def finding_aggregates() -> list[Column]:
    """Return the Pareto aggregate expressions: finding count and total affected units."""
    return [
        count("*").alias("occurrence_count"),
        F.sum("qty_affected").alias("total_qty_affected"),
    ]


def findings_with_shift(star: Star) -> DataFrame:
    """Add the inspection's `shift_id` to each finding, or null if the inspection is missing from the quality fact."""
    return star.defect.join(star.quality.select("qc_id", "shift_id"), "qc_id", "left")


def defect_pareto(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Return the finding count, affected units and percentage of all affected units per defect type.

    `category` is the parent defect code.
    """
    star = open_star(spark, data, period, as_of)
    per_type = (
        _filter_findings(star, line_id, shift_code, model_id)
        .groupBy("defect_code")
        .agg(*finding_aggregates())
    )
    # An unpartitioned window is safe here: there is one row per defect type, regardless of the number of findings.
    grand_total = F.sum("total_qty_affected").over(Window.partitionBy())
    return per_type.join(star.defect_type, "defect_code").select(
        "defect_code",
        col("parent_code").alias("category"),
        "severity",
        "occurrence_count",
        "total_qty_affected",
        exact_percent(col("total_qty_affected"), grand_total).alias("pct_of_total"),
    )


def defect_pareto_top10(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    periods: Sequence[str] = PERIODS,
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
    top: int = 10,
) -> DataFrame:
    """Return the `top` defect types by affected units per period, with percentage and cumulative percentage."""
    star = open_star(spark, data, longest_period(periods, as_of), as_of)
    findings = explode_by_period(
        _filter_findings(star, line_id, shift_code, model_id), periods, as_of
    )
    per_type = findings.groupBy("period_name", "defect_code").agg(*finding_aggregates())
    period_window = Window.partitionBy("period_name")
    rank_window = period_window.orderBy(desc("total_qty_affected"), "defect_code")
    pct_of_total = exact_percent(
        col("total_qty_affected"), F.sum("total_qty_affected").over(period_window)
    )
    ranked = per_type.withColumn("pct_of_total", pct_of_total).select(
        "period_name",
        row_number().over(rank_window).alias("rank_no"),
        "defect_code",
        "total_qty_affected",
        "pct_of_total",
        F.sum("pct_of_total").over(rank_window).cast("decimal(18,2)").alias("cum_pct"),
    )
    return ranked.filter(col("rank_no") <= top)


def defect_rate_by_model(spark: SparkSession, data: str | Star) -> DataFrame:
    """Return the unweighted mean inspection defect rate per battery model."""
    star = open_star(spark, data)
    per_batch = (
        star.inspections.filter(isnotnull("defect_rate_pct"))
        .groupBy("batch_id")
        .agg(
            F.sum("defect_rate_pct").alias("rate_sum"), count("*").alias("inspections")
        )
    )
    return (
        star.batch_models.join(per_batch, "batch_id")
        .groupBy("model_id")
        .agg(
            concat(lit("Model "), col("model_id")).alias("model_label"),
            (F.sum("rate_sum").cast("double") / F.sum("inspections")).alias(
                "defect_rate_pct"
            ),
            F.sum("inspections").alias("n_inspections"),
            count("*").alias("n_batches"),
        )
    )


def defect_hierarchy_rollup(spark: SparkSession, source_folder: str) -> DataFrame:
    """Roll up findings over each defect code's family: the code itself and all of its descendants."""
    source = open_source(spark, source_folder)
    closure = build_closure_table(source["defect_type"], "defect_code", "parent_code")
    family_sizes = closure.groupBy("ancestor").agg(count("*").alias("family_size"))
    totals = (
        source["qc_defect"]
        .join(closure, "defect_code")
        .groupBy("ancestor")
        .agg(
            F.sum(when(col("distance") == 0, col("qty_affected"))).alias("own_qty"),
            F.sum("qty_affected").alias("total_qty"),
            count("*").alias("finding_count"),
            count_distinct("qc_id").alias("inspection_count"),
        )
    )
    codes = source["defect_type"].select(col("defect_code").alias("ancestor"))
    rollup = codes.join(family_sizes, "ancestor").join(totals, "ancestor", "left")
    return rollup.fillna(0).withColumnRenamed("ancestor", "defect_code")


def _filter_findings(
    star: Star, line_id: int | None, shift_code: str | None, model_id: int | None
) -> DataFrame:
    findings = star.defect if shift_code in (None, ALL) else findings_with_shift(star)
    return findings.filter(combined_selector_filter(line_id, shift_code, model_id))
