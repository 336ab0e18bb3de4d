"""Measure the impact of limiting each 15-minute load to the batches in its own interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from takthouse.plans import extracts, facts
from takthouse.plans.star import DerivedStar
from takthouse.session import materialize
from takthouse.sources.source import open_source


def interval_edge_losses(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count inspections and findings outside the 15-minute interval in which their batch ended, per line and day."""
    source = open_source(spark, source_folder)
    star = DerivedStar(source)
    leaf_findings_df = source["qc_defect"].join(
        facts.leaf_defect_types(star), "defect_code", "left_semi"
    )
    is_lost = col("is_lost")
    return (
        star.quality.withColumn("is_lost", ~facts.inspected_in_batch_interval())
        .join(
            leaf_findings_df.groupBy("qc_id").agg(count("*").alias("findings")),
            "qc_id",
            "left",
        )
        .groupBy("line_id", "date_id")
        .agg(
            count("*").alias("inspections"),
            F.sum("qty_failed").alias("qty_failed"),
            count_if(is_lost).alias("lost_inspections"),
            F.sum(when(is_lost, col("qty_failed"))).alias("lost_qty_failed"),
            F.sum(when(is_lost, col("findings"))).alias("lost_findings"),
        )
        .fillna(0)
    )


def interval_scope_plan(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compare each batch's planned start as computed from the full order history and from its own interval only."""
    source = open_source(spark, source_folder)
    batches_df = materialize(extracts.batches(source).accepted, "placed-batches")
    validated = facts.validate_closed_batches(
        extracts.with_interval_prior_quantity(batches_df, "staged_prior_qty"),
        DerivedStar(source),
    )
    return validated.accepted.select(
        "batch_id",
        "order_id",
        col("order_prior_qty").alias("history_prior_qty"),
        "staged_prior_qty",
        facts.planned_time(col("order_prior_qty")).alias("history_planned_start"),
        facts.planned_time(col("staged_prior_qty")).alias("staged_planned_start"),
    )
