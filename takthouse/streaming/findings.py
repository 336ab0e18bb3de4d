"""Streaming defect Pareto analysis per production line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from takthouse.functions.exact import exact_percent
from takthouse.operators.pruning import build_id_range_filter
from takthouse.plans import facts
from takthouse.plans.star import DerivedStar
from takthouse.reports.defects import finding_aggregates
from takthouse.session import materialize
from takthouse.sources.source import Source, open_source
from takthouse.streaming.runner import CATCH_UP, Pace, read_stream, run_stream
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse


def stream_defect_pareto(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return finding counts, affected units and share of the line total per line and defect type.

    Each micro-batch looks up only the inspections it references, as of processing time, and adds its findings to the
    stored totals. Its idempotency token prevents double counting on replay.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    table = warehouse[layout.LIVE_PARETO]

    def process_micro_batch(micro_batch: DataFrame, token: str) -> None:
        findings = materialize(micro_batch.drop("notes"), "findings")
        increments = materialize(
            _totals_by_line(findings, open_source(spark, source_folder)),
            "pareto-additions",
        )
        existing_totals = (
            table.read().drop("pct_of_line").join(increments, "line_id", "left_semi")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.spec.key
        ]
        updated_totals = (
            increments.unionByName(existing_totals)
            .groupBy(*table.spec.key)
            .agg(*sum_exprs)
        )
        line_total = F.sum("total_qty_affected").over(Window.partitionBy("line_id"))
        pct_of_line = exact_percent(col("total_qty_affected"), line_total)
        table.upsert(updated_totals.withColumn("pct_of_line", pct_of_line), token=token)

    run_stream(
        read_stream(spark, source_folder, "qc_defect", pace),
        process_micro_batch,
        warehouse,
        "defect_pareto",
        pace,
    )
    return table.read()


def _totals_by_line(findings: DataFrame, source: Source) -> DataFrame:
    star = DerivedStar(source)
    inspections = source["qc_record"].filter(build_id_range_filter(findings, "qc_id"))
    batches = facts.batch_lookup(facts.prune_source_to_batches(inspections, source))
    line_lookup = facts.join_closed_batches(inspections, batches, star).accepted.select(
        "qc_id", "line_id"
    )
    leaf_findings = findings.join(facts.leaf_defect_types(star), "defect_code")
    return (
        leaf_findings.join(line_lookup, "qc_id")
        .groupBy("line_id", "defect_code")
        .agg(*finding_aggregates())
    )
