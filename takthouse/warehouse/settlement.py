"""Load inspections against the batch change feed with the point-in-time semantics of 15-minute runs.

A run uses the latest version of each batch recorded before the run's end. An inspection and its findings stay pending
until a run sees the batch closed, and that run permanently resolves it against that version. The result is the same
whether runs are executed individually, combined in one call, or rerun.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, struct, when

from takthouse.functions.clock import quarter_hour_start
from takthouse.functions.periods import ALL_TIME, TimeRange
from takthouse.operators.pruning import build_id_range_filter
from takthouse.operators.screening import ValidatedRows
from takthouse.plans import facts
from takthouse.session import materialize, run_concurrently
from takthouse.sources.schemas import BATCH_CHANGES
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.loader import prepare_dimensions, require_dimensions
from takthouse.warehouse.setup import add_out_of_range_dates
from takthouse.warehouse.staging import stage_facts
from takthouse.warehouse.store import Warehouse, new_run_id, add_lineage_columns
from takthouse.warehouse.table import id_partition

FACT_COLUMNS = ("date_id", "line_id", "shift_id", "model_id", "defect_rate_pct")


def resolve_inspections(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Process the runs in a time range and return the outcomes of new and previously pending inspections.

    The status is 'LOADED', 'REFUSED' (rejected) or 'HELD' (pending). Load the quality and defect facts with either
    this job or `extract_and_load`, not both.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    during, run_id, outcome_table = (
        during.in_whole_intervals(),
        run_id or new_run_id(),
        warehouse[layout.INSPECTION_OUTCOMES],
    )
    require_dimensions(warehouse, "defect")
    staging_changes = stage_facts(warehouse, source, during, run_id, list(layout.HELD))

    def read_staged_and_pending(fact: str) -> DataFrame:
        staged_df = warehouse[layout.STAGING_BY_FACT[fact]].rows_of(
            staging_changes[fact]
        )
        return staged_df.unionByName(
            warehouse[layout.HELD[fact]].read().join(staged_df, "qc_id", "left_anti")
        )

    inspections_df = read_staged_and_pending("quality")
    already_resolved_df = outcome_table.read_near(inspections_df).filter(
        "status <> 'HELD'"
    )
    inspections_df = materialize(
        inspections_df.join(already_resolved_df, "qc_id", "left_anti"),
        "unsettled-inspections",
    )
    findings_df = read_staged_and_pending("defect").join(
        inspections_df, "qc_id", "left_semi"
    )
    batches_df = _resolve_batch_versions(inspections_df, source, during)
    star = warehouse.star()
    validated_by_fact = {
        "quality": facts.quality(inspections_df, batches_df, star),
        "defect": facts.defect(findings_df, batches_df, star),
    }
    quality, defect = run_concurrently(
        spark,
        (
            partial(_load_or_quarantine, warehouse, *item, run_id)
            for item in validated_by_fact.items()
        ),
    )
    add_out_of_range_dates(
        warehouse,
        [date_id for (date_id,) in quality.rows.select("date_id").distinct().collect()],
    )

    # Update the pending tables last, so a retry can still find their rows if the run fails before then.
    outcome_change = outcome_table.upsert(_build_outcomes(quality, defect))
    for fact, validated in zip(validated_by_fact, (quality, defect)):
        warehouse[layout.HELD[fact]].replace(
            validated.rows.filter(isnull("settled_run"))
        )
    return outcome_table.rows_of(outcome_change).drop("id_range")


def load_held_inspections(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    steps: int = 2,
) -> DataFrame:
    """Backfill all runs in `steps` equal time ranges and return the outcome of every inspection."""
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    prepare_dimensions(warehouse, source, list(layout.HELD))
    for during in _split_time_range(source["qc_record"], steps):
        resolve_inspections(spark, source_folder, warehouse.folder, during)
    return warehouse[layout.INSPECTION_OUTCOMES].read().drop("id_range")


def _split_time_range(
    inspections_df: DataFrame, num_ranges: int
) -> Sequence[TimeRange]:
    min_ts, max_ts = inspections_df.agg(
        F.min("inspected_at"), F.max("inspected_at")
    ).first()
    boundaries = (
        [
            min_ts + (max_ts - min_ts) * step / num_ranges
            for step in range(1, num_ranges)
        ]
        if min_ts
        else []
    )
    return [TimeRange(start, end) for start, end in pairwise([None, *boundaries, None])]


def _resolve_batch_versions(
    inspections_df: DataFrame, source: Source, during: TimeRange
) -> DataFrame:
    """Return `settled_run` and the batch version as of that run for each inspection resolved by the end of the range.

    Versions and inspections are first aggregated to one row per batch and run, so the size of each window partition
    is bounded by the number of intervals, regardless of how many versions or inspections the batch has.
    """
    change_filter = build_id_range_filter(inspections_df, "batch_id") & TimeRange(
        end=during.end
    ).holds(col("changed_at"))
    changes_df = source[BATCH_CHANGES].filter(change_filter)
    version = struct(
        "change_id", "order_id", "line_id", "start_time", "end_time"
    ).alias("version")
    versions_df = changes_df.select(
        "batch_id",
        quarter_hour_start(col("changed_at")).alias("interval_start"),
        version,
    )
    runs_df = versions_df.unionByName(
        inspections_df.select("batch_id", "interval_start"), allowMissingColumns=True
    )
    runs_df = runs_df.groupBy("batch_id", "interval_start").agg(
        F.max("version").alias("version")
    )

    batch_window = Window.partitionBy("batch_id")
    as_of_df = runs_df.withColumn(
        "version", F.max("version").over(batch_window.orderBy("interval_start"))
    )
    closed_version = when(
        isnotnull("version.end_time"), struct("interval_start", "version")
    )
    next_closed_df = as_of_df.withColumn(
        "next", F.min(closed_version).over(batch_window.orderBy(desc("interval_start")))
    )
    next_closed_df = next_closed_df.filter(isnotnull("next")).select(
        "batch_id",
        "interval_start",
        col("next.interval_start").alias("settled_run"),
        "next.version.*",
    )
    order_models_df = (
        source["production_order"]
        .filter(build_id_range_filter(changes_df, "order_id"))
        .select("order_id", "model_id")
    )
    resolved_df = inspections_df.select("qc_id", "batch_id", "interval_start").join(
        next_closed_df, ["batch_id", "interval_start"]
    )
    return materialize(
        resolved_df.join(order_models_df, "order_id", "left").drop("interval_start"),
        "settling-versions",
    )


def _load_or_quarantine(
    warehouse: Warehouse, fact: str, screened: ValidatedRows, run_id: str
) -> ValidatedRows:
    """Upsert resolved rows into the fact table or quarantine them. Return all input rows, materialized."""
    materialized = ValidatedRows(
        materialize(add_lineage_columns(screened.rows, run_id=run_id), fact),
        screened.faults,
    )
    resolved = ValidatedRows(
        materialized.rows.filter(isnotnull("settled_run")), materialized.faults
    )
    warehouse[layout.FACTS[fact]].upsert(resolved.accepted, resolved.rows)
    quarantine.draft_verdicts(warehouse, fact, resolved.refused, resolved.rows)()
    return materialized


def _build_outcomes(quality: ValidatedRows, defect: ValidatedRows) -> DataFrame:
    not_loaded_status = when(isnull("settled_run"), "HELD").otherwise("REFUSED")
    not_loaded_df = quality.refused.drop(*FACT_COLUMNS).withColumn(
        "status", not_loaded_status
    )
    outcomes_df = quality.accepted.withColumn("status", lit("LOADED")).unionByName(
        not_loaded_df, allowMissingColumns=True
    )
    finding_counts_df = defect.accepted.groupBy("qc_id").agg(
        count("*").alias("finding_count")
    )
    enriched_df = outcomes_df.join(finding_counts_df, "qc_id", "left").fillna(
        {"finding_count": 0}
    )
    return enriched_df.withColumns(
        {"extracted_run": col("interval_start"), "id_range": id_partition(col("qc_id"))}
    )
