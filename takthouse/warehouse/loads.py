"""Jobs that load a folder of raw tables into a warehouse folder. Each reads its result back from the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from takthouse.functions.periods import ALL_TIME, TimeRange, resolve_time
from takthouse.plans import extracts, facts
from takthouse.plans.star import DerivedStar
from takthouse.session import run_concurrently
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.loader import FactLoader, Scope, prepare_dimensions
from takthouse.warehouse.staging import log_extracts, stage_facts
from takthouse.warehouse.store import Warehouse, new_run_id, add_lineage_columns
from takthouse.warehouse.table import Change

# The measure used to reconcile each fact with its source.
CONTROL_MEASURES = {
    "production": "qty_out",
    "quality": "qty_failed",
    "defect": "qty_affected",
    "downtime": "duration_min",
    "sensor": "sample_count",
}


def prepare_and_stage(
    warehouse: Warehouse,
    source: Source,
    names: Sequence[str],
    run_id: str | None = None,
    strict: bool = False,
) -> None:
    """Prepare a full load of the named facts: sync their required dimensions and stage their rows."""
    run_concurrently(
        warehouse.spark,
        [
            partial(prepare_dimensions, warehouse, source, names),
            partial(stage_facts, warehouse, source, ALL_TIME, run_id, names, strict),
        ],
    )


def load_range(
    warehouse: Warehouse,
    source: Source,
    during: TimeRange,
    run_id: str | None = None,
    names: Sequence[str] = tuple(layout.FACTS),
    strict: bool = False,
) -> dict[str, Change]:
    """Extract a range and upsert it into the facts. Rows outside the range stay as they are."""
    stage_facts(warehouse, source, during, run_id, names, strict)
    return FactLoader(warehouse, source, strict=strict).load_staged(names, resume=True)


def extract_and_load(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
    names: Sequence[str] = tuple(layout.FACTS),
    strict: bool = False,
) -> DataFrame:
    """Run the 15-minute load: extract a range, upsert it into all or the named facts, and return its control totals."""
    warehouse = Warehouse(spark, warehouse_folder)
    run_id = run_id or new_run_id()
    changes = load_range(
        warehouse, open_source(spark, source_folder), during, run_id, names, strict
    )
    log_extracts(warehouse, run_id)
    return control_totals(
        {
            fact: warehouse[layout.FACTS[fact]].rows_of(changes.get(fact, Change()))
            for fact in names
        }
    )


def backfill_sensor(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    since: datetime | str = "-2d",
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the sensor windows from the 15-minute interval containing `since` onward, to include late readings.

    `since` is a timestamp or an offset from now such as '-6h' or '-7d'. Returns the rebuilt windows' control totals.
    """
    return extract_and_load(
        spark,
        source_folder,
        warehouse_folder,
        TimeRange(resolve_time(since)),
        run_id,
        ["sensor"],
    )


def load_staged_facts(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    names: Sequence[str] = tuple(layout.FACTS),
    scope: Scope = Scope.HISTORY,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Load all facts, or the named ones, from staging and return their control totals per day."""
    warehouse = Warehouse(spark, warehouse_folder)
    FactLoader(warehouse, open_source(spark, source_folder), scope, strict).load_staged(
        names, resume
    )
    return control_totals(_read_facts(warehouse, names))


def load_fact_production(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    scope: Scope = Scope.HISTORY,
    strict: bool = False,
) -> DataFrame:
    """Load each closed batch with its FIFO allocation of the order's plan, its slippage and its yield."""
    return _load_single_fact(
        "production", spark, source_folder, warehouse_folder, scope, strict
    ).select(
        "batch_id",
        "order_id",
        "date_id",
        "line_id",
        "shift_id",
        "model_id",
        "qty_planned",
        "qty_out",
        "duration_min",
        "yield_rate",
        "batch_planned_start",
        "batch_planned_end",
        "planned_min",
        "slippage_min",
        "start_time",
        "end_time",
    )


def load_fact_quality(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    scope: Scope = Scope.HISTORY,
    strict: bool = False,
) -> DataFrame:
    """Load each inspection with its batch's line, model and shift, and its defect rate."""
    return _load_single_fact(
        "quality", spark, source_folder, warehouse_folder, scope, strict
    ).select(
        "qc_id",
        "batch_id",
        "date_id",
        "line_id",
        "shift_id",
        "model_id",
        "qty_inspected",
        "qty_passed",
        "qty_failed",
        "defect_rate_pct",
        "inspected_at",
    )


def load_fact_defect(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    scope: Scope = Scope.HISTORY,
    strict: bool = False,
) -> DataFrame:
    """Load each finding of a leaf defect type with its inspection's date and its batch's line and model."""
    fact_df = _load_single_fact(
        "defect", spark, source_folder, warehouse_folder, scope, strict
    )
    return fact_df.select(
        "qc_id",
        "defect_code",
        "batch_id",
        "date_id",
        "line_id",
        "model_id",
        "qty_affected",
    )


def load_fact_downtime(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each closed downtime event with its line, shift, planned flag and duration in minutes."""
    return _load_single_fact(
        "downtime", spark, source_folder, warehouse_folder, strict=strict
    ).select(
        "event_id",
        "date_id",
        "line_id",
        "shift_id",
        "machine_id",
        "batch_id",
        "reason_code",
        "is_planned",
        "duration_min",
        "start_ts",
        "end_ts",
    )


def load_fact_sensor(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Load the 15-minute statistics of each registered machine and known metric."""
    return sensor_fact_by_source_id(
        _load_single_fact("sensor", spark, source_folder, warehouse_folder)
    )


def sensor_fact_by_source_id(stored: DataFrame) -> DataFrame:
    """Return the sensor fact without its surrogate keys and lineage columns."""
    return stored.select(
        "machine_id",
        "metric_id",
        "window_start",
        "window_end",
        "date_id",
        *layout.WINDOW_STATISTICS
    )


def load_all_facts(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Sync the dimensions, stage everything, load all five facts, and return their control totals per day."""
    warehouse = Warehouse(spark, warehouse_folder)
    prepare_and_stage(warehouse, open_source(spark, source_folder), list(layout.FACTS))
    return load_staged_facts(spark, source_folder, warehouse.folder)


def incremental_fact_load(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    *,
    ranges: Sequence[TimeRange]
) -> DataFrame:
    """Load production records one range at a time; return control totals by day and the run that last wrote the rows.

    Runs are numbered from 1. Ranges may overlap: a re-extracted row overwrites its previous version.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    prepare_dimensions(warehouse, source, layout.RECORD_FACTS)
    for run_number, time_range in enumerate(ranges, start=1):
        load_range(warehouse, source, time_range, str(run_number), layout.RECORD_FACTS)
    return control_totals(
        _read_facts(warehouse, layout.RECORD_FACTS),
        col("run_id").try_cast("int").alias("run_no"),
    )


def fact_load_rejects(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run load validation on all production records without loading them; quarantine and return the rejected rows.

    Open batches, their inspections and findings, and open downtime events are only pending and are not listed.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    run_id = new_run_id()
    star = DerivedStar(source)

    def validate_and_quarantine(fact: str) -> None:
        extracted = extracts.EXTRACTOR_BY_FACT[fact](source)
        rejected_df = facts.build_record_fact(
            fact, extracted.accepted, source, star
        ).refused
        if extracted.refused is not None:
            rejected_df = rejected_df.unionByName(
                extracted.refused, allowMissingColumns=True
            )
        if strict:
            quarantine.fail_on_fatal_reasons(fact, rejected_df)
        warehouse[layout.REJECTS[fact]].replace(
            quarantine.to_quarantine_entries(
                fact, add_lineage_columns(rejected_df, run_id=run_id)
            )
        )

    run_concurrently(
        spark, (partial(validate_and_quarantine, fact) for fact in layout.RECORD_FACTS)
    )
    return warehouse.rejects().drop(*layout.LINEAGE_COLUMNS)


def control_totals(
    dfs_by_fact: Mapping[str, DataFrame], *extra_group_columns: Column
) -> DataFrame:
    """Return the row count and the sum of the control measure per fact and day."""

    def select_measure(fact: str) -> DataFrame:
        measure = col(CONTROL_MEASURES[fact]).cast("decimal(18,2)").alias("measure")
        return dfs_by_fact[fact].select(
            lit(fact).alias("fact_name"), "date_id", *extra_group_columns, measure
        )

    measures_df = reduce(DataFrame.union, map(select_measure, dfs_by_fact))
    aggregations = [
        count("*").alias("row_count"),
        F.sum("measure").cast("decimal(18,2)").alias("control_total"),
    ]
    return measures_df.groupBy(*measures_df.columns[:-1]).agg(*aggregations)


def _read_facts(warehouse: Warehouse, names: Sequence[str]) -> dict[str, DataFrame]:
    return {fact: warehouse[layout.FACTS[fact]].read() for fact in names}


def _load_single_fact(
    fact: str,
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None,
    scope: Scope = Scope.HISTORY,
    strict: bool = False,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    prepare_and_stage(warehouse, source, [fact], strict=strict)
    FactLoader(warehouse, source, scope, strict).load_staged([fact])
    return warehouse[layout.FACTS[fact]].read()
