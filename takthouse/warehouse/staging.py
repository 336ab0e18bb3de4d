"""Extract jobs that load a time range from the raw tables into staging.

A staging table contains the rows of a single run. Time ranges are expanded to 15-minute boundaries, and a run may cover
any number of intervals. An empty extract leaves its table unchanged, and reruns do not create duplicates.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from takthouse.catalog import PRODUCTION_FEED
from takthouse.functions.periods import ALL_TIME, TimeRange
from takthouse.functions.schemas import conform_to_schema
from takthouse.plans import extracts, readings
from takthouse.session import materialize, run_concurrently
from takthouse.sources.database import Database
from takthouse.sources.landing import row_counts
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.store import Warehouse, new_run_id, add_lineage_columns
from takthouse.warehouse.table import Change, TableSpec

# Source system names for the `src_system` lineage column.
RECORD_SYSTEM = "PRODUCTION_RECORDS"
SENSOR_SYSTEM = "SENSOR_FEED"

MASTER_STAGING = {
    "production_line": layout.STG_LINE,
    "battery_model": layout.STG_BATTERY_MODEL,
    "machine": layout.STG_MACHINE,
}


def stage(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    run_id: str,
    system: str = RECORD_SYSTEM,
) -> Change:
    """Overwrite a staging table with `rows` plus lineage columns, unless `rows` is empty."""
    return warehouse[spec].replace(
        add_lineage_columns(rows, run_id=run_id, src_system=system), keep_if_empty=True
    )


def stage_facts(
    warehouse: Warehouse,
    source: Source,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
    names: Sequence[str] = tuple(layout.FACTS),
    strict: bool = False,
) -> dict[str, Change]:
    """Run the extracts for the named facts concurrently and quarantine orphan rows.

    With `strict`, an extract fails on an unknown machine or metric before it writes anything.
    """
    run_id = run_id or new_run_id()

    def extract_fact(fact: str) -> Change:
        if fact == "sensor":
            return stage_sensor(warehouse, source, during, run_id, strict=strict)[0]
        extracted = extracts.EXTRACTOR_BY_FACT[fact](
            source, during.in_whole_intervals()
        )
        jobs = [
            partial(
                stage,
                warehouse,
                layout.STAGING_BY_FACT[fact],
                extracted.accepted,
                run_id,
            )
        ]
        if extracted.refused is not None:
            if strict:
                quarantine.fail_on_fatal_reasons(fact, extracted.refused)
            jobs.append(
                partial(quarantine.record, warehouse, fact, extracted.refused, run_id)
            )
        return run_concurrently(warehouse.spark, jobs)[0]

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, (partial(extract_fact, fact) for fact in names)
            ),
        )
    )


def log_extracts(warehouse: Warehouse, run_id: str) -> Change:
    """Upsert a run's production record counts per interval and staging table into the extract log."""

    def read_with_table_name(spec: TableSpec) -> DataFrame:
        return (
            warehouse[spec]
            .read()
            .select("interval_start", lit(spec.name).alias("staging_table"), "run_id")
        )

    staged_df = reduce(
        DataFrame.union,
        (
            read_with_table_name(layout.STAGING_BY_FACT[fact])
            for fact in layout.RECORD_FACTS
        ),
    )
    counts_df = (
        staged_df.filter(col("run_id") == run_id)
        .groupBy(*staged_df.columns)
        .agg(count("*").alias("row_count"))
    )
    return warehouse[layout.EXTRACT_LOG].upsert(add_lineage_columns(counts_df))


def stage_sensor(
    warehouse: Warehouse,
    source: Source,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
    measurement: str = PRODUCTION_FEED,
    strict: bool = False,
) -> tuple[Change, Change]:
    """Aggregate readings into windows, stage those with known names and quarantine the rest. Return both changes.

    With `strict`, an unknown name fails the run before anything is written to the warehouse.
    """
    during = during.in_whole_intervals()
    run_id = run_id or new_run_id()
    readings_df = readings.valid_readings(source["sensor_reading"], measurement).filter(
        during.holds(col("ts"))
    )
    aggregated_df = materialize(
        readings.aggregate_windows_by_name(readings_df, source), "sensor-windows"
    )
    validated_windows = readings.validate_series_names(aggregated_df, source)
    if strict:
        quarantine.fail_on_unknown_names(validated_windows)
    rejected_df = add_lineage_columns(
        validated_windows.refused, run_id=run_id, src_system=SENSOR_SYSTEM
    )
    staging_change, quarantine_change = run_concurrently(
        warehouse.spark,
        [
            partial(
                stage,
                warehouse,
                layout.STG_SENSOR_AGG,
                validated_windows.accepted,
                run_id,
                SENSOR_SYSTEM,
            ),
            partial(quarantine.record_windows, warehouse, rejected_df, during),
        ],
    )
    return staging_change, quarantine_change


def stage_in_database(
    spark: SparkSession,
    source_folder: str,
    target_url: str,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage production records and master data for a database-hosted warehouse and return the row counts."""
    source = open_source(spark, source_folder)
    target = Database.as_configured(spark, target_url)
    during, run_id = during.in_whole_intervals(), run_id or new_run_id()
    extracted = [(spec, source[name]) for name, spec in MASTER_STAGING.items()]
    extracted += [
        (layout.STAGING_BY_FACT[fact], extractor(source, during).accepted)
        for fact, extractor in extracts.EXTRACTOR_BY_FACT.items()
    ]

    def write_and_read_back(spec: TableSpec, rows: DataFrame) -> tuple[str, DataFrame]:
        target.replace(
            spec.name,
            conform_to_schema(
                add_lineage_columns(rows, run_id=run_id, src_system=RECORD_SYSTEM),
                spec.columns,
            ),
        )
        return spec.name, target.read(spark, spec.name, spec.columns)

    return row_counts(
        dict(
            run_concurrently(
                spark, (partial(write_and_read_back, *table) for table in extracted)
            )
        )
    )


def stage_all_extracts(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage batches, inspections, findings and downtime, and return the logged row counts per interval."""
    warehouse = Warehouse(spark, warehouse_folder)
    run_id = run_id or new_run_id()
    try:
        stage_facts(
            warehouse,
            open_source(spark, source_folder),
            during,
            run_id,
            layout.RECORD_FACTS,
        )
    finally:
        log_change = log_extracts(warehouse, run_id)
    return _drop_lineage_columns(warehouse[layout.EXTRACT_LOG].rows_of(log_change))


def stage_production_batches(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage and return the batches that ended in the time range, with their order's plan and total quantity."""
    return _stage_one(
        "production", spark, source_folder, warehouse_folder, during, run_id
    ).drop("order_prior_qty")


def stage_qc_records(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage and return the inspections performed in the time range."""
    return _stage_one("quality", spark, source_folder, warehouse_folder, during, run_id)


def stage_qc_defects(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage and return the defect findings of inspections performed in the time range."""
    return _stage_one(
        "defect", spark, source_folder, warehouse_folder, during, run_id
    ).drop("batch_id", "inspected_at")


def stage_downtime_events(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Stage and return downtime events that ended in the time range, with machine, line, planned flag and minutes."""
    return _stage_one(
        "downtime", spark, source_folder, warehouse_folder, during, run_id
    )


def stage_sensor_windows(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    during: TimeRange = ALL_TIME,
    run_id: str | None = None,
    measurement: str = PRODUCTION_FEED,
    strict: bool = False,
) -> DataFrame:
    """Run the sensor extract and return all windows with a `verdict`: 'OK' if staged, else the rejection reason."""
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    staging_change, quarantine_change = stage_sensor(
        warehouse, source, during, run_id, measurement, strict
    )
    accepted_df = (
        warehouse[layout.STG_SENSOR_AGG]
        .rows_of(staging_change)
        .withColumn("verdict", lit("OK"))
    )
    rejected_df = (
        warehouse[layout.REJECTED_WINDOWS]
        .rows_of(quarantine_change)
        .withColumnRenamed("reason", "verdict")
    )
    return _drop_lineage_columns(accepted_df.unionByName(rejected_df))


def _stage_one(
    fact: str,
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None,
    during: TimeRange,
    run_id: str | None,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_folder)
    change = stage_facts(
        warehouse, open_source(spark, source_folder), during, run_id, [fact]
    )[fact]
    return _drop_lineage_columns(
        warehouse[layout.STAGING_BY_FACT[fact]].rows_of(change)
    )


def _drop_lineage_columns(rows: DataFrame) -> DataFrame:
    return rows.drop("src_system", *layout.LINEAGE_COLUMNS)
