"""Warehouse maintenance and ad hoc SQL queries."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from takthouse.functions.schemas import create_literal_df
from takthouse.session import run_concurrently
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse


def query_warehouse(
    spark: SparkSession,
    warehouse_folder: str,
    statement: str,
    parameters: Mapping | Sequence | None = None,
) -> DataFrame:
    """Run a SQL statement against the warehouse tables, with `:name` or `?` parameter markers."""
    return Warehouse(spark, warehouse_folder).sql(statement, parameters)


def compact_warehouse(
    spark: SparkSession, warehouse_folder: str, max_folders: int = 1
) -> DataFrame:
    """Compact the small files left by frequent loads and return a per-table report. Run between loads, e.g. nightly."""
    warehouse = Warehouse(spark, warehouse_folder)
    changes = run_concurrently(
        spark,
        (partial(warehouse[spec].compact, max_folders) for spec in layout.ALL_TABLES),
    )
    report = [
        {
            "table_name": spec.name,
            "folders_merged": len(change.replaced),
            "folders_written": len(change.folders),
        }
        for spec, change in zip(layout.ALL_TABLES, changes)
        if change.replaced
    ]
    return create_literal_df(
        spark,
        report,
        {"table_name": "string", "folders_merged": "int", "folders_written": "int"},
    )


def unused_folders(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """List the folders that no table references. Jobs never delete files; cleanup is left to your retention policy."""
    warehouse = Warehouse(spark, warehouse_folder)
    report = [
        {"table_name": spec.name, "folder": folder}
        for spec in layout.ALL_TABLES
        for folder in warehouse[spec].unused_folders()
    ]
    return create_literal_df(
        spark, report, {"table_name": "string", "folder": "string"}
    )
