"""Nightly sync of the line, battery model and machine dimensions.

Members are matched by source ID. Their surrogate keys are stable and they are never deleted, which preserves
referential integrity for historical facts.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from takthouse.plans import dimensions
from takthouse.session import run_concurrently
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout
from takthouse.warehouse.staging import MASTER_STAGING, stage
from takthouse.warehouse.store import Warehouse, new_run_id
from takthouse.warehouse.table import TableSpec


def sync_dimensions(
    warehouse: Warehouse,
    source: Source,
    run_id: str | None = None,
    tables: Sequence[str] = tuple(MASTER_STAGING),
) -> None:
    """Stage the master `tables` in full and merge each into its dimension, lines before machines."""
    run_id = run_id or new_run_id()

    def stage_and_merge(name: str) -> None:
        stage(warehouse, MASTER_STAGING[name], source[name], run_id)
        if name == "production_line":
            merge_lines(warehouse)
        elif name == "battery_model":
            merge_models(warehouse)

    run_concurrently(
        warehouse.spark, (partial(stage_and_merge, name) for name in tables)
    )
    if "machine" in tables:
        merge_machines(warehouse)


def merge_lines(warehouse: Warehouse) -> None:
    """Upsert staged lines. Process type is inferred from the name on insert only, so a rename does not change it."""
    members = dimensions.build_line_dimension(warehouse[layout.STG_LINE].read())
    _merge(warehouse, layout.DIM_LINE, members, insert_only=["process_type"])


def merge_models(warehouse: Warehouse) -> None:
    """Upsert staged battery models, overwriting all attributes, including the capacity class and active flag."""
    _merge(
        warehouse,
        layout.DIM_BATTERY_MODEL,
        dimensions.build_model_dimension(warehouse[layout.STG_BATTERY_MODEL].read()),
    )


def merge_machines(warehouse: Warehouse) -> None:
    """Upsert staged machines, skipping those whose line is missing from the line dimension."""
    members = dimensions.build_machine_dimension(
        warehouse[layout.STG_MACHINE].read(), warehouse[layout.DIM_LINE].read()
    )
    _merge(warehouse, layout.DIM_MACHINE, members.filter(isnotnull("line_key")))


def insert_missing_machines(warehouse: Warehouse, machines: DataFrame) -> None:
    """Assign surrogate keys to registered machines missing from the dimension, so their readings can be stored.

    A machine on an unknown line gets a null line key. A later sync backfills it and preserves the surrogate key.
    """
    warehouse[layout.DIM_MACHINE].insert_absent(
        dimensions.build_machine_dimension(machines, warehouse[layout.DIM_LINE].read())
    )


def sync_all_dimensions(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Sync lines, models and machines, and return every dimension member with its surrogate key and parent key."""
    warehouse = Warehouse(spark, warehouse_folder)
    sync_dimensions(warehouse, open_source(spark, source_folder), run_id)

    def read_members(
        spec: TableSpec, name_column: str, *parent_exprs: str
    ) -> DataFrame:
        return (
            warehouse[spec]
            .read()
            .selectExpr(
                f"'{spec.name.removeprefix('dim_')}' AS dimension",
                f"{spec.key[0]} AS src_id",
                f"{spec.serial} AS dim_key",
                f"{name_column} AS member_name",
                "is_active",
                *parent_exprs,
            )
        )

    machines = read_members(
        layout.DIM_MACHINE,
        "machine_code",
        "line_id AS parent_src_id",
        "line_key AS parent_key",
    )
    lines_and_models = read_members(layout.DIM_LINE, "line_name").union(
        read_members(layout.DIM_BATTERY_MODEL, "model_name")
    )
    return lines_and_models.unionByName(machines, allowMissingColumns=True)


def _merge(
    warehouse: Warehouse,
    spec: TableSpec,
    members: DataFrame,
    insert_only: Sequence[str] = (),
) -> None:
    """Upsert members, preserving existing surrogate keys and `insert_only` columns. Fail on duplicate source IDs."""
    table, (source_id,), surrogate_key = warehouse[spec], spec.key, spec.serial
    existing = table.read().select(
        source_id,
        surrogate_key,
        *(col(name).alias(f"stored_{name}") for name in insert_only),
    )
    merged = members.join(existing, source_id, "left").withColumns(
        {
            name: when(isnull(surrogate_key), col(name)).otherwise(
                col(f"stored_{name}")
            )
            for name in insert_only
        }
    )
    duplicate_error = raise_error(
        concat(lit(f"{spec.name} was given twice: {source_id} "), col(source_id))
    )
    is_unique = count("*").over(Window.partitionBy(source_id)) == 1
    table.upsert(
        merged.withColumn(
            source_id, when(is_unique, col(source_id)).otherwise(duplicate_error)
        )
    )
    warehouse.mark_done(spec.name, table.version)
