"""Tests for warehouse setup and for syncing dimensions with master data."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from takthouse.errors import WarehouseError
from takthouse.warehouse import layout, setup
from takthouse.warehouse.dimensions import sync_all_dimensions
from takthouse.warehouse.loads import load_fact_sensor
from tests.comparison import assert_same_rows, values
from tests.plants import append_raw_files, parse_ts, make_reading, write_raw_tables


def test_setup_is_idempotent(spark, warehouse, awkward_plant):
    first_run_df = setup.bootstrap_warehouse(spark, awkward_plant, warehouse.folder)
    versions = [warehouse[spec].version for spec in layout.STAR_TABLES]
    assert_same_rows(
        setup.bootstrap_warehouse(spark, awkward_plant, warehouse.folder), first_run_df
    )
    assert [warehouse[spec].version for spec in layout.STAR_TABLES] == versions
    assert (
        values(setup.verify_warehouse(spark, warehouse.folder), "status") == ["OK"] * 20
    )


def test_setup_fails_on_seed_count_mismatch(spark, warehouse, empty_plant):
    setup.bootstrap_warehouse(spark, empty_plant, warehouse.folder)
    warehouse[layout.DIM_SHIFT].append(warehouse[layout.DIM_SHIFT].read())
    with pytest.raises(
        WarehouseError, match="dim_shift holds 4 seeded rows instead of 2"
    ):
        setup.bootstrap_warehouse(spark, empty_plant, warehouse.folder)


def test_verification_reports_missing_tables_and_schema_drift(spark, warehouse):
    drifted_spec = replace(
        layout.DIM_LINE,
        columns={"line_key": "bigint", "line_id": "string", "extra": "int"},
    )
    warehouse[drifted_spec].append(
        spark.range(1).selectExpr("id AS line_id", "id AS extra")
    )
    setup.create_tables(warehouse, layout.STAR_TABLES[1:])
    report_df = setup.verify_warehouse(spark, warehouse.folder, strict=False)
    assert values(report_df.filter("status <> 'OK'"), *report_df.columns) == [
        ("dim_date", "MISSING", None),
        (
            "dim_line",
            "DIFFERS",
            "area,is_active,line_code,line_id,line_name,process_type",
        ),
    ]
    with pytest.raises(WarehouseError, match="dim_date MISSING; dim_line DIFFERS"):
        setup.verify_warehouse(spark, warehouse.folder)


def test_reseeding_dim_date_preserves_holiday_flag(spark, warehouse, empty_plant):
    new_year_df = setup.seed_dim_date(spark, empty_plant, warehouse.folder).filter(
        "date_id = 20250101"
    )
    warehouse[layout.DIM_DATE].upsert(new_year_df.withColumn("is_holiday", lit("Y")))
    dim_date_df = setup.seed_dim_date(spark, empty_plant, warehouse.folder)
    assert dim_date_df.count() == 1827
    assert values(dim_date_df.filter("is_holiday = 'Y'"), "date_id") == [20250101]


def test_defect_types_keep_surrogate_keys_and_reference_parents(
    spark, warehouse, tmp_path
):
    plant = write_raw_tables(tmp_path)
    initial_ids = dict(
        values(
            setup.seed_dim_defect_type(spark, plant, warehouse.folder),
            "defect_code",
            "defect_id",
        )
    )
    append_raw_files(
        tmp_path, {"defect_type": [("DENT", "GROUP", "added later", 2, "LEAF")]}
    )
    defect_types = {
        row.defect_code: row
        for row in setup.seed_dim_defect_type(spark, plant, warehouse.folder).collect()
    }
    ids = {code: row.defect_id for code, row in defect_types.items()}
    assert ids == initial_ids | {"DENT": ids["DENT"]}
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > 0
    assert all(
        row.parent_defect_id == ids.get(row.parent_code)
        for row in defect_types.values()
    )
    assert (defect_types["DENT"].root_code, defect_types["DENT"].hierarchy_level) == (
        "ROOT",
        3,
    )


def test_dimension_sync_is_idempotent(spark, warehouse, sample_plant):
    first_run_df = sync_all_dimensions(spark, sample_plant, warehouse.folder)
    assert_same_rows(
        sync_all_dimensions(spark, sample_plant, warehouse.folder, run_id="again"),
        first_run_df,
    )
    members = first_run_df.collect()
    line_keys = {row.src_id: row.dim_key for row in members if row.dimension == "line"}
    assert len(
        {(row.dimension, row.dim_key) for row in members if row.dim_key > 0}
    ) == len(members)
    assert all(row.parent_key == line_keys.get(row.parent_src_id) for row in members)
    assert set(values(warehouse[layout.STG_LINE].read(), "run_id", "src_system")) == {
        ("again", "PRODUCTION_RECORDS")
    }


def test_sync_upserts_without_deleting(spark, warehouse, tmp_path):
    initial_path = write_raw_tables(
        tmp_path / "before",
        production_line=[(1, "Pasting", "hall"), (2, "Gone", "yard")],
    )
    updated_path = write_raw_tables(
        tmp_path / "after",
        production_line=[(1, "Formation", None), (0, "Formation", "new")],
    )
    sync_all_dimensions(spark, initial_path, warehouse.folder)
    initial_keys = dict(values(warehouse.star().line, "line_id", "line_key"))
    sync_all_dimensions(spark, updated_path, warehouse.folder)
    lines_df = warehouse.star().line
    assert values(lines_df, "line_id", "line_name", "area", "process_type") == [
        (0, "Formation", "new", "FORMATION"),
        (1, "Formation", None, "PASTING"),
        (2, "Gone", "yard", "UNKNOWN"),
    ]
    current_keys = dict(values(lines_df, "line_id", "line_key"))
    assert current_keys == initial_keys | {0: current_keys[0]} and current_keys[
        0
    ] > max(initial_keys.values())
    assert set(values(warehouse.star().machine, "line_id", "line_name")) == {
        (1, "Formation"),
        (2, "Gone"),
    }


def test_merge_fails_on_duplicate_source_id(spark, warehouse, tmp_path):
    plant = write_raw_tables(tmp_path, production_line=[(1, "One"), (1, "One again")])
    with pytest.raises(SparkRuntimeException, match="line_id 1"):
        sync_all_dimensions(spark, plant, warehouse.folder)
    assert warehouse[layout.DIM_LINE].is_empty()


def test_machine_keeps_surrogate_key_when_line_arrives_late(spark, warehouse, tmp_path):
    plant = write_raw_tables(
        tmp_path,
        sensor_reading=[
            make_reading("LOST-1", "temperature_c", parse_ts("08:00"), 50.0)
        ],
    )
    load_fact_sensor(spark, plant, warehouse.folder)
    [(machine_key, line_name)] = values(
        warehouse.star().machine.filter("machine_code = 'LOST-1'"),
        "machine_key",
        "line_name",
    )
    assert line_name is None and values(
        warehouse[layout.FACT_SENSOR].read(), "machine_key"
    ) == [machine_key]
    append_raw_files(tmp_path, {"production_line": [(999, "Found")]})
    sync_all_dimensions(spark, plant, warehouse.folder)
    machine_df = warehouse.star().machine.filter("machine_code = 'LOST-1'")
    assert values(machine_df, "machine_key", "line_name") == [(machine_key, "Found")]
