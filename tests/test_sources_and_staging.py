"""Tests for ingestion: landing, staging extracts, JSON load requests and JDBC databases."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from takthouse.errors import InvalidArgumentError, RejectedRowsError
from takthouse.functions.periods import TimeRange
from takthouse.reports.oee import oee_daily
from takthouse.sources.database import Database
from takthouse.sources.schemas import SOURCE_SCHEMAS
from takthouse.sources.source import database_source, open_source
from takthouse.warehouse import layout, staging
from takthouse.warehouse.bulk_load import LoadReport, LoadRequest, apply_request
from tests.comparison import assert_same_rows, values
from tests.plants import (
    MASTER_DATA,
    append_raw_files,
    parse_ts,
    make_edge_case_records,
    make_reading,
    write_raw_tables,
)

NO_DATA_RANGE = TimeRange(parse_ts("2001-01-01"), parse_ts("2001-01-02"))


def test_incremental_extract_counts_match_full_run_and_retry_is_idempotent(
    spark, warehouse, awkward_plant
):
    early_range = TimeRange(end=parse_ts("10:00"))
    late_range = TimeRange(start=parse_ts("10:00"))
    for time_range in (early_range, late_range, late_range):
        staging.stage_all_extracts(spark, awkward_plant, warehouse.folder, time_range)
    extract_log_df = warehouse[layout.EXTRACT_LOG].read()
    assert_same_rows(
        extract_log_df,
        staging.stage_all_extracts(spark, awkward_plant),
        ignoring=layout.LINEAGE_COLUMNS,
    )
    assert min(
        values(warehouse[layout.STG_QC_RECORD].read(), "interval_start")
    ) == parse_ts("10:00")


def test_order_totals_include_batches_outside_time_range(spark, tmp_path):
    plant = write_raw_tables(
        tmp_path,
        production_order=[(1, 1, 70, parse_ts("08:00"), parse_ts("09:00"))],
        production_batch=[
            (1, 1, 1, 10, 10, parse_ts("08:00"), parse_ts("08:14:59.999999")),
            (2, 1, 1, 20, 20, parse_ts("08:00"), parse_ts("08:15")),
            (3, 1, 1, 40, None, parse_ts("08:20"), None),
        ],
    )
    staged_df = staging.stage_production_batches(
        spark, plant, during=TimeRange(parse_ts("08:15"), parse_ts("08:30"))
    )
    assert values(staged_df, "batch_id", "order_total_qty") == [(2, 70)]


def test_empty_extract_leaves_staging_unchanged(spark, warehouse, awkward_plant):
    source = open_source(spark, awkward_plant)
    staging.stage_facts(warehouse, source, run_id="full")
    changes = staging.stage_facts(warehouse, source, NO_DATA_RANGE, "idle")
    assert not any(change.row_count for change in changes.values())
    assert all(
        set(values(warehouse[spec].read(), "run_id")) == {"full"}
        for spec in layout.STAGING_BY_FACT.values()
    )


def test_failed_extract_does_not_affect_other_extracts(spark, warehouse, tmp_path):
    tables = {
        name: rows
        for name, rows in (MASTER_DATA | make_edge_case_records()).items()
        if name != "production_order"
    }
    with pytest.raises(AnalysisException, match="production_order"):
        staging.stage_all_extracts(
            spark, append_raw_files(tmp_path, tables), warehouse.folder
        )
    expected_tables = ["stg_downtime_event", "stg_qc_defect", "stg_qc_record"]
    assert (
        sorted(spec.name for spec in layout.STAGING if not warehouse[spec].is_empty())
        == expected_tables
    )
    assert (
        values(
            warehouse[layout.EXTRACT_LOG].read().select("staging_table").distinct(),
            "staging_table",
        )
        == expected_tables
    )


def test_unknown_sensor_names_are_quarantined_or_fail_strict_run(
    spark, warehouse, tmp_path
):
    series_keys = [("A-1", "current_a"), ("A-1", "Current_A"), ("Z-9", "current_a")]
    plant = write_raw_tables(
        tmp_path,
        sensor_reading=[
            make_reading(*key, parse_ts("08:00"), 1.0) for key in series_keys
        ],
    )
    with pytest.raises(RejectedRowsError, match="machine 'Z-9', metric 'Current_A'"):
        staging.stage_sensor_windows(spark, plant, warehouse.folder, strict=True)
    assert not Path(warehouse.folder).exists()
    for _ in range(2):
        staging.stage_sensor_windows(spark, plant, warehouse.folder)
    assert (
        values(warehouse[layout.STG_SENSOR_AGG].read(), "machine_code", "metric_name")
        == series_keys[:1]
    )
    assert (
        values(warehouse[layout.REJECTED_WINDOWS].read(), "machine_code", "metric_name")
        == series_keys[1:]
    )

    append_raw_files(tmp_path, {"machine": [(99, 1, "Z-9", "WELDER", 3)]})
    staging.stage_sensor_windows(spark, plant, warehouse.folder)
    assert (
        values(warehouse[layout.REJECTED_WINDOWS].read(), "machine_code", "metric_name")
        == series_keys[1:2]
    )


def test_non_default_measurement_is_staged_in_complete_windows(spark, tmp_path):
    lab_readings = [
        make_reading("A-1", "current_a", parse_ts(time), 1.0, measurement="lab")
        for time in ("07:59", "08:01", "08:14")
    ]
    plant = write_raw_tables(
        tmp_path,
        sensor_reading=[
            *lab_readings,
            make_reading("A-1", "current_a", parse_ts("08:02"), 1.0),
        ],
    )
    staged_df = staging.stage_sensor_windows(
        spark,
        plant,
        during=TimeRange(parse_ts("08:05"), parse_ts("08:10")),
        measurement="lab",
    )
    assert values(staged_df, "window_start", "sample_count") == [(parse_ts("08:00"), 2)]


@pytest.fixture
def send(warehouse, tmp_path):
    def send_request(
        *lines: str, table: str = "stg_qc_record", **options
    ) -> LoadReport:
        payload_path = tmp_path / f"{uuid.uuid4().hex}.json"
        payload_path.write_text("\n".join(lines))
        return apply_request(
            warehouse, LoadRequest(table, str(payload_path), **options)
        )

    return send_request


def test_requests_truncate_or_append_and_empty_request_is_noop(warehouse, send):
    assert send('{"qc_id": 1}', truncate=True) == LoadReport(1, True)
    send(
        '{"qc_id": 4611686018427387905, "inspected_at": "2024-03-01T15:00:00.25+07:00"}',
        truncate=True,
    )
    json_arrays = ['["n/a", 4611686018427387907]', "", '["2024-03-01 09:00:00", 3]']
    assert send(*json_arrays, columns=["inspected_at", "qc_id"]) == LoadReport(2, False)
    assert send(truncate=True) == LoadReport(0, False)
    assert values(warehouse[layout.STG_QC_RECORD].read(), "qc_id", "inspected_at") == [
        (3, parse_ts("09:00")),
        (2**62 + 1, parse_ts("08:00:00.25")),
        (2**62 + 3, None),
    ]


def test_invalid_request_leaves_table_unchanged(warehouse, send):
    send('{"qc_id": 1}')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        send('{"qc_id": 2}', '{"qc_id": "three"}', truncate=True)
    with pytest.raises(InvalidArgumentError, match="no column colour"):
        send("[1]", columns=["colour"])
    with pytest.raises(InvalidArgumentError, match="not a staging table"):
        send('{"qc_id": 2}', table="fact_quality")
    assert values(warehouse[layout.STG_QC_RECORD].read(), "qc_id") == [1]


@pytest.fixture
def new_database(spark, tmp_path):
    """Return an in-memory database factory. Derby ships with Spark and runs in-process, so no server is needed."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return lambda: Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def test_database_replace_preserves_existing_rows_on_overflow(spark, new_database):
    database = new_database()
    for start_id in (0, 5):
        database.replace(
            "numbers",
            spark.range(start_id, start_id + 2).selectExpr("CAST(id AS int) AS id"),
        )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace("numbers", spark.range(2**31 - 2, 2**31 + 2))
    assert values(database.read(spark, "numbers", {"id": "bigint"}), "id") == [5, 6]


def test_database_staging_matches_file_staging(
    spark, warehouse, awkward_plant, new_database
):
    source_db = new_database()
    target_db = new_database()
    file_source = open_source(spark, awkward_plant)
    time_range = TimeRange(parse_ts("2024-02-20"), parse_ts("2024-03-10 02:30"))
    for name in SOURCE_SCHEMAS.keys() - {
        "sensor_reading",
        "batch_status_event",
        "defect_type",
        "event_reason",
    }:
        source_db.append(name, file_source[name])
    # Use CHAR(1) because reports filter on is_planned and Derby cannot compare Spark's default CLOB type.
    Database(source_db.url, {"createTableColumnTypes": "is_planned CHAR(1)"}).append(
        "event_reason", file_source["event_reason"]
    )
    assert database_source(spark, source_db)["qc_record"].rdd.getNumPartitions() == 3
    assert_same_rows(oee_daily(spark, source_db.url), oee_daily(spark, awkward_plant))

    for extract_range in (time_range, NO_DATA_RANGE):
        staging.stage_in_database(spark, source_db.url, target_db.url, extract_range)
    staging.stage_facts(warehouse, file_source, time_range, names=layout.RECORD_FACTS)
    for spec in (layout.STAGING_BY_FACT[fact] for fact in layout.RECORD_FACTS):
        assert_same_rows(
            target_db.read(spark, spec.name, spec.columns),
            warehouse[spec].read(),
            ignoring=layout.LINEAGE_COLUMNS,
        )
    assert target_db.read(
        spark, "stg_machine", layout.STG_MACHINE.columns
    ).count() == len(MASTER_DATA["machine"])


def test_database_reads_options_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.takthouse.jdbc.connections", "32")
    session.conf.set("spark.takthouse.jdbc.queryTimeout", "5")
    assert Database.as_configured(session, "jdbc:any") == Database(
        "jdbc:any", {"queryTimeout": "5"}, 32
    )


def test_strict_sensor_extract_counts_and_lists_every_unknown_name(spark, tmp_path):
    series_keys = [
        *((f"Z-{number}", "current_a") for number in range(60)),
        ("A-1", "torque"),
    ]
    plant = write_raw_tables(
        tmp_path,
        sensor_reading=[
            make_reading(*key, parse_ts("08:00"), 1.0) for key in series_keys
        ],
    )
    with pytest.raises(
        RejectedRowsError,
        match="machines: 60, metrics: 1.*machine 'Z-0'.*metric 'torque'",
    ) as exc_info:
        staging.stage_sensor_windows(spark, plant, strict=True)
    assert (
        spark.read.parquet(str(exc_info.value).rpartition(" listed in ")[2]).count()
        == 61
    )
