"""Tests for fact loads: hand-verified results, reruns, partial loads, failure recovery and early-arriving rows."""

from decimal import Decimal

import pytest

from takthouse.errors import InvalidArgumentError, RejectedRowsError, WarehouseError
from takthouse.functions.periods import TimeRange
from takthouse.quality.stored import reconcile_loads
from takthouse.sources.source import open_source
from takthouse.warehouse import layout, loads
from takthouse.warehouse.loader import FactLoader, Scope, prepare_dimensions
from takthouse.warehouse.retry import retry_quarantine
from takthouse.warehouse.settlement import resolve_inspections
from takthouse.warehouse.staging import stage_facts
from tests.comparison import assert_same_rows, values
from tests.plants import append_raw_files, parse_ts, make_reading, write_raw_tables

ORDER = (1, 1, 70, parse_ts("08:00"), parse_ts("09:00"))
BATCHES = [
    (1, 1, 1, 10, 9, parse_ts("08:00"), parse_ts("08:10:30.9")),
    (2, 1, 1, 20, 20, parse_ts("08:12"), parse_ts("08:41")),
    (3, 1, 1, 30, 20, parse_ts("08:20"), parse_ts("08:44")),
    (4, 1, 1, 10, None, parse_ts("08:50"), None),
]
INSPECTIONS = [(1, 1, 9, 8, 1, parse_ts("08:14")), (2, 2, 20, 17, 3, parse_ts("08:45"))]


@pytest.fixture
def plant(tmp_path) -> str:
    defects = [(1, "CRACK", 1), (2, "CRACK", 2), (2, "LEAK", 1)]
    return write_raw_tables(
        tmp_path,
        production_order=[ORDER],
        production_batch=BATCHES,
        qc_record=INSPECTIONS,
        qc_defect=defects,
    )


def test_order_planned_time_is_allocated_to_batches_fifo(spark, plant):
    production_df = loads.load_fact_production(spark, plant)
    assert values(
        production_df,
        "batch_id",
        "batch_planned_start",
        "planned_min",
        "slippage_min",
        "yield_rate",
    ) == [
        (1, parse_ts("08:00"), Decimal("8.57"), Decimal("1.93"), Decimal("0.9")),
        (
            2,
            parse_ts("08:08:34.285714"),
            Decimal("17.14"),
            Decimal("11.86"),
            Decimal("1"),
        ),
        (
            3,
            parse_ts("08:25:42.857143"),
            Decimal("25.71"),
            Decimal("-1.71"),
            Decimal("0.6667"),
        ),
    ]


def test_interval_scope_limits_batch_lookups_to_same_quarter_hour(spark, plant):
    production_df = loads.load_fact_production(spark, plant, scope=Scope.INTERVAL)
    assert values(production_df, "batch_planned_start") == [
        parse_ts("08:00"),
        parse_ts("08:00"),
        parse_ts("08:17:08.571429"),
    ]
    assert values(
        loads.load_fact_quality(spark, plant, scope=Scope.INTERVAL), "qc_id"
    ) == [1]


def test_fact_load_is_idempotent(spark, warehouse, awkward_plant):
    source = open_source(spark, awkward_plant)
    loads.prepare_and_stage(warehouse, source, list(layout.FACTS))
    FactLoader(warehouse, source).load_staged()
    specs = [*layout.FACTS.values(), *layout.REJECTS.values(), *layout.HELD.values()]
    first_load_dfs = [warehouse[spec].read() for spec in specs]
    FactLoader(warehouse, source).load_staged()
    for spec, expected_df in zip(specs, first_load_dfs):
        assert_same_rows(
            warehouse[spec].read(), expected_df, ignoring=[spec.serial, "loaded_at"]
        )
    assert_same_rows(
        warehouse.rejects(),
        loads.fact_load_rejects(spark, awkward_plant),
        ignoring=layout.LINEAGE_COLUMNS,
    )


def test_load_requires_synced_dimensions_and_known_fact_name(spark, warehouse, plant):
    stage_facts(warehouse, open_source(spark, plant), names=["production"])
    with pytest.raises(WarehouseError, match="Sync dim_line, dim_battery_model"):
        loads.load_staged_facts(spark, plant, warehouse.folder, ["production"])
    with pytest.raises(WarehouseError, match="Sync dim_line, dim_machine"):
        loads.load_staged_facts(spark, plant, warehouse.folder, ["sensor"])
    with pytest.raises(InvalidArgumentError, match="sales"):
        loads.load_staged_facts(spark, plant, warehouse.folder, ["sales"])


def test_failed_load_keeps_committed_facts_and_resume_loads_remaining(
    spark, warehouse, plant, tmp_path
):
    unknown_line_event = (1, 2**40, None, "JAM", parse_ts("08:00"), parse_ts("08:05"))
    readings = [make_reading("A-1", "current_a", parse_ts("08:00"), 1.0)]
    source = open_source(
        spark,
        append_raw_files(
            tmp_path,
            {"downtime_event": [unknown_line_event], "sensor_reading": readings},
        ),
    )
    loads.prepare_and_stage(warehouse, source, list(layout.FACTS))
    with pytest.raises(
        RejectedRowsError,
        match="downtime fact refuses: NO_LINE in 1 rows, first at event_id 1",
    ):
        FactLoader(warehouse, source, strict=True).load_staged()
    assert [warehouse[spec].version for spec in layout.FACTS.values()] == [
        1,
        1,
        1,
        0,
        0,
    ]
    FactLoader(warehouse, source).load_staged(resume=True)
    assert [warehouse[spec].version for spec in layout.FACTS.values()] == [
        1,
        1,
        1,
        1,
        1,
    ]
    assert values(warehouse.rejects(), "fact_name", "reason") == [
        ("downtime", "NO_LINE")
    ]


@pytest.mark.parametrize("job", [loads.load_fact_downtime, loads.fact_load_rejects])
def test_strict_job_fails_on_downtime_for_unknown_machine(
    spark, warehouse, tmp_path, job
):
    events = [
        (event_id, machine_id, None, "JAM", parse_ts("08:00"), parse_ts("08:05"))
        for event_id, machine_id in [(1, 1), (2, 77)]
    ]
    with pytest.raises(
        RejectedRowsError, match="NO_MACHINE in 1 rows, first at event_id 2"
    ):
        job(
            spark,
            write_raw_tables(tmp_path, downtime_event=events),
            warehouse.folder,
            strict=True,
        )
    assert (
        not warehouse[layout.FACT_DOWNTIME].version
        and not warehouse[layout.STG_DOWNTIME_EVENT].version
    )


def test_sensor_load_leaves_line_key_null_only_for_unknown_lines(
    spark, warehouse, tmp_path
):
    readings = [
        make_reading(code, "current_a", parse_ts("08:00"), 1.0)
        for code in ("A-1", "LOST-1")
    ]
    loads.load_fact_sensor(
        spark, write_raw_tables(tmp_path, sensor_reading=readings), warehouse.folder
    )
    assert values(
        warehouse.star().machine.filter("line_key IS NULL"), "machine_code"
    ) == ["LOST-1"]


def test_unknown_defect_codes_do_not_fail_strict_load(spark, plant, tmp_path):
    append_raw_files(tmp_path, {"qc_defect": [(1, "crack", 1), (1, "GROUP", 1)]})
    assert loads.load_fact_defect(spark, plant, strict=True).count() == 3


def test_quarantined_rows_load_once_missing_references_arrive(
    spark, warehouse, plant, tmp_path
):
    append_raw_files(
        tmp_path,
        {
            "production_batch": [
                (5, 1, 77, 1, 1, parse_ts("09:00"), parse_ts("09:05")),
                (6, 2, *BATCHES[0][2:]),
            ]
        },
    )
    loads.load_fact_production(spark, plant, warehouse.folder)
    assert values(warehouse.rejects(), "src_id", "reason") == [
        (5, "NO_LINE"),
        (6, "NO_ORDER"),
    ]
    append_raw_files(
        tmp_path,
        {"production_line": [(77, "New")], "production_order": [(2, *ORDER[1:])]},
    )
    assert values(
        loads.load_fact_production(spark, plant, warehouse.folder), "batch_id"
    ) == [1, 2, 3, 5, 6]
    assert warehouse.rejects().isEmpty()


def test_reloading_corrected_inspection_deletes_stale_defects(spark, warehouse, plant):
    source = open_source(spark, plant)
    loads.load_fact_defect(spark, plant, warehouse.folder)
    unchanged_df = warehouse.star().defect.filter("qc_id = 1")
    correction_df = spark.createDataFrame(
        [(2, "GROUP", 3)], "qc_id long, defect_code string, qty_affected int"
    )
    loads.load_range(
        warehouse,
        source.replacing(qc_defect=correction_df),
        TimeRange(),
        names=["defect"],
    )
    assert_same_rows(warehouse.star().defect, unchanged_df)


def test_pending_inspection_loads_once_batch_closes(spark, warehouse, tmp_path):
    records = {
        "production_order": [ORDER],
        "qc_record": [(1, 4, 5, 4, 1, parse_ts("08:55"))],
        "qc_defect": [(1, "LEAK", 1)],
    }
    open_batch_path = write_raw_tables(
        tmp_path / "open", production_batch=BATCHES[3:], **records
    )
    closed_batch_path = write_raw_tables(
        tmp_path / "closed",
        production_batch=[(*BATCHES[3][:6], parse_ts("09:05"))],
        **records
    )
    fact_names = ["production", "quality", "defect"]
    prepare_dimensions(warehouse, open_source(spark, open_batch_path), fact_names)
    totals_df = loads.extract_and_load(
        spark,
        open_batch_path,
        warehouse.folder,
        TimeRange(end=parse_ts("09:00")),
        names=fact_names,
    )
    assert totals_df.isEmpty()
    loads.extract_and_load(
        spark,
        closed_batch_path,
        warehouse.folder,
        TimeRange(start=parse_ts("09:00")),
        names=fact_names,
    )
    assert (
        values(warehouse.star().quality, "qc_id")
        == values(warehouse.star().defect, "qc_id")
        == [1]
    )
    assert all(warehouse[spec].is_empty() for spec in layout.HELD.values())
    assert values(warehouse[layout.EXTRACT_LOG].read(), "interval_start") == [
        parse_ts("08:45"),
        parse_ts("08:45"),
        parse_ts("09:00"),
    ]


def test_pending_inspection_loads_when_batch_is_no_longer_staged(
    spark, warehouse, tmp_path
):
    records = {
        "production_order": [ORDER],
        "qc_record": [(1, 4, 5, 4, 1, parse_ts("08:55"))],
        "qc_defect": [(1, "LEAK", 1)],
    }
    open_batch_path = write_raw_tables(
        tmp_path / "open", production_batch=BATCHES[3:], **records
    )
    closed_batches = [
        (batch_id, *BATCHES[3][1:6], parse_ts(end))
        for batch_id, end in [(4, "09:05"), (5, "09:20")]
    ]
    closed_batch_path = write_raw_tables(
        tmp_path / "closed", production_batch=closed_batches, **records
    )
    fact_names = ["quality", "defect"]
    prepare_dimensions(warehouse, open_source(spark, open_batch_path), fact_names)
    loads.extract_and_load(
        spark,
        open_batch_path,
        warehouse.folder,
        TimeRange(end=parse_ts("09:00")),
        names=fact_names,
    )
    stage_facts(
        warehouse,
        open_source(spark, closed_batch_path),
        TimeRange(parse_ts("09:15")),
        names=["production"],
    )
    loads.extract_and_load(
        spark,
        closed_batch_path,
        warehouse.folder,
        TimeRange(parse_ts("09:00")),
        names=fact_names,
    )
    assert (
        values(warehouse.star().quality, "qc_id")
        == values(warehouse.star().defect, "qc_id")
        == [1]
    )


@pytest.mark.parametrize(
    ("start", "refused", "waiting"), [(None, 1, 0), (parse_ts("07:00"), 0, 1)]
)
def test_orphan_defect_reconciles_as_rejected_or_pending(
    spark, warehouse, plant, tmp_path, start, refused, waiting
):
    append_raw_files(tmp_path, {"qc_defect": [(2**50, "LEAK", 1)]})
    ranges = [
        TimeRange(start, parse_ts("08:30")),
        TimeRange(parse_ts("08:30"), parse_ts("10:00")),
    ]
    loads.incremental_fact_load(spark, plant, warehouse.folder, ranges=ranges)
    reconciliation_df = reconcile_loads(spark, plant, warehouse.folder)
    assert values(reconciliation_df, "rows_missing") == [0] * 4
    assert values(
        reconciliation_df.filter("fact_name = 'defect'"), "rows_refused", "rows_waiting"
    ) == [(refused, waiting)]


def test_quarantine_retry_loads_only_newly_valid_rows(
    spark, warehouse, plant, tmp_path
):
    new_line_batches = [
        (5, 1, 77, 1, 1, parse_ts("09:00"), parse_ts("09:05")),
        (6, 1, 77, 1, None, parse_ts("09:00"), parse_ts("09:05")),
    ]
    append_raw_files(
        tmp_path,
        {
            "production_batch": new_line_batches,
            "qc_defect": [(1, "DENT", 4), (1, "GROUP", 1)],
        },
    )
    loads.incremental_fact_load(spark, plant, warehouse.folder, ranges=[TimeRange()])
    snapshot = warehouse.star()
    append_raw_files(
        tmp_path,
        {
            "production_line": [(77, "New")],
            "defect_type": [("DENT", "ROOT", "new", 1, "LEAF")],
        },
    )
    prepare_dimensions(warehouse, open_source(spark, plant), layout.RECORD_FACTS)
    totals_df = retry_quarantine(spark, plant, warehouse.folder)
    assert values(totals_df, "fact_name", "row_count", "control_total") == [
        ("defect", 1, 4),
        ("production", 1, 1),
    ]
    assert retry_quarantine(spark, plant, warehouse.folder).isEmpty()
    assert values(warehouse.rejects(), "src_id", "reason") == [
        (1, "NOT_LEAF"),
        (6, "NO_QTY"),
    ]
    assert_same_rows(
        warehouse.star().defect.filter("defect_code <> 'DENT'"), snapshot.defect
    )
    assert_same_rows(
        warehouse.star().production.filter("batch_id <> 5"), snapshot.production
    )


def test_inspection_is_finalized_by_first_run_with_batch_closed(
    spark, warehouse, tmp_path
):
    batch_versions = [
        (1, "08:00", 1, None),
        (2, "09:00", 2, parse_ts("08:50")),
        (3, "09:20", 10, None),
    ]
    plant = write_raw_tables(
        tmp_path,
        production_order=[ORDER],
        production_batch_change=[
            (n, parse_ts(changed_at), 4, 1, line_id, 9, 9, parse_ts("08:00"), end)
            for n, changed_at, line_id, end in batch_versions
        ],
        qc_record=[
            (1, 4, 5, 4, 1, parse_ts("08:55")),
            (2, 4, 5, 5, 0, parse_ts("09:15")),
        ],
        qc_defect=[(1, "LEAK", 1), (2, "LEAK", 1)],
    )
    prepare_dimensions(warehouse, open_source(spark, plant), ["defect"])
    early_range = TimeRange(end=parse_ts("09:00"))
    late_range = TimeRange(parse_ts("09:00"))
    result_dfs = [
        resolve_inspections(spark, plant, warehouse.folder, time_range)
        for time_range in (early_range, late_range, early_range)
    ]
    assert [
        values(df, "qc_id", "status", "settled_run", "line_id", "finding_count")
        for df in result_dfs
    ] == [
        [(1, "HELD", None, None, 0)],
        [(1, "LOADED", parse_ts("09:00"), 2, 1), (2, "HELD", None, None, 0)],
        [(2, "HELD", None, None, 0)],
    ]
    assert (
        values(warehouse.star().quality, "qc_id")
        == values(warehouse.star().defect, "qc_id")
        == [1]
    )
    assert [
        values(warehouse[spec].read(), "qc_id") for spec in layout.HELD.values()
    ] == [[2], [2]]


def test_backfill_rebuilds_from_start_of_quarter_hour(spark, warehouse, tmp_path):
    def make_readings(*times: str) -> list[tuple]:
        return [make_reading("A-1", "current_a", parse_ts(time), 1.0) for time in times]

    plant = write_raw_tables(tmp_path, sensor_reading=make_readings("09:50", "10:01"))
    prepare_dimensions(warehouse, open_source(spark, plant), ["sensor"])
    loads.extract_and_load(
        spark, plant, warehouse.folder, run_id="live", names=["sensor"]
    )
    append_raw_files(
        tmp_path, {"sensor_reading": make_readings("09:51", "10:02", "10:20")}
    )
    for _ in range(2):
        totals_df = loads.backfill_sensor(
            spark, plant, warehouse.folder, "2024-03-01T10:07", "backfill"
        )
    assert values(totals_df, "row_count", "control_total") == [(2, 3)]
    assert values(
        warehouse[layout.FACT_SENSOR].read(), "window_start", "sample_count", "run_id"
    ) == [
        (parse_ts("09:45"), 1, "live"),
        (parse_ts("10:00"), 2, "backfill"),
        (parse_ts("10:15"), 1, "backfill"),
    ]


def test_reconciliation_reports_rows_outside_loaded_ranges_as_missing(
    spark, warehouse, plant
):
    prepare_dimensions(warehouse, open_source(spark, plant), ["production"])
    loads.extract_and_load(
        spark,
        plant,
        warehouse.folder,
        TimeRange(end=parse_ts("08:15")),
        names=["production"],
    )
    reconciliation_df = reconcile_loads(spark, plant, warehouse.folder).filter(
        "fact_name = 'production'"
    )
    assert values(
        reconciliation_df,
        "rows_in_source",
        "rows_loaded",
        "rows_waiting",
        "rows_missing",
    ) == [(4, 1, 1, 2)]


def test_star_schema_snapshot_is_isolated_from_later_loads(spark, warehouse, tmp_path):
    plant = write_raw_tables(
        tmp_path,
        sensor_reading=[make_reading("A-1", "current_a", parse_ts("08:00"), 1.0)],
    )
    prepare_dimensions(warehouse, open_source(spark, plant), ["sensor"])
    snapshot = warehouse.star()
    loads.extract_and_load(
        spark, plant, warehouse.folder, names=["sensor"], strict=True
    )
    assert snapshot.sensor_windows().isEmpty()
    assert values(warehouse.star().sensor_windows(), "machine_code") == ["A-1"]
