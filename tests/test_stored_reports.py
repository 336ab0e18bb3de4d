"""Tests for reports, report filters, SQL queries and maintenance on a refreshed warehouse."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from takthouse.cli import main
from takthouse.definitions import get_definition
from takthouse.errors import DataQualityError
from takthouse.models import features
from takthouse.quality.stored import check_warehouse_keys, reconcile_loads
from takthouse.reports import adherence, downtime, oee, orders
from takthouse.warehouse import layout, upkeep
from takthouse.warehouse.refresh import refresh_warehouse
from takthouse.warehouse.store import Warehouse
from tests.comparison import assert_same_rows, run_sql, values


@pytest.fixture(scope="module")
def loaded(spark, awkward_plant, tmp_path_factory) -> Warehouse:
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    refresh_warehouse(spark, awkward_plant, warehouse_dir, run_id="first")
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize(
    ("report", "choices", "condition"),
    [
        (
            oee.oee_daily,
            {"period": "This week", "as_of": date(2024, 3, 10)},
            "date_id >= 20240304",
        ),
        (
            oee.oee_daily,
            {"line_id": 2, "shift_code": "NIGHT"},
            "line_id = 2 AND shift_id = 2",
        ),
        (oee.oee_daily, {"line_id": "All", "shift_code": "All"}, "true"),
        (
            adherence.schedule_adherence,
            {"line_id": 2, "model_id": 1},
            "line_name = 'pasting' AND model_code = 'X-160AH'",
        ),
        (orders.batch_timeline, {"order_id": 1}, "order_id = 1"),
        (orders.gantt_rows, {"order_id": 2}, "order_id = 2"),
    ],
)
def test_report_filters_match_sql_predicates(
    spark, loaded, awkward_plant, report, choices, condition
):
    expected = run_sql(
        f"SELECT * FROM ({get_definition(report.__name__)}) WHERE {condition}",
        awkward_plant,
    )
    assert expected.num_rows
    assert_same_rows(report(spark, loaded.star(), **choices), expected)


def test_parameterized_sql_joins_facts_to_dimensions(spark, loaded):
    query = "SELECT batch_id FROM fact_production JOIN dim_line USING (line_key) WHERE line_name = {}"
    result_df = upkeep.query_warehouse(
        spark, loaded.folder, query.format(":name"), {"name": "FORMATION"}
    )
    assert values(result_df, "batch_id") == [1001, 1002]
    assert loaded.sql(query.format("?"), ["x' OR 'a' = 'a"]).isEmpty()


def test_refreshed_warehouse_passes_key_checks(spark, loaded):
    checks_df = check_warehouse_keys(spark, loaded.folder, strict=True)
    assert (
        values(checks_df, "surplus_rows", "orphan_rows", "null_rows", "broken_rules")
        == [(0, 0, 0, "")] * 12
    )


def test_load_reconciliation_matches_reference_sql(spark, loaded, awkward_plant):
    reconciliation_df = reconcile_loads(spark, awkward_plant, loaded.folder)
    assert_same_rows(
        reconciliation_df, run_sql(get_definition("accounted_rows"), awkward_plant)
    )


def test_key_check_error_lists_violated_constraints(spark, loaded, warehouse):
    for _ in range(2):
        warehouse[layout.FACT_DOWNTIME].append(
            loaded.star().downtime.withColumn("end_ts", lit(None))
        )
    pattern = r"fact_downtime \(downtime_key repeats, event_id repeats, .*line_key finds no member, .*end_ts is null\)$"
    with pytest.raises(DataQualityError, match=pattern):
        check_warehouse_keys(spark, warehouse.folder, strict=True)


def test_resuming_completed_refresh_is_noop_and_new_run_returns_same_result(
    spark, loaded, awkward_plant
):
    versions_before = [loaded[spec].version for spec in layout.ALL_TABLES]
    resumed_df = refresh_warehouse(spark, awkward_plant, loaded.folder, run_id="first")
    assert [loaded[spec].version for spec in layout.ALL_TABLES] == versions_before
    assert_same_rows(refresh_warehouse(spark, awkward_plant, loaded.folder), resumed_df)


def test_compaction_reports_merge_counts_and_leaves_unused_folders(
    spark, loaded, warehouse
):
    for condition in ("line_id < 10", "line_id >= 10"):
        warehouse[layout.DIM_LINE].append(loaded.star().line.filter(condition))
    report_df = upkeep.compact_warehouse(spark, warehouse.folder)
    assert values(report_df, *report_df.columns) == [("dim_line", 2, 1)]
    assert (
        values(upkeep.unused_folders(spark, warehouse.folder), "table_name")
        == ["dim_line"] * 2
    )


def test_cli_prints_or_writes_report(spark, loaded, tmp_path, capsys):
    assert (
        main(
            [
                "worst-batches",
                loaded.folder,
                "--top",
                "3",
                "--order-by",
                "rank_no:desc",
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines()[3].startswith("|3 ")
    output = str(tmp_path / "oee")
    assert (
        main(
            [
                "oee-daily",
                loaded.folder,
                "--period",
                "Today",
                "--as-of",
                "2024-03-10",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output),
        oee.oee_daily(spark, loaded.folder, "Today", date(2024, 3, 10)),
    )
