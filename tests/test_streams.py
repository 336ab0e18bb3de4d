"""Tests that streaming output is independent of input batching, ordering and interruptions."""

import time
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pytest
from takthouse.streaming import findings, preview, records
from takthouse.versions import Versions
from tests.comparison import run_sql, values
from tests.plants import append_raw_files, parse_ts, make_reading, write_raw_tables


@pytest.fixture(scope="module")
def failing_folders() -> Iterator[dict[str, set]]:
    """Inject a failure after the first commit to each table, excluding dimension and staging tables.

    Only affects warehouse folders added to the yielded dict, which maps each to its already failed tables.
    """
    failed_tables_by_folder = {}
    original_publish = Versions.publish

    def publish_then_fail(versions: Versions, number: int, content: dict) -> None:
        original_publish(versions, number, content)
        path = Path(versions.folder)
        failed_tables = failed_tables_by_folder.get(str(path.parent))
        if (
            failed_tables is not None
            and path.name not in failed_tables
            and not path.name.startswith(("dim_", "stg_"))
        ):
            failed_tables.add(path.name)
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Versions, "publish", publish_then_fail)
        yield failed_tables_by_folder


def test_inspection_is_deferred_until_production_batch_closes(
    spark, warehouse, tmp_path
):
    open_batch = (1, 1, 1, 10, None, parse_ts("08:00"), None)
    plant = write_raw_tables(
        tmp_path,
        production_order=[(1, 1, 10, parse_ts("08:00"), parse_ts("09:00"))],
        production_batch=[open_batch],
        qc_record=[(7, 1, 5, 4, 1, parse_ts("08:10"))],
    )
    assert records.stream_quality_facts(spark, plant, warehouse.folder).isEmpty()
    append_raw_files(
        tmp_path,
        {"production_batch": [(*open_batch[:6], parse_ts("08:30")), open_batch]},
    )
    assert values(
        records.stream_quality_facts(spark, plant, warehouse.folder), "qc_id"
    ) == [7]


def test_sensor_preview_deduplicates_and_drops_readings_behind_watermark(
    spark, warehouse, tmp_path
):
    def make_readings(*times: str) -> list[tuple]:
        return [
            make_reading("A-1", "current_a", parse_ts(f"2024-03-10 {time}"), 1.0)
            for time in times
        ]

    plant = write_raw_tables(
        tmp_path, sensor_reading=make_readings("01:00", "02:31", "02:31", "02:50")
    )
    preview.stream_sensor_preview(spark, plant, warehouse.folder)
    append_raw_files(
        tmp_path, {"sensor_reading": make_readings("01:01", "02:31", "02:32")}
    )
    assert values(
        preview.stream_sensor_preview(spark, plant, warehouse.folder),
        "window_start",
        "sample_count",
    ) == [
        (parse_ts("2024-03-10 01:00"), 1),
        (parse_ts("2024-03-10 02:30"), 2),
        (parse_ts("2024-03-10 02:45"), 1),
    ]
