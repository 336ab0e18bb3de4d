"""Tests that table writes are atomic and rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from takthouse.errors import ConcurrentWriteError
from takthouse.functions.schemas import create_literal_df
from takthouse.versions import Versions
from takthouse.warehouse.table import Table, TableSpec
from tests.comparison import values

INPUT_COLUMNS = {"id": "bigint", "day": "int", "text": "string"}
SPEC = TableSpec(
    "notes",
    {"serial": "bigint", **INPUT_COLUMNS},
    key=("id",),
    partition="day",
    serial="serial",
)
INITIAL_ROWS = [(1, 10, "a"), (2, 10, "b"), (3, 11, "c")]


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(
        spark, (dict(zip(INPUT_COLUMNS, record)) for record in records), INPUT_COLUMNS
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    seeded_table = Table(spark, str(tmp_path / "with blank"), SPEC)
    seeded_table.upsert(rows(*INITIAL_ROWS))
    return seeded_table


def read_rows(table: Table) -> list[tuple]:
    return values(table.read(), *INPUT_COLUMNS)


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path), SPEC)
    assert (
        missing_table.version,
        missing_table.stored_columns(),
        read_rows(missing_table),
    ) == (0, None, [])
    assert dict(missing_table.read().dtypes) == SPEC.columns


def test_upsert_across_partitions_rewrites_only_affected_partitions(table, rows):
    serials_before = dict(values(table.read(), "id", "serial"))
    change = table.upsert(rows((1, 12, "moved")))
    assert read_rows(table) == [(1, 12, "moved"), *INITIAL_ROWS[1:]]
    assert change.partitions == {10, 12}
    serials_after = dict(values(table.read(), "id", "serial"))
    assert (serials_after[2], serials_after[3]) == (
        serials_before[2],
        serials_before[3],
    )
    assert serials_after[1] > max(serials_before.values())


def test_upsert_of_new_keys_rewrites_no_files(table, rows):
    assert not table.upsert(rows((4, 10, "d"))).replaced


def test_key_lookup_skips_files_outside_key_range(table, rows):
    table.upsert(rows((5 << 20, 10, "later")))
    table.upsert(rows((1, 12, "moved")))
    assert not table.read_near(rows((4,), (9 << 20,))).inputFiles()
    for lookup_id in (1, 5 << 20):
        assert values(table.read_near(rows((lookup_id,))), "id") == [lookup_id]
    assert len(table.read_near(rows((5 << 20,))).inputFiles()) == 1


def test_finds_latest_version_after_each_publish(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    for version in range(1, 35):
        versions.publish(version, {"number": version})
        assert versions.latest() == (version, {"number": version})


def test_upsert_deletes_keys_without_replacement_rows(table, rows):
    table.upsert(rows(), replacing=rows((3,), (9,)))
    assert read_rows(table) == INITIAL_ROWS[:2]


def test_replace_with_empty_input_truncates_unless_keep_if_empty(table, rows):
    table.replace(rows(), keep_if_empty=True)
    assert read_rows(table) == INITIAL_ROWS
    table.replace(rows())
    assert table.is_empty()


def test_failed_write_leaves_table_unchanged(table, rows):
    bad_df = rows((1, 10, "new"), (2, 11, "new")).withColumn(
        "text", when(col("id") == 2, raise_error("boom"))
    )
    with pytest.raises(SparkRuntimeException, match="boom"):
        table.upsert(bad_df)
    assert read_rows(table) == INITIAL_ROWS


def test_draft_upsert_is_visible_only_to_snapshots_taken_after_commit(table, rows):
    snapshot_df = table.read()
    commit = table.draft_upsert(rows((1, 10, "new")))
    assert read_rows(table) == INITIAL_ROWS
    commit()
    assert read_rows(table)[0] == (1, 10, "new")
    assert values(snapshot_df, *INPUT_COLUMNS) == INITIAL_ROWS


def test_stale_commit_raises_concurrent_write_error(table, rows):
    stale_commit = table.draft_upsert(rows((1, 10, "slow")))
    table.upsert(rows((1, 10, "fast")))
    with pytest.raises(ConcurrentWriteError):
        stale_commit()
    assert read_rows(table)[0] == (1, 10, "fast")


def test_concurrent_publish_of_same_version_rejects_second_writer(
    spark, tmp_path, monkeypatch
):
    fast_writer, slow_writer = (
        Versions(spark, str(tmp_path / "a table")) for _ in range(2)
    )
    monkeypatch.setattr(slow_writer, "_is_absent", lambda number: True)
    fast_writer.publish(1, {"by": "fast"})
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(1, {"by": "slow"})
    assert fast_writer.latest() == (1, {"by": "fast"})


def test_append_with_same_token_is_idempotent(table, rows):
    first, retry = (table.append(rows((4, 12, "d")), token="batch-1") for _ in range(2))
    assert read_rows(table) == [*INITIAL_ROWS, (4, 12, "d")]
    assert (
        (retry.row_count, retry.partitions)
        == (first.row_count, first.partitions)
        == (1, {12})
    )


def test_read_prunes_partitions(table):
    partition_df = table.read(lambda day: day == 11)
    assert values(partition_df, "id") == [3]
    assert len(partition_df.inputFiles()) == 1


def test_compaction_preserves_rows_surrogate_keys_and_old_folders(table, rows):
    table.append(rows((4, 10, "d")))
    rows_before = values(table.read(), *SPEC.columns)
    assert table.compact().partitions == {10}
    assert values(table.read(), *SPEC.columns) == rows_before
    assert len(table.read().inputFiles()) == 2
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_stored_schema_matches_spec(table):
    assert table.stored_columns() == SPEC.columns
