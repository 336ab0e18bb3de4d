"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder, and the next version's manifest lists the folders that make up the table. A
job that fails midway leaves only unreferenced files. An upsert rewrites only the folders that contain a matching key,
and skips writes whose ID range does not overlap its own. Each table supports one writer at a time.

    <table>/data/write_id=<id>/[<partition>=<value>/]*.parquet
    <table>/_versions/<number>.json
"""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from takthouse.functions.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from takthouse.operators.pruning import id_ranges, in_ranges
from takthouse.versions import Versions


@dataclass(frozen=True)
class TableSpec:
    """A table definition: `key` is the upsert key, `partition` an integer column, and `serial` the surrogate key.

    Rows without a surrogate key are assigned one greater than all previous keys, possibly with gaps. Rows are shuffled
    by partition before writing, unless `clustered` indicates that they are already grouped enough to yield large files.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition: str | None = None
    serial: str | None = None
    clustered: bool = False


@dataclass(frozen=True)
class Change:
    """The result of a write: the folders added, the number of new rows, and the folders replaced.

    `extent` holds the minimum and maximum ID of the new rows, if the first key column is an ID.
    """

    folders: Sequence[str] = ()
    row_count: int = 0
    last_serial: int = 0
    replaced: Sequence[str] = ()
    extent: Sequence[int] = ()

    @property
    def partitions(self) -> set[int]:
        """The partitions in which rows were added or removed."""
        return {
            _parse_partition_value(folder) for folder in (*self.folders, *self.replaced)
        }


# A callback that commits a change whose files have already been written.
Commit = Callable[[], Change]


@dataclass(frozen=True)
class _Version:
    number: int
    columns: Columns
    folders: Sequence[str] = ()
    last_serial: int = 0
    token: str | None = None
    token_change: dict | None = None
    extents: Mapping[str, Sequence[int]] = field(default_factory=dict)


class Table:
    """A versioned table. A write that repeats the latest idempotency `token` is skipped and returns the saved result."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._data = f"{root}/{spec.name}/data"
        self._versions = Versions(spark, f"{root}/{spec.name}")
        self._key = list(spec.key)
        self._partitioning = [spec.partition] if spec.partition else []
        supports_id_pruning = (
            spec.partition
            and spec.key
            and spec.columns.get(spec.key[0]) in ("int", "bigint")
        )
        self._id = spec.key[0] if supports_id_pruning else None

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table does not exist."""
        return self._current().number

    @property
    def last_serial(self) -> int:
        return self._current().last_serial

    def is_empty(self) -> bool:
        return not self._current().folders

    def stored_columns(self) -> Columns | None:
        """Return the schema of the latest files, the initial schema of an empty table, or None for a missing table."""
        current = self._current()
        if current.folders:
            latest_df = self.spark.read.option("basePath", self._data).parquet(
                f"{self._data}/{current.folders[-1]}"
            )
            return dict(latest_df.drop("write_id").dtypes)
        return current.columns if current.number else None

    def read(self, partition_filter: Callable[[int], bool] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Partitions that fail the filter are pruned before file listing."""
        return self._read(self._current(), partition_filter)

    def snapshot(self) -> Callable[..., DataFrame]:
        """Return a `read` function pinned to the current version."""
        return partial(self._read, self._current())

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the table pruned to the ID ranges of `keys_df`. Includes all matching rows and usually few others."""
        return self._near(keys_df, self._current()).drop("write_id")

    def rows_of(self, change: Change) -> DataFrame:
        """Read the rows added by a change, as originally written."""
        return self._scan(change.folders).drop("write_id")

    def rows_before(self, change: Change) -> DataFrame:
        """Read the previous contents of the folders a change rewrote, including both deleted and retained rows."""
        return self._scan(change.replaced).drop("write_id")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._publish(self._current(), Change())

    def replace(self, rows: DataFrame, keep_if_empty: bool = False) -> Change:
        """Overwrite the table with `rows`. With `keep_if_empty`, empty input leaves it unchanged."""
        current = self._current()
        change = self._write(rows, current)
        if keep_if_empty and not change.row_count:
            return self._publish(current, change)
        return self._publish(current, replace(change, replaced=current.folders))

    def append(
        self,
        rows: DataFrame,
        token: str | None = None,
        min_partition: int | None = None,
    ) -> Change:
        """Append rows. With `min_partition`, existing rows in lower partitions are removed in the same commit."""
        current = self._current()
        if token is not None and token == current.token:
            return Change(**current.token_change)
        expired_folders = [
            folder
            for folder in current.folders
            if min_partition is not None
            and _parse_partition_value(folder) < min_partition
        ]
        return self._publish(
            current,
            replace(self._write(rows, current), replaced=expired_folders),
            token,
        )

    def insert_absent(self, rows: DataFrame) -> Change:
        """Append the rows whose key is not already in the table."""
        current = self._current()
        missing_df = rows.join(self._near(rows, current), self._key, "left_anti")
        return self._publish(current, self._write(missing_df, current))

    def upsert(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        token: str | None = None,
    ) -> Change:
        """Atomically delete by key and insert `rows`.

        The keys to delete come from `rows`, or from `replacing` if given, which allows deletes with no matching insert.
        """
        return self.draft_upsert(rows, replacing, token)()

    def draft_upsert(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        token: str | None = None,
    ) -> Commit:
        """Write the files for an upsert without committing, and return a callback that commits them."""
        current = self._current()
        if token is not None and token == current.token:
            return partial(Change, **current.token_change)
        change = self._write(rows, current)
        if not current.folders or (replacing is None and not change.row_count):
            return partial(self._publish, current, change, token)
        keys_df = (self.rows_of(change) if replacing is None else replacing).select(
            *self._key
        )
        matched_folders = self._folders_holding(keys_df, current)
        retained = (
            self._write(
                self._scan(matched_folders).join(keys_df, self._key, "left_anti"),
                current,
            )
            if matched_folders
            else Change()
        )
        return partial(
            self._publish,
            current,
            replace(change, replaced=matched_folders),
            token,
            retained,
        )

    def compact(self, max_folders: int = 1) -> Change:
        """Compact partitions that small loads have fragmented across more than `max_folders` folders."""
        current = self._current()
        folder_counts = Counter(map(_parse_partition_value, current.folders))
        folders_to_compact = [
            folder
            for folder in current.folders
            if folder_counts[_parse_partition_value(folder)] > max_folders
        ]
        if not folders_to_compact:
            return Change()
        return self._publish(
            current,
            replace(
                self._write(self._scan(folders_to_compact), current),
                replaced=folders_to_compact,
            ),
        )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version. Delete them only once no running job can be using them."""
        active_folders = set(self._current().folders)
        active_writes = {_parse_write_id(folder) for folder in active_folders}
        unused_writes = [
            write_id
            for write_id in self._matching("write_id=*")
            if write_id not in active_writes
        ]
        unused_partitions = [
            folder
            for folder in self._folders_of("*")
            if _parse_write_id(folder) in active_writes and folder not in active_folders
        ]
        return [
            f"{self._data}/{folder}" for folder in unused_writes + unused_partitions
        ]

    def _current(self) -> _Version:
        number, manifest = self._versions.latest()
        return _Version(**manifest) if number else _Version(0, dict(self.spec.columns))

    def _read(
        self, version: _Version, partition_filter: Callable[[int], bool] | None = None
    ) -> DataFrame:
        folders = [
            folder
            for folder in version.folders
            if partition_filter is None
            or partition_filter(_parse_partition_value(folder))
        ]
        return self._scan(folders).drop("write_id")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        columns = {**self.spec.columns, "write_id": "string"}
        if not folders:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self._data)
        return reader.parquet(
            *(f"{self._data}/{folder}" for folder in folders)
        ).selectExpr(*columns)

    def _write(self, rows: DataFrame, current: _Version) -> Change:
        serial_column = self.spec.serial
        write_id = uuid.uuid4().hex
        observation = Observation()
        if serial_column and serial_column not in rows.columns:
            rows = rows.withColumn(serial_column, lit(None))
        rows = conform_to_schema(rows, self.spec.columns)
        if self._partitioning and not self.spec.clustered:
            rows = rows.hint("rebalance", *self._partitioning)
        if serial_column:
            # Generate surrogate keys after the last shuffle, so a retried task cannot duplicate another task's keys.
            surrogate_key = monotonically_increasing_id() + (current.last_serial + 1)
            rows = rows.withColumn(
                serial_column, coalesce(serial_column, surrogate_key)
            )
        id_bounds = (
            [F.min(self._id).alias("lowest"), F.max(self._id).alias("highest")]
            if self._id
            else []
        )
        rows = rows.observe(
            observation,
            count("*").alias("rows"),
            F.max(serial_column or lit(0)).alias("serial"),
            *id_bounds,
        )
        if self._partitioning:
            rows = rows.sortWithinPartitions(
                *dict.fromkeys(self._partitioning + self._key)
            )
        rows.write.partitionBy(*self._partitioning).parquet(
            f"{self._data}/write_id={write_id}"
        )
        metrics = observation.get
        if not metrics["rows"]:
            return Change()
        extent = [
            metrics[bound]
            for bound in ("lowest", "highest")
            if metrics.get(bound) is not None
        ]
        return Change(
            self._folders_of(write_id),
            metrics["rows"],
            metrics["serial"],
            extent=extent,
        )

    def _folders_of(self, write_id: str) -> list[str]:
        return self._matching(
            "/".join(
                [f"write_id={write_id}", *(f"{name}=*" for name in self._partitioning)]
            )
        )

    def _matching(self, pattern: str) -> list[str]:
        return [
            path[path.rindex("write_id=") :]
            for path in self._versions.glob(f"{self._data}/{pattern}")
        ]

    def _near(self, keys_df: DataFrame, version: _Version) -> DataFrame:
        if not self._id or not version.folders:
            return self._scan(version.folders)
        key_ranges = id_ranges(keys_df, self._id)

        def may_contain_keys(folder: str) -> bool:
            is_partitioned_by_id = self._id == self.spec.partition
            extent = (
                [_parse_partition_value(folder)]
                if is_partitioned_by_id
                else version.extents.get(_parse_write_id(folder))
            )
            return not extent or any(
                min_id <= extent[-1] and extent[0] <= max_id
                for min_id, max_id in key_ranges
            )

        return self._scan(list(filter(may_contain_keys, version.folders))).filter(
            in_ranges(self._id, key_ranges)
        )

    def _folders_holding(self, keys_df: DataFrame, version: _Version) -> list[str]:
        """Return the folders that contain any of the keys. Only folder names are collected to the driver."""
        matched_df = self._near(keys_df, version).join(keys_df, self._key, "left_semi")
        folder_rows = (
            matched_df.select("write_id", *self._partitioning).distinct().collect()
        )
        return sorted(
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in folder_rows
        )

    def _publish(
        self,
        current: _Version,
        change: Change,
        token: str | None = None,
        retained: Change = Change(),
    ) -> Change:
        if change.folders or change.replaced or not current.number:
            replaced_folders = set(change.replaced)
            folders = [
                *(
                    folder
                    for folder in current.folders
                    if folder not in replaced_folders
                ),
                *retained.folders,
                *change.folders,
            ]
            new_extents = {
                _parse_write_id(write.folders[0]): write.extent
                for write in (retained, change)
                if write.extent
            }
            active_writes = set(map(_parse_write_id, folders))
            next_version = replace(
                current,
                number=current.number + 1,
                folders=folders,
                last_serial=max(current.last_serial, change.last_serial),
                extents={
                    write_id: extent
                    for write_id, extent in {**current.extents, **new_extents}.items()
                    if write_id in active_writes
                },
            )
            if token is not None:
                next_version = replace(
                    next_version, token=token, token_change=asdict(change)
                )
            self._versions.publish(next_version.number, asdict(next_version))
        return change


def id_partition(source_id: Column) -> Column:
    """Derive a partition value for rows without a date by bucketing contiguous IDs into at most 1,024 partitions."""
    return pmod(shiftright(source_id, 20), 1024).cast("int")


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2]) if "/" in folder else 0
