"""Access the tables and star schema in a warehouse folder and query them with SQL."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import cached_property, reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from takthouse.catalog import METRIC_NAMES, METRICS
from takthouse.functions.clock import timestamp_ntz_literal
from takthouse.functions.labels import selector_filter
from takthouse.functions.periods import ALL_TIME, TimeRange, period_range, utc_now
from takthouse.plans import readings
from takthouse.plans.star import DerivedStar, Star
from takthouse.session import new_scratch_path
from takthouse.sources.source import is_database_url, open_source
from takthouse.versions import Versions
from takthouse.warehouse import layout
from takthouse.warehouse.table import Table, TableSpec


class Warehouse:
    """A collection of tables, accessed as `warehouse[spec]`. Uses a new scratch folder if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder, spec)

    def star(self) -> "StoredStar":
        # Snapshot facts first for referential integrity: dimensions only grow and are written before the facts.
        return StoredStar(
            {
                spec.name: self[spec].snapshot()
                for spec in (*layout.FACTS.values(), *layout.DIMENSIONS)
            }
        )

    def mark_done(self, step: str, checkpoint: object) -> None:
        """Record that a step completed, with a checkpoint identifying what it processed."""
        progress = self._progress(step)
        progress.publish(progress.latest()[0] + 1, {"done": checkpoint})

    def last_done(self, step: str) -> object | None:
        """Return the step's latest checkpoint, or None if it has never completed."""
        return self._progress(step).latest()[1].get("done")

    def sql(
        self, statement: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Run a SQL statement against the warehouse tables, with `:name` or `?` parameter markers.

        Tables named in the statement are registered as temporary views in the session.
        """
        for spec in layout.ALL_TABLES:
            if spec.name in statement.lower():
                self[spec].read().createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=parameters)

    def rejects(self) -> DataFrame:
        """Return all quarantined production records, labeled with `fact_name`."""
        return reduce(
            DataFrame.unionByName,
            (
                self[spec].read().select(lit(fact).alias("fact_name"), "*")
                for fact, spec in layout.REJECTS.items()
            ),
        )

    def _progress(self, step: str) -> Versions:
        return Versions(self.spark, f"{self.folder}/_progress/{step}")


class StoredStar:
    """A snapshot of a warehouse's star schema. Take a new snapshot to see later loads."""

    def __init__(
        self,
        snapshots: Mapping[str, Callable[..., DataFrame]],
        date_range: TimeRange = ALL_TIME,
    ):
        self._read = snapshots
        self._dated = date_range

    def since(self, day_start: datetime | None) -> "StoredStar":
        return StoredStar(self._read, TimeRange(day_start)) if day_start else self

    @cached_property
    def line(self) -> DataFrame:
        return self._read[layout.DIM_LINE.name]()

    @cached_property
    def model(self) -> DataFrame:
        return self._read[layout.DIM_BATTERY_MODEL.name]()

    @cached_property
    def machine(self) -> DataFrame:
        return self._read[layout.DIM_MACHINE.name]()

    @cached_property
    def defect_type(self) -> DataFrame:
        return self._read[layout.DIM_DEFECT_TYPE.name]()

    @cached_property
    def production(self) -> DataFrame:
        return self._read[layout.FACT_PRODUCTION.name](self._dated.touches_day)

    @cached_property
    def quality(self) -> DataFrame:
        return self._read[layout.FACT_QUALITY.name](self._dated.touches_day)

    @cached_property
    def defect(self) -> DataFrame:
        return self._read[layout.FACT_DEFECT.name](self._dated.touches_day)

    @cached_property
    def downtime(self) -> DataFrame:
        return self._read[layout.FACT_DOWNTIME.name](self._dated.touches_day)

    @property
    def batch_models(self) -> DataFrame:
        return self.production

    @property
    def runs(self) -> DataFrame:
        return self.production

    @property
    def inspections(self) -> DataFrame:
        return self.quality

    def sensor_windows(
        self,
        metrics: Sequence[str] = METRIC_NAMES,
        during: TimeRange = ALL_TIME,
        machine_code: str | None = None,
    ) -> DataFrame:
        during = during.in_whole_intervals()
        metric_filter = col("metric_id").isin(
            [metric.metric_id for metric in METRICS if metric.metric_name in metrics]
        )
        windows_df = self._read[layout.FACT_SENSOR.name](during.touches_day)
        machines_df = self.machine.filter(
            selector_filter(col("machine_code"), machine_code)
        )
        return readings.add_series_attributes(
            windows_df.filter(metric_filter & during.holds(col("window_start"))),
            machines_df,
        )


def is_warehouse(spark: SparkSession, data: str | Star) -> bool:
    """Return whether `data` is the path of a warehouse folder."""
    is_folder = isinstance(data, str | PathLike) and not is_database_url(data)
    return is_folder and bool(Warehouse(spark, data)[layout.DIM_LINE].version)


def open_star(
    spark: SparkSession,
    data: str | Star,
    period: str | None = None,
    as_of: date | None = None,
) -> Star:
    """Return a star schema from a warehouse folder, raw tables or an existing `Star`, optionally filtered by period."""
    if isinstance(data, str | PathLike):
        data = (
            Warehouse(spark, data).star()
            if is_warehouse(spark, data)
            else DerivedStar(open_source(spark, data))
        )
    return data.since(period_range(period, as_of).start)


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def add_lineage_columns(df: DataFrame, **lineage: str) -> DataFrame:
    """Add the `loaded_at` timestamp and literal columns such as `run_id` and `src_system`."""
    return df.withColumns(
        {
            "loaded_at": timestamp_ntz_literal(utc_now()),
            **{name: lit(value) for name, value in lineage.items()},
        }
    )
