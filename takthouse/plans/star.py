"""The star schema interface used by reports, and an implementation derived directly from the raw tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from takthouse.catalog import METRIC_NAMES
from takthouse.functions.labels import selector_filter
from takthouse.functions.periods import ALL_TIME, TimeRange
from takthouse.plans import dimensions, extracts, facts, readings
from takthouse.sources.source import Source


class Star(facts.Dimensions, Protocol):
    """Fact and dimension tables, either stored in a warehouse or derived on read."""

    production: DataFrame
    quality: DataFrame
    defect: DataFrame
    downtime: DataFrame

    def since(self, start_of_day: datetime | None) -> "Star":
        """Return this star with only the production records from `start_of_day` onward. Earlier ones are not read."""

    @property
    def batch_models(self) -> DataFrame:
        """The `batch_id` and `model_id` of the batches in `production`, without computing their planned schedule."""

    @property
    def runs(self) -> DataFrame:
        """Line, start and end of at least the batches in `production`, read from the cheapest available table."""

    @property
    def inspections(self) -> DataFrame:
        """Quantities and defect rate of at least those inspections whose batch is in `production`."""

    def sensor_windows(
        self,
        metrics: Sequence[str] = METRIC_NAMES,
        time_range: TimeRange = ALL_TIME,
        machine_code: str | None = None,
    ) -> DataFrame:
        """Return the 15-minute sensor facts that overlap `time_range`, with machine code, line id and metric name."""


class DerivedStar:
    """The facts that a full load would store, as lazy DataFrames. Source ids are used as the surrogate keys."""

    def __init__(self, source: Source, time_range: TimeRange = ALL_TIME):
        self.source = source
        self._dated = time_range

    def since(self, start_of_day: datetime | None) -> "DerivedStar":
        return (
            DerivedStar(self.source, TimeRange(start_of_day)) if start_of_day else self
        )

    @cached_property
    def line(self) -> DataFrame:
        return dimensions.build_line_dimension(
            self.source["production_line"]
        ).withColumn("line_key", col("line_id"))

    @cached_property
    def model(self) -> DataFrame:
        return dimensions.build_model_dimension(
            self.source["battery_model"]
        ).withColumn("model_key", col("model_id"))

    @cached_property
    def machine(self) -> DataFrame:
        return self.source["machine"].withColumn("machine_key", col("machine_id"))

    @cached_property
    def defect_type(self) -> DataFrame:
        return dimensions.build_defect_type_dimension(
            self.source["defect_type"]
        ).withColumn("defect_id", col("defect_code"))

    @cached_property
    def production(self) -> DataFrame:
        return self._fact("production")

    @cached_property
    def quality(self) -> DataFrame:
        return self._fact("quality")

    @cached_property
    def defect(self) -> DataFrame:
        return self._fact("defect")

    @cached_property
    def downtime(self) -> DataFrame:
        # Stops are extracted by end time but dated by start time.
        stops_df = extracts.stops(self.source).accepted.filter(
            self._dated.holds(col("start_ts"))
        )
        return facts.downtime(stops_df, self).accepted

    @cached_property
    def batch_models(self) -> DataFrame:
        batches_df = self.source["production_batch"].filter(
            self._dated.holds(col("end_time"))
        )
        return facts.validate_closed_batches(
            batches_df.join(self.source["production_order"], "order_id"), self
        ).accepted

    @property
    def runs(self) -> DataFrame:
        return self.source["production_batch"]

    @cached_property
    def inspections(self) -> DataFrame:
        return extracts.inspections(self.source).accepted.withColumn(
            "defect_rate_pct", facts.defect_rate_pct()
        )

    def sensor_windows(
        self,
        metrics: Sequence[str] = METRIC_NAMES,
        time_range: TimeRange = ALL_TIME,
        machine_code: str | None = None,
    ) -> DataFrame:
        registered_df = readings.registered_readings(
            self.source, metrics, time_range.in_whole_intervals()
        )
        windows_df = readings.aggregate_windows(
            registered_df.filter(selector_filter(col("machine_code"), machine_code))
        )
        return readings.add_series_attributes(windows_df, self.source["machine"])

    def _fact(self, fact_name: str) -> DataFrame:
        extracted_df = extracts.EXTRACTOR_BY_FACT[fact_name](
            self.source, self._dated
        ).accepted
        source = self.source
        if self._dated.is_bounded and fact_name != "production":
            source = self._inspected_source
        return facts.build_record_fact(fact_name, extracted_df, source, self).accepted

    @cached_property
    def _inspected_source(self) -> Source:
        return facts.prune_source_to_batches(
            extracts.inspections(self.source, self._dated).accepted, self.source
        )
