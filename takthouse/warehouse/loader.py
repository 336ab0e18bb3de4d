"""Upsert rows into the five fact tables. Shared by the batch and streaming jobs."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from takthouse.errors import InvalidArgumentError, WarehouseError
from takthouse.functions.schemas import conform_to_schema, create_empty_df
from takthouse.operators.pruning import build_id_range_filter
from takthouse.operators.screening import ValidatedRows
from takthouse.plans import extracts, facts, readings
from takthouse.session import materialize, iter_concurrent_results, run_concurrently
from takthouse.sources.source import Source
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.dimensions import insert_missing_machines, sync_dimensions
from takthouse.warehouse.setup import add_out_of_range_dates, seed_defect_types
from takthouse.warehouse.store import Warehouse, add_lineage_columns
from takthouse.warehouse.table import Change, Commit

# The source master table for each dimension that the facts look up.
MASTER_TABLES = {
    layout.DIM_LINE.name: "production_line",
    layout.DIM_BATTERY_MODEL.name: "battery_model",
    layout.DIM_MACHINE.name: "machine",
    layout.DIM_DEFECT_TYPE.name: "defect_type",
}

# The dimensions that must have been synced before a fact is loaded.
REQUIRED_DIMENSIONS = {
    "production": (layout.DIM_LINE, layout.DIM_BATTERY_MODEL),
    "quality": (layout.DIM_LINE, layout.DIM_BATTERY_MODEL),
    "defect": (layout.DIM_LINE, layout.DIM_BATTERY_MODEL, layout.DIM_DEFECT_TYPE),
    "downtime": (layout.DIM_LINE, layout.DIM_MACHINE),
    "sensor": (layout.DIM_LINE, layout.DIM_MACHINE),
}


class Scope(Enum):
    """The batches visible to a load's lookups.

    HISTORY covers all batches. INTERVAL covers only those that ended in the same 15-minute interval, emulating a load
    limited to one interval's staging data. It yields planned batch times that are too early and drops inspections,
    and exists for reconciliation with figures computed that way.
    """

    HISTORY = "history"
    INTERVAL = "interval"


def prepare_dimensions(
    warehouse: Warehouse, source: Source, names: Sequence[str]
) -> None:
    """Sync only the dimensions required by the named facts."""
    master_tables = {
        MASTER_TABLES[spec.name] for fact in names for spec in REQUIRED_DIMENSIONS[fact]
    }
    jobs = [
        partial(
            sync_dimensions,
            warehouse,
            source,
            tables=sorted(master_tables - {"defect_type"}),
        )
    ]
    if "defect_type" in master_tables:
        jobs.append(partial(seed_defect_types, warehouse, source))
    run_concurrently(warehouse.spark, jobs)


def require_dimensions(warehouse: Warehouse, fact: str) -> None:
    """Raise if any dimension required by the fact has not been synced."""
    if unsynced := [
        spec.name
        for spec in REQUIRED_DIMENSIONS[fact]
        if warehouse.last_done(spec.name) is None
    ]:
        raise WarehouseError(
            f"Sync {', '.join(unsynced)} before loading the {fact} fact."
        )


@dataclass(frozen=True)
class FactLoader:
    """Upserts fact rows by business key, so loads are idempotent and time ranges may overlap.

    Rejected rows are quarantined. With `strict`, a missing dimension member or required value fails the load instead
    and leaves the fact unchanged. `source` is used for batch and machine lookups. If `restated` is given, the existing
    production rows of all its batches are deleted, including those of batches that are no longer staged.
    """

    warehouse: Warehouse
    source: Source
    scope: Scope = Scope.HISTORY
    strict: bool = False
    restated: DataFrame | None = None

    def load_staged(
        self, names: Sequence[str] = tuple(layout.FACTS), resume: bool = False
    ) -> dict[str, Change]:
        """Load facts from their staging tables. On restart, `resume` skips staging versions already loaded."""
        if unknown_facts := set(names) - set(layout.FACTS):
            raise InvalidArgumentError(
                f"There is no fact named {', '.join(sorted(unknown_facts))}."
            )
        to_load, versions, changes = {}, {}, {}
        for fact in names:
            staging = self.warehouse[layout.STAGING_BY_FACT[fact]]
            versions[fact] = staging.version
            if not resume or self.warehouse.last_done(f"load_{fact}") != versions[fact]:
                to_load[fact] = staging.read()
            elif (
                fact in layout.HELD and not self.warehouse[layout.HELD[fact]].is_empty()
            ):
                # No new rows are staged, but a pending row's batch may have closed.
                to_load[fact] = create_empty_df(
                    self.warehouse.spark, staging.spec.columns
                )
        for fact, change in self._load_in_order(to_load):
            self.warehouse.mark_done(f"load_{fact}", versions[fact])
            changes[fact] = change
        return changes

    def load(
        self, dfs_by_fact: Mapping[str, DataFrame], token: str | None = None
    ) -> dict[str, Change]:
        """Load each named fact from a DataFrame that has the columns of its staging table."""
        staged_dfs = {
            fact: conform_to_schema(
                dfs_by_fact[fact], layout.STAGING_BY_FACT[fact].columns
            )
            for fact in dfs_by_fact
        }
        return dict(self._load_in_order(staged_dfs, token))

    def _load_in_order(
        self, staged_dfs: Mapping[str, DataFrame], token: str | None = None
    ) -> Iterator[tuple[str, Change]]:
        """Compute the facts concurrently, but commit them sequentially.

        On failure, earlier facts stay committed and the rest are left unchanged.
        """
        draft_jobs = (
            partial(self._draft, fact, df, token) for fact, df in staged_dfs.items()
        )
        for (commit_fact, *other_commits), fact in zip(
            iter_concurrent_results(self.warehouse.spark, draft_jobs), staged_dfs
        ):
            # Commit the fact first, so a row leaves the pending table only after it is stored.
            change = commit_fact()
            for commit in other_commits:
                commit()
            add_out_of_range_dates(self.warehouse, change.partitions)
            yield fact, change

    def _draft(
        self, fact: str, staged_df: DataFrame, token: str | None
    ) -> list[Commit]:
        """Write uncommitted changes to the fact, quarantine and pending tables; return the commits in that order."""
        require_dimensions(self.warehouse, fact)
        table = self.warehouse[layout.FACTS[fact]]
        if fact == "sensor":
            return [
                table.draft_upsert(
                    add_lineage_columns(self._sensor_rows(staged_df)), token=token
                )
            ]

        if fact in layout.HELD:
            validated = self._screen_with_held(fact, staged_df)
            processed_df = validated.rows
            pending_df = processed_df.filter(
                isnull("end_time") & lit(self.scope is Scope.HISTORY)
            )
            pending_table_jobs = [
                partial(
                    self.warehouse[layout.HELD[fact]].draft_upsert,
                    pending_df,
                    processed_df,
                )
            ]
        else:
            validated = self._screen(fact, staged_df, self.source)
            pending_table_jobs = []
            processed_df = (
                self.restated
                if fact == "production" and self.restated is not None
                else staged_df
            )
        if self.strict:
            quarantine.fail_on_fatal_reasons(fact, validated.refused)
        # Delete the existing fact rows for every processed key, even if its new rows are rejected.
        fact_job = partial(
            table.draft_upsert,
            add_lineage_columns(validated.accepted),
            processed_df,
            token,
        )
        quarantine_job = partial(
            quarantine.draft_verdicts,
            self.warehouse,
            fact,
            validated.refused,
            processed_df,
        )
        return run_concurrently(
            self.warehouse.spark, [fact_job, quarantine_job, *pending_table_jobs]
        )

    def _screen(self, fact: str, df: DataFrame, source: Source) -> ValidatedRows:
        if self.scope is Scope.INTERVAL and fact == "production":
            df = extracts.with_interval_prior_quantity(df, "order_prior_qty")
        validated = facts.build_record_fact(fact, df, source, self.warehouse.star())
        if self.scope is Scope.INTERVAL and fact in layout.HELD:
            return replace(
                validated,
                faults=validated.faults
                | {"OTHER_INTERVAL": ~facts.inspected_in_batch_interval()},
            )
        return validated

    def _screen_with_held(self, fact: str, staged_df: DataFrame) -> ValidatedRows:
        """Validate staged inspections or findings, plus pending ones whose batch is now closed in the source.

        Later extracts do not redeliver an inspection, so one that arrives early must stay pending until its batch
        closes. The batch lookup is a large join, so it is materialized once for the three tables that it feeds.
        """
        df = staged_df
        source = self.source
        pending_table = self.warehouse[layout.HELD[fact]]
        if not pending_table.is_empty():
            closed_batches_df = source["production_batch"].filter(
                isnotnull("end_time")
                & build_id_range_filter(pending_table.read(), "batch_id")
            )
            ready_df = pending_table.read().join(
                closed_batches_df, "batch_id", "left_semi"
            )
            df = materialize(
                staged_df.unionByName(ready_df.join(staged_df, "qc_id", "left_anti")),
                f"due-{fact}",
            )
        is_first_load = not pending_table.version
        if not is_first_load:
            source = facts.prune_source_to_batches(df, source)
        validated = self._screen(fact, df, source)
        return replace(validated, rows=materialize(validated.rows, fact))

    def _sensor_rows(self, staged_df: DataFrame) -> DataFrame:
        reporting_machines_df = self.source["machine"].join(
            staged_df.select("machine_code").distinct(), "machine_code", "left_semi"
        )
        insert_missing_machines(self.warehouse, reporting_machines_df)
        return facts.build_sensor_fact(
            readings.validate_series_names(staged_df, self.source).accepted,
            self.warehouse.star(),
        )
