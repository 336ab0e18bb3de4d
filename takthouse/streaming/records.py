"""Maintain fact tables and OEE from streams of batches, inspections and downtime events.

Each job reads its streams in a single query, so they share a checkpoint. Each micro-batch uses the same extractors and
loader as a batch run, with the production batches seen so far replacing the source batch table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from takthouse.operators.pruning import build_id_range_filter
from takthouse.operators.skew import semi_join_skewed
from takthouse.plans import extracts
from takthouse.reports.oee import GRAIN, compute_oee_by_group
from takthouse.session import materialize, run_concurrently
from takthouse.sources.schemas import BATCH_CHANGES
from takthouse.sources.source import Source, open_source
from takthouse.streaming.runner import CATCH_UP, Pace, read_stream, run_stream
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.loader import FactLoader, prepare_dimensions
from takthouse.warehouse.staging import RECORD_SYSTEM
from takthouse.warehouse.store import Warehouse, add_lineage_columns
from takthouse.warehouse.table import Change, Table, id_partition

OUTPUT_COLUMNS = ("qty_planned", "qty_out", "duration_min", "yield_rate")
PLAN_COLUMNS = (
    "batch_planned_start",
    "batch_planned_end",
    "planned_min",
    "slippage_min",
)


def stream_production_facts(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the production fact table and return its plan columns. A new batch replans the rest of its order."""
    warehouse = Warehouse(spark, warehouse_folder)
    _FactStream(warehouse, source_folder, "production_facts", ["production"]).run(pace)
    return warehouse.star().production.select(
        "batch_id", "order_id", *GRAIN, *PLAN_COLUMNS
    )


def stream_batch_corrections(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Apply the batch change feed to the production fact table and return it with each row's `change_id`.

    The batch version with the highest `change_id` takes precedence, regardless of arrival order. Reopened or rejected
    batches are removed from the fact table, and every change replans the batch's current and previous orders.
    """
    warehouse = Warehouse(spark, warehouse_folder)

    def process_micro_batch(micro_batch: DataFrame, token: str) -> None:
        _apply_corrections(
            warehouse, open_source(spark, source_folder), micro_batch, token
        )

    prepare_dimensions(warehouse, open_source(spark, source_folder), ["production"])
    run_stream(
        read_stream(spark, source_folder, BATCH_CHANGES, pace),
        process_micro_batch,
        warehouse,
        "batch_corrections",
        pace,
    )
    versions = warehouse[layout.CURRENT_BATCHES].read().select("batch_id", "change_id")
    return versions.join(warehouse.star().production, "batch_id").select(
        "batch_id",
        "change_id",
        "order_id",
        *GRAIN,
        "model_id",
        *OUTPUT_COLUMNS,
        *PLAN_COLUMNS,
    )


def stream_quality_facts(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return the quality fact table. Inspections are buffered, with no timeout, until their batch arrives."""
    warehouse = Warehouse(spark, warehouse_folder)
    _FactStream(warehouse, source_folder, "quality_facts", ["quality"]).run(pace)
    return warehouse.star().quality.select(
        "qc_id",
        "batch_id",
        *GRAIN,
        "model_id",
        "qty_inspected",
        "qty_failed",
        "defect_rate_pct",
    )


def stream_oee_daily(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return OEE per day, line and shift.

    This job also maintains the three underlying fact tables, so on a given warehouse it replaces
    `stream_production_facts` and `stream_quality_facts`.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    _OeeStream(
        warehouse, source_folder, "oee", ["production", "quality", "downtime"]
    ).run(pace)
    return warehouse[layout.LIVE_OEE].read()


@dataclass(frozen=True)
class _FactStream:
    """A named streaming query that maintains the given `facts`. Production batches are always streamed."""

    warehouse: Warehouse
    source_folder: str
    name: str
    facts: Sequence[str]

    @property
    def tables(self) -> list[str]:
        return sorted(
            {
                "production_batch",
                *(extracts.SOURCE_TABLE_BY_FACT[fact] for fact in self.facts),
            }
        )

    def run(self, pace: Pace) -> None:
        spark = self.warehouse.spark
        prepare_dimensions(
            self.warehouse, open_source(spark, self.source_folder), self.facts
        )
        # Pack each table into its own struct column, which is null for rows from the other tables.
        streams = (
            read_stream(spark, self.source_folder, t, pace).select(struct("*").alias(t))
            for t in self.tables
        )
        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        run_stream(combined_stream, self.apply, self.warehouse, self.name, pace)

    def apply(self, micro_batch: DataFrame, token: str) -> dict[str, Change]:
        """Load one micro-batch."""
        micro_batch = materialize(micro_batch, "arrivals")
        rows_by_table = {
            table: micro_batch.filter(isnotnull(table)).select(f"{table}.*")
            for table in self.tables
        }
        all_batches, affected_batches = self._remember(
            rows_by_table["production_batch"], token
        )
        static_source = open_source(self.warehouse.spark, self.source_folder)
        incremental_source = static_source.replacing(
            **rows_by_table | {"production_batch": affected_batches}
        )

        def extract_fact(fact: str) -> DataFrame:
            accepted, rejected = extracts.EXTRACTOR_BY_FACT[fact](incremental_source)
            if rejected is not None:
                quarantine.record(self.warehouse, fact, rejected, token)
            return add_lineage_columns(accepted, run_id=token, src_system=RECORD_SYSTEM)

        extracted = run_concurrently(
            self.warehouse.spark, (partial(extract_fact, fact) for fact in self.facts)
        )
        loader = FactLoader(
            self.warehouse, static_source.replacing(production_batch=all_batches)
        )
        return loader.load(dict(zip(self.facts, extracted)), token)

    def _remember(self, incoming: DataFrame, token: str) -> tuple[DataFrame, DataFrame]:
        """Upsert incoming batches, then return all batches seen so far and the batches of the affected orders.

        A batch may be sent while open and again once closed. The closed row takes precedence in either arrival order.
        """
        state_table = self.warehouse[layout.BATCHES_SEEN[self.name]]
        is_initial_load = state_table.is_empty()
        versions = incoming
        if not is_initial_load:
            versions = incoming.unionByName(
                semi_join_skewed(
                    state_table.read().drop("id_range"), incoming, ["batch_id"]
                )
            )
        state = struct(
            "end_time", "start_time", "qty_out", "qty_planned", "order_id", "line_id"
        )
        latest_states = versions.groupBy("batch_id").agg(F.max(state).alias("state"))
        id_range = id_partition(col("batch_id")).alias("id_range")
        state_table.upsert(
            latest_states.select(id_range, "batch_id", "state.*"), token=token
        )
        all_batches = state_table.read()
        return all_batches, (
            all_batches
            if is_initial_load
            else semi_join_skewed(all_batches, incoming, ["order_id"])
        )


class _OeeStream(_FactStream):
    def apply(self, micro_batch: DataFrame, token: str) -> dict[str, Change]:
        """Load one micro-batch and recompute OEE for the groups where fact rows were added or removed."""
        changes = super().apply(micro_batch, token)
        tables = {fact: self.warehouse[layout.FACTS[fact]] for fact in self.facts}
        changed_keys = (
            _get_changed_rows(tables[fact], change).select(*GRAIN)
            for fact, change in changes.items()
        )
        affected_groups = materialize(
            reduce(DataFrame.union, changed_keys).distinct(), "touched-groups"
        )
        affected_days = {
            day for change in changes.values() for day in change.partitions
        }
        pruned_facts = (
            table.read(lambda day: day in affected_days) for table in tables.values()
        )
        oee = compute_oee_by_group(
            *(df.join(affected_groups, list(GRAIN), "left_semi") for df in pruned_facts)
        )
        self.warehouse[layout.LIVE_OEE].upsert(oee, replacing=affected_groups)
        return changes


def _get_changed_rows(table: Table, change: Change) -> DataFrame:
    days = change.partitions
    deleted_rows = table.rows_before(change).join(
        table.read(lambda day: day in days), table.spec.serial, "left_anti"
    )
    return table.rows_of(change).unionByName(deleted_rows)


def _apply_corrections(
    warehouse: Warehouse, source: Source, incoming: DataFrame, token: str
) -> None:
    incoming = materialize(incoming, "batch-changes")
    batch_table = warehouse[layout.CURRENT_BATCHES]
    existing = (
        batch_table.read_near(incoming)
        .join(incoming, "batch_id", "left_semi")
        .select(*incoming.columns)
    )
    latest = (
        incoming.union(existing)
        .groupBy("batch_id")
        .agg(F.max(struct(*incoming.columns)).alias("version"))
    )
    id_range = id_partition(col("batch_id")).alias("id_range")
    change = batch_table.upsert(latest.select(id_range, "version.*"), token=token)

    # If a batch moved between orders, recompute its previous order too. `change` identifies that order even on replay.
    previous_rows = batch_table.rows_before(change).join(
        batch_table.rows_of(change), "batch_id", "left_semi"
    )
    changed_rows = batch_table.rows_of(change).unionByName(previous_rows)
    restated = materialize(
        semi_join_skewed(batch_table.read(), changed_rows, ["order_id"]),
        "restated-batches",
    )
    orders = source["production_order"].filter(
        build_id_range_filter(restated, "order_id")
    )
    accepted, rejected = extracts.batches(
        source.replacing(production_batch=restated, production_order=orders)
    )
    staged = add_lineage_columns(accepted, run_id=token, src_system=RECORD_SYSTEM)
    FactLoader(warehouse, source, restated=restated).load({"production": staged}, token)
    quarantine.record(warehouse, "production", rejected, token)
