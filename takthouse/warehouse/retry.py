"""Reprocess quarantined production records once late-arriving master data is available."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from takthouse.operators.skew import semi_join_skewed
from takthouse.plans import extracts, facts
from takthouse.session import materialize, run_concurrently
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout, quarantine
from takthouse.warehouse.loader import require_dimensions
from takthouse.warehouse.loads import control_totals
from takthouse.warehouse.setup import add_out_of_range_dates
from takthouse.warehouse.store import Warehouse, new_run_id, add_lineage_columns
from takthouse.warehouse.table import Change


def retry_quarantine(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    run_id: str | None = None,
) -> DataFrame:
    """Revalidate quarantined rows, e.g. after the nightly sync, load the valid ones and return their control totals.

    The rest stay in quarantine with their current rejection reason. Existing fact rows are never modified, and an
    interrupted retry is safe to rerun.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    retry = partial(_retry_fact, warehouse, source, run_id or new_run_id())
    changes = run_concurrently(
        spark, (partial(retry, fact) for fact in layout.RECORD_FACTS)
    )
    add_out_of_range_dates(
        warehouse, {date_id for change in changes for date_id in change.partitions}
    )
    fact_changes = zip(layout.RECORD_FACTS, changes)
    return control_totals(
        {
            fact: warehouse[layout.FACTS[fact]].rows_of(change)
            for fact, change in fact_changes
        }
    )


def _retry_fact(warehouse: Warehouse, source: Source, run_id: str, fact: str) -> Change:
    fact_table = warehouse[layout.FACTS[fact]]
    quarantine_table = warehouse[layout.REJECTS[fact]]
    if quarantine_table.is_empty():
        return Change()
    require_dimensions(warehouse, fact)
    join_keys = list(fact_table.spec.key)
    source_table_name = extracts.SOURCE_TABLE_BY_FACT[fact]
    records_df = materialize(
        semi_join_skewed(
            source[source_table_name],
            quarantine_table.read().select("src_id").toDF(*join_keys),
            join_keys,
        ),
        "retried",
    )

    extracted = extracts.EXTRACTOR_BY_FACT[fact](
        _filter_source_for_records(fact, records_df, source)
    )
    retry_df = materialize(
        extracted.accepted.join(records_df, join_keys, "left_semi"), "retried-extract"
    )
    lookup_source = (
        facts.prune_source_to_batches(retry_df, source)
        if fact in layout.HELD
        else source
    )
    validated = facts.build_record_fact(fact, retry_df, lookup_source, warehouse.star())
    rejected_df = validated.refused
    if extracted.refused is not None:
        rejected_df = rejected_df.unionByName(
            extracted.refused.join(records_df, join_keys, "left_semi"),
            allowMissingColumns=True,
        )

    # Commit the fact first, so a row leaves quarantine only after it is stored.
    new_rows_df = validated.accepted.join(
        fact_table.read_near(retry_df),
        list(layout.get_business_key(fact_table.spec)),
        "left_anti",
    )
    change = fact_table.append(add_lineage_columns(new_rows_df, run_id=run_id))
    quarantine.draft_verdicts(
        warehouse, fact, add_lineage_columns(rejected_df, run_id=run_id), records_df
    )()
    return change


def _filter_source_for_records(
    fact: str, records_df: DataFrame, source: Source
) -> Source:
    """Filter the source to the rows needed to extract these records. A batch's plan depends on its whole order."""
    if fact == "production":
        table_names = ("production_batch", "production_order")
        return source.replacing(
            **{
                name: semi_join_skewed(source[name], records_df, ["order_id"])
                for name in table_names
            }
        )
    if fact == "defect":
        source = source.replacing(
            qc_record=semi_join_skewed(source["qc_record"], records_df, ["qc_id"])
        )
    return source.replacing(**{extracts.SOURCE_TABLE_BY_FACT[fact]: records_df})
