"""Quarantine rejected rows, or fail the job because of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from takthouse.errors import RejectedRowsError
from takthouse.functions.periods import TimeRange
from takthouse.operators.screening import ValidatedRows
from takthouse.plans import readings
from takthouse.session import new_scratch_path
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse, add_lineage_columns
from takthouse.warehouse.table import Change, Commit

# Rejection reasons that fail a strict load: a missing dimension member or a missing required value.
FATAL_REASONS = ("NO_LINE", "NO_MODEL", "NO_MACHINE", "NO_START", "NO_QTY")

EXAMPLES_PER_KIND = 10


def to_quarantine_entries(fact: str, refused: DataFrame) -> DataFrame:
    """Convert rejected rows to the quarantine schema, excluding rows that are only waiting for a batch to close."""
    defect_code = (col("defect_code") if fact == "defect" else lit("")).alias(
        "defect_code"
    )
    return add_lineage_columns(
        refused.filter("reason <> 'BATCH_OPEN'").select(
            _src_id(fact), defect_code, "reason", "run_id"
        )
    )


def record(warehouse: Warehouse, fact: str, refused: DataFrame, run_id: str) -> Change:
    """Upsert the rows rejected by an extract into the fact's quarantine table."""
    return warehouse[layout.REJECTS[fact]].upsert(
        to_quarantine_entries(fact, refused.withColumn("run_id", lit(run_id)))
    )


def record_windows(
    warehouse: Warehouse, refused: DataFrame, during: TimeRange
) -> Change:
    """Overwrite the quarantined sensor windows in a time range with the given rejected windows."""
    table = warehouse[layout.REJECTED_WINDOWS]
    return table.upsert(
        refused, replacing=table.read().filter(during.holds(col("window_start")))
    )


def draft_verdicts(
    warehouse: Warehouse, fact: str, refused: DataFrame, judged: DataFrame
) -> Commit:
    """Prepare a commit that quarantines a load's rejected rows and clears entries for the other keys in `judged`."""
    return warehouse[layout.REJECTS[fact]].draft_upsert(
        to_quarantine_entries(fact, refused), judged.select(_src_id(fact))
    )


def fail_on_fatal_reasons(fact: str, refused: DataFrame) -> None:
    """Raise if any row has a fatal rejection reason, reporting a row count and an example ID per reason."""
    key_column = layout.FACTS[fact].key[0]
    fatal_counts_df = (
        refused.filter(col("reason").isin(*FATAL_REASONS))
        .groupBy("reason")
        .agg(F.count("*"), F.min(key_column))
    )
    if errors := [
        f"{reason} in {count} rows, first at {key_column} {min_id}"
        for reason, count, min_id in fatal_counts_df.collect()
    ]:
        raise RejectedRowsError(f"The {fact} fact refuses: {'; '.join(sorted(errors))}")


def fail_on_unknown_names(validated: ValidatedRows) -> None:
    """Raise if any reading or window has an unknown name, reporting counts per kind and the path to the full list."""
    spark = validated.rows.sparkSession
    report_path = new_scratch_path(spark, "unknown-names")
    readings.get_unknown_name_rows(validated).select(
        "kind", "unknown_name"
    ).distinct().write.parquet(report_path)
    unknown_names_df = spark.read.parquet(report_path)
    if counts := sorted(unknown_names_df.groupBy("kind").count().collect()):
        sorted_df = unknown_names_df.orderBy("unknown_name")
        examples = [
            row
            for kind, _ in counts
            for row in sorted_df.filter(col("kind") == kind).take(EXAMPLES_PER_KIND)
        ]
        raise RejectedRowsError(
            f"The feed has unknown names ({', '.join(f'{kind}s: {count}' for kind, count in counts)}), among them "
            f"{', '.join(f'{kind} {name!r}' for kind, name in examples)}. All are listed in {report_path}"
        )


def _src_id(fact: str) -> Column:
    return col(layout.FACTS[fact].key[0]).alias("src_id")
