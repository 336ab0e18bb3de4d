"""Constraint checks for the raw tables, covering rules that a database would enforce but files do not.

Each check reports every rule, violated or not. With `strict`, it instead raises an error listing any violated rules.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

from takthouse.catalog import BATCH_STATUSES
from takthouse.errors import DataQualityError
from takthouse.functions.schemas import create_literal_df
from takthouse.operators.grouping import aggregate_by_near_unique_key
from takthouse.session import materialize, run_concurrently
from takthouse.sources.source import open_source

# Check constraints by table and column. As in SQL, a constraint that evaluates to null passes.
VALUE_RULES = {
    "battery_model": {"is_active": "is_active IN ('Y', 'N')"},
    "event_reason": {"is_planned": "is_planned IN ('Y', 'N')"},
    "defect_type": {
        "severity": "severity BETWEEN 1 AND 5",
        "parent_code": "parent_code <> defect_code",
    },
    "production_order": {
        "qty_ordered": "qty_ordered > 0",
        "planned_end": "planned_end > planned_start",
    },
    "production_batch": {
        "qty_planned": "qty_planned > 0",
        "qty_out": "qty_out >= 0",
        "end_time": "end_time > start_time",
    },
    "qc_record": {
        "qty_inspected": "qty_inspected > 0",
        "qty_passed": "qty_passed >= 0",
        "qty_failed": "qty_failed >= 0",
        "total": "CAST(qty_passed AS bigint) + qty_failed = qty_inspected",
    },
    "qc_defect": {"qty_affected": "qty_affected > 0"},
    "downtime_event": {"end_ts": "end_ts > start_ts"},
}

# Foreign keys by table, each mapped to the parent table whose first column it references.
FOREIGN_KEYS = {
    "machine": {"line_id": "production_line"},
    "defect_type": {"parent_code": "defect_type"},
    "production_order": {"model_id": "battery_model"},
    "production_batch": {"order_id": "production_order", "line_id": "production_line"},
    "batch_status_event": {
        "batch_id": "production_batch",
        "status_code": "batch_status",
        "reason_code": "event_reason",
    },
    "qc_record": {"batch_id": "production_batch"},
    "qc_defect": {"qc_id": "qc_record", "defect_code": "defect_type"},
    "downtime_event": {
        "machine_id": "machine",
        "batch_id": "production_batch",
        "reason_code": "event_reason",
    },
}

# The natural key of each table, which identifies a row regardless of the id it was assigned.
BUSINESS_KEYS = {
    "production_order": ("order_id",),
    "production_batch": ("batch_id",),
    "batch_status_event": ("batch_id", "event_ts"),
    "qc_record": ("batch_id", "inspected_at"),
    "qc_defect": ("qc_id", "defect_code"),
    "downtime_event": ("machine_id", "start_ts"),
    "sensor_reading": ("measurement", "machine_code", "metric_name", "ts"),
}

# Predicates that match rows missing a required value.
INCOMPLETE_ROW_CONDITIONS = {
    "production_batch": "end_time IS NOT NULL AND (start_time IS NULL OR qty_out IS NULL)",
    "sensor_reading": "value IS NULL OR isnan(value) OR abs(value) = double('inf')",
}


def check_value_rules(
    spark: SparkSession, source_folder: str, strict: bool = False
) -> DataFrame:
    """Count the rows that violate each value rule, in one pass per table."""
    source = open_source(spark, source_folder)

    def check_table(table: str) -> DataFrame:
        rule_counts = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("rows_checked"),
                count_if(~expr(rule)).alias("rows_bad"),
            )
            for column, rule in VALUE_RULES[table].items()
        ]
        counts_df = source[table].agg(array(*rule_counts).alias("results"))
        return counts_df.select(lit(table).alias("table_name"), inline("results"))

    return report(
        map(check_table, VALUE_RULES),
        strict,
        "rows_bad > 0",
        "table_name",
        "column_name",
    )


def check_references(
    spark: SparkSession, source_folder: str, strict: bool = False
) -> DataFrame:
    """Count the orphan rows and distinct orphan values of each foreign key. Null keys are not checked."""
    statuses_df = create_literal_df(
        spark,
        ({"status_code": code} for code in BATCH_STATUSES),
        {"status_code": "string"},
    )
    source = open_source(spark, source_folder).replacing(batch_status=statuses_df)

    def check_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        counts_df = count_orphans(
            source[table].select(column),
            source[parent_table].select(source[parent_table].columns[0]),
        )
        return counts_df.select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )

    checks = (
        check_foreign_key(table, *foreign_key)
        for table, foreign_keys in FOREIGN_KEYS.items()
        for foreign_key in foreign_keys.items()
    )
    return report(checks, strict, "orphan_rows > 0", "table_name", "column_name")


def check_keys_and_nulls(
    spark: SparkSession, source_folder: str, strict: bool = False
) -> DataFrame:
    """Count null and duplicate business keys, and rows missing a required value, in the transactional tables."""
    source = open_source(spark, source_folder)

    def check_table(table: str) -> DataFrame:
        business_key = BUSINESS_KEYS[table]
        is_incomplete = expr(INCOMPLETE_ROW_CONDITIONS.get(table, "false"))
        has_null_key = " OR ".join(f"{column} IS NULL" for column in business_key)
        aggregates = count("*").alias("copies"), count_if("is_incomplete").alias(
            "lacking"
        )
        flagged_df = source[table].select(
            *business_key, is_incomplete.alias("is_incomplete")
        )
        per_key_df = aggregate_by_near_unique_key(flagged_df, business_key, *aggregates)
        return per_key_df.selectExpr(
            f"'{table}' AS table_name",
            "sum(copies) AS row_count",
            f"sum(copies) FILTER (WHERE {has_null_key}) AS null_key_rows",
            f"count_if(copies > 1 AND NOT ({has_null_key})) AS repeated_keys",
            f"sum(copies - 1) FILTER (WHERE NOT ({has_null_key})) AS surplus_rows",
            "sum(lacking) AS incomplete_rows",
        ).fillna(0)

    violation_condition = "null_key_rows + repeated_keys + incomplete_rows > 0"
    checks = run_concurrently(
        spark, (partial(check_table, table) for table in BUSINESS_KEYS)
    )
    return report(checks, strict, violation_condition, "table_name")


def count_orphans(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row of orphan counts for two single-column DataFrames. Aggregates before the join to avoid skew."""
    key_counts_df = foreign_keys.toDF("value").dropna().groupBy("value").count()
    return key_counts_df.join(
        parent_keys.toDF("value").withColumn("is_known", lit(True)), "value", "left"
    ).selectExpr(
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count) FILTER (WHERE is_known IS NULL), 0) AS orphan_rows",
        "count_if(is_known IS NULL) AS orphan_values",
    )


def report(
    checks: Iterable[DataFrame], strict: bool, violation_condition: str, *label: str
) -> DataFrame:
    """Union the check results into a DataFrame with one row per rule. With `strict`, raise on any violation."""
    results_df = reduce(DataFrame.unionByName, checks)
    if strict:
        results_df = materialize(results_df, "check")
        if violations := sorted(
            ".".join(row)
            for row in results_df.filter(violation_condition).select(*label).collect()
        ):
            raise DataQualityError(f"At fault: {', '.join(violations)}")
    return results_df
