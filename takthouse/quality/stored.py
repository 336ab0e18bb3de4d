"""Checks for a loaded warehouse: key constraints that Parquet does not enforce, and source row reconciliation."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from takthouse.errors import DataQualityError
from takthouse.functions.schemas import create_literal_df
from takthouse.plans.extracts import SOURCE_TABLE_BY_FACT
from takthouse.session import run_concurrently
from takthouse.sources.source import open_source
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse
from takthouse.warehouse.table import TableSpec

# The dimension referenced by each foreign key in the star schema.
DIMENSION_BY_KEY = {
    "date_id": layout.DIM_DATE,
    "shift_id": layout.DIM_SHIFT,
    "metric_id": layout.DIM_METRIC,
    "defect_id": layout.DIM_DEFECT_TYPE,
    "line_key": layout.DIM_LINE,
    "model_key": layout.DIM_BATTERY_MODEL,
    "machine_key": layout.DIM_MACHINE,
}


def check_warehouse_keys(
    spark: SparkSession, warehouse_folder: str, strict: bool = False
) -> DataFrame:
    """Count rows with a duplicate primary key, orphaned foreign key or null required value, per dimension and fact.

    Each count includes a row at most once, and `broken_rules` lists the offending columns, including business keys.
    With `strict`, any violation raises `DataQualityError`. The check is read-only.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    specs = (*layout.FACTS.values(), *layout.DIMENSIONS)
    stored = {spec.name: warehouse[spec].read() for spec in specs}
    results = run_concurrently(
        spark, (partial(_check_table, spec, stored) for spec in specs)
    )
    violations = [
        f"{result['table_name']} ({result['broken_rules']})"
        for result in results
        if result["broken_rules"]
    ]
    if strict and violations:
        raise DataQualityError(f"At fault: {'; '.join(violations)}")
    count_fields = dict.fromkeys(
        ("row_count", "surplus_rows", "orphan_rows", "null_rows"), "bigint"
    )
    return create_literal_df(
        spark,
        results,
        {"table_name": "string", **count_fields, "broken_rules": "string"},
    )


def reconcile_loads(
    spark: SparkSession, source_folder: str, warehouse_folder: str
) -> DataFrame:
    """Reconcile production records with the warehouse: each is loaded, rejected, or pending its batch or stop closing.

    A finding without an inspection has no timestamp to extract it by, so it counts as pending its inspection unless a
    run has already rejected it. `rows_missing` is the unaccounted remainder, and is 0 once the loads have caught up.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    source = open_source(spark, source_folder)
    open_batches_df = source["production_batch"].filter(isnull("end_time"))
    pending_by_fact = {
        "production": open_batches_df,
        **{
            fact: warehouse[pending_spec].read().join(open_batches_df, "batch_id")
            for fact, pending_spec in layout.HELD.items()
        },
        "downtime": source["downtime_event"].filter(isnull("end_ts")),
    }
    known_qc_ids_df = (
        source["qc_record"]
        .select("qc_id")
        .union(warehouse[layout.REJECTS["defect"]].read().select("src_id"))
    )
    orphan_findings_df = source["qc_defect"].join(known_qc_ids_df, "qc_id", "left_anti")
    pending_by_fact["defect"] = (
        pending_by_fact["defect"]
        .select("qc_id")
        .union(orphan_findings_df.select("qc_id"))
    )
    dfs_by_category = {
        "rows_in_source": {
            fact: source[table] for fact, table in SOURCE_TABLE_BY_FACT.items()
        },
        "rows_loaded": {
            fact: warehouse[layout.FACTS[fact]].read() for fact in SOURCE_TABLE_BY_FACT
        },
        "rows_refused": {
            fact: warehouse[layout.REJECTS[fact]].read()
            for fact in SOURCE_TABLE_BY_FACT
        },
        "rows_waiting": pending_by_fact,
    }
    count_dfs = (
        df.selectExpr(
            f"'{fact}' AS fact_name", f"'{category}' AS place", "count(*) AS row_count"
        )
        for category, df_by_fact in dfs_by_category.items()
        for fact, df in df_by_fact.items()
    )
    per_fact_df = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("fact_name")
        .pivot("place", list(dfs_by_category))
        .sum("row_count")
    )
    return per_fact_df.selectExpr(
        "*",
        "rows_in_source - rows_loaded - rows_refused - rows_waiting AS rows_missing",
    )


def _check_table(spec: TableSpec, stored: Mapping[str, DataFrame]) -> dict:
    """Count a table's constraint violations. Aggregates by foreign keys and null flags before joining to avoid skew."""
    df = stored[spec.name]
    primary_key = (spec.serial,) if spec.serial else spec.key
    required_columns = [
        column
        for column in spec.columns
        if column not in layout.OPTIONAL_COLUMNS.get(spec.name, ())
    ]
    null_rules = [f"{column} is null" for column in required_columns]
    foreign_keys = _get_foreign_keys(spec)
    orphan_rules = [f"{column} finds no member" for column in foreign_keys]

    grouped_df = df.groupBy(
        *foreign_keys,
        *(
            isnull(column).alias(rule)
            for column, rule in zip(required_columns, null_rules)
        ),
    ).count()
    for (column, key), rule in zip(foreign_keys.items(), orphan_rules):
        dimension_keys_df = (
            stored[DIMENSION_BY_KEY[key].name]
            .select(col(key).alias(column), lit(False).alias(rule))
            .distinct()
        )
        grouped_df = grouped_df.join(dimension_keys_df, column, "left").withColumn(
            rule, coalesce(rule, isnotnull(column))
        )
    rules_by_metric = {rule: [rule] for rule in (*orphan_rules, *null_rules)} | {
        "orphan_rows": orphan_rules,
        "null_rows": null_rules,
    }
    aggregates = [
        _count_rows_violating_any(rules).alias(metric)
        for metric, rules in rules_by_metric.items()
    ]
    counts = (
        grouped_df.agg(F.sum("count").alias("row_count"), *aggregates)
        .fillna(0)
        .first()
        .asDict()
    )

    duplicate_counts = {
        key: _count_duplicates(df, key)
        for key in dict.fromkeys((primary_key, layout.get_business_key(spec)))
    }
    violations = [
        f"{' + '.join(key)} repeats" for key, count in duplicate_counts.items() if count
    ]
    violations += [rule for rule in (*orphan_rules, *null_rules) if counts[rule]]
    return {
        "table_name": spec.name,
        **counts,
        "surplus_rows": duplicate_counts[primary_key],
        "broken_rules": ", ".join(violations),
    }


def _get_foreign_keys(spec: TableSpec) -> dict[str, str]:
    """Map each of a table's foreign keys to the dimension key it references."""
    if spec is layout.DIM_DEFECT_TYPE:
        return {"parent_defect_id": "defect_id"}
    return {
        key: key
        for key, dimension in DIMENSION_BY_KEY.items()
        if key in spec.columns and spec is not dimension
    }


def _count_rows_violating_any(rules: Sequence[str]) -> Column:
    return F.sum(when(reduce(or_, map(col, rules), lit(False)), col("count")))


def _count_duplicates(rows: DataFrame, key: Sequence[str]) -> int:
    return (
        rows.groupBy(*key).count().selectExpr("coalesce(sum(count - 1), 0)").first()[0]
    )
