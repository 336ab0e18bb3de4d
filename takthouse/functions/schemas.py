"""Helpers for schemas declared as mappings from column name to SQL type."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Columns = Mapping[str, str]


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def find_schema_mismatches(expected: Columns, actual: Columns) -> list[str]:
    """Return the sorted names of columns that are missing or have the wrong type. Extra columns are ignored."""
    return sorted(
        name for name, sql_type in expected.items() if actual.get(name) != sql_type
    )


def constant_array(records: Iterable[Mapping], schema: Columns) -> Column:
    """Build a constant array of structs from a small collection of records."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{to_ddl(schema)}>>")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Columns
) -> DataFrame:
    """Create a small DataFrame of literal records that can be evaluated without Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(constant_array(records, schema))
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
