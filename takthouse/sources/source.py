"""Access to a plant's raw tables by name."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from takthouse.functions.schemas import to_ddl
from takthouse.sources.database import Database
from takthouse.sources.schemas import RAW_SCHEMAS


class Source:
    """Lazily opened raw tables. `source[name]` returns a table with its declared schema."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def replacing(self, **tables: DataFrame) -> "Source":
        """Return a copy of this source with the given tables overridden, e.g. by the rows of a micro-batch."""
        return Source(lambda name: tables[name] if name in tables else self[name])


def table_path(folder: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def is_database_url(location: str) -> bool:
    """Return whether the location is a JDBC URL rather than a folder."""
    return str(location).startswith("jdbc:")


def open_source(spark: SparkSession, location: str) -> Source:
    """Open the raw tables in a folder or at a JDBC URL. A file-based table lists its files once, on first access."""
    if is_database_url(location):
        return database_source(spark, Database.as_configured(spark, location))
    return Source(
        lambda name: spark.read.schema(to_ddl(RAW_SCHEMAS[name])).parquet(
            table_path(location, name)
        )
    )


def database_source(spark: SparkSession, database: Database) -> Source:
    """Return a source that reads the raw tables from a database, using their standard names."""
    return Source(lambda name: database.read(spark, name, RAW_SCHEMAS[name]))
