"""Parallel JDBC reads and writes for relational database tables."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from takthouse.errors import WarehouseError
from takthouse.functions.schemas import Columns, conform_to_schema
from takthouse.session import materialize

JDBC_ROWS_PER_ROUND_TRIP = 10_000
SETTINGS_PREFIX = "spark.takthouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A database that every executor can reach. `options` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def as_configured(cls, spark: SparkSession, url: str) -> "Database":
        """Create a `Database` from the session's `spark.takthouse.jdbc.<option>` settings, including `connections`."""
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
        }
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    def read(self, spark: SparkSession, table: str, schema: Columns) -> DataFrame:
        """Read a table and conform it to `schema`. If the first column is a bigint id, partition the read on it.

        Filters and column pruning are pushed down to the database.
        """
        unpartitioned = self._reader(spark).load(dbtable=table)
        first_col, sql_type = next(iter(schema.items()))
        if sql_type != "bigint":
            return conform_to_schema(unpartitioned, schema)
        partition_col = {name.lower(): name for name in unpartitioned.columns}[
            first_col
        ]
        quoted_col = self._quoted(spark, partition_col)
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}"
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        if lower_bound is None:
            return conform_to_schema(unpartitioned, schema)
        partitioned = self._reader(spark).load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self.connections,
        )
        return conform_to_schema(partitioned, schema)

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert `rows`, creating the table if it does not exist. Each connection commits independently."""
        options = {
            "batchsize": JDBC_ROWS_PER_ROUND_TRIP,
            "numPartitions": self.connections,
            **self.options,
        }
        rows.write.format("jdbc").mode("append").save(
            url=self.url, dbtable=table, **options
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Atomically replace the table's contents with `rows`. Empty input leaves the existing contents unchanged.

        Executors write to a staging table, then a single database transaction copies its rows to the target table.
        """
        spark = rows.sparkSession
        staging_table = f"work_{uuid.uuid4().hex[:16]}"
        rows = materialize(rows, "database-load")
        self.append(table, rows.limit(0))
        if not (expected_count := rows.count()):
            return
        self.append(staging_table, rows.limit(0))
        try:
            self.append(staging_table, rows)
            # Validate the row count: a task that fails just after committing is retried and inserts duplicates.
            staged_count = (
                self._reader(spark)
                .load(query=f"SELECT COUNT(*) AS arrived FROM {staging_table}")
                .first()[0]
            )
            if staged_count != expected_count:
                raise WarehouseError(
                    f"{staged_count} rows arrived for {table} instead of {expected_count}. Run the load again."
                )
            column_list = ", ".join(self._quoted(spark, name) for name in rows.columns)
            self._execute(
                spark,
                f"DELETE FROM {table}",
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "fetchsize": JDBC_ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": True,
            **self.options,
        }
        return spark.read.format("jdbc").options(url=self.url, **options)
