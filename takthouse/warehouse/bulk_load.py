"""Bulk load JSON into a staging table, for push-only sources."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, from_json, lit, trim

from takthouse.errors import InvalidArgumentError
from takthouse.functions.clock import parse_utc
from takthouse.functions.schemas import Columns, create_literal_df, to_ddl
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse, new_run_id, add_lineage_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRequest:
    """A request to stage the JSON Lines data at `path`. Records are objects, or arrays ordered as in `columns`."""

    table: str
    path: str
    truncate: bool = False
    run_id: str = field(default_factory=new_run_id)
    columns: Sequence[str] | None = None
    src_system: str = "BULK_LOAD"


@dataclass(frozen=True)
class LoadReport:
    """The result of a load request."""

    row_count: int
    truncated: bool


def apply_request(warehouse: Warehouse, request: LoadRequest) -> LoadReport:
    """Overwrite or append to the staging table with the request's rows. An empty request is a no-op.

    Dates and timestamps may use any ISO format, and unparseable ones become null. Any other error fails the whole
    request.
    """
    spec = next((spec for spec in layout.STAGING if spec.name == request.table), None)
    if spec is None:
        raise InvalidArgumentError(f"{request.table} is not a staging table.")
    schema = {
        name: dtype
        for name, dtype in spec.columns.items()
        if name not in ("src_system", *layout.LINEAGE_COLUMNS)
    }
    datetime_columns = [
        name for name, dtype in schema.items() if dtype in (layout.TIME, "date")
    ]
    raw_df = _read_json(
        warehouse.spark, request, schema | dict.fromkeys(datetime_columns, "string")
    )
    parsed_df = raw_df.withColumns(
        {name: parse_utc(col(name)) for name in datetime_columns}
    )
    df = add_lineage_columns(
        parsed_df, run_id=request.run_id, src_system=request.src_system
    )
    table = warehouse[spec]
    change = (
        table.replace(df, keep_if_empty=True) if request.truncate else table.append(df)
    )
    report = LoadReport(
        change.row_count, truncated=request.truncate and change.row_count > 0
    )
    log.info("Run %s on %s: %s", request.run_id, request.table, report)
    return report


def bulk_load(
    spark: SparkSession,
    warehouse_folder: str,
    table: str,
    path: str,
    truncate: bool = False,
    run_id: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load JSON Lines into a staging table, and report the row count and whether the table was truncated."""
    request = LoadRequest(table, path, truncate, run_id or new_run_id(), columns)
    report = apply_request(Warehouse(spark, warehouse_folder), request)
    return create_literal_df(
        spark, [asdict(report)], {"row_count": "bigint", "truncated": "boolean"}
    )


def _read_json(
    spark: SparkSession, request: LoadRequest, columns: Columns
) -> DataFrame:
    if request.columns is None:
        return spark.read.json(request.path, schema=to_ddl(columns), mode="FAILFAST")
    if unknown_columns := sorted(set(request.columns) - set(columns)):
        raise InvalidArgumentError(
            f"{request.table} has no column {', '.join(unknown_columns)}."
        )
    lines = spark.read.text(request.path).filter(trim("value") != "")
    arrays = lines.select(
        from_json("value", "array<string>", {"mode": "FAILFAST"}).alias("fields")
    )
    exprs = {
        name: element_at("fields", position)
        for position, name in enumerate(request.columns, start=1)
    }
    return arrays.select(
        *(
            exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )
