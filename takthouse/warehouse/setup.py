"""Create a warehouse, seed its static dimensions, and validate the deployed schema."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from takthouse.catalog import (
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    METRICS,
    SHIFTS,
    Metric,
    Shift,
)
from takthouse.errors import WarehouseError
from takthouse.functions.clock import date_from_id
from takthouse.functions.periods import TimeRange
from takthouse.functions.schemas import create_literal_df, find_schema_mismatches
from takthouse.plans import dimensions
from takthouse.session import materialize, run_concurrently
from takthouse.sources.landing import row_counts
from takthouse.sources.source import Source, open_source
from takthouse.warehouse import layout
from takthouse.warehouse.store import Warehouse
from takthouse.warehouse.table import TableSpec


def initialize_warehouse(warehouse: Warehouse, source: Source) -> None:
    """Create missing tables and seed the static dimensions. Idempotent."""
    create_tables(warehouse)
    seed_dimensions(warehouse, source)


def create_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec] = layout.STAR_TABLES
) -> None:
    """Create missing tables as empty tables. Existing tables are left unchanged, even if their schema differs."""
    run_concurrently(warehouse.spark, (warehouse[spec].create for spec in specs))


def seed_dimensions(warehouse: Warehouse, source: Source) -> None:
    """Insert missing date, shift, metric and defect type rows. Raise if the stored counts differ from the seed data."""
    spark = warehouse.spark

    def seed_dimension(spec: TableSpec, seed_df: DataFrame) -> None:
        if spec is layout.DIM_DEFECT_TYPE:
            seed_defect_types(warehouse, source)
        else:
            warehouse[spec].insert_absent(seed_df)
        stored_df = warehouse[spec].read().join(seed_df, list(spec.key), "left_semi")
        counts = dict(row_counts({"seed": seed_df, "stored": stored_df}).collect())
        if counts["stored"] != counts["seed"]:
            raise WarehouseError(
                f"{spec.name} holds {counts['stored']} seeded rows instead of {counts['seed']}."
            )

    seeds = [
        (layout.DIM_DEFECT_TYPE, source["defect_type"]),
        (
            layout.DIM_DATE,
            dimensions.build_date_dimension(
                dimensions.day_range(spark, CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY)
            ),
        ),
        (
            layout.DIM_SHIFT,
            create_literal_df(
                spark, map(Shift._asdict, SHIFTS), layout.DIM_SHIFT.columns
            ),
        ),
        (
            layout.DIM_METRIC,
            create_literal_df(
                spark, map(Metric._asdict, METRICS), layout.DIM_METRIC.columns
            ),
        ),
    ]
    run_concurrently(
        spark, (partial(seed_dimension, spec, seed_df) for spec, seed_df in seeds)
    )


def seed_defect_types(warehouse: Warehouse, source: Source) -> None:
    """Insert missing defect codes with their hierarchy level, root and parent surrogate key."""
    table = warehouse[layout.DIM_DEFECT_TYPE]
    defect_types_df = dimensions.build_defect_type_dimension(source["defect_type"])
    stored_df = table.read()
    if (
        table.is_empty()
        or not defect_types_df.join(stored_df, "defect_code", "left_anti").isEmpty()
    ):
        missing_df = dimensions.with_root_and_level(defect_types_df).join(
            stored_df, "defect_code", "left_anti"
        )
        # Child rows reference their parent's surrogate key, so materialize the keys before writing the rows.
        surrogate_key = monotonically_increasing_id() + (table.last_serial + 1)
        new_df = materialize(
            missing_df.withColumn("defect_id", surrogate_key), "defect-types"
        )
        parent_keys_df = new_df.select("defect_code", "defect_id").union(
            stored_df.select("defect_code", "defect_id")
        )
        table.append(
            new_df.join(
                parent_keys_df.toDF("parent_code", "parent_defect_id"),
                "parent_code",
                "left",
            )
        )
    warehouse.mark_done(table.spec.name, table.version)


def extend_calendar(warehouse: Warehouse, days: DataFrame) -> None:
    """Insert each `full_date` missing from the date dimension. Existing rows, including holidays, are unchanged."""
    warehouse[layout.DIM_DATE].insert_absent(
        dimensions.build_date_dimension(days.dropna().distinct())
    )


def add_out_of_range_dates(warehouse: Warehouse, date_ids: Iterable[int]) -> None:
    """Extend the date dimension with any loaded dates outside its default range."""
    seeded_range = TimeRange.days(CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY)
    if out_of_range_rows := [
        {"date_id": date_id}
        for date_id in date_ids
        if not seeded_range.touches_day(date_id)
    ]:
        date_ids_df = create_literal_df(
            warehouse.spark, out_of_range_rows, {"date_id": "int"}
        )
        extend_calendar(
            warehouse,
            date_ids_df.select(date_from_id(col("date_id")).alias("full_date")),
        )


def bootstrap_warehouse(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Initialize a warehouse and return the layer and row count of each of its twenty tables."""
    warehouse = Warehouse(spark, warehouse_folder)
    initialize_warehouse(warehouse, open_source(spark, source_folder))
    counts_df = row_counts(
        {spec.name: warehouse[spec].read() for spec in layout.STAR_TABLES}
    )
    return counts_df.select(
        "table_name", substring_index("table_name", "_", 1).alias("layer"), "row_count"
    )


def seed_dim_date(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Seed and return the date dimension, covering its default range and all batch end dates."""
    warehouse = Warehouse(spark, warehouse_folder)
    end_dates_df = open_source(spark, source_folder)["production_batch"].select(
        col("end_time").cast("date")
    )
    extend_calendar(
        warehouse,
        dimensions.day_range(spark, CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY).union(
            end_dates_df
        ),
    )
    return warehouse[layout.DIM_DATE].read()


def seed_dim_defect_type(
    spark: SparkSession, source_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Flatten the defect hierarchy into the defect type dimension and return the dimension."""
    warehouse = Warehouse(spark, warehouse_folder)
    seed_defect_types(warehouse, open_source(spark, source_folder))
    return warehouse[layout.DIM_DEFECT_TYPE].read()


def verify_warehouse(
    spark: SparkSession, warehouse_folder: str, strict: bool = True
) -> DataFrame:
    """Validate the schemas of the twenty expected tables without modifying the warehouse.

    Each table's status is 'OK', 'MISSING' or 'DIFFERS', and `bad_columns` lists missing columns and type mismatches.
    With `strict`, raise `WarehouseError` unless every table is 'OK'.
    """
    warehouse = Warehouse(spark, warehouse_folder)

    def validate_schema(spec: TableSpec) -> dict:
        stored_columns = warehouse[spec].stored_columns()
        mismatches = (
            []
            if stored_columns is None
            else find_schema_mismatches(spec.columns, stored_columns)
        )
        status = (
            "MISSING" if stored_columns is None else "DIFFERS" if mismatches else "OK"
        )
        return {
            "table_name": spec.name,
            "status": status,
            "bad_columns": ",".join(mismatches) or None,
        }

    results = run_concurrently(
        spark, (partial(validate_schema, spec) for spec in layout.STAR_TABLES)
    )
    errors = [
        " ".join(filter(None, result.values()))
        for result in results
        if result["status"] != "OK"
    ]
    if strict and errors:
        raise WarehouseError("; ".join(errors))
    return create_literal_df(spark, results, dict.fromkeys(results[0], "string"))
