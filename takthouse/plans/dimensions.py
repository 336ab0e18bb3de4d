"""Build dimension attributes from master data. The warehouse assigns the surrogate keys."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    isnull,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

from takthouse.functions.clock import date_id
from takthouse.functions.labels import capacity_class, line_code, process_type
from takthouse.operators.hierarchy import build_closure_table


def build_line_dimension(lines: DataFrame) -> DataFrame:
    """Build the production line dimension, adding the line code and process type."""
    return lines.withColumnRenamed("name", "line_name").withColumns(
        {
            "line_code": line_code(col("line_id")),
            "process_type": process_type(col("line_name")),
            "is_active": lit("Y"),
        }
    )


def build_model_dimension(models: DataFrame) -> DataFrame:
    """Build the battery model dimension, adding the capacity class. All models are lead-acid."""
    return models.withColumnRenamed("name", "model_name").withColumns(
        {
            "capacity_class": capacity_class(col("model_code")),
            "chemistry": lit("Lead-Acid"),
        }
    )


def build_machine_dimension(
    machines: DataFrame, line_dimension: DataFrame
) -> DataFrame:
    """Build the machine dimension, adding the line key and name. Both are null if the line is unknown."""
    enriched = machines.join(
        line_dimension.select("line_id", "line_key", "line_name"), "line_id", "left"
    )
    return enriched.withColumn("is_active", lit("Y"))


def build_defect_type_dimension(defect_types: DataFrame) -> DataFrame:
    """Build the defect type dimension. `is_leaf` is derived from the category, not the position in the hierarchy."""
    return defect_types.withColumn("is_leaf", _yes_no_flag(col("category") == "LEAF"))


def with_root_and_level(defect_types: DataFrame) -> DataFrame:
    """Add `root_code` and `hierarchy_level` (1 for a root). Both are null if the path has a cycle or missing parent."""
    roots = defect_types.filter(isnull("parent_code")).select(
        col("defect_code").alias("ancestor")
    )
    root_paths = build_closure_table(defect_types, "defect_code", "parent_code").join(
        roots, "ancestor"
    )
    levels = root_paths.selectExpr(
        "defect_code", "ancestor AS root_code", "distance + 1 AS hierarchy_level"
    )
    return defect_types.join(levels, "defect_code", "left")


def day_range(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `full_date` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date.isoformat()), col("id").cast("int")).alias("full_date")
    )


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Derive calendar attributes for each `full_date`. Weeks and weekdays are ISO 8601; `year` is the calendar year."""
    day = col("full_date")
    return days.select(
        date_id(day).alias("date_id"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).alias("week_number"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        _yes_no_flag(weekday(day) >= 5).alias("is_weekend"),
        lit("N").alias("is_holiday"),
    )


def _yes_no_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")
