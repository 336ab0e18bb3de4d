"""Daily scorecard per production line, combining metrics from all five fact tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from takthouse.functions.clock import date_id
from takthouse.plans.star import Star
from takthouse.warehouse.store import open_star


def line_scorecard(spark: SparkSession, data: str | Star) -> DataFrame:
    """Sum batches, output, inspections, defects, downtime and sensor windows per line and day, defaulting to 0."""
    star = open_star(spark, data)
    grain = ["line_id", "date_id"]
    sensor_windows = star.sensor_windows().withColumn(
        "date_id", date_id(col("window_start"))
    )
    unioned_facts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            star.production.selectExpr(*grain, "1L AS batch_count", "qty_out"),
            star.quality.select(*grain, "qty_inspected", "qty_failed"),
            star.defect.selectExpr(*grain, "qty_affected AS defect_qty"),
            star.downtime.selectExpr(*grain, "duration_min AS downtime_min"),
            sensor_windows.selectExpr(*grain, "1L AS sensor_windows"),
        ],
    )
    measures = {
        name: dtype for name, dtype in unioned_facts.dtypes if name not in grain
    }
    totals = [
        coalesce(F.sum(name), lit(0)).cast(dtype).alias(name)
        for name, dtype in measures.items()
    ]
    scorecard = unioned_facts.groupBy(*grain).agg(*totals).join(star.line, "line_id")
    return scorecard.select(*grain, "line_name", *measures)
