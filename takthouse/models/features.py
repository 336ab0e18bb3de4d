"""Features for inspected batches, aggregated from the sensor windows that overlap each production run."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    hour,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from takthouse.catalog import METRIC_NAMES
from takthouse.functions.statistics import pooled_sum_of_squares
from takthouse.operators.overlap import with_overlap_summary
from takthouse.plans.star import Star
from takthouse.warehouse.store import open_star

# Maps each feature prefix to its metric and the statistics computed over that metric's windows.
FEATURE_METRICS = {
    "temp": ("temperature_c", ("avg", "max", "std")),
    "vib": ("vibration_g", ("avg", "max", "std")),
    "cycle": ("cycle_count", ("avg",)),
    "current": ("current_a", ("avg", "max")),
    "voltage": ("voltage_v", ("avg", "min", "max")),
}
FEATURE_METRIC_NAMES = tuple(metric for metric, _ in FEATURE_METRICS.values())
SENSOR_FEATURES = tuple(
    f"{prefix}_{name}"
    for prefix, (_, names) in FEATURE_METRICS.items()
    for name in names
)

# A range or standard deviation below this is floating-point noise and is treated as zero.
EPSILON = 1e-6


def build_inspection_features(
    star: Star, keys: Sequence[str], metrics: Sequence[str] = FEATURE_METRIC_NAMES
) -> DataFrame:
    """Return one row per inspection with a defect rate, including its production fact and sensor features.

    Sensor windows are joined on `keys`. Only windows for `metrics` are read and counted; features for other metrics
    are null.
    """
    labelled = star.inspections.filter(isnotnull("defect_rate_pct"))
    batches = labelled.select(
        "qc_id", "batch_id", "defect_rate_pct", "qty_failed"
    ).join(star.production, "batch_id")
    partial_exprs, merge_exprs, features = _summary_columns()
    windows = star.sensor_windows(metrics)
    aggregated = with_overlap_summary(
        batches,
        windows.select(
            *keys,
            "window_start",
            *(expr.alias(name) for name, expr in partial_exprs.items()),
        ),
        [expr.alias(name) for name, expr in merge_exprs.items()],
        start="start_time",
        end="end_time",
        keys=keys,
        superset=star.runs,
    )
    return aggregated.withColumns(
        {
            **features,
            "window_count": coalesce("window_count", lit(0)),
            "hour_of_day": hour("start_time"),
            "slippage_ratio": try_divide(
                col("slippage_min").cast("double"), col("planned_min").cast("double")
            ),
        }
    )


def batch_features(spark: SparkSession, data: str | Star) -> DataFrame:
    """Build the feature matrix for a single-line plant, joining each inspected batch to windows from all machines."""
    return build_inspection_features(open_star(spark, data), keys=[]).select(
        "qc_id",
        "batch_id",
        "order_id",
        "model_id",
        "line_id",
        "hour_of_day",
        "qty_planned",
        "duration_min",
        "planned_min",
        "slippage_min",
        "slippage_ratio",
        *SENSOR_FEATURES,
        "defect_rate_pct",
        "qty_failed",
    )


def batch_features_own_line(spark: SparkSession, data: str | Star) -> DataFrame:
    """Build sensor features for a multi-line site, joining each inspected batch only to windows from its own line."""
    batches = build_inspection_features(
        open_star(spark, data), keys=["line_id"], metrics=METRIC_NAMES
    )
    return batches.select(
        "qc_id",
        "batch_id",
        "line_id",
        "window_count",
        *SENSOR_FEATURES,
        "defect_rate_pct",
    )


def feature_defect_correlation(spark: SparkSession, data: str | Star) -> DataFrame:
    """Compute each sensor feature's Pearson correlation with the defect rate per line; null if either is constant."""
    batches = build_inspection_features(open_star(spark, data), keys=["line_id"])
    features = batches.withColumn("rate", col("defect_rate_pct").cast("double"))
    value = col("value")
    rate = when(isnotnull("value"), col("rate"))
    both_vary = (F.max(value) - F.min(value) >= EPSILON) & (
        F.max(rate) - F.min(rate) >= EPSILON
    )
    correlation = try_divide(
        covar_pop(value, rate), stddev_pop(value) * stddev_pop(rate)
    )
    return (
        features.unpivot(
            ["line_id", "rate"], list(SENSOR_FEATURES), "feature_name", "value"
        )
        .groupBy("line_id", "feature_name")
        .agg(
            count(value).alias("n_rows"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


@cache
def _summary_columns() -> (
    tuple[dict[str, Column], dict[str, Column], dict[str, Column]]
):
    """Return the expressions that build per-window partial aggregates, merge them, and derive the final features."""
    partial_exprs = {"window_count": lit(1)}
    merge_exprs = {"window_count": F.sum("window_count")}
    features = {}
    for prefix, (metric, statistics) in FEATURE_METRICS.items():
        is_metric = col("metric_name") == metric
        count_col = f"{prefix}_count"
        sum_col = f"{prefix}_total"
        sum_sq_col = f"{prefix}_squares"
        partial_exprs |= {
            count_col: when(is_metric, 1),
            sum_col: when(is_metric, col("avg_value")),
        }
        merge_exprs |= {count_col: F.sum(count_col), sum_col: F.sum(sum_col)}
        features[f"{prefix}_avg"] = col(sum_col) / col(count_col)
        for stat, agg_func in (("min", F.min), ("max", F.max)):
            if stat in statistics:
                partial_exprs[f"{prefix}_{stat}"] = when(
                    is_metric, col(f"{stat}_value")
                )
                merge_exprs[f"{prefix}_{stat}"] = agg_func(f"{prefix}_{stat}")
        if "std" in statistics:
            partial_exprs[sum_sq_col] = when(is_metric, 0.0)
            merge_exprs[sum_sq_col] = pooled_sum_of_squares(
                col(count_col), col(sum_col), col(sum_sq_col)
            )
            variance = col(sum_sq_col) / greatest(col(count_col) - 1, lit(1))
            features[f"{prefix}_std"] = when(variance < EPSILON**2, 0.0).otherwise(
                sqrt(variance)
            )
    return partial_exprs, merge_exprs, features
