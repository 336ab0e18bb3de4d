"""Distributed forecasting for all sensor series.

Spark aggregates readings to 15-minute means, partitions them by series and fits one model per series. The lookback
caps each series at 2,880 points, so group size is bounded regardless of a machine's data volume.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, when

from takthouse.catalog import ALARMED_METRIC_NAMES, METRIC_NAMES
from takthouse.errors import InvalidArgumentError
from takthouse.functions.clock import HOUR, QUARTER_HOUR, time_slot_index, slot_start
from takthouse.functions.labels import metric_attribute, selector_filter
from takthouse.functions.schemas import to_ddl
from takthouse.models import seasonal
from takthouse.plans.readings import SERIES
from takthouse.plans.star import Star
from takthouse.reports.sensors import sensor_history
from takthouse.session import materialize, ship_package
from takthouse.warehouse.layout import FORECAST_MODEL, MODEL_PARAMETERS
from takthouse.warehouse.store import (
    Warehouse,
    is_warehouse,
    open_star,
    add_lineage_columns,
)

MIN_POINTS = 30
HORIZON_HOURS = (6, 12, 24)
SERIES_PER_TASK = 10_000

_SERIES_COLUMNS = dict.fromkeys(SERIES, "string")
_FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
_MODEL_SCHEMA = {
    **_SERIES_COLUMNS,
    **dict.fromkeys(("n_points", "first_slot", "last_slot"), "bigint"),
    "status": "string",
    **MODEL_PARAMETERS,
}
_FORECAST_SCHEMA = {
    **_SERIES_COLUMNS,
    "last_slot": "bigint",
    **dict.fromkeys(_FORECAST_COLUMNS, "array<double>"),
}
_BACKTEST_SCHEMA = {
    **_SERIES_COLUMNS,
    "slot": "bigint",
    "y": "double",
    "n_train": "bigint",
    **dict.fromkeys(_FORECAST_COLUMNS, "double"),
}


def fit_models(history: DataFrame) -> DataFrame:
    """Fit one model per series. Each row's `status` is 'READY', or 'TOO_SHORT' or 'FAILED' if it has no model."""
    fitted = _group_by_series(history).applyInPandas(
        _fit_model_row, to_ddl(_MODEL_SCHEMA)
    )
    return fitted.withColumns(
        {
            "first_ds": slot_start(col("first_slot")),
            "last_ds": slot_start(col("last_slot")),
        }
    )


def predict(models: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Return each ready model's forecast in 15-minute steps from the end of its history."""
    steps = np.arange(1, _horizon_steps(horizon_hours) + 1)

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parameters = batch[list(seasonal.SeasonalModel._fields)].itertuples(
                index=False
            )
            predictions = [
                seasonal.SeasonalModel(*row).predict(steps) for row in parameters
            ]
            yield batch[[*SERIES, "last_slot"]].join(
                pd.DataFrame(predictions, index=batch.index, columns=_FORECAST_COLUMNS)
            )

    ship_package(models.sparkSession)
    ready_models = models.where("status = 'READY'").withColumn(
        "last_slot", time_slot_index(col("last_ds"))
    )
    forecasts = ready_models.select(
        *SERIES, "last_slot", *MODEL_PARAMETERS
    ).mapInPandas(predict_batches, to_ddl(_FORECAST_SCHEMA))
    step_no = col("index") + 1
    return forecasts.select(
        *SERIES,
        "last_slot",
        posexplode(arrays_zip(*_FORECAST_COLUMNS)).alias("index", "band"),
    ).select(
        *SERIES,
        step_no.alias("step_no"),
        slot_start(col("last_slot") + step_no).alias("ds"),
        "band.*",
    )


def train_forecast_models(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    model_folder: str | None = None,
    lookback_days: int = 30,
    machine_code: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Train and upsert models for the selected series (all by default), and return a training summary."""
    models = _train_and_store(
        _load_history(spark, data, as_of, lookback_days, machine_code, metric),
        model_folder,
    )
    return models.select(
        *SERIES, "n_points", "first_ds", "last_ds", "status", "train_rmse"
    )


def stored_models(spark: SparkSession, model_folder: str) -> DataFrame:
    """Read the stored models, including their status and training timestamp."""
    return Warehouse(spark, model_folder)[FORECAST_MODEL].read()


def sensor_forecast(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    horizon_hours: int = 24,
    lookback_days: int = 30,
    machine_code: str | None = None,
    metric: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Forecast the selected series with a 95% prediction interval, fitting models unless `model_folder` is given."""
    return predict(
        _load_or_fit_models(
            spark, data, as_of, lookback_days, machine_code, metric, model_folder
        ),
        horizon_hours,
    )


def forecast_page(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    horizon_hours: int = 6,
    lookback_days: int = 7,
    machine_code: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Train on the lookback window and return 'HISTORY' and 'FORECAST' rows with status and critical threshold.

    If `data` is a warehouse, the new models replace the stored models for the selected series.
    """
    _horizon_steps(horizon_hours)
    star = open_star(spark, data)
    history = sensor_history(
        spark, star, as_of, lookback_days, machine_code, metric
    ).drop("point_no")
    history = materialize(history, "series")
    models = _train_and_store(
        _repartition_by_series(history, star),
        data if is_warehouse(spark, data) else None,
    )
    actuals = history.join(models.select(*SERIES, "status"), list(SERIES)).withColumn(
        "kind", lit("HISTORY")
    )
    forecasts = predict(models, horizon_hours).withColumns(
        {"kind": lit("FORECAST"), "status": lit("READY")}
    )
    threshold = metric_attribute(col("metric_name"), "critical_threshold").alias(
        "critical_threshold"
    )
    combined = actuals.unionByName(forecasts, allowMissingColumns=True)
    return combined.select(
        *SERIES, "ds", "kind", "status", "y", *_FORECAST_COLUMNS, threshold
    )


def forecast_backtest(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    horizon_hours: int = 24,
    lookback_days: int = 30,
    machine_code: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Hold out the last `horizon_hours` of each series, train on the rest, and return forecasts alongside actuals."""
    holdout_steps = _horizon_steps(horizon_hours)

    def backtest_series(history: pd.DataFrame) -> pd.DataFrame:
        is_holdout = history["slot"] > history["slot"].max() - holdout_steps
        training = history[~is_holdout]
        holdout = history[is_holdout]
        _, model = _try_to_fit(training)
        if model is None:
            return pd.DataFrame()
        predictions = model.predict(
            (holdout["slot"] - training["slot"].max()).to_numpy()
        )
        return holdout.assign(
            n_train=len(training), **dict(zip(_FORECAST_COLUMNS, predictions))
        )

    grouped = _group_by_series(
        _load_history(spark, data, as_of, lookback_days, machine_code, metric)
    )
    results = grouped.applyInPandas(backtest_series, to_ddl(_BACKTEST_SCHEMA))
    return results.select(
        *SERIES, slot_start(col("slot")).alias("ds"), "y", "n_train", *_FORECAST_COLUMNS
    )


def forecast_threshold_warnings(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    horizon_hours: int = 24,
    lookback_days: int = 30,
    machine_code: str | None = None,
    metric: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Flag a series 'BREACH' if its forecast reaches the critical threshold, 'AT_RISK' if only the upper bound does."""
    models = _load_or_fit_models(
        spark,
        data,
        as_of,
        lookback_days,
        machine_code,
        metric,
        model_folder,
        ALARMED_METRIC_NAMES,
    )
    threshold = metric_attribute(col("metric_name"), "critical_threshold")
    warning = when(F.max("yhat") >= threshold, "BREACH").when(
        F.max("yhat_upper") >= threshold, "AT_RISK"
    )
    return (
        predict(models, horizon_hours)
        .groupBy(*SERIES)
        .agg(
            threshold.alias("critical_threshold"),
            (F.min("ds") - lit(QUARTER_HOUR)).alias("last_ds"),
            F.max("yhat").alias("peak_yhat"),
            F.max("yhat_upper").alias("peak_upper"),
            F.min(when(col("yhat") >= threshold, col("ds"))).alias("first_breach_ds"),
            warning.otherwise("OK").alias("warning"),
        )
    )


def _horizon_steps(hours: int) -> int:
    if hours not in HORIZON_HOURS:
        raise InvalidArgumentError(
            f"The horizon must be one of {HORIZON_HOURS} hours, not {hours}."
        )
    return hours * (HOUR // QUARTER_HOUR)


def _load_or_fit_models(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    lookback_days: int,
    machine_code: str | None,
    metric: str | None,
    model_folder: str | None,
    among: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    series_filter = selector_filter(
        col("machine_code"), machine_code
    ) & selector_filter(col("metric_name"), metric)
    series_filter &= col("metric_name").isin(*among)
    if model_folder:
        return stored_models(spark, model_folder).where(series_filter)
    return fit_models(
        _load_history(spark, data, as_of, lookback_days, machine_code, metric).where(
            series_filter
        )
    )


def _train_and_store(history: DataFrame, model_folder: str | None) -> DataFrame:
    table = Warehouse(history.sparkSession, model_folder)[FORECAST_MODEL]
    return table.rows_of(
        table.upsert(
            add_lineage_columns(fit_models(history)).withColumnRenamed(
                "loaded_at", "trained_at"
            )
        )
    )


def _load_history(
    spark: SparkSession,
    data: str | Star,
    as_of: date,
    lookback_days: int,
    machine_code: str | None,
    metric: str | None,
) -> DataFrame:
    star = open_star(spark, data)
    return _repartition_by_series(
        sensor_history(spark, star, as_of, lookback_days, machine_code, metric), star
    )


def _repartition_by_series(history: DataFrame, star: Star) -> DataFrame:
    """Size partitions by series count rather than bytes, since fitting is CPU-bound. Use at least one per core."""
    num_partitions = math.ceil(
        star.machine.count() * len(METRIC_NAMES) / SERIES_PER_TASK
    )
    return history.repartition(
        max(num_partitions, history.sparkSession.sparkContext.defaultParallelism),
        *SERIES,
    )


def _group_by_series(history: DataFrame) -> GroupedData:
    ship_package(history.sparkSession)
    return history.select(
        *SERIES, time_slot_index(col("ds")).alias("slot"), "y"
    ).groupBy(*SERIES)


def _try_to_fit(history: pd.DataFrame) -> tuple[str, seasonal.SeasonalModel | None]:
    """Return (status, model). Fit failures are reported as a status so one bad series does not fail the job."""
    if len(history) < MIN_POINTS:
        return "TOO_SHORT", None
    history = history.sort_values("slot")
    try:
        with np.errstate(over="raise", invalid="raise"):
            return "READY", seasonal.fit(
                (history["slot"] - history["slot"].max()).to_numpy(),
                history["y"].to_numpy(),
            )
    except (FloatingPointError, np.linalg.LinAlgError):
        return "FAILED", None


def _fit_model_row(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
    status, model = _try_to_fit(history)
    history_stats = {
        "n_points": len(history),
        "first_slot": history["slot"].min(),
        "last_slot": history["slot"].max(),
    }
    parameters = model._asdict() if model else dict.fromkeys(MODEL_PARAMETERS)
    return pd.DataFrame(
        [{**dict(zip(SERIES, key)), **history_stats, "status": status, **parameters}]
    )
