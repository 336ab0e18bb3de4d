"""Predict a batch's defect rate from its battery model, shift, schedule overrun and line sensor features."""

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, when

from takthouse.catalog import ALARMED_METRIC_NAMES, METRIC_BY_NAME, NIGHT_SHIFT
from takthouse.errors import WarehouseError
from takthouse.functions.clock import timestamp_ntz_literal
from takthouse.models.features import (
    FEATURE_METRICS,
    SENSOR_FEATURES,
    build_inspection_features,
)
from takthouse.plans.star import Star
from takthouse.session import materialize, new_scratch_path
from takthouse.versions import Versions
from takthouse.warehouse.store import open_star

# The model's only input columns. Inspection outcomes are excluded to avoid target leakage.
INPUTS = ("model_id", "shift_id", "slippage_ratio", *SENSOR_FEATURES)

# Clipping bounds for the overrun, as a fraction of planned duration. Values outside them come from batches left open
# by mistake and carry no extra signal about quality.
OVERRUN_LIMITS = (-1.0, 1.5)

# The ridge penalty times the number of examples. Smaller training sets shrink predictions further towards the mean.
TOTAL_PENALTY = 1_000


def train(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression to `defect_rate_pct`. The normal equation solver needs no seed or iterations."""
    numeric_features = _numeric_features()
    stages = [
        StringIndexer(
            inputCol="model_id",
            outputCol="model_index",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCol="model_index", outputCol="model_flags"),
        VectorAssembler(
            inputCols=[*numeric_features, "model_flags"], outputCol="features"
        ),
        LinearRegression(
            labelCol="defect_rate_pct",
            solver="normal",
            regParam=TOTAL_PENALTY / examples.count(),
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.select(*INPUTS, "defect_rate_pct").withColumns(numeric_features)
    )


def score(model: PipelineModel, batches: DataFrame) -> DataFrame:
    """Add `predicted_pct` to rows with the `INPUTS` columns. An unseen battery model is treated as an average one."""
    predictions = model.transform(batches.withColumns(_numeric_features()))
    return predictions.select(
        *batches.columns, _clip(col("prediction"), 0.0, 100.0).alias("predicted_pct")
    )


def save_model(spark: SparkSession, model: PipelineModel, model_folder: str) -> None:
    """Save `model` to `model_folder` and publish it as the latest version."""
    versions = Versions(spark, model_folder)
    name = f"model-{uuid.uuid4().hex}"
    version, _ = versions.latest()
    model.save(f"{model_folder}/{name}")
    versions.publish(version + 1, {"folder": name})


def load_model(spark: SparkSession, model_folder: str) -> PipelineModel:
    """Load the latest model version from `model_folder` for use with `score`."""
    version, metadata = Versions(spark, model_folder).latest()
    if not version:
        raise WarehouseError(f"No model has been stored in {model_folder}.")
    return PipelineModel.load(f"{model_folder}/{metadata['folder']}")


def defect_rate_model(
    spark: SparkSession,
    data: str | Star,
    model_folder: str | None = None,
    *,
    train_before: datetime,
) -> DataFrame:
    """Train on batches that ended before `train_before`, save the model, and score the remaining batches' inspections.

    `baseline_pct` is the mean defect rate of the training set, included as a baseline prediction.
    """
    in_training = (col("end_time") < timestamp_ntz_literal(train_before)).alias(
        "in_training"
    )
    features = build_inspection_features(
        open_star(spark, data), keys=["line_id"], metrics=ALARMED_METRIC_NAMES
    )
    examples = materialize(
        features.select("qc_id", "batch_id", "defect_rate_pct", in_training, *INPUTS),
        "examples",
    )
    train_df = examples.filter("in_training")
    test_df = examples.filter("NOT in_training")
    baseline = train_df.agg(avg(col("defect_rate_pct").cast("double"))).first()[0]
    if baseline is None:
        scored = test_df.limit(0).withColumn("predicted_pct", lit(None).cast("double"))
    else:
        model = train(train_df)
        save_model(
            spark, model, model_folder or new_scratch_path(spark, "defect-rate-model")
        )
        scored = score(model, test_df)
    baseline_pct = lit(baseline).cast("double").alias("baseline_pct")
    return scored.select(
        "qc_id", "batch_id", "defect_rate_pct", baseline_pct, "predicted_pct"
    )


def _numeric_features() -> dict[str, Column]:
    """Build clipped, non-null features. Missing measurements are imputed as 0 and flagged in an indicator column."""
    feature_specs = {"overrun": (col("slippage_ratio"), *OVERRUN_LIMITS)}
    for prefix, (name, _) in FEATURE_METRICS.items():
        metric = METRIC_BY_NAME[name]
        if metric.critical_threshold is not None:
            feature_specs[prefix] = (
                col(f"{prefix}_avg"),
                metric.normal_min,
                metric.critical_threshold,
            )
    features = {"by_night": (col("shift_id") == NIGHT_SHIFT.shift_id).cast("double")}
    for prefix, (value, lower, upper) in feature_specs.items():
        centred = _clip(value, lower, upper) - (lower + upper) / 2
        features[f"{prefix}_level"] = when(value.isNotNull(), centred)
        features[f"{prefix}_missing"] = value.isNull().cast("double")
    return {name: coalesce(feature, lit(0.0)) for name, feature in features.items()}


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
