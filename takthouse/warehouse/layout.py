"""Warehouse table specs: seven dimensions, five facts, eight staging tables, and the tables used by other jobs.

Columns named `*_key` are warehouse surrogate keys. Columns named `*_id` are source IDs or IDs of a seeded dimension.
"""

from dataclasses import replace

from takthouse.functions.schemas import Columns
from takthouse.sources.schemas import BATCH_CHANGES, RAW_SCHEMAS
from takthouse.warehouse.table import TableSpec


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def _source_columns(table: str, *exclude: str) -> dict[str, str]:
    return {
        name: sql_type
        for name, sql_type in RAW_SCHEMAS[table].items()
        if name not in exclude
    }


TIME = "timestamp_ntz"
MINUTES = "decimal(18,2)"
LINEAGE_COLUMNS = {"run_id": "string", "loaded_at": TIME}
WINDOW_STATISTICS = {
    **_columns_of_type("double", "avg_value", "min_value", "max_value"),
    "sample_count": "bigint",
}

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        **_columns_of_type("int", "year", "quarter", "month_number"),
        "month_name": "string",
        **_columns_of_type("int", "week_number", "day_of_month", "day_of_week"),
        **_columns_of_type("string", "day_name", "is_weekend", "is_holiday"),
    },
    key=("date_id",),
)
DIM_SHIFT = TableSpec(
    "dim_shift",
    {
        "shift_id": "int",
        **_columns_of_type("string", "shift_code", "shift_name"),
        **_columns_of_type(
            "int", "start_hour", "start_minute", "end_hour", "end_minute"
        ),
        "crosses_midnight": "string",
    },
    key=("shift_id",),
)
DIM_METRIC = TableSpec(
    "dim_metric",
    {
        "metric_id": "int",
        **_columns_of_type("string", "metric_name", "unit"),
        "station": "int",
        **_columns_of_type("double", "normal_min", "normal_max", "critical_threshold"),
        "description": "string",
    },
    key=("metric_id",),
)
DIM_DEFECT_TYPE = TableSpec(
    "dim_defect_type",
    {
        "defect_code": "string",
        "defect_id": "bigint",
        "parent_code": "string",
        "parent_defect_id": "bigint",
        "root_code": "string",
        "hierarchy_level": "int",
        **_columns_of_type("string", "is_leaf", "description"),
        "severity": "int",
        "category": "string",
    },
    key=("defect_code",),
    serial="defect_id",
)
DIM_LINE = TableSpec(
    "dim_line",
    {
        **_columns_of_type("bigint", "line_key", "line_id"),
        **_columns_of_type(
            "string", "line_code", "line_name", "area", "process_type", "is_active"
        ),
    },
    key=("line_id",),
    serial="line_key",
)
DIM_BATTERY_MODEL = TableSpec(
    "dim_battery_model",
    {
        **_columns_of_type("bigint", "model_key", "model_id"),
        **_columns_of_type("string", "model_code", "model_name"),
        **_source_columns(
            "battery_model", "name", "casing_part_no", "cover_part_no", "is_active"
        ),
        **_columns_of_type("string", "capacity_class", "chemistry", "is_active"),
    },
    key=("model_id",),
    serial="model_key",
)
DIM_MACHINE = TableSpec(
    "dim_machine",
    {
        **_columns_of_type("bigint", "machine_key", "machine_id"),
        **_columns_of_type("string", "machine_code", "machine_type"),
        "sequence_position": "int",
        **_columns_of_type("bigint", "line_id", "line_key"),
        "line_name": "string",
        "install_date": "date",
        "is_active": "string",
    },
    key=("machine_id",),
    serial="machine_key",
)


def _fact(name: str, columns: Columns, key: tuple[str, ...]) -> TableSpec:
    all_columns = {
        f"{name}_key": "bigint",
        "date_id": "int",
        **columns,
        **LINEAGE_COLUMNS,
    }
    return TableSpec(
        f"fact_{name}", all_columns, key, partition="date_id", serial=f"{name}_key"
    )


FACT_PRODUCTION = _fact(
    "production",
    {
        "shift_id": "int",
        **_columns_of_type(
            "bigint",
            "line_key",
            "model_key",
            "batch_id",
            "order_id",
            "line_id",
            "model_id",
        ),
        **_columns_of_type(
            "bigint", "qty_planned", "qty_out", "order_prior_qty", "order_total_qty"
        ),
        **_columns_of_type(MINUTES, "duration_min", "planned_min", "slippage_min"),
        "yield_rate": "decimal(18,4)",
        **_columns_of_type(
            TIME,
            "order_planned_start",
            "order_planned_end",
            "batch_planned_start",
            "batch_planned_end",
        ),
        **_columns_of_type(TIME, "start_time", "end_time"),
    },
    key=("batch_id",),
)
FACT_QUALITY = _fact(
    "quality",
    {
        "shift_id": "int",
        **_columns_of_type(
            "bigint",
            "line_key",
            "model_key",
            "qc_id",
            "batch_id",
            "line_id",
            "model_id",
        ),
        **_columns_of_type("bigint", "qty_inspected", "qty_passed", "qty_failed"),
        "defect_rate_pct": "decimal(18,2)",
        "inspected_at": TIME,
    },
    key=("qc_id",),
)
# Findings are upserted per inspection rather than per row, so a withdrawn finding is deleted.
FACT_DEFECT = _fact(
    "defect",
    {
        **_columns_of_type(
            "bigint",
            "line_key",
            "model_key",
            "defect_id",
            "qc_id",
            "batch_id",
            "line_id",
            "model_id",
        ),
        "defect_code": "string",
        "qty_affected": "bigint",
    },
    key=("qc_id",),
)
FACT_DOWNTIME = _fact(
    "downtime",
    {
        "shift_id": "int",
        **_columns_of_type(
            "bigint",
            "line_key",
            "machine_key",
            "event_id",
            "batch_id",
            "line_id",
            "machine_id",
        ),
        **_columns_of_type("string", "reason_code", "is_planned"),
        "duration_min": MINUTES,
        **_columns_of_type(TIME, "start_ts", "end_ts"),
    },
    key=("event_id",),
)
FACT_SENSOR = _fact(
    "sensor",
    {
        **_columns_of_type("bigint", "machine_key", "machine_id"),
        "metric_id": "int",
        **_columns_of_type(TIME, "window_start", "window_end"),
        **WINDOW_STATISTICS,
    },
    key=("date_id", "metric_id", "machine_key", "window_start"),
)


def _staging_spec(name: str, columns: Columns) -> TableSpec:
    return TableSpec(
        f"stg_{name}", {**columns, "src_system": "string", **LINEAGE_COLUMNS}
    )


STG_PRODUCTION_BATCH = _staging_spec(
    "production_batch",
    {
        "batch_id": "bigint",
        "interval_start": TIME,
        **_columns_of_type(
            "bigint", "order_id", "line_id", "model_id", "qty_planned", "qty_out"
        ),
        **_columns_of_type(
            TIME, "start_time", "end_time", "order_planned_start", "order_planned_end"
        ),
        **_columns_of_type("bigint", "order_total_qty", "order_prior_qty"),
    },
)
STG_QC_RECORD = _staging_spec(
    "qc_record",
    {
        "qc_id": "bigint",
        "interval_start": TIME,
        **_columns_of_type(
            "bigint", "batch_id", "qty_inspected", "qty_passed", "qty_failed"
        ),
        "inspected_at": TIME,
    },
)
STG_QC_DEFECT = _staging_spec(
    "qc_defect",
    {
        "qc_id": "bigint",
        "defect_code": "string",
        "interval_start": TIME,
        **_columns_of_type("bigint", "qty_affected", "batch_id"),
        "inspected_at": TIME,
    },
)
STG_DOWNTIME_EVENT = _staging_spec(
    "downtime_event",
    {
        "event_id": "bigint",
        "interval_start": TIME,
        "machine_id": "bigint",
        "machine_code": "string",
        **_columns_of_type("bigint", "line_id", "batch_id"),
        **_columns_of_type("string", "reason_code", "is_planned"),
        **_columns_of_type(TIME, "start_ts", "end_ts"),
        "duration_min": MINUTES,
    },
)
STG_SENSOR_AGG = _staging_spec(
    "sensor_agg",
    {
        **_columns_of_type("string", "machine_code", "metric_name"),
        **_columns_of_type(TIME, "window_start", "window_end"),
        **WINDOW_STATISTICS,
    },
)
STG_LINE = _staging_spec("line", _source_columns("production_line"))
STG_BATTERY_MODEL = _staging_spec(
    "battery_model", _source_columns("battery_model", "casing_part_no", "cover_part_no")
)
STG_MACHINE = _staging_spec("machine", _source_columns("machine"))

DIMENSIONS = (
    DIM_DATE,
    DIM_SHIFT,
    DIM_METRIC,
    DIM_DEFECT_TYPE,
    DIM_LINE,
    DIM_BATTERY_MODEL,
    DIM_MACHINE,
)
FACTS = {
    "production": FACT_PRODUCTION,
    "quality": FACT_QUALITY,
    "defect": FACT_DEFECT,
    "downtime": FACT_DOWNTIME,
    "sensor": FACT_SENSOR,
}
STAGING_BY_FACT = {
    "production": STG_PRODUCTION_BATCH,
    "quality": STG_QC_RECORD,
    "defect": STG_QC_DEFECT,
    "downtime": STG_DOWNTIME_EVENT,
    "sensor": STG_SENSOR_AGG,
}
STAGING = (*STAGING_BY_FACT.values(), STG_LINE, STG_BATTERY_MODEL, STG_MACHINE)
STAR_TABLES = (*DIMENSIONS, *FACTS.values(), *STAGING)

# Nullable columns of the star schema. All others are required.
OPTIONAL_COLUMNS = {
    DIM_METRIC.name: ("station", "critical_threshold"),
    DIM_DEFECT_TYPE.name: (
        "parent_code",
        "parent_defect_id",
        "root_code",
        "hierarchy_level",
        "severity",
        "category",
    ),
    DIM_LINE.name: ("area",),
    DIM_BATTERY_MODEL.name: tuple(
        name for name in DIM_BATTERY_MODEL.columns if name.startswith(("spec_", "dim_"))
    ),
    DIM_MACHINE.name: ("line_key", "line_name", "install_date"),
    FACT_PRODUCTION.name: (
        "planned_min",
        "slippage_min",
        "yield_rate",
        "batch_planned_start",
        "batch_planned_end",
    ),
    FACT_QUALITY.name: ("defect_rate_pct",),
    FACT_DOWNTIME.name: ("batch_id",),
}


def get_business_key(spec: TableSpec) -> tuple[str, ...]:
    """Return the business key that identifies a single row. Only the defect fact is upserted on a coarser key."""
    return (*spec.key, "defect_code") if spec is FACT_DEFECT else spec.key


# The facts that come from production records, as opposed to the sensor feed.
RECORD_FACTS = ("production", "quality", "defect", "downtime")

# Quarantine tables for each fact's rejected source rows. `src_id` holds the fact's upsert key.
REJECTS = {
    fact: TableSpec(
        f"rejected_{fact}",
        {
            "src_id": "bigint",
            **_columns_of_type("string", "defect_code", "reason"),
            **LINEAGE_COLUMNS,
        },
        ("src_id",),
    )
    for fact in RECORD_FACTS
}
REJECTED_WINDOWS = TableSpec(
    "rejected_sensor",
    {**STG_SENSOR_AGG.columns, "reason": "string"},
    key=("machine_code", "metric_name", "window_start"),
)

# Inspections and findings that arrived before their batch was closed.
HELD = {
    fact: TableSpec(f"held_{fact}", STAGING_BY_FACT[fact].columns, ("qc_id",))
    for fact in ("quality", "defect")
}

# The outcome of each inspection loaded against the batch change feed.
INSPECTION_OUTCOMES = TableSpec(
    "inspection_settlement",
    {
        "id_range": "int",
        **_columns_of_type("bigint", "qc_id", "batch_id"),
        "status": "string",
        **_columns_of_type(TIME, "extracted_run", "settled_run"),
        "date_id": "int",
        "line_id": "bigint",
        "shift_id": "int",
        "model_id": "bigint",
        "defect_rate_pct": "decimal(18,2)",
        "finding_count": "bigint",
    },
    key=("qc_id",),
    partition="id_range",
)

EXTRACT_LOG = TableSpec(
    "extract_log",
    {
        "interval_start": TIME,
        "staging_table": "string",
        "row_count": "bigint",
        **LINEAGE_COLUMNS,
    },
    key=("staging_table", "interval_start"),
)

# Source tables enriched with derived columns.
BATCH_WITH_STATUS = TableSpec(
    "batch_with_status",
    {
        **_source_columns("production_batch"),
        "status_code": "string",
        "event_count": "bigint",
    },
)
DOWNTIME_WITH_DURATION = TableSpec(
    "downtime_with_duration",
    {**_source_columns("downtime_event"), "duration_min": MINUTES},
)

MODEL_PARAMETERS = {
    "history_steps": "bigint",
    **_columns_of_type("array<double>", "coefficients", "uncertainty"),
    **_columns_of_type("double", "half_band", "train_rmse"),
}
FORECAST_MODEL = TableSpec(
    "forecast_model",
    {
        **_columns_of_type("string", "machine_code", "metric_name", "status"),
        "n_points": "bigint",
        **_columns_of_type(TIME, "first_ds", "last_ds", "trained_at"),
        **MODEL_PARAMETERS,
    },
    key=("machine_code", "metric_name"),
)

# Tables maintained by the streaming jobs.
_WINDOW_KEY_COLUMNS = {
    "date_id": "int",
    **_columns_of_type("string", "machine_code", "metric_name"),
    "window_start": TIME,
}
CLOSED_WINDOWS = TableSpec(
    "closed_windows",
    {**_WINDOW_KEY_COLUMNS, **WINDOW_STATISTICS},
    key=tuple(_WINDOW_KEY_COLUMNS),
    partition="date_id",
)
PREVIEW_WINDOWS = replace(CLOSED_WINDOWS, name="preview_windows")
CRITICAL_ALERTS = TableSpec(
    "critical_alerts",
    {
        **_WINDOW_KEY_COLUMNS,
        "line_id": "bigint",
        "first_ts": TIME,
        "peak_value": "double",
        "critical_points": "bigint",
    },
    key=tuple(_WINDOW_KEY_COLUMNS),
    partition="date_id",
)
REJECTED_READINGS = TableSpec(
    "rejected_readings", {**_source_columns("sensor_reading"), "reason": "string"}
)
TOO_LATE_READINGS = TableSpec("too_late_readings", _source_columns("sensor_reading"))
LIVE_BATCH_STATUS = TableSpec(
    "live_batch_status",
    {
        "id_range": "int",
        "batch_id": "bigint",
        "status_code": "string",
        **_columns_of_type("bigint", "last_event_id", "start_event_id", "end_event_id"),
        **_columns_of_type(TIME, "start_time", "end_time"),
        "event_count": "bigint",
    },
    key=("batch_id",),
    partition="id_range",
)
LIVE_PARETO = TableSpec(
    "live_defect_pareto",
    {
        "line_id": "bigint",
        "defect_code": "string",
        **_columns_of_type("bigint", "occurrence_count", "total_qty_affected"),
        "pct_of_line": "decimal(18,2)",
    },
    key=("line_id", "defect_code"),
)
LIVE_OEE = TableSpec(
    "live_oee",
    {
        "date_id": "int",
        "line_id": "bigint",
        "shift_id": "int",
        **_columns_of_type("double", "availability", "performance", "quality", "oee"),
        "total_qty_out": "bigint",
        **_columns_of_type(MINUTES, "planned_min", "downtime_min"),
        "total_inspected": "bigint",
    },
    key=("date_id", "line_id", "shift_id"),
    partition="date_id",
)

# State tables holding the rows each stream has seen so far, keyed by stream name.
_READING_COLUMNS = {
    **_columns_of_type("bigint", "window_id", "machine_id"),
    "metric_id": "int",
    "ts": TIME,
    "value": "double",
}
READINGS_SEEN = {
    stream: TableSpec(
        f"seen_by_{stream}",
        {"date_id": "int", **_READING_COLUMNS},
        ("window_id",),
        "date_id",
        clustered=True,
    )
    for stream in ("sensor_facts", "closed_windows", "critical_alerts")
}
# Days before the maximum `open_date_id` are sealed. Each stream routes their late readings to a separate table.
SENSOR_SEALS = TableSpec("sensor_seals", {"open_date_id": "int"})
READINGS_AFTER_SEAL = {
    stream: TableSpec(f"after_seal_{stream}", spec.columns)
    for stream, spec in READINGS_SEEN.items()
}
BATCHES_SEEN = {
    stream: TableSpec(
        f"seen_by_{stream}",
        {"id_range": "int", **_source_columns("production_batch")},
        key=("batch_id",),
        partition="id_range",
    )
    for stream in ("production_facts", "quality_facts", "oee")
}
CURRENT_BATCHES = TableSpec(
    "current_batches",
    {"id_range": "int", **_source_columns(BATCH_CHANGES)},
    key=("batch_id",),
    partition="id_range",
)

ALL_TABLES = (
    *STAR_TABLES,
    *REJECTS.values(),
    REJECTED_WINDOWS,
    *HELD.values(),
    INSPECTION_OUTCOMES,
    EXTRACT_LOG,
    BATCH_WITH_STATUS,
    DOWNTIME_WITH_DURATION,
    FORECAST_MODEL,
    CLOSED_WINDOWS,
    PREVIEW_WINDOWS,
    CRITICAL_ALERTS,
    REJECTED_READINGS,
    TOO_LATE_READINGS,
    LIVE_BATCH_STATUS,
    LIVE_PARETO,
    LIVE_OEE,
    *READINGS_SEEN.values(),
    SENSOR_SEALS,
    *READINGS_AFTER_SEAL.values(),
    *BATCHES_SEEN.values(),
    CURRENT_BATCHES,
)
