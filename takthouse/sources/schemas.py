"""Declared schemas of the twelve raw tables. Timestamps are timezone-naive and represent UTC."""

from takthouse.functions.schemas import Columns

SOURCE_SCHEMAS: dict[str, Columns] = {
    "production_line": {"line_id": "bigint", "name": "string", "area": "string"},
    "machine": {
        "machine_id": "bigint",
        "line_id": "bigint",
        "machine_code": "string",
        "machine_type": "string",
        "sequence_position": "int",
        "install_date": "date",
    },
    "battery_model": {
        "model_id": "bigint",
        "model_code": "string",
        "name": "string",
        "spec_plate_count": "int",
        "spec_weight_kg": "decimal(5,2)",
        "spec_terminal_type": "string",
        "casing_part_no": "string",
        "cover_part_no": "string",
        "dim_length_mm": "decimal(6,1)",
        "dim_width_mm": "decimal(6,1)",
        "dim_height_mm": "decimal(6,1)",
        "is_active": "string",
    },
    "defect_type": {
        "defect_code": "string",
        "parent_code": "string",
        "description": "string",
        "severity": "int",
        "category": "string",
    },
    "event_reason": {
        "reason_code": "string",
        "description": "string",
        "category": "string",
        "is_planned": "string",
    },
    "production_order": {
        "order_id": "bigint",
        "model_id": "bigint",
        "qty_ordered": "int",
        "planned_start": "timestamp_ntz",
        "planned_end": "timestamp_ntz",
    },
    "production_batch": {
        "batch_id": "bigint",
        "order_id": "bigint",
        "line_id": "bigint",
        "qty_planned": "int",
        "qty_out": "int",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    "batch_status_event": {
        "event_id": "bigint",
        "batch_id": "bigint",
        "status_code": "string",
        "reason_code": "string",
        "event_ts": "timestamp_ntz",
        "notes": "string",
    },
    "qc_record": {
        "qc_id": "bigint",
        "batch_id": "bigint",
        "qty_inspected": "int",
        "qty_passed": "int",
        "qty_failed": "int",
        "inspected_at": "timestamp_ntz",
    },
    "qc_defect": {
        "qc_id": "bigint",
        "defect_code": "string",
        "qty_affected": "int",
        "notes": "string",
    },
    "downtime_event": {
        "event_id": "bigint",
        "machine_id": "bigint",
        "batch_id": "bigint",
        "reason_code": "string",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
    },
    "sensor_reading": {
        "machine_code": "string",
        "metric_name": "string",
        "ts": "timestamp_ntz",
        "value": "double",
        "measurement": "string",
        "stage": "string",
        "received_at": "timestamp_ntz",
    },
}

# A plant may also send its batch table as a change data feed, with a full row image for each version of a batch.
BATCH_CHANGES = "production_batch_change"
RAW_SCHEMAS = SOURCE_SCHEMAS | {
    BATCH_CHANGES: {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        **SOURCE_SCHEMAS["production_batch"],
    }
}
