"""Builders for small plant test datasets. All names and values are synthetic, and many are intentionally invalid."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from takthouse.sources.schemas import RAW_SCHEMAS
from takthouse.sources.source import table_path

Tables = Mapping[str, Sequence[tuple]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,1)": pa.decimal128(6, 1),
}
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)
MAX_INT32 = 2**31 - 1


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-03-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-01 {text}")


def make_reading(
    machine, metric, ts, value, received_at=None, measurement="station_1"
) -> tuple:
    return machine, metric, ts, value, measurement, None, received_at


def append_raw_files(folder: Path, tables: Tables) -> str:
    """Append one Parquet file to each of the given raw tables. Rows may omit trailing columns."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[sql_type])
                for column, sql_type in RAW_SCHEMAS[name].items()
            ]
        )
        table_folder = Path(table_path(str(folder), name))
        table_folder.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row)) for row in rows]
        # Write to a hidden file, which streams ignore, then rename it so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), table_folder / ".new")
        (table_folder / ".new").rename(
            table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet"
        )
    return str(folder)


def write_raw_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all raw tables. Unspecified tables get the default master data, if any, and are otherwise empty."""
    return append_raw_files(
        folder, dict.fromkeys(RAW_SCHEMAS, ()) | MASTER_DATA | tables
    )


MASTER_DATA = {
    "production_line": [
        (1, " Cos formation ", "hall"),
        (2, "pasting", None),
        (10, "Wrapping", ""),
        (123, "FORMATION"),
    ],
    "machine": [
        (1, 1, "A-1", "OVEN", 1, date(2020, 1, 1)),
        (2, 1, "A-2", "PRESS", 2),
        (3, 1, "A-3", "WELDER", 3),
        (4, 2, "B-1", "OVEN", 1),
        (5, 2, "B-2", "PRESS", 2),
        (10, 10, "C-4", "WRAPPER", 4),
        (2**40, 999, "LOST-1", "OVEN", 1),
    ],
    "battery_model": [
        (
            1,
            "X-160AH",
            "Big",
            12,
            Decimal("20.50"),
            "CONE",
            None,
            None,
            Decimal("300.1"),
            None,
            None,
            "Y",
        ),
        (
            2,
            "X-100AH/75AH",
            "Dual",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            "N",
        ),
        (3, "x-60ah", "Small", None, None, None, None, None, None, None, None, "y"),
        (20, "X-100AH", "Heavy", None, None, None, None, None, None, None, None, "Y"),
    ],
    "defect_type": [
        ("ROOT", None, "top", None, "ROOT"),
        ("GROUP", "ROOT", "middle", None, "GROUP"),
        ("CRACK", "GROUP", "leaf", 3, "LEAF"),
        ("LEAK", "ROOT", "leaf", 5, "LEAF"),
        ("ALONE", None, "a leaf that is its own root", 1, "LEAF"),
        ("ORPHAN", "GONE", "its parent is unknown", 0, "LEAF"),
        ("UNSORTED", "ROOT", "has no category", 6, None),
        ("SELF", "SELF", "its own parent", 2, "LEAF"),
        *(
            (f"LOOP{n}", f"LOOP{(n + 1) % 3}", "in a loop", None, "GROUP")
            for n in range(3)
        ),
        ("BELOW_LOOP", "LOOP1", "hangs on a loop", 2, "LEAF"),
        *(
            (f"DEEP{n}", f"DEEP{n - 1}" if n else "GROUP", "in a long chain", 1, "LEAF")
            for n in range(9)
        ),
        ("Ａ", "ROOT", "sorts before the next by code point", 1, "LEAF"),
        ("\U0001f50b", "ROOT", "sorts before the last in UTF-16", 1, "LEAF"),
    ],
    "event_reason": [
        ("JAM", "jam", "FAULT", "N"),
        ("AIR", "air", "SITE", "N"),
        ("WASH", "wash", "CARE", "Y"),
    ],
}


def make_edge_case_records() -> Tables:
    """Generate deterministic production records and readings covering every edge case the raw schemas allow."""
    rng = random.Random(7)
    orders = _make_orders(rng)
    batches = _make_batches(rng, orders)
    inspections = _make_inspections(rng, batches)
    return {
        "production_order": orders,
        "production_batch": batches,
        "batch_status_event": _make_status_events(rng, batches),
        "qc_record": inspections,
        "qc_defect": _make_findings(rng, inspections),
        "downtime_event": _make_downtime_events(rng, batches),
        "sensor_reading": _make_readings(rng),
        "production_batch_change": _make_batch_changes(rng, batches),
    }


# Timestamps cluster around midnight, shift changes, period boundaries, and the New York DST gap.
ANCHOR_TIMESTAMPS = [
    parse_ts(text)
    for text in (
        "2024-02-13 00:00",
        "2024-02-20 00:00",
        "2024-02-29 07:30",
        "2024-03-01 00:00",
        "2024-03-01 10:00",
        "2024-03-04 12:00",
        "2024-03-10 02:30",
        "2024-03-13 16:30",
    )
]


def _random_timestamp(rng: random.Random) -> datetime:
    aligned_ts = rng.choice(ANCHOR_TIMESTAMPS) + rng.randint(-14, 14) * 5 * MINUTE
    return (
        aligned_ts + rng.choice([0, 0, 1, -1, rng.randrange(300_000_000)]) * MICROSECOND
    )


def _random_duration(rng: random.Random) -> timedelta:
    edge_cases = [
        0 * MINUTE,
        MICROSECOND,
        -3 * MINUTE,
        -40 * MINUTE,
        300_000 * MICROSECOND,
        timedelta(days=3, seconds=1),
    ]
    typical = (
        rng.randint(1, 9) * 5 * MINUTE
        + rng.choice([0, rng.randrange(60_000_000)]) * MICROSECOND
    )
    return rng.choice(edge_cases) if rng.random() < 0.2 else typical


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _random_ids(rng: random.Random, count: int) -> list[int]:
    """Return unique IDs in random order, mixing small values, negative values and values beyond double precision."""
    return rng.sample(
        [base + n for base in (-70, 65_500, 2**33, 2**62) for n in range(count)], count
    )


def _make_orders(rng: random.Random) -> list[tuple]:
    start_times = {order_id: _random_timestamp(rng) for order_id in range(10, 50)}
    return [
        (
            1,
            1,
            5000,
            parse_ts("2024-02-10 00:00"),
            parse_ts("2024-03-14 00:00:00.999999"),
        ),
        (2, 1, 0, parse_ts("08:00"), parse_ts("09:00")),
        (3, 2, MAX_INT32, parse_ts("2020-01-01 00:00"), parse_ts("2029-01-01 00:00")),
        (4, 2, 10, parse_ts("08:00"), parse_ts("08:00")),
        *(
            (
                n,
                rng.choice([1, 1, 2, 3, 20, 404]),
                100,
                start,
                start + 3 * _random_duration(rng),
            )
            for n, start in start_times.items()
        ),
    ]


def _make_batches(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    def make_batch(batch_id: int) -> tuple:
        start = _random_timestamp(rng)
        order_id = rng.choice(
            [1, 1, 4, 404, *(rng.choice(orders[4:])[0] for _ in range(6))]
        )
        quantities = rng.choice([0, -30, *range(1, 20)]), _maybe_null(
            rng, rng.randint(-1, 20)
        )
        times = _maybe_null(rng, start), _maybe_null(rng, start + _random_duration(rng))
        return (
            batch_id,
            order_id,
            rng.choice([1, 1, 1, 2, 2, 10, 999]),
            *quantities,
            *times,
        )

    return [
        *map(make_batch, _random_ids(rng, 300)),
        (1001, 2, 123, 5, 5, parse_ts("08:00"), parse_ts("08:20")),
        (1002, 2, 123, -5, 5, parse_ts("08:20"), parse_ts("08:40")),
        *(
            (
                1003 + n,
                3,
                1,
                MAX_INT32 - n,
                MAX_INT32,
                parse_ts("09:00"),
                parse_ts("09:10"),
            )
            for n in range(3)
        ),
        (
            1006,
            1,
            1,
            10,
            9,
            parse_ts("1969-12-31 23:59:59.5"),
            parse_ts("2024-03-01 10:20"),
        ),
        (
            1007,
            1,
            2,
            10,
            9,
            parse_ts("2023-12-31 22:00"),
            parse_ts("2023-12-31 23:59:59.999999"),
        ),
    ]


def _make_batch_changes(rng: random.Random, batches: list[tuple]) -> list[tuple]:
    """Generate change records that mix in values from other batches, with timestamps unrelated to ID order."""

    def make_change(change_id: int, batch: tuple) -> tuple:
        mixed_row = [
            rng.choice([original] * 4 + [other])
            for original, other in zip(batch, rng.choice(batches))
        ]
        changed_at = (batch[6] or _random_timestamp(rng)) + rng.choice(
            [-30, 0, 0, 5, 15, 40, 3000]
        ) * MINUTE
        return (
            change_id,
            changed_at,
            batch[0],
            *mixed_row[1:6],
            rng.choice([mixed_row[6], mixed_row[6], None]),
        )

    sampled_batches = rng.choices(batches[:-7], k=900)
    return list(
        map(make_change, _random_ids(rng, len(sampled_batches)), sampled_batches)
    )


def _make_status_events(rng: random.Random, batches: list[tuple]) -> list[tuple]:
    codes = [
        "CREATED",
        "STARTED",
        "STARTED",
        "PAUSED",
        "RESUMED",
        "HELD",
        "COMPLETED",
        "ABORTED",
        "completed",
        "",
    ]
    batch_ids = [1001] * 100 + [404] * 3 + [batch[0] for batch in batches]
    event_keys = dict.fromkeys(
        (rng.choice(batch_ids), _random_timestamp(rng)) for _ in range(900)
    )
    return [
        (
            event_id,
            batch_id,
            rng.choice(codes),
            rng.choice([None, None, "JAM", "jam"]),
            ts,
        )
        for event_id, (batch_id, ts) in zip(
            _random_ids(rng, len(event_keys)), event_keys
        )
    ]


def _make_inspections(rng: random.Random, batches: list[tuple]) -> list[tuple]:
    def make_inspection(qc_id: int, batch: tuple) -> tuple:
        inspected = rng.choice([0, -8, 3, 16, 32, 800])
        failed = rng.choice([-1, 0, 1, 1, 3, 5])
        inspected_at = (batch[6] or _random_timestamp(rng)) + rng.choice(
            [0, 2, 5, 15, 2000]
        ) * MINUTE
        return (
            qc_id,
            rng.choice([404] + [batch[0]] * 15),
            inspected,
            inspected - abs(failed),
            failed,
            inspected_at,
        )

    sampled_batches = [*rng.choices(batches, k=330), *batches[-7:]]
    overflow_row = (1001, 1003, MAX_INT32, MAX_INT32, MAX_INT32, parse_ts("09:12"))
    return [
        *map(make_inspection, _random_ids(rng, len(sampled_batches)), sampled_batches),
        overflow_row,
    ]


def _make_findings(rng: random.Random, inspections: list[tuple]) -> list[tuple]:
    codes = [row[0] for row in MASTER_DATA["defect_type"][:-2]] + [
        "crack",
        "CRACK ",
        "GONE",
    ]
    findings = [
        (qc_id, code, rng.choice([-1, 0, 1, 1, 2, 7]))
        for qc_id in (404, *(row[0] for row in inspections[:-1]))
        for code in rng.sample(codes, rng.choice([1, 1, 2, 4]))
    ]
    return [*findings[:-30], (1001, "\U0001f50b", 500), (1001, "Ａ", 500)]


def _make_downtime_events(rng: random.Random, batches: list[tuple]) -> list[tuple]:
    def make_downtime_event(event_id: int) -> tuple:
        batch = rng.choice(batches)
        start = rng.choice([batch[5], batch[6], None]) or _random_timestamp(rng)
        machine_id = rng.choice([1, 1, 2, 4, 10, 2**40, 404])
        reason = rng.choice(["JAM", "JAM", "AIR", "WASH", "jam"])
        end = _maybe_null(rng, start + _random_duration(rng) / 20)
        return (
            event_id,
            machine_id,
            rng.choice([None, None, None, batch[0], 404]),
            reason,
            start,
            end,
        )

    zero_sum_events = [
        (1001, 3, None, "JAM", parse_ts("08:00"), parse_ts("08:05")),
        (1002, 3, None, "AIR", parse_ts("08:05"), parse_ts("08:00")),
    ]
    rounding_tie_events = [
        (1003, 5, None, "JAM", parse_ts("08:00"), parse_ts("08:00:00.3")),
        (1004, 5, None, "JAM", parse_ts("08:00:00.3"), parse_ts("08:00")),
    ]
    return [
        *map(make_downtime_event, _random_ids(rng, 200)),
        *zero_sum_events,
        *rounding_tie_events,
    ]


def _make_readings(rng: random.Random) -> list[tuple]:
    metric_values = {
        "temperature_c": [24.9, 25.0, 57.1, 57.1, 70.0, 70.1, 80.0],
        "machine_state_num": [0.0, -0.0, 0.0, 0.0, 1.0],
        "cycle_count": [0.0, 5.0, 20.0, 900.0, 901.0],
        "vibration_g": [2.1],
        "current_a": [-1.0, 30.5, 60.0],
        "voltage_v": [219.0, 230.2, 251.0],
        "Voltage_V": [230.0],
        "": [1.0],
        None: [1.0],
    }

    def make_random_reading(
        machine: str | None, metric: str | None, ts: datetime
    ) -> tuple:
        invalid_value = rng.choice([None, float("nan"), float("inf"), float("-inf")])
        value = (
            invalid_value if rng.random() < 0.04 else rng.choice(metric_values[metric])
        )
        received_at = _maybe_null(
            rng, ts + rng.choice([-1, 0, 0, 0, 5, 10, 15, 35, 40, 45, 2000]) * MINUTE
        )
        return make_reading(
            machine,
            metric,
            ts,
            value,
            received_at,
            rng.choice(["STATION_1"] + ["station_1"] * 30),
        )

    machines = [
        "A-1",
        "A-1",
        "A-1",
        "A-2",
        "A-2",
        "A-3",
        "B-1",
        "LOST-1",
        "a-1",
        " A-1",
        "",
        None,
    ]
    sparse = [
        make_random_reading(
            rng.choice(machines),
            rng.choice(list(metric_values)),
            _random_timestamp(rng),
        )
        for _ in range(3000)
    ]
    dense = [
        make_random_reading(
            machine, "machine_state_num", anchor_ts + step * interval_minutes * MINUTE
        )
        for machine, interval_minutes in (("A-1", 1), ("A-2", 5), ("B-1", 3))
        for anchor_ts in ANCHOR_TIMESTAMPS[2:5]
        for step in range(-25, 25)
    ]
    long_downtime = [
        make_reading(
            "B-2", "machine_state_num", parse_ts("22:00") + 5 * n * MINUTE, 0.0
        )
        for n in range(50)
    ]
    constant = [
        make_reading("C-4", "temperature_c", parse_ts("09:00") + n * MINUTE, 1234.1)
        for n in range(0, 130, 4)
    ]
    duplicate_key_rows = [
        make_random_reading(*row[:3]) for row in rng.sample(sparse + dense, 300)
    ]
    rows = [
        *sparse,
        *dense,
        *long_downtime,
        *constant,
        *duplicate_key_rows,
        *rng.sample(sparse, 200),
    ]
    return rng.sample(rows, len(rows))
