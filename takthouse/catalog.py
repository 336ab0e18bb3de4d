"""Static reference data for the plant: sensor metrics, shifts, batch statuses and reporting constants."""

from datetime import date, timedelta
from typing import NamedTuple


class Metric(NamedTuple):
    """A sensor metric. `station` is the production line position of the machines that report it."""

    metric_id: int
    metric_name: str
    unit: str
    station: int | None
    normal_min: float
    normal_max: float
    critical_threshold: float | None
    description: str


class Shift(NamedTuple):
    """A row of the shift dimension."""

    shift_id: int
    shift_code: str
    shift_name: str
    start_hour: int
    start_minute: int
    end_hour: int
    end_minute: int
    crosses_midnight: str

    @property
    def start(self) -> timedelta:
        """Start time as an offset from midnight on the shift's start date."""
        return timedelta(hours=self.start_hour, minutes=self.start_minute)

    @property
    def end(self) -> timedelta:
        """End time as an offset from midnight on the shift's start date."""
        return timedelta(
            days=1 if self.crosses_midnight == "Y" else 0,
            hours=self.end_hour,
            minutes=self.end_minute,
        )


# Sensor metrics with their normal ranges and critical thresholds. Metrics with no station are reported by all machines.
METRICS = (
    Metric(
        1, "temperature_c", "celsius", 1, 25.0, 70.0, 80.0, "Temperature of the furnace"
    ),
    Metric(
        2,
        "machine_state_num",
        "binary",
        None,
        0.0,
        1.0,
        None,
        "1 while running, 0 while stopped",
    ),
    Metric(
        3, "cycle_count", "count", 2, 0.0, 900.0, None, "Cycles since the last restart"
    ),
    Metric(4, "vibration_g", "g-force", 2, 0.0, 3.0, 5.0, "Strength of vibration"),
    Metric(5, "current_a", "ampere", 3, 0.0, 50.0, 60.0, "Current of the welder"),
    Metric(6, "voltage_v", "volt", 3, 220.0, 240.0, 250.0, "Voltage of the welder"),
)
METRIC_BY_NAME = {metric.metric_name: metric for metric in METRICS}
METRIC_NAMES = tuple(METRIC_BY_NAME)
ALARMED_METRIC_NAMES = tuple(
    metric.metric_name for metric in METRICS if metric.critical_threshold is not None
)

# The two shifts are separated by a one-hour handover each morning and evening.
DAY_SHIFT = Shift(1, "DAY", "Day Shift", 7, 30, 16, 30, "N")
NIGHT_SHIFT = Shift(2, "NIGHT", "Night Shift", 17, 30, 6, 30, "Y")
SHIFTS = (DAY_SHIFT, NIGHT_SHIFT)

# Batch lifecycle statuses.
FINISHING_STATUSES = ("COMPLETED", "ABORTED")
BATCH_STATUSES = (
    "CREATED",
    "STARTED",
    "PAUSED",
    "RESUMED",
    "HELD",
    *FINISHING_STATUSES,
)

# Maximum batch overrun in minutes (inclusive) for the ON_TIME and MINOR_LATE statuses.
ON_TIME_LIMIT_MIN = 5
MINOR_LATE_LIMIT_MIN = 15
ADHERENCE_STATUSES = ("ON_TIME", "MINOR_LATE", "LATE")

# Measurement name used by the production floor's feed.
PRODUCTION_FEED = "station_1"

# Initial date range of the calendar dimension.
CALENDAR_FIRST_DAY = date(2024, 1, 1)
CALENDAR_LAST_DAY = date(2028, 12, 31)

# Selector value that disables filtering.
ALL = "All"
