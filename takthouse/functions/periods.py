"""Extraction time ranges and named reporting periods."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit

from takthouse.errors import InvalidArgumentError
from takthouse.functions.clock import (
    DAY,
    MICROSECOND,
    ORIGIN,
    QUARTER_HOUR,
    timestamp_ntz_literal,
)

# Supported reporting periods.
PERIODS = ("Today", "This week", "Last 7 days", "Last 30 days")

_RELATIVE_UNITS = {"m": "minutes", "h": "hours", "d": "days", "w": "weeks"}


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range [start, end). Either bound may be omitted. Timezone-aware bounds are converted to UTC."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        object.__setattr__(self, "start", self.start and _naive_utc(self.start))
        object.__setattr__(self, "end", self.end and _naive_utc(self.end))
        if self.start and self.end and self.end < self.start:
            raise InvalidArgumentError(
                f"The range ends at {self.end}, before its start at {self.start}."
            )

    @classmethod
    def days(cls, start_date: date, end_date: date) -> "TimeRange":
        """Create a range covering `start_date` through `end_date`, inclusive."""
        return cls(
            datetime.combine(start_date, time.min),
            datetime.combine(end_date, time.min) + DAY,
        )

    @property
    def is_bounded(self) -> bool:
        return self.start is not None or self.end is not None

    def in_whole_intervals(self) -> "TimeRange":
        """Return the range expanded to 15-minute boundaries to avoid extracting partial intervals."""
        return TimeRange(
            self.start and self.start - (self.start - ORIGIN) % QUARTER_HOUR,
            self.end and self.end + (ORIGIN - self.end) % QUARTER_HOUR,
        )

    def holds(self, ts: Column) -> Column:
        """Build a range filter that supports predicate pushdown. An unbounded range also matches null timestamps."""
        after_start = (
            ts >= timestamp_ntz_literal(self.start) if self.start else lit(True)
        )
        return (
            after_start & (ts < timestamp_ntz_literal(self.end))
            if self.end
            else after_start
        )

    def touches_day(self, date_key: int) -> bool:
        """Return whether the range overlaps the day identified by `date_key`."""
        after_start = self.start is None or date_key >= day_key(self.start)
        return after_start and (
            self.end is None or date_key <= day_key(self.end - MICROSECOND)
        )


def _naive_utc(value: datetime) -> datetime:
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


ALL_TIME = TimeRange()


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention for all warehouse timestamps."""
    return _naive_utc(datetime.now(UTC))


def day_key(day: date) -> int:
    """Convert a date to a YYYYMMDD date key."""
    return day.year * 10_000 + day.month * 100 + day.day


def period_range(period: str | None, as_of: date | None) -> TimeRange:
    """Return a period's open-ended range, or ALL_TIME if none is given. Unknown names default to 'Last 7 days'."""
    if not period:
        return ALL_TIME
    if as_of is None:
        raise InvalidArgumentError(
            f"{period!r} needs an as-of date to count back from."
        )
    lookback_days = {"Today": 0, "This week": as_of.weekday(), "Last 30 days": 30}.get(
        period, 7
    )
    return TimeRange(datetime.combine(as_of - lookback_days * DAY, time.min))


def period_start(period: str, as_of: date) -> int:
    """Return the date key of a period's first day."""
    return day_key(period_range(period, as_of).start)


def longest_period(periods: Sequence[str], as_of: date) -> str:
    """Return the period with the earliest start, which contains all the others."""
    return min(periods, key=lambda period: period_start(period, as_of))


def in_period(period: str, as_of: date) -> Column:
    """Build a predicate that checks whether `date_id` falls within a named period."""
    return col("date_id") >= period_start(period, as_of)


def explode_by_period(df: DataFrame, periods: Sequence[str], as_of: date) -> DataFrame:
    """Explode each row into one row per period containing its `date_id`, adding a `period_name` column."""
    matching_periods = array_compact(
        array(*(F.when(in_period(period, as_of), period) for period in periods))
    )
    return df.withColumn("period_name", explode(matching_periods))


def resolve_time(when: datetime | str, now: datetime | None = None) -> datetime:
    """Resolve a datetime, ISO string or offset from `now` (e.g. '-90m', '-6h', '-7d', '-2w') to a datetime."""
    if isinstance(when, datetime):
        return when
    if offset_match := re.fullmatch(r"-(\d+)([mhdw])", when):
        return (now or utc_now()) - timedelta(
            **{_RELATIVE_UNITS[offset_match[2]]: int(offset_match[1])}
        )
    return datetime.fromisoformat(when)
