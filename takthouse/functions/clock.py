"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC.

Spark's epoch functions convert these values using the session time zone. These expressions use only interval
arithmetic, so their results do not depend on that setting.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    lpad,
    make_date,
    minute,
    month,
    regexp_extract,
    trim,
    when,
    year,
)

from takthouse.catalog import DAY_SHIFT, NIGHT_SHIFT
from takthouse.functions.exact import exact_ratio, integer_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time slots are indexed from midnight on the earliest supported date, so indexes are never negative.
ORIGIN = datetime.min

_ISO_TIME = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])([01]\d)(?::?([0-5]\d))?)?$"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole `unit`s from `start` to `end`, negative if `end` is earlier."""
    return integer_divide(end - start, lit(unit))


def time_slot_index(ts: Column, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the index of the clock-aligned time slot containing `ts`."""
    return elapsed(timestamp_ntz_literal(ORIGIN), ts, width)


def slot_start(slot_index: Column, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the start timestamp of the slot at `slot_index`."""
    return timestamp_ntz_literal(ORIGIN) + lit(width) * slot_index


def quarter_hour_start(ts: Column) -> Column:
    """Round `ts` down to a 15-minute boundary."""
    return slot_start(time_slot_index(ts))


def clock_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` after truncating both to whole seconds."""
    return time_slot_index(end, SECOND) - time_slot_index(start, SECOND)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, including fractional seconds, rounded to two decimal places."""
    # Every rounding boundary falls on a whole millisecond, so higher precision cannot change the result.
    return exact_ratio(elapsed(start, end, MILLISECOND), lit(MINUTE // MILLISECOND), 2)


def date_id(ts: Column) -> Column:
    """Convert a date or timestamp to a YYYYMMDD date key."""
    day = ts.cast("date")
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_id(key: Column) -> Column:
    """Convert a YYYYMMDD date key to a date."""
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def shift_id(ts: Column) -> Column:
    """Return the shift id for work starting at `ts`. Both handover hours are assigned to the night shift."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    is_day_shift = (minute_of_day >= DAY_SHIFT.start // MINUTE) & (
        minute_of_day < DAY_SHIFT.end // MINUTE
    )
    return when(is_day_shift, DAY_SHIFT.shift_id).when(
        ts.isNotNull(), NIGHT_SHIFT.shift_id
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC, or null if invalid. Fractional seconds and the offset are optional."""
    local_time, sign, hours, minutes = (
        regexp_extract(trim(text), _ISO_TIME, group) for group in range(1, 5)
    )
    offset = lpad(hours, 2, "0").cast("int") * 60 + lpad(minutes, 2, "0").cast("int")
    return local_time.try_cast("timestamp_ntz") - lit(MINUTE) * when(
        sign == "-", -offset
    ).otherwise(offset)
