"""Business classifications and join-free lookups of static reference data."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lpad, upper, when

from takthouse.catalog import (
    ALL,
    METRICS,
    MINOR_LATE_LIMIT_MIN,
    ON_TIME_LIMIT_MIN,
    SHIFTS,
)

# Maps keywords in a line name to process types. The first matching entry takes precedence.
PROCESS_BY_KEYWORD = {"COS": "ASSEMBLY", "FORMATION": "FORMATION", "PASTING": "PASTING"}

# Maps capacities in a model code to product classes. The first matching entry takes precedence.
CAPACITY_CLASSES = {"60AH": "Standard", "75AH": "Premium", "100AH": "Heavy"}


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return _case((condition, label) for label, condition in cases.items())


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return _case((key == map_key, value) for map_key, value in mapping.items())


def line_code(line_id: Column) -> Column:
    """Return 'L' plus the id zero-padded to two digits. Longer ids are truncated, so the code is not a unique key."""
    return concat(lit("L"), lpad(line_id.cast("string"), 2, "0"))


def process_type(line_name: Column) -> Column:
    """Infer the process type from a line name by case-insensitive keyword matching."""
    cases = {
        process: upper(line_name).contains(keyword)
        for keyword, process in PROCESS_BY_KEYWORD.items()
    }
    return first_matching_label(cases).otherwise("UNKNOWN")


def capacity_class(model_code: Column) -> Column:
    """Infer the capacity class from a model code by case-sensitive substring matching, so 160AH matches 60AH."""
    cases = {
        label: model_code.contains(capacity)
        for capacity, label in CAPACITY_CLASSES.items()
    }
    return first_matching_label(cases).otherwise("Unknown")


def adherence_status(slippage_min: Column) -> Column:
    """Classify a batch's adherence to its planned duration. Batches without a plan are classified as LATE."""
    return (
        when(slippage_min <= ON_TIME_LIMIT_MIN, "ON_TIME")
        .when(slippage_min <= MINOR_LATE_LIMIT_MIN, "MINOR_LATE")
        .otherwise("LATE")
    )


def shift_attribute(shift_id: Column, attribute: str) -> Column:
    """Look up a shift attribute by shift id."""
    return map_lookup(
        shift_id, {shift.shift_id: getattr(shift, attribute) for shift in SHIFTS}
    )


def metric_attribute(name: Column, attribute: str) -> Column:
    """Look up a metric attribute by metric name, returning null for unknown metrics."""
    return map_lookup(
        name, {metric.metric_name: getattr(metric, attribute) for metric in METRICS}
    )


def metric_name(metric_id: Column) -> Column:
    """Look up a metric name by metric id."""
    return map_lookup(
        metric_id, {metric.metric_id: metric.metric_name for metric in METRICS}
    )


def threshold_status(name: Column, min_value: Column, max_value: Column) -> Column:
    """Classify a metric's values against its normal range (inclusive) and critical threshold."""
    return (
        when(max_value >= metric_attribute(name, "critical_threshold"), "CRITICAL")
        .when(max_value > metric_attribute(name, "normal_max"), "HIGH")
        .when(min_value < metric_attribute(name, "normal_min"), "LOW")
        .otherwise("NORMAL")
    )


def selector_filter(column: Column, selected_value: object) -> Column:
    """Build the predicate for a report selector. None and 'All' match every row."""
    return lit(True) if selected_value in (None, ALL) else column == selected_value


def combined_selector_filter(
    line_id: int | None = None,
    shift_code: str | None = None,
    model_id: int | None = None,
) -> Column:
    """Combine the line, shift and model selectors into one predicate that references only the filtered columns."""
    shift_filter = selector_filter(
        shift_attribute(col("shift_id"), "shift_code"), shift_code
    )
    return (
        selector_filter(col("line_id"), line_id)
        & shift_filter
        & selector_filter(col("model_id"), model_id)
    )


def cube_label(column: Column) -> Column:
    """Format a cube grouping column as a selector label: its string value, or 'All' where it is rolled up."""
    return coalesce(column.cast("string"), lit(ALL))


def _case(branches: Iterable[tuple[Column, object]]) -> Column:
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))
