"""Command-line interface. Exposes each job as a subcommand, with arguments and options derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from takthouse.errors import TakthouseError
from takthouse.functions.periods import PERIODS, TimeRange, resolve_time, utc_now
from takthouse.models import defect_rate, features, forecast
from takthouse.quality import constraints, feed, intervals, stored
from takthouse.reports import (
    adherence,
    defects,
    downtime,
    oee,
    orders,
    pages,
    scorecard,
    sensors,
    states,
)
from takthouse.session import build_session
from takthouse.sources import landing
from takthouse.streaming import batch_status, findings, preview, records, sensor_feed
from takthouse.streaming.runner import Pace
from takthouse.warehouse import (
    bulk_load,
    derived,
    dimensions,
    layout,
    loads,
    refresh,
    retry,
    settlement,
    setup,
    staging,
    upkeep,
)
from takthouse.warehouse.loader import Scope

# Modules scanned for jobs: public functions that take `spark` as their first parameter and return a DataFrame.
JOB_MODULES = (
    landing,
    setup,
    dimensions,
    derived,
    staging,
    bulk_load,
    loads,
    settlement,
    retry,
    refresh,
    upkeep,
    oee,
    defects,
    downtime,
    adherence,
    orders,
    states,
    sensors,
    scorecard,
    pages,
    features,
    defect_rate,
    forecast,
    constraints,
    feed,
    intervals,
    stored,
    sensor_feed,
    preview,
    batch_status,
    records,
    findings,
)


def time_range(text: str) -> TimeRange:
    """Parse 'START..END' into a TimeRange. Either bound may be omitted."""
    start, end = text.split("..")
    return TimeRange(
        resolve_time(start) if start else None, resolve_time(end) if end else None
    )


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a timedelta."""
    return timedelta(minutes=float(text))


# argparse settings for options that are not plain strings or boolean flags, or that need help text.
OPTIONS: dict[str, dict] = {
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: today, in UTC",
    },
    "day": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: today, in UTC",
    },
    "before": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "period": {"help": f"one of {', '.join(map(repr, PERIODS))}; default: all dates"},
    "warehouse_folder": {"help": "default: a new warehouse in the scratch space"},
    **dict.fromkeys(
        ("line_id", "model_id", "order_id", "top", "bins", "steps"), {"type": int}
    ),
    **dict.fromkeys(
        ("horizon_hours", "lookback_days", "expected_samples", "max_folders"),
        {"type": int},
    ),
    **dict.fromkeys(
        ("grace", "max_gap", "stale_after"), {"type": minutes, "metavar": "MINUTES"}
    ),
    **dict.fromkeys(("periods", "statuses", "columns", "parameters"), {"nargs": "+"}),
    "names": {"nargs": "+", "choices": list(layout.FACTS)},
    "during": {
        "type": time_range,
        "metavar": "START..END",
        "help": "ISO times or distances such as -6h; may be open",
    },
    "ranges": {"type": time_range, "metavar": "START..END", "nargs": "+"},
    "train_before": {"type": resolve_time, "metavar": "TIME"},
    "scope": {"type": Scope, "metavar": "|".join(scope.value for scope in Scope)},
    "pace": {
        "type": Pace,
        "metavar": "'15 minutes'",
        "help": "run until stopped; default: catch up and end",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in `modules`, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required positional parameters become arguments, and the rest become options."""
    parser = argparse.ArgumentParser(
        prog="takthouse", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = (
                utc_now().date()
                if parameter.name in ("as_of", "day")
                else parameter.default
            )
            is_required = default is parameter.empty
            if is_required and parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
                continue
            is_flag = isinstance(default, bool)
            option_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if is_flag
                else OPTIONS.get(parameter.name, {})
            )
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option, default=default, required=is_required, **option_kwargs
            )
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows to this new folder as Parquet",
        )
        group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="else print this many (default: 20)",
        )
        group.add_argument(
            "--order-by",
            nargs="+",
            default=[],
            metavar="COLUMN[:desc]",
            help="sort the rows first",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. Return exit code 1 if its input is missing or invalid, or if a check fails in strict mode."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job, output, show_limit, order_by = (
        arguments.pop(name) for name in ("job", "output", "show", "order_by")
    )
    try:
        result_df = job(build_session(), **arguments)
    except (TakthouseError, AnalysisException) as error:
        print(f"takthouse: {error}", file=sys.stderr)
        return 1
    if order_by:
        sort_columns = [term.removesuffix(":desc") for term in order_by]
        result_df = result_df.orderBy(
            sort_columns, ascending=[not term.endswith(":desc") for term in order_by]
        )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(show_limit, truncate=False)
    return 0


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return (
        takes_session
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
