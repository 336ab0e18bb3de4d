"""Tests for CLI argument parsing, exit codes and session utilities."""

from types import SimpleNamespace

import pytest

from takthouse import cli
from takthouse.errors import WarehouseError
from takthouse.functions.periods import TimeRange
from takthouse.session import run_concurrently, new_scratch_path
from takthouse.warehouse.loader import Scope
from tests.plants import parse_ts


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    assert all(
        name in parser.format_help()
        for name in ("oee-daily", "refresh-warehouse", "stream-oee-daily")
    )
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command_line", "expected"),
    [
        (
            "stage-qc-records in --during 2024-03-01T08:00..",
            {"source_folder": "in", "during": TimeRange(parse_ts("08:00"))},
        ),
        (
            "load-staged-facts in out --names defect --scope interval",
            {"names": ["defect"], "scope": Scope.INTERVAL},
        ),
        ("verify-warehouse out --no-strict", {"strict": False}),
    ],
)
def test_parses_options_into_job_parameters(command_line, expected):
    parsed = vars(cli.build_parser().parse_args(command_line.split()))
    assert {name: parsed[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("command", "option"),
    [("defect-rate-model", "--train-before"), ("incremental-fact-load", "--ranges")],
)
def test_date_options_without_defaults_are_required(capsys, command, option):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args([command, "in"])
    assert f"required: {option}" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "named"),
    [
        ("check-value-rules", "battery_model.is_active, defect_type.parent_code"),
        ("check-references", "machine.line_id"),
        ("check-keys-and-nulls", "sensor_reading"),
        ("fact-load-rejects", "NO_LINE"),
    ],
)
def test_strict_check_fails_only_on_violations_and_reports_them(
    spark, awkward_plant, empty_plant, capsys, command, named
):
    assert cli.main([command, awkward_plant, "--strict"]) == 1
    assert named in capsys.readouterr().err
    assert cli.main([command, empty_plant, "--strict"]) == 0


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "trial")


def test_concurrent_jobs_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
