"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from gaugehouse.cli import build_parser, main
from gaugehouse.jobs import JOBS
from tests.builders import station


def test_help_lists_every_job_with_its_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_options_are_parsed_using_job_parameter_types():
    parse = build_parser().parse_args
    options = parse(["level_upsert", "--source", "in", "--cutoff", "2025-01-02T03:00"])
    assert (options.source, options.target, options.cutoff) == (
        "in",
        None,
        datetime(2025, 1, 2, 3),
    )
    assert parse(["null_violations", "--source", "in", "--no-strict"]).strict is False
    with pytest.raises(SystemExit):
        parse(["hourly_situation"])


def test_result_is_printed_or_written_to_parquet(spark, network, target, capsys):
    source_dir = network(station=[station(41), station(42)])
    main(
        [
            "run_sql",
            "--source",
            source_dir,
            "--statement",
            "SELECT max(station_code) FROM station",
        ]
    )
    assert "G42" in capsys.readouterr().out
    main(["station_directory", "--source", source_dir, "--output", target])
    assert spark.read.parquet(target).count() == 2


def test_fail_if_condition_sets_exit_code(spark, network):
    def get_exit_code(basin_code: str) -> int:
        source_dir = network(station=[station(basin_code=basin_code)])
        return main(
            ["orphan_references", "--source", source_dir, "--fail-if", "row_count > 0"]
        )

    assert (get_exit_code("01"), get_exit_code("99")) == (0, 1)
