from __future__ import annotations

import inspect

import pytest

from starloom import cli
from starloom.months import MonthRange
from tests.support import collect_sorted_rows


def test_command_help_lists_all_required_options(capsys):
    parser = cli.build_parser()
    for name, command in cli.get_commands().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        for parameter in inspect.signature(command).parameters.values():
            if parameter.default is parameter.empty and parameter.name != "spark":
                assert f"--{parameter.name.replace('_', '-')}" in help_text


def test_options_are_parsed_to_expected_types(spark, tmp_path):
    parse_args = cli.build_parser().parse_args
    backfill_args = parse_args(
        "backfill_trips --source-dir a --table-dir b --months 2018-01".split()
    )
    assert backfill_args.months == MonthRange.parse("2018-01..2018-01")

    command_line = "run_scheduled_star --run-id 1 --log-dir a --catalog-dir b --expected-rows users=2"
    run_args = parse_args([*command_line.split(), "--warehouse", f"music={tmp_path}"])
    assert (run_args.warehouse.namespace, run_args.expected_rows) == (
        "music",
        {"users": 2},
    )


def test_save_to_writes_query_result_as_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "found")
    options = [
        "--data-dir",
        awkward_dir,
        "--words",
        "half",
        "lit",
        "--save-to",
        output_dir,
    ]
    cli.main(["film_fulltext_search", *options])
    assert collect_sorted_rows(spark.read.parquet(output_dir).select("film_id")) == [
        (1,)
    ]
