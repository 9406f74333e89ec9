"""Test the command-line interface."""

import inspect
from datetime import date, datetime

import pytest

from lendspark import cli
from tests.support import assert_same_rows, run_report_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_help_lists_every_command_with_its_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    help_text = "".join(capsys.readouterr().out.split())
    for name, entry_point in cli.discover_entry_points().items():
        assert (
            name + "".join(inspect.getdoc(entry_point).splitlines()[0].split())
            in help_text
        )


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        (
            "workload_review in --as-of 2024-06-30T12:00",
            "as_of",
            datetime(2024, 6, 30, 12),
        ),
        (
            "early_warning_migration in --cut-off 2023-12-31",
            "cut_off",
            date(2023, 12, 31),
        ),
        ("stream_hourly_credits in --files-per-batch 5", "files_per_batch", 5),
        (
            "loan_metrics in --by risk_tier customer_id",
            "by",
            ["risk_tier", "customer_id"],
        ),
        ("loan_metrics in --where loan_amount>5", "where", "loan_amount>5"),
        ("generate_transactions in --per-application 2.5", "per_application", 2.5),
    ],
)
def test_options_are_parsed_as_their_parameter_types(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


def test_prints_result_to_stdout(run, sample, capsys):
    run("total_portfolio_value", sample)

    (expected,) = run_report_sql("total_portfolio_value", sample)
    assert str(expected["total_portfolio_value"]) in capsys.readouterr().out


def test_writes_result_without_overwriting_existing_output(
    run, spark, sample, tmp_path
):
    output = str(tmp_path / "result")

    run("seasonal_volume", sample, "--output", output)
    with pytest.raises(Exception, match="already exists"):
        run("customers_by_industry", sample, "--output", output)

    assert_same_rows(
        spark.read.parquet(output), run_report_sql("seasonal_volume", sample)
    )
