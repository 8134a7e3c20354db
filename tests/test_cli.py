"""Tests for the command-line interface."""

import datetime as dt

import pytest

from tests.compare import assert_rows
from tickwright import cli
from tickwright.operators.screening import Rule


def test_option_types_are_inferred_from_query_signature():
    arguments = [
        "filtered_product_quotes",
        "data",
        "--rules",
        "drawdown,-10,0,6m",
        "Os,8,",
        "--as-of",
        "2021-01-05",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert options.rules == [
        Rule("drawdown", -10, 0, "6m"),
        Rule("Os", 8, None, "actual"),
    ]
    assert (options.as_of, options.days) == (dt.date(2021, 1, 5), 240)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "ticks_to_bars" in capsys.readouterr().out


def test_result_is_written_as_parquet(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "top_n_sweep",
            odd_dir,
            "--timeframes",
            "M",
            "--sizes",
            "3",
            "4",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result")
        .select("timeframe", "top_n")
        .distinct(),
        [("M", 3), ("M", 4)],
    )
