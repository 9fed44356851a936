"""Tests for the CLI and the job catalog."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom import cli
from starloom.catalog import JOBS
from tests.support import append_raw_rows


@pytest.mark.parametrize(
    "line", ["", "no_such_job in", "reload_fact_months in --output-dir out"]
)
def test_rejects_invalid_or_missing_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())


def test_result_is_printed_or_written_to_parquet(spark, tmp_path, capsys):
    append_raw_rows(tmp_path, "raw_order_delays", [("o-1", "2.5")])
    command = ["clean_order_delays", str(tmp_path)]
    cli.run(spark, cli.parse_arguments(command))
    assert "|o-1     |3 " in capsys.readouterr().out
    cli.run(
        spark, cli.parse_arguments([*command, "--result", str(tmp_path / "result")])
    )
    assert pq.read_table(tmp_path / "result")["delay_in_days"].to_pylist() == [3]


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
