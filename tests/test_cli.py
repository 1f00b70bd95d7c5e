"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from cyclewatch.cli import main
from cyclewatch.jobs import JOBS
from tests.builders import cycle_file, sheet_row
from tests.helpers import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"\n| `{name}` |" not in jobs_doc] == []


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, out_dir):
    limit_args = ["--absolute-limits", "5", "10", "--percent-limits", "1"]
    assert (
        main(["threshold_sweep", awkward_dir, *limit_args, "--save-result", out_dir])
        == 0
    )
    assert spark.read.parquet(out_dir).count() == 4 * 2


def test_parses_per_type_limits_from_json(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, sheet_rows=[sheet_row(1, 1, [1] * 5 + [9])], code_descriptions=[]
    )
    assert (
        main(["business_rule_audit", data_dir, "--absolute-limits", '{"SEC": 8}']) == 0
    )
    assert "threshold" in capsys.readouterr().out
