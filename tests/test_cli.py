"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from stakebook.catalog import COMMANDS
from stakebook.cli import main
from tests import worked_example
from tests.support import collect_rows, write_register


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_register(tmp_path / "in", **worked_example.TABLES)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_jobs_doc_lists_all_commands():
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", jobs_doc, re.MULTILINE)) == sorted(
        COMMANDS
    )


def test_query_prints_result(source, capsys):
    assert main(["net_worth", "--input", source, "--show", "1"]) == 0
    assert "Anne Smyle" in capsys.readouterr().out


def test_query_applies_options_and_does_not_overwrite_output(
    spark, source, tmp_path, capsys
):
    output = str(tmp_path / "out")
    command = [
        "large_direct_stakes",
        "--input",
        source,
        "--output",
        output,
        "--threshold",
        "100",
    ]
    assert main(command) == 0
    assert collect_rows(spark.read.parquet(output)) == [("C5", "C1", 1.33333333)]
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err


def test_job_requires_output_folder_and_publishes_version(source, tmp_path):
    with pytest.raises(SystemExit):
        main(["person_board_index", "--input", source])
    assert (
        main(
            ["person_board_index", "--input", source, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert (tmp_path / "out/version-00000001/boards_by_person.parquet").is_dir()


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["net_worth", "--input", str(tmp_path)]) == 1
    assert "PATH_NOT_FOUND" in capsys.readouterr().err
