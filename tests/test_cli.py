"""Test the command-line interface."""

from __future__ import annotations

import json

import pytest

from rollbook import cli
from rollbook.sources.warehouse import Warehouse
from tests.support import write_tables
from tests.two_days import make_export


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_load_then_report(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", **make_export(1))
    warehouse_dir = str(tmp_path / "warehouse")
    cli.main(
        [
            "sync_all",
            "--data-dir",
            data_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--grade-copies",
            "1",
        ]
    )
    assert "enrolments" in capsys.readouterr().out
    assert Warehouse(spark, warehouse_dir).grade_history.count() == 3

    report_args = ["grades_by_user", "--warehouse-dir", warehouse_dir, "--term", "rui"]
    cli.main([*report_args, "--save", str(tmp_path / "out"), "--format", "json"])
    (output_line,) = (
        line
        for path in tmp_path.glob("out/*.json")
        for line in path.read_bytes().splitlines()
    )
    assert json.loads(output_line) == {"course_name": "Cálculo I", "grade": "60.00"}


def test_search_requires_term_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["users_by_course", "--warehouse-dir", "anywhere"])
    assert "--term" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        assert job.__name__ in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert "--save" in capsys.readouterr().out
