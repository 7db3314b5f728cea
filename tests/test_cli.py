"""Tests for the command-line interface."""

import json

import pytest

from claimloom.cli import main
from claimloom.jobs.registry import discover_jobs
from claimloom.vocabulary import PERIOD_FIELD


@pytest.fixture
def call(spark, small_dir, capsys):
    """Return a function that runs a command on the small dataset in the test session and parses its JSON lines."""

    def run_command(*args):
        main([*map(str, args), "--data", small_dir])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_export(spark, call, tmp_path):
    request_args = (
        "--user-role",
        "TPA",
        "--role-value",
        "Acme",
        "--column-list",
        '["Notes"]',
    )
    (report,) = call(
        "export", *request_args, "--id", "7", "--output", tmp_path, "--deliver", "csv"
    )
    assert (
        report["table"],
        report["rows"],
        spark.table("export.export_7").count(),
    ) == ("export.export_7", 2, 2)
    assert len(list(tmp_path.rglob("*.csv"))) == 2


def test_facets_list_latest_period_first(call):
    rows = call("facets", "--user-role", "admin")
    assert [row["field_name"] for row in rows if row["field"] == PERIOD_FIELD] == [
        "2024-02-29",
        "2024-01-31",
    ]


def test_browse(call):
    total, row = call(
        "browse", "--user-role", "admin", "--page-no", 2, "--page-size", 1
    )
    assert (total, row["position"], row["id"]) == ({"total_records": 2}, 2, 2)


def test_run(spark, call, tmp_path):
    (report,) = call("run", "contract_status_rollup", "--output", tmp_path)
    assert report["rows"] == spark.read.parquet(report["path"]).count() == 2


def test_missing_role_fails_without_writing_output(call, tmp_path, capsys):
    with pytest.raises(SystemExit):
        call("export", "--column-list", '["Notes"]', "--id", "7", "--output", tmp_path)
    assert "user_role" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_missing_tables_are_reported_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["browse", "--user-role", "admin", "--data", str(tmp_path)])
    assert "contracts.parquet" in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())
