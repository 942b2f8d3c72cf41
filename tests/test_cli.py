import json

import pytest

from docktide.cli import main
from tests.builders import INFO_URL, call, document, raw_status, make_reading, values
from tests.comparison import data_dir


@pytest.fixture
def run(warehouse):
    def run_cli(*args):
        return main([*map(str, args), "--warehouse", warehouse.root])

    return run_cli


def test_rebuilt_warehouse_can_be_checked_queried_and_maintained(
    spark, run, tmp_path, capsys
):
    as_of_args = ("--as-of", "2025-04-30T22:00")
    assert run("rebuild", "--data", data_dir("sf0.001"), *as_of_args) == 0
    assert run("check", *as_of_args) == 1
    assert run("check", "--min-stations", 5, *as_of_args) == 0

    query = """SELECT (SELECT sum(nb_lignes) FROM v_raw_status_count_by_day)
                        = (SELECT sum(nb_measurements) FROM agg_daily_stats) AS agree"""
    assert run("sql", query, "--output", tmp_path / "answer") == 0
    assert values(spark.read.parquet(str(tmp_path / "answer")), "agree") == [(True,)]

    for command in ("summary --scored", "daily", "replay --months 202503", "purge"):
        assert run(*command.split(), *as_of_args) == 0
    assert run("compact", "--months", 202504, 209901) == 0
    assert run("stats", *as_of_args) == 0
    stdout = capsys.readouterr().out
    assert (
        "stations written" in stdout
        and "rows_dropped" in stdout
        and "fact_rows" in stdout
    )


def test_produce_then_consume(run, warehouse, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    rows = [call(document({"station_id": 7})), call("<html>", 2, INFO_URL)]
    (archive_dir / "calls.json").write_text("\n".join(map(json.dumps, rows)))
    # The run has no valid information feed, so only the invocation that publishes it fails.
    for exit_code in (1, 0):
        assert run("produce", "--archive", archive_dir, "--tasks", 2) == exit_code
        assert run("consume", "--batch-size", 1) == 0
    for command in ("recover", "monitor"):
        assert run(command, "--since", "2023-11-01") == 0
    assert values(warehouse.hourly.read(), "station_id", "nb_measurements") == [
        ("7", 1)
    ]
    assert values(warehouse.fetch_log.read(), "outcome") == [("bad_json",), ("ok",)]
    assert run("scheduled", "--archive", archive_dir) == 1


def test_watch_stream_output_is_queryable(spark, run, tmp_path):
    raw_status(spark, [make_reading(bikes=0)]).write.parquet(str(tmp_path / "polls"))
    assert run("watch", "changes", "--source", tmp_path / "polls") == 0
    assert (
        run("sql", "SELECT * FROM station_state_changes", "--output", tmp_path / "seen")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "seen")), "new_state") == [
        ("empty",)
    ]
    assert run("stats") == 1


def test_plans_are_listed_and_accept_as_of(spark, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert "best_hours: Each station's best hour" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    args = [
        "--data",
        data_dir("sf0.001"),
        "--as-of",
        "2090-01-01",
        "--output",
        output_path,
    ]
    assert main(["plan", "best_hours", *args]) == 0
    assert spark.read.parquet(output_path).isEmpty()
