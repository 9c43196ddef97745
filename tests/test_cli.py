"""End-to-end CLI tests, from CSV ingestion to request scoring."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_csv_text,
    make_message,
    make_bronze_row,
    make_request,
    write_table,
)
from tests.comparing import assert_same_rows
from wardline import schemas
from wardline.cli import SECRET_ENV_VAR, main
from wardline.session import MAX_FILES_PER_BATCH


@pytest.fixture
def wardline(spark, tmp_path):
    """Return a CLI runner that expands '@' to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_pipeline_runs_end_to_end(wardline, stored, tmp_path, monkeypatch):
    monkeypatch.setenv(SECRET_ENV_VAR, "made up for the test")
    rows = [
        make_bronze_row(patient_age=str(age), patient_admission_flag=str(age > 60))
        for age in range(125)
    ]
    (tmp_path / "export.csv").write_text(make_csv_text(rows))
    write_table(
        tmp_path / "feed.parquet", [make_message(1, patient_age="99.5")], schemas.FEED
    )
    write_table(
        tmp_path / "requests.parquet",
        [make_request(1, age=5), make_request(2, age=110)],
        schemas.REQUESTS,
    )

    for command in (
        "ingest @export.csv @silver --quarantine @rejected --time-layouts common",
        "merge-feed @feed.parquet @silver",
        "build-gold @silver @gold --database from_the_command_line",
        "publish @gold daily_volume @records",
        "publish-extract @silver @extract --smallest-group 1",
        "apply-retention @silver @gold 2020-01-01",
        "select-depth @gold @model --trees 3 --depths 2 none",
        "train @gold @model --trees 20 --max-depth 2",
        "score-requests @requests.parquet @model @results",
        "explain-requests @requests.parquet @model @effects",
        "promote @silver @export.csv @model --trees 2 --max-depth 2",
    ):
        assert wardline(command) == 0
    assert (stored("rejected").count(), stored("gold/fact_encounter").count()) == (
        4,
        122,
    )
    assert_same_rows(
        stored("results/answers").select("request_id", "admitted_prediction"),
        [(1, 0), (2, 1)],
    )


def test_batch_and_stream_ingest_each_file_once(wardline, stored, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(make_csv_text([make_bronze_row()]))
    (tmp_path / "inbox" / "sunday.csv").touch()
    assert wardline("ingest-files @inbox @silver @audit") == 0

    (tmp_path / "inbox" / "tuesday.csv").write_text("Patient Id\nPT1\n")
    assert wardline("stream-files @inbox @silver @audit @progress") == 0
    (tmp_path / "inbox" / "friday.csv").touch()
    assert wardline("stream-files @inbox @silver @audit @progress") == 0
    assert stored("silver").count() == 1
    expected = [
        ("monday.csv", "loaded", None),
        ("tuesday.csv", "bad_header", "required columns are missing"),
    ]
    expected += [
        (name, "bad_header", "empty file") for name in ("sunday.csv", "friday.csv")
    ]
    assert_same_rows(stored("audit").select("file_name", "status", "reason"), expected)


def test_stream_respects_max_files_per_batch(wardline, stored, tmp_path, configure):
    configure({MAX_FILES_PER_BATCH: "2"})
    (tmp_path / "feed").mkdir()
    for index in range(3):
        write_table(
            tmp_path / "feed" / f"{index}.parquet",
            [make_message(index, patient_age=str(index))],
            schemas.FEED,
        )
    assert wardline("stream-feed @feed @silver @progress") == 0
    assert (
        stored("silver").count(),
        len(list(tmp_path.glob("progress/commits/[0-9]"))),
    ) == (3, 2)


def test_stream_picks_up_rows_merged_into_silver(wardline, stored, tmp_path):
    for index, timestamp in enumerate(["04-03-2024 09:30", "01-01-2025 10:00"]):
        (tmp_path / f"load{index}.csv").write_text(
            make_csv_text([make_bronze_row(merged=timestamp)])
        )
        assert wardline(f"merge @load{index}.csv @silver") == 0
        assert wardline("stream-daily-volume @silver @mart @progress") == 0
    assert_same_rows(
        stored("mart").selectExpr("year(event_date)", "total_encounters"),
        [(2024, 1), (2025, 1)],
    )


def test_lists_queries_with_descriptions(wardline, capsys):
    assert wardline("queries") == 0
    assert re.search(
        r"^dim_date +The date dimension", capsys.readouterr().out, re.MULTILINE
    )


def test_query_prints_or_writes_result(wardline, stored, small_data, capsys):
    assert wardline(f"query class_weights {small_data}") == 0
    assert "weight" in capsys.readouterr().out
    assert wardline(f"query class_weights {small_data} --output @weights") == 0
    assert stored("weights").count() == 2


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ingest @nowhere.csv @silver", "Encounter export not found"),
        ("query all @", "Unknown query 'all'"),
    ],
)
def test_reports_user_error_on_one_line(wardline, capsys, line, complaint):
    assert wardline(line) == 1
    (error_line,) = capsys.readouterr().err.splitlines()
    assert complaint in error_line
