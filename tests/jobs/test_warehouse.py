"""Tests for building, serving, updating and exploring warehouse tables."""

import json
import re
from datetime import date, datetime

import pytest

from tests.building import make_encounter, make_df, write_table
from tests.comparing import assert_same_rows, collect_tuples
from tests.stopping import stopped_at
from wardline.jobs import explore, incremental
from wardline.schemas import SILVER
from wardline.sources.keyed_table import KeyedTable

ENCOUNTERS = [
    *[make_encounter()] * 2,
    make_encounter(
        datetime(2024, 1, 2), department="Burns", admitted=0, wait_time_minutes=10
    ),
    make_encounter(None, department="nan", admitted=None, wait_time_minutes=None),
]


@pytest.fixture
def silver_path(tmp_path):
    return write_table(tmp_path / "silver.parquet", ENCOUNTERS, SILVER)


@pytest.fixture
def gold_path(tmp_path):
    return str(tmp_path / "lake" / "gold")


def read_json_records(directory):
    return [
        json.loads(line)
        for file in sorted(directory.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def test_daily_volume_upsert_is_idempotent(spark, tmp_path):
    mart_path = str(tmp_path / "mart")
    late_df = make_df(
        spark,
        [
            make_encounter(wait_time_minutes=60),
            make_encounter(None),
            make_encounter(datetime(2025, 1, 1)),
        ],
        SILVER,
    )
    incremental.upsert_daily_volume(
        make_df(spark, ENCOUNTERS, SILVER), mart_path, incremental.FIRST_LOAD
    )
    with stopped_at(KeyedTable, "upsert"):
        incremental.upsert_daily_volume(late_df, mart_path, "feed/2025=1")

    expected = [
        (date(2024, 1, 2), 1, 10.0, "kept"),
        (date(2024, 3, 4), 3, 40.0, "updated"),
        (date(2025, 1, 1), 1, 30.0, "inserted"),
        (None, 2, 30.0, "updated"),
    ]
    for _ in range(2):
        mart_df = incremental.upsert_daily_volume(late_df, mart_path, "feed/2025=1")
        assert_same_rows(
            mart_df.select(
                "event_date", "total_encounters", "avg_wait_time_minutes", "change"
            ),
            expected,
        )


def test_corrected_load_retracts_removed_rows(spark, tmp_path):
    mart_path = str(tmp_path / "mart")
    incremental.upsert_daily_volume(
        make_df(spark, [make_encounter()], SILVER), mart_path, incremental.FIRST_LOAD
    )
    for timestamps in (
        [datetime(2024, 3, 4), datetime(2052, 1, 1), None],
        *[[datetime(2025, 1, 1)]] * 2,
    ):
        mart_df = incremental.upsert_daily_volume(
            make_df(spark, [make_encounter(ts) for ts in timestamps], SILVER),
            mart_path,
            "late",
        )
    expected = [(date(2024, 3, 4), 1, "kept"), (date(2025, 1, 1), 1, "inserted")]
    assert_same_rows(
        mart_df.select("event_date", "total_encounters", "change"), expected
    )
    stored_df = spark.read.parquet(mart_path).select(
        "event_date", "total_encounters", "change"
    )
    assert_same_rows(
        stored_df,
        [*expected, (date(2052, 1, 1), 0, "withdrawn"), (None, 0, "withdrawn")],
    )


def test_adding_departments_preserves_existing_ids(spark, tmp_path):
    dimension_path = str(tmp_path / "departments")
    incoming_df = make_df(
        spark,
        [
            make_encounter(department=name)
            for name in ("Renal", "Zoonoses", "Allergy", "NAN")
        ],
        SILVER,
    )
    incremental.extend_departments(
        make_df(spark, ENCOUNTERS, SILVER), dimension_path, "first"
    )
    expected = [
        (1, "Burns", "first"),
        (2, "Renal", "first"),
        (3, "Allergy", "second"),
        (4, "Zoonoses", "second"),
    ]
    for load_id in ("second", "second", "third"):
        assert_same_rows(
            incremental.extend_departments(incoming_df, dimension_path, load_id),
            expected,
        )


def test_explore_writes_source_table_for_each_chart(spark, tmp_path, silver_path):
    explore.explore(spark, silver_path, str(tmp_path / "report"))

    def read_report_table(name):
        return collect_tuples(spark.read.parquet(str(tmp_path / "report" / name)))

    assert len(read_report_table("preview")) == 4
    assert read_report_table("label_distribution") == [(0, 1), (1, 2)]
    assert sorted(read_report_table("wait_boxplot")) == [
        (0, 1, *[10.0] * 5, 0),
        (1, 2, *[30.0] * 5, 0),
    ]
    assert read_report_table("top_departments") == [
        (1, "Renal", 2, 1.0),
        (2, "Burns", 1, 0.0),
    ]
