"""Tests for the gold star schema and served metrics against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.building import make_encounter, make_df
from tests.comparing import assert_same_rows
from wardline.plans import gold, metrics
from wardline.schemas import SILVER

SUNDAY = date(2024, 3, 3)
MONDAY = date(2024, 3, 4)


@pytest.fixture
def silver(spark):
    rows = [
        make_encounter(
            datetime(2024, 3, 3), department="burns", wait_time_minutes=10, admitted=0
        ),
        make_encounter(wait_time_minutes=20, satisfaction_score=None),
        make_encounter(wait_time_minutes=None, admitted=None),
        make_encounter(None, department="NaN", wait_time_minutes=None),
    ]
    return make_df(spark, rows, SILVER)


def test_date_dimension_numbers_weekdays_from_sunday(silver):
    assert_same_rows(
        gold.date_dimension(silver), [(SUNDAY, 2024, 3, 3, 0), (MONDAY, 2024, 3, 4, 1)]
    )


def test_fact_table_keeps_encounters_without_dimension_match(silver):
    keys = gold.encounter_fact(silver).select(
        "date_id", "department_id", "department", "event_dayofweek"
    )
    assert_same_rows(
        keys,
        [
            (SUNDAY, 2, "burns", 6),
            *[(MONDAY, 1, "Renal", 0)] * 2,
            (None, None, "NaN", None),
        ],
    )


def test_means_ignore_nulls_per_column_and_null_waits_rank_last(silver):
    expected = [
        (1, 1, "Renal", 2, 20.0, 7.0, 1.0),
        (2, 2, "burns", 1, 10.0, 7.0, 0.0),
        (3, None, "NaN", 1, None, 7.0, 1.0),
    ]
    assert_same_rows(gold.department_waits(silver), expected)


def test_served_dates_are_strings_with_null_date_last(silver):
    records = metrics.find_metric("daily_volume").records(gold.daily_volume(silver))
    expected = [
        (1, "2024-03-03", 1, 10.0, 0.0),
        (2, "2024-03-04", 2, 20.0, 1.0),
        (3, "NaT", 1, None, 1.0),
    ]
    assert_same_rows(records, expected)
