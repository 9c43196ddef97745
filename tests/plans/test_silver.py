"""Tests for the silver cleaning rules against hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.building import make_encounter, make_df, make_bronze_row
from tests.comparing import assert_same_rows, collect_tuples
from wardline.plans import silver
from wardline.schemas import BRONZE, FINGERPRINT_COLUMN, SILVER
from wardline.session import TIMESTAMP_FORMATS


@pytest.fixture
def clean(spark):
    return lambda *rows: silver.clean_encounters(make_df(spark, rows, BRONZE))


def test_cleans_valid_row(clean):
    cleaned = clean(make_bronze_row())
    assert cleaned.schema.simpleString() == SILVER.simpleString()
    assert_same_rows(cleaned, [make_encounter().values()])


@pytest.mark.parametrize(
    ("column", "first", "second", "rows"),
    [
        ("merged", "soon", "later", 1),
        ("patient_race", "N/A", None, 1),
        ("patient_age", "5", "5.0", 2),
        ("patient_gender", "F", "F ", 2),
    ],
)
def test_deduplicates_before_cleaning_numbers_and_strings(
    clean, column, first, second, rows
):
    assert (
        clean(
            make_bronze_row(**{column: first}), make_bronze_row(**{column: second})
        ).count()
        == rows
    )


def test_range_checks_accept_boundary_and_null_values(clean):
    valid_rows = [
        make_bronze_row(patient_age="120"),
        make_bronze_row(patient_age="old"),
        make_bronze_row(patient_waittime="0", patient_satisfaction_score="10"),
    ]
    invalid_rows = [
        make_bronze_row(patient_age="120.1"),
        make_bronze_row(patient_waittime="-0.1"),
        make_bronze_row(patient_satisfaction_score="11"),
    ]
    assert (clean(*valid_rows).count(), clean(*invalid_rows).count()) == (
        len(valid_rows),
        0,
    )


def test_event_time_prefers_merged_timestamp_and_falls_back_to_separate_fields(clean):
    cleaned = clean(
        make_bronze_row(merged="10-03-2024 23:59"),
        make_bronze_row(merged="?"),
        make_bronze_row(merged=None, patient_admission_time="25:10"),
    )
    expected = [
        (datetime(2024, 3, 10, 23, 59), 23, 6),
        (datetime(2024, 3, 4, 9, 30), 9, 0),
        (None, None, None),
    ]
    assert_same_rows(
        cleaned.select("event_datetime", "event_hour", "event_dayofweek"), expected
    )


def test_timestamp_formats_are_configurable(clean, configure):
    configure({TIMESTAMP_FORMATS: "MM/dd/yyyy HH:mm,yyyy-MM-dd HH:mm:ss"})
    cleaned = clean(
        make_bronze_row(
            merged="2024-03-05 10:00:30", patient_admission_date="03/04/2024"
        )
    )
    expected = [(datetime(2024, 3, 5, 10, 0, 30), datetime(2024, 3, 4, 9, 30))]
    assert_same_rows(cleaned.select("merged_datetime", "arrival_datetime"), expected)


def test_fingerprints_distinguish_rows_but_ignore_column_layout(spark):
    swapped = [
        make_bronze_row(patient_gender="x", patient_race=None),
        make_bronze_row(patient_gender=None, patient_race="x"),
    ]
    bronze = make_df(
        spark,
        [*swapped, make_bronze_row(patient_age="45.0"), make_bronze_row()],
        BRONZE,
    )
    reordered_df = bronze.select(lit("N/A").alias("Site"), *reversed(bronze.columns))
    fingerprints = [
        set(collect_tuples(silver.clean_for_storage(df).select(FINGERPRINT_COLUMN)))
        for df in (bronze, reordered_df)
    ]
    assert len(fingerprints[0]) == 4
    assert fingerprints[0] == fingerprints[1]


def test_rejected_row_lists_all_failed_rules(spark):
    bronze = make_df(
        spark,
        [
            make_bronze_row(),
            *[make_bronze_row(patient_age="-1", patient_satisfaction_score="11")] * 2,
        ],
        BRONZE,
    )
    assert_same_rows(
        silver.rejected_encounters(bronze).select("failed_rules"),
        [(["age", "satisfaction_score"],)],
    )
