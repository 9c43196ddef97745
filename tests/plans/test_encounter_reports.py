"""Tests for case-mix adjustment and conflicting encounter versions against hand-computed results."""

from math import sqrt

from tests.building import MONDAY_MORNING, make_encounter, make_df
from tests.comparing import assert_same_rows
from wardline.plans.case_mix import standardised_admissions
from wardline.plans.versions import conflicting_versions
from wardline.schemas import SILVER, PLACEHOLDER_PATIENT_IDS


def make_labelled_encounters(department, age, labels):
    return [
        make_encounter(department=department, age=age, admitted=label)
        for label in labels
    ]


def test_standardised_admissions_adjust_for_age(spark, any_size):
    old, young = [1, 1, 1, 0], [1, 0, 0, 0]
    rows = [
        *make_labelled_encounters("Elderly", 85, old * 2),
        *make_labelled_encounters("Elderly", 20, young),
        *make_labelled_encounters("Sports", 29, [*young, None]),
    ]
    expected = [("Elderly", 12, 7, 7.0, 1.0, 0.0), ("Sports", 4, 1, 1.0, 1.0, 0.0)]
    assert_same_rows(standardised_admissions(make_df(spark, rows, SILVER)), expected)


def test_standardised_admissions_detect_department_differences_for_same_case_mix(spark):
    rows = [
        *make_labelled_encounters("Eager", None, [1, 1]),
        *make_labelled_encounters("Wary", None, [0, 0]),
        *make_labelled_encounters("Children", 5, [0]),
    ]
    expected = [
        ("Eager", 2, 2, 1.0, 2.0, sqrt(2)),
        ("Wary", 2, 0, 1.0, 0.0, -sqrt(2)),
        ("Children", 1, 0, 0.0, None, None),
    ]
    assert_same_rows(standardised_admissions(make_df(spark, rows, SILVER)), expected)


def test_conflicting_versions_require_same_valid_patient_id_and_timestamp(spark):
    corrected = [
        make_encounter(),
        make_encounter(age=54),
        make_encounter(admitted=None),
    ]
    duplicates = [make_encounter(patient_id="PT2")] * 2
    invalid_key_rows = [
        make_encounter(None),
        make_encounter(patient_id=None),
        make_encounter(patient_id=PLACEHOLDER_PATIENT_IDS[0]),
    ] * 2
    df = make_df(
        spark,
        [*corrected, *duplicates, *invalid_key_rows, make_encounter(patient_id="PT3")],
        SILVER,
    )
    expected = [
        ("PT1", MONDAY_MORNING, 3, ["age", "admitted"]),
        ("PT2", MONDAY_MORNING, 2, []),
    ]
    assert_same_rows(conflicting_versions(df), expected)
