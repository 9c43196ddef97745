"""Tests for prior utilisation, return visits and concurrent waits against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.building import make_encounter, make_df
from tests.comparing import assert_same_rows, max_partition_fraction
from wardline.plans.capacity import daily_peak_waiting
from wardline.plans.features import EXPLORATION_FEATURES
from wardline.plans.leakage import split_leakage
from wardline.plans.returns import return_survival
from wardline.plans.utilisation import prior_utilisation
from wardline.plans.versions import conflicting_versions
from wardline.schemas import SILVER, PLACEHOLDER_PATIENT_IDS


def test_prior_utilisation_excludes_encounters_with_same_timestamp(spark, any_size):
    before_dst = datetime(2024, 3, 31, 1, 30)
    after_dst = datetime(2024, 3, 31, 3, 30, 59)
    rows = [
        *[make_encounter(before_dst)] * 2,
        *[make_encounter(after_dst, admitted=0)] * 2,
        make_encounter(None),
    ]
    result = prior_utilisation(make_df(spark, rows, SILVER))
    assert_same_rows(
        result.select(result.columns[-3:]),
        [*[(0, 0, None), (2, 2, 120)] * 2, (None, None, None)],
    )


def test_skewed_patient_key_is_spread_across_partitions(spark, as_if_large):
    rows = [
        make_encounter(datetime(2024, 1, 1 + day, hour))
        for day in range(30)
        for hour in range(24)
    ]
    assert (
        max_partition_fraction(prior_utilisation(make_df(spark, rows, SILVER))) < 0.35
    )


def test_return_survival_censors_visits_at_end_of_observation(spark):
    visits = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("b", 6), ("c", 10)]
    visits += [
        (PLACEHOLDER_PATIENT_IDS[0] + padding, day)
        for day in (1, 11)
        for padding in ("", " ")
    ]
    silver = make_df(
        spark,
        [
            make_encounter(datetime(2024, 1, day), patient_id=patient)
            for patient, day in visits
        ],
        SILVER,
    )
    expected = [
        (1, 5, 0, 1.0),
        (2, 4, 1, 3 / 4),
        (5, 3, 1, 3 / 4 * 2 / 3),
        (8, 1, 0, 1 / 2),
    ]
    assert_same_rows(return_survival(silver).drop("admitted"), expected)


def test_wait_intervals_span_midnight_and_exclude_end_time(spark, any_size):
    waits = [
        (datetime(2024, 1, 1, 23, 50), 30),
        (datetime(2024, 1, 2, 0, 10), 1e300),
        (datetime(2024, 1, 2, 0, 15), 0),
        (datetime(2024, 1, 2, 0, 15), None),
        (datetime(2024, 1, 2, 0, 20), 5),
    ]
    silver = make_df(
        spark,
        [make_encounter(arrival, wait_time_minutes=wait) for arrival, wait in waits],
        SILVER,
    )
    expected = [
        (date(2024, 1, 1), 1, 1, waits[0][0]),
        (date(2024, 1, 2), 3, 2, waits[1][0]),
    ]
    still_waiting = (date(2024, 1, 3), 0, 1, datetime(2024, 1, 3))
    assert_same_rows(
        daily_peak_waiting(silver).drop("department"), [*expected, still_waiting]
    )


@pytest.mark.parametrize("later_arrivals", [0, 1])
def test_overnight_waits_count_towards_next_day_peak(spark, later_arrivals):
    rows = [make_encounter(datetime(2024, 1, 1, 23, 50), wait_time_minutes=60)] * 5
    silver = make_df(
        spark,
        rows + [make_encounter(datetime(2024, 1, 2, 10))] * later_arrivals,
        SILVER,
    )
    expected = [
        (5, 5, datetime(2024, 1, 1, 23, 50)),
        (later_arrivals, 5, datetime(2024, 1, 2)),
    ]
    assert_same_rows(
        daily_peak_waiting(silver).drop("department", "event_date"), expected
    )


def test_patient_ids_are_trimmed_before_matching_and_placeholder_filtering(spark):
    ids = [PLACEHOLDER_PATIENT_IDS[0] + " "] * 2 + ["PT1", "\u00a0PT1"]
    silver = make_df(
        spark,
        [
            make_encounter(patient_id=patient_id, age=age)
            for age, patient_id in enumerate(ids)
        ],
        SILVER,
    )
    assert_same_rows(
        conflicting_versions(silver).drop("event_datetime"), [("PT1", 2, ["age"])]
    )
    leakage = split_leakage(
        silver.selectExpr("*", "if(age % 2 = 0, 'train', 'test') AS split"),
        EXPLORATION_FEATURES,
    )
    assert_same_rows(leakage, [("patient", 2, 1, 0.5), ("example", 2, 0, 0.0)])
