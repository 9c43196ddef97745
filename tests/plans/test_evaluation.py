"""Tests for model evaluation metrics against hand-computed results."""

import numpy as np
import pytest

from tests import brute_force
from tests.building import make_scored_case, make_df
from tests.comparing import assert_same_rows
from wardline.plans import decisions, ranking
from wardline.schemas import SCORED_CASES


@pytest.fixture
def log(spark):
    valid_cases = [
        make_scored_case(1, 0.9),
        make_scored_case(1, 0.5),
        make_scored_case(0, 0.5),
        make_scored_case(1, 0.2),
        make_scored_case(0, 0.1),
    ]
    return make_df(
        spark,
        [
            *valid_cases,
            make_scored_case(None, 0.7),
            make_scored_case(0, None),
            make_scored_case(0, float("nan")),
            make_scored_case(0, 1.5),
        ],
        SCORED_CASES,
    )


def test_ties_count_half_in_roc_auc_and_are_grouped_in_average_precision(log, any_size):
    assert_same_rows(
        ranking.ranking_quality(log),
        [("forest", 3, 2, 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3)],
    )


def test_score_equal_to_threshold_predicts_admission(log):
    assert_same_rows(
        decisions.confusion_matrix(log), [("forest", 0, 1, 1), ("forest", 1, 1, 2)]
    )


def test_classification_report(log):
    expected = [
        ("0", 1 / 2, 1 / 2, 1 / 2, 2),
        ("1", 2 / 3, 2 / 3, 2 / 3, 3),
        ("accuracy", None, None, 3 / 5, 5),
        ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        ("weighted avg", 3 / 5, 3 / 5, 3 / 5, 5),
    ]
    assert_same_rows(decisions.class_report(log).drop("model_name"), expected)


def test_cost_ties_resolve_to_highest_threshold(log):
    thresholds = ranking.lowest_cost_thresholds(
        log.filter("score > 0.3"), miss_costs=[1, 2]
    ).drop("model_name")
    assert_same_rows(thresholds, [(1, 0.9, 0, 1, 1), (2, 0.5, 1, 0, 1)])


def test_approx_roc_auc_meets_tolerance_when_scores_share_one_bin(spark, any_size):
    labels = [int(i % 7 < i // 20) for i in range(140)]
    scores = [0.3 + i * 1e-9 for i in range(140)]
    same_bin_cases = [
        make_scored_case(admitted, score, model_name="timid")
        for admitted, score in zip(labels, scores)
    ]
    scored_df = make_df(
        spark,
        [*same_bin_cases, make_scored_case(1, 0.9), make_scored_case(0, 0.1)],
        SCORED_CASES,
    )
    estimates = ranking.approx_monthly_roc_auc(scored_df).select(
        "model_name", "roc_auc"
    )
    assert_same_rows(
        estimates, [("forest", 1.0), ("timid", brute_force.roc_auc(labels, scores))]
    )


def test_roc_auc_standard_error_matches_pairwise_calculation(log, any_size):
    concordance = np.array(
        [
            [(pos > neg) + (pos == neg) / 2 for neg in (0.5, 0.1)]
            for pos in (0.9, 0.5, 0.2)
        ]
    )
    std_error = np.sqrt(
        concordance.mean(axis=1).var(ddof=1) / 3
        + concordance.mean(axis=0).var(ddof=1) / 2
    )
    interval = ranking.roc_auc_intervals(log).first()
    assert (interval.roc_auc, interval.standard_error) == pytest.approx(
        (concordance.mean(), std_error)
    )
    assert interval.high - interval.low == pytest.approx(2 * 1.96 * std_error, rel=1e-4)
    assert interval.beats_chance is False
