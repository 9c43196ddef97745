"""Tests for running totals, row positions, quantiles and isotonic rates on single and multiple partitions."""

import random
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan
from wardline.operators.isotonic import fit_isotonic_rates
from wardline.operators.ordering import running_totals, top_rows, with_position
from wardline.operators.quantiles import exact_quantiles
from wardline.operators.staging import checkpoint


@pytest.mark.parametrize("by_number", [False, True])
def test_running_totals_with_skewed_and_null_keys(spark, any_size, by_number):
    rng = random.Random(3)
    groups = ["hot"] * 120 + [None] * 60 + [f"small {i % 9}" for i in range(20)]
    rows = [
        (group, time, rng.randrange(5), rng.randrange(100))
        for time, group in enumerate(groups)
    ]

    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding = [other for other in group if other[1] > row[1]]
        sums = sum(other[2] for other in preceding), sum(other[2] for other in group)
        expected.append(
            (*row, *sums, max((other[3] for other in preceding), default=None))
        )
    df = spark.createDataFrame(rows, "name string, time int, visits long, wait int")
    range_key = -col("time") if by_number else None
    assert_same_rows(
        running_totals(df, ["name"], [desc("time")], ["visits"], ["wait"], range_key),
        expected,
    )


def test_running_totals_on_numeric_key_checkpoint_and_shuffle_once(spark, as_if_large):
    with mock.patch(
        "wardline.operators.ordering.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        totals = running_totals(
            spark.range(0, 1000, 1, 4), [], ["id"], ["id"], along=col("id")
        )
    assert (
        checkpoint_spy.call_count
        == get_physical_plan(totals).count("Exchange shufflepartitionidpassthrough")
        == 1
    )
    assert_same_rows(
        totals, [(i, sum(range(i)), sum(range(1000))) for i in range(1000)]
    )


def test_positions_follow_code_point_order(spark, any_size):
    names = sorted(
        ["", " ", "Z", "a", "\u00e9", "\uff5e", "\U0001f3e5", *map(str, range(50))]
    )
    df = spark.createDataFrame(pd.DataFrame({"name": names})).distinct()
    assert_same_rows(with_position(df, ["name"]), enumerate(names, 1))
    assert_same_rows(top_rows(df, ["name"], 3), enumerate(names[:3], 1))


def test_quantiles_interpolate_like_numpy(spark, any_size):
    rng = np.random.default_rng(4)
    groups = {
        "one": [7.0],
        "even": [1.0, 2.0, 3.0, 4.0],
        "tied": [5.0] * 100 + rng.normal(5, 2, 201).tolist(),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }

    result = exact_quantiles(
        spark.createDataFrame(rows, "name string, wait double"),
        ["name"],
        "wait",
        probabilities,
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("run_length", [3, 1000])
def test_isotonic_rates_are_independent_of_run_length(spark, as_if_large, run_length):
    rng = np.random.default_rng(5)
    cases = rng.integers(1, 9, 40).tolist()
    curves = {
        "noisy": rng.binomial(cases, np.linspace(0.1, 0.9, 40)).tolist(),
        "falling": rng.binomial(cases, np.linspace(1, 0, 40)).tolist(),
        "never": [0] * 40,
    }
    expected = [
        (name, i / 40, cases[i], positives[i], rate)
        for name, positives in curves.items()
        for i, rate in enumerate(brute_force.fit_isotonic(cases, positives))
    ]
    points = spark.createDataFrame(
        [row[:-1] for row in expected], ["name", "score", "cases", "positives"]
    )
    assert_same_rows(
        fit_isotonic_rates(points, ["name"], run_length, runs_per_merge=4), expected
    )
