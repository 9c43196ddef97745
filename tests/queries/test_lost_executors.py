"""Tests that query results are unchanged after executor loss."""

import pytest

from tests.comparing import assert_same_rows, collect_tuples
from wardline.queries.catalog import find_query


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_simulated_executor_loss_triggers_recomputation(spark):
    compute_count = spark.sparkContext.accumulator(0)
    shuffled = (
        spark.sparkContext.parallelize([1], 1)
        .map(compute_count.add)
        .cache()
        .repartition(2)
    )
    assert (shuffled.count(), shuffled.count(), compute_count.value) == (1, 1, 1)
    simulate_executor_loss(spark)
    assert (shuffled.count(), compute_count.value) == (1, 2)


@pytest.mark.parametrize(
    "name",
    [
        "fact_encounter",
        "prior_utilisation",
        "roc_curve_points",
        "calibrate_scores",
        "stratified_split",
    ],
)
def test_salted_range_partitioned_and_random_queries_recompute_deterministically(
    spark, small_data, name, as_if_large
):
    result = find_query(name).run(spark, small_data)
    expected = collect_tuples(result)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
