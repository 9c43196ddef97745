"""Tests for random keys and train/test splits."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, col, count, desc, when, zeroifnull

from tests.comparing import assert_same_rows, max_partition_fraction, collect_tuples
from wardline.operators.draws import (
    RANDOM_KEY,
    find_random_key_at_rank,
    with_random_key,
)
from wardline.operators.splits import (
    TEST,
    class_sizes,
    select_split,
    stratified_split,
    time_split,
)
from wardline.queries import features


@pytest.fixture
def rows(spark):
    """Return 90,001 rows, two thirds of which are duplicates of one admitted row."""
    patient = when(col("id") % 3 == 0, col("id"))
    label = (zeroifnull(patient) % 7 == 0).cast("int")
    return spark.range(90_001).select(patient.alias("patient"), label.alias("label"))


def test_duplicates_get_distinct_random_keys_and_span_partitions(rows):
    keyed_df = with_random_key(rows)
    assert keyed_df.select(RANDOM_KEY).distinct().count() == keyed_df.count() == 90_001
    assert max_partition_fraction(keyed_df.filter(col("patient").isNull())) <= 0.5


def test_random_key_at_rank_matches_full_sort(rows):
    keyed_df = with_random_key(rows)
    sorted_keys = sorted(key for (key,) in collect_tuples(keyed_df.select(RANDOM_KEY)))
    for rank in (1, 18_001, len(sorted_keys)):
        assert (
            find_random_key_at_rank(keyed_df, len(sorted_keys), rank)
            == sorted_keys[rank - 1]
        )


def test_stratified_split_holds_out_20_percent_and_preserves_class_ratio(rows):
    split = stratified_split(rows, "label")
    negatives, positives = class_sizes(split, "label")
    test_negatives, test_positives = class_sizes(select_split(split, TEST), "label")
    assert (negatives, positives) == class_sizes(rows, "label")
    assert test_negatives + test_positives == 18_001
    assert abs(test_positives - 18_001 * positives / 90_001) <= 1


def test_split_depends_on_seed_but_not_partitioning(rows):
    split = stratified_split(rows, "label")
    repartitioned_df = rows.repartition(3).sortWithinPartitions(desc("patient"))
    assert stratified_split(repartitioned_df, "label").exceptAll(split).isEmpty()
    assert (
        not stratified_split(rows, "label", seed=7)
        .drop(RANDOM_KEY)
        .exceptAll(split.drop(RANDOM_KEY))
        .isEmpty()
    )


def test_split_is_unbiased_across_patients_months_and_departments(spark, large_data):
    split = features.stratified_split(spark, large_data)
    for column in ("patient_id", "event_month", "department"):
        test_fractions = split.groupBy(column).agg(
            count("*").alias("rows"), avg((col("split") == TEST).cast("int"))
        )
        large_groups = collect_tuples(test_fractions.filter("rows >= 2000"))
        assert large_groups and all(
            0.15 < fraction < 0.25 for *_, fraction in large_groups
        )


def test_time_split_holds_out_latest_20_percent_of_observed_months(spark):
    days = [
        date(2022, 12, 31),
        *(date(2023, month, 1) for month in (1, 2, 6, 12)),
        date(2024, 1, 1),
    ]
    df = spark.createDataFrame([(day,) for day in [*days, None]], "day date")
    assert_same_rows(time_split(df, "day"), zip(days, ["train"] * 4 + ["test"] * 2))
