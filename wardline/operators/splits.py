"""Train/test splits for labelled data."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from wardline.functions.times import year_month
from wardline.operators.draws import (
    RANDOM_KEY,
    SEED,
    find_random_key_at_rank,
    with_random_key,
)
from wardline.operators.staging import checkpoint_to_parquet
from wardline.session import run_concurrently

SPLIT, TRAIN, TEST = "split", "train", "test"
TEST_FRACTION = Fraction(1, 5)


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign exactly ``test_fraction`` of the rows, rounded up, to the test set, stratified by labels 0 and 1.

    Each row gets a ``RANDOM_KEY``, retained in the output, and the lowest keys in each class form the test set. The
    result depends only on the rows and the seed, not on row order or partitioning. No class needs a global sort.
    """
    keyed_df = checkpoint_to_parquet(with_random_key(df, seed))
    negatives, positives = class_sizes(keyed_df, label_col)
    test_size = math.ceil((negatives + positives) * test_fraction)
    test_positives = round(
        Fraction(test_size * positives, max(negatives + positives, 1))
    )

    def build_test_condition(label: int, class_size: int, sample_size: int) -> Column:
        if sample_size == 0:
            return lit(False)
        in_class = col(label_col) == label
        return in_class & (
            col(RANDOM_KEY)
            <= find_random_key_at_rank(
                keyed_df.filter(in_class), class_size, sample_size
            )
        )

    is_test_negative, is_test_positive = run_concurrently(
        df.sparkSession,
        partial(build_test_condition, 0, negatives, test_size - test_positives),
        partial(build_test_condition, 1, positives, test_positives),
    )
    return keyed_df.select("*", _split_name(is_test_negative | is_test_positive))


def time_split(
    df: DataFrame, date_col: str, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Assign the latest ``test_fraction`` of calendar months present, rounded up, to the test set. Drop undated rows."""
    dated_df = df.filter(col(date_col).isNotNull())
    month = year_month(col(date_col))
    months = sorted(dated_df.agg(collect_set(month)).first()[0])
    is_test = (
        month >= months[-math.ceil(len(months) * test_fraction)]
        if months
        else lit(False)
    )
    return dated_df.select("*", _split_name(is_test))


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return df.filter(col(SPLIT) == split_name)


def _split_name(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN).alias(SPLIT)
