"""Measure data leakage in a train/test split. Overlap between the two sets inflates test metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, some, try_divide, zeroifnull

from wardline.functions.patients import normalize_patient_id
from wardline.operators.splits import SPLIT, TEST, TRAIN
from wardline.plans.features import LABEL, FeatureSet


def split_leakage(split_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Count the test rows that overlap with the training set, separately by 'patient' and by 'example'.

    An example is a row's features plus its label. Rows without a patient id never count as patient leakage.
    """
    patients_df = _aggregate_split_membership(
        split_df.withColumn("patient", normalize_patient_id(col("patient_id"))),
        ["patient"],
    )
    patients_df = patients_df.withColumn(
        "is_trained", col("is_trained") & col("patient").isNotNull()
    )
    examples_df = _aggregate_split_membership(split_df, [*features.columns, LABEL])
    return _summarise_leakage("patient", patients_df).unionByName(
        _summarise_leakage("example", examples_df)
    )


def _aggregate_split_membership(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    split = col(SPLIT)
    return df.groupBy(*keys).agg(
        count_if(split == TEST).alias("tested"),
        some(split == TRAIN).alias("is_trained"),
    )


def _summarise_leakage(leakage_type: str, membership_df: DataFrame) -> DataFrame:
    test_count = F.sum("tested")
    leaked_count = F.sum(col("tested") * col("is_trained").cast("int"))
    return membership_df.agg(
        lit(leakage_type).alias("shared"),
        zeroifnull(test_count).alias("test_rows"),
        zeroifnull(leaked_count).alias("leaked_rows"),
        try_divide(leaked_count, test_count).alias("leaked_share"),
    )
