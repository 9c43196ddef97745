"""Exact quantiles that, unlike the ``percentile`` aggregate, avoid collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from wardline.operators.ordering import running_totals


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, with a quantile column for each entry in ``probabilities``.

    For n sorted values, quantile p is linearly interpolated at the 0-based position p(n-1).
    """
    return quantiles_from_counts(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col, probabilities
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``exact_quantiles`` from a frequency table with one ``count`` per group and distinct value."""
    ranked_df = running_totals(
        counts_df.filter(col(value_col).isNotNull()),
        group_cols,
        [value_col],
        ["count"],
        along=col(value_col),
    )
    last_position = col("count_total") - 1

    def value_at(position: Column) -> Column:
        return F.max(when(col("count_before") <= position, col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = last_position * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*group_cols).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
