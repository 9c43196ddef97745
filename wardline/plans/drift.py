"""Detect feature drift between prediction requests and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wardline.functions.times import month_start
from wardline.operators.ordering import running_totals
from wardline.plans.features import SERVING_FEATURES, unpivot_features

_VALUE_COLUMNS = ["number", "category"]


def unknown_categories(requests_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return request categories unseen in training, with request counts and first and last seen timestamps."""
    categorical_features = SERVING_FEATURES.categories_only()
    request_categories_df = (
        unpivot_features(requests_df, categorical_features, "requested_at")
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )
    train_categories_df = (
        unpivot_features(train_df, categorical_features)
        .select("feature", "category")
        .distinct()
    )
    return request_categories_df.join(
        train_categories_df, ["feature", "category"], "anti"
    )


def monthly_drift(requests_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the distance between the request and training distributions per month and feature.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features the total variation distance.
    Both only need evaluating at the values in that month's requests: the largest difference between two empirical
    CDFs occurs at or just before a step of either one, and increases in category share sum to the same amount as
    decreases. This avoids replicating the training distribution for each month.
    """
    totals_df = running_totals(
        _count_values_by_month(requests_df, train_df),
        ["month_start", "feature"],
        _VALUE_COLUMNS,
        ["requests"],
    )

    def share_diff(request_count: Column, train_count: Column) -> Column:
        return request_count / col("requests_total") - try_divide(
            train_count, col("trained_total")
        )

    cdf_diff_below = share_diff(col("requests_before"), col("trained_before"))
    cdf_diff_at = share_diff(
        col("requests_before") + col("requests"), col("trained_before") + col("trained")
    )
    pmf_diff = share_diff(col("requests"), col("trained"))
    distance = (
        when(F.max("trained_total") == 0, None)
        .when(
            col("feature").isin(*SERVING_FEATURES.numeric),
            F.max(greatest(F.abs(cdf_diff_below), F.abs(cdf_diff_at))),
        )
        .otherwise(least(F.sum(greatest(pmf_diff, lit(0.0))), lit(1.0)))
    )
    return totals_df.groupBy("month_start", "feature").agg(
        F.sum("requests").alias("requests"), distance.alias("distance")
    )


def _count_values_by_month(requests_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Count requests per month and feature value, with training row counts at that value, below it and in total."""
    monthly_df = requests_df.withColumn("month_start", month_start(col("requested_at")))
    counts_df = (
        unpivot_features(monthly_df, SERVING_FEATURES, "month_start")
        .unionByName(
            unpivot_features(train_df, SERVING_FEATURES), allowMissingColumns=True
        )
        .dropna("all", subset=_VALUE_COLUMNS)
        .groupBy("feature", *_VALUE_COLUMNS, "month_start")
        .count()
    )
    is_request = col("month_start").isNotNull()
    count = col("count")
    values_df = counts_df.groupBy("feature", *_VALUE_COLUMNS).agg(
        F.sum(when(is_request, 0).otherwise(count)).alias("trained"),
        collect_list(
            when(is_request, struct("month_start", count.alias("requests")))
        ).alias("months"),
    )
    return (
        running_totals(values_df, ["feature"], _VALUE_COLUMNS, ["trained"])
        .select("*", inline("months"))
        .drop("months")
    )
