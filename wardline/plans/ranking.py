"""Ranking metrics for admission scores: ROC, average precision and derived reports.

Cases are first aggregated to one row per distinct score, so ties add no cost. Cumulative counts are then
computed in range buckets, so that a model's scores are never collected into a single task.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardline.functions.numbers import ratio_or_zero
from wardline.functions.times import month_start
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import running_totals
from wardline.operators.reshape import stack_cases
from wardline.operators.staging import checkpoint, checkpoint_and_measure
from wardline.plans.decisions import (
    MODEL_COLUMN,
    THRESHOLD,
    class_counts,
    filter_valid_cases,
)
from wardline.plans.features import LABEL

FALSE_NEGATIVE_COSTS = (1, 2, 5, 10)

_SCORE_BINS = 2048


def cumulative_counts_by_score(
    cases: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group: at each distinct score, above it and in total."""
    counts = cases.groupBy(*group_columns, "score").agg(*class_counts())
    return running_totals(
        counts,
        group_columns,
        [desc("score")],
        ["positives", "negatives"],
        along=-col("score"),
    )


def ranking_quality(
    log: DataFrame, group_columns: Sequence[str] = (MODEL_COLUMN,)
) -> DataFrame:
    """Compute exact ROC-AUC (null unless both classes are present) and stepwise average precision per group."""
    positives = col("positives")
    return (
        cumulative_counts_by_score(filter_valid_cases(log), group_columns)
        .groupBy(*group_columns)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc().alias("roc_auc"),
            ratio_or_zero(F.sum(positives * _precision()), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def with_best_model(metrics: DataFrame) -> DataFrame:
    """Add ``is_best`` for the highest ROC-AUC, breaking ties by name. A model with a null ROC-AUC is never best."""
    models = checkpoint(metrics)
    best_model = (
        models.dropna(subset="roc_auc")
        .orderBy(desc("roc_auc"), MODEL_COLUMN)
        .select(MODEL_COLUMN)
        .limit(1)
    )
    return models.withColumn(
        "is_best", col(MODEL_COLUMN).eqNullSafe(best_model.scalar())
    )


def roc_auc_intervals(log: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each model's ROC-AUC, DeLong standard error and confidence interval, flagging intervals above 0.5.

    The standard error comes from the variance of the placement values (the fraction of the other class scoring
    above each case), which avoids a pairwise join. It is null unless each class has at least two cases. The
    interval is symmetric, so it can extend outside [0, 1] for small samples.
    """
    roc_auc = col("roc_auc")
    standard_error = col("standard_error")
    margin = standard_error * NormalDist().inv_cdf((1 + confidence) / 2)
    variance = _delong_variance_component(
        "positives", "negatives"
    ) + _delong_variance_component("negatives", "positives")
    return (
        cumulative_counts_by_score(filter_valid_cases(log), [MODEL_COLUMN])
        .groupBy(MODEL_COLUMN)
        .agg(_roc_auc().alias("roc_auc"), sqrt(variance).alias("standard_error"))
        .withColumns(
            {
                "low": roc_auc - margin,
                "high": roc_auc + margin,
                "beats_chance": roc_auc - margin > 0.5,
            }
        )
    )


def roc_curve(log: DataFrame) -> DataFrame:
    """Return every point on each model's ROC curve, with the precision at that threshold."""
    return cumulative_counts_by_score(filter_valid_cases(log), [MODEL_COLUMN]).select(
        MODEL_COLUMN,
        col("score").alias("threshold"),
        _count_at_or_above("positives").alias("true_positives"),
        _count_at_or_above("negatives").alias("false_positives"),
        try_divide(_count_at_or_above("positives"), col("positives_total")).alias(
            "tpr"
        ),
        try_divide(_count_at_or_above("negatives"), col("negatives_total")).alias(
            "fpr"
        ),
        _precision().alias("precision"),
    )


def lowest_cost_thresholds(
    log: DataFrame, miss_costs: Sequence[int] = FALSE_NEGATIVE_COSTS
) -> DataFrame:
    """Find the minimum-cost threshold for each model and false negative cost.

    ``miss_costs`` are relative to a false positive cost of 1. Ties go to the highest threshold.
    """
    false_positives = _count_at_or_above("negatives")
    false_negatives = col("positives_total") - _count_at_or_above("positives")

    def min_cost_candidate(miss_cost: int) -> Column:
        candidate = struct(
            (false_positives + miss_cost * false_negatives).alias("total_cost"),
            (-col("score")).alias("tie_breaker"),
            lit(miss_cost).alias("miss_cost"),
            col("score").alias("threshold"),
            false_positives.alias("false_alarms"),
            false_negatives.alias("missed_admissions"),
        )
        return F.min(candidate)

    return (
        cumulative_counts_by_score(filter_valid_cases(log), [MODEL_COLUMN])
        .groupBy(MODEL_COLUMN)
        .agg(array(*map(min_cost_candidate, miss_costs)).alias("choices"))
        .select(MODEL_COLUMN, inline("choices"))
        .select(
            MODEL_COLUMN,
            "miss_cost",
            "threshold",
            "false_alarms",
            "missed_admissions",
            "total_cost",
        )
    )


def bias_by_group(
    log: DataFrame, features: Sequence[str] = ("gender", "race")
) -> DataFrame:
    """Compute predicted positive rate, recall, false positive rate and ROC-AUC per model and demographic group."""
    group_columns = [MODEL_COLUMN, "feature", "value"]
    feature_values = stack_cases(
        "feature", {name: {"value": col(name)} for name in features}
    )
    positives = col("positives")
    negatives = col("negatives")

    def predicted_positive_rate(case_count: Column) -> Column:
        return try_divide(
            F.sum(when(col("score") >= THRESHOLD, case_count).otherwise(0)),
            F.sum(case_count),
        )

    return (
        cumulative_counts_by_score(
            filter_valid_cases(log).select(
                MODEL_COLUMN, feature_values, LABEL, "score"
            ),
            group_columns,
        )
        .groupBy(*group_columns)
        .agg(
            F.sum(positives + negatives).alias("cases"),
            predicted_positive_rate(positives + negatives).alias("flagged_rate"),
            predicted_positive_rate(positives).alias("recall"),
            predicted_positive_rate(negatives).alias("false_alarm_rate"),
            _roc_auc().alias("roc_auc"),
        )
    )


def approx_monthly_roc_auc(log: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate ROC-AUC per model and month to within ``tolerance``, using a score histogram.

    Only pairs of unequal scores in the same bin can be misranked, which bounds the error. Months whose
    error bound exceeds the tolerance fall back to the exact computation.
    """
    group_columns = [MODEL_COLUMN, "month_start"]
    cases = filter_valid_cases(log).withColumn(
        "month_start", month_start(col("scored_at"))
    )
    bins = cases.groupBy(
        *group_columns, floor(col("score") * _SCORE_BINS).alias("bin")
    ).agg(*class_counts(), (F.min("score") < F.max("score")).alias("is_mixed"))
    cumulative_window = Window.partitionBy(*group_columns).orderBy(desc("bin"))
    ambiguous_pairs = F.sum(
        col("is_mixed").cast("double") * col("positives") * col("negatives")
    )
    estimates = checkpoint(
        bins.withColumn(
            "positives_before",
            F.sum("positives").over(cumulative_window) - col("positives"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc().alias("roc_auc"),
            (
                ambiguous_pairs / 2
                > tolerance * F.sum("positives") * F.sum("negatives")
            ).alias("is_crowded"),
        )
    )
    within_tolerance = estimates.filter(~col("is_crowded")).drop("is_crowded")
    fallback_groups = checkpoint_and_measure(
        estimates.filter("is_crowded").select(*group_columns)
    )
    if fallback_groups.count == 0:
        return within_tolerance
    exact_metrics = ranking_quality(
        lookup_join(cases, fallback_groups, group_columns, "semi"), group_columns
    )
    return within_tolerance.unionByName(exact_metrics.select(*within_tolerance.columns))


def _count_at_or_above(class_column: str) -> Column:
    """Count the positives or negatives scoring at or above the current row's score."""
    return col(f"{class_column}_before") + col(class_column)


def _precision() -> Column:
    return _count_at_or_above("positives") / (
        _count_at_or_above("positives") + _count_at_or_above("negatives")
    )


def _delong_variance_component(class_column: str, other_column: str) -> Column:
    """Aggregate per-score counts into one class's contribution to the DeLong variance of the ROC-AUC."""
    case_count = col(class_column)
    placement = try_divide(
        col(f"{other_column}_before") + col(other_column) / 2,
        col(f"{other_column}_total"),
    )
    mean, mean_square = (
        try_divide(F.sum(case_count * placement**power), F.sum(case_count))
        for power in (1, 2)
    )
    # When all placement values are equal, floating-point error can make the difference slightly negative.
    return try_divide(F.abs(mean_square - mean**2), F.sum(case_count) - 1)


def _roc_auc() -> Column:
    """Aggregate per-score counts into the fraction of concordant pairs, counting ties as half.

    Pair counts use decimals because they overflow 64-bit integers at a few billion cases.
    """
    negatives = col("negatives").cast("decimal(18,0)")
    twice_concordant_pairs = F.sum(
        negatives
        * (2 * col("positives_before") + col("positives")).cast("decimal(18,0)")
    )
    twice_total_pairs = F.sum(negatives) * (2 * F.sum("positives"))
    return try_divide(
        twice_concordant_pairs.cast("double"), twice_total_pairs.cast("double")
    )
