"""Evaluate admission predictions: score thresholding, confusion matrices and classification metrics.

The input is a prediction log with ``model_name``, the ground-truth label ``admitted`` and the model's ``score``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
)

from wardline.functions.numbers import ratio_or_zero
from wardline.operators.reshape import stack_cases
from wardline.plans.features import LABEL, filter_labelled

MODEL_COLUMN = "model_name"
THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) labels.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def prediction(score: Column) -> Column:
    """Return 1 for scores at or above the threshold and 0 below it, or null if the score is not in [0, 1]."""
    return when(score.between(0, 1), (score >= THRESHOLD).cast("int"))


def filter_valid_cases(log: DataFrame) -> DataFrame:
    """Keep the labelled rows with a score in [0, 1]."""
    return filter_labelled(log).filter(col("score").between(0, 1))


def with_outcomes(log: DataFrame) -> DataFrame:
    """Add the predicted label and its outcome: 'tp', 'fp', 'tn' or 'fn'."""
    predicted = prediction(col("score"))
    actual = col(LABEL)
    outcome_prefix = when(predicted == actual, "t").when(predicted == 1 - actual, "f")
    outcome = concat(outcome_prefix, when(predicted == 1, "p").otherwise("n"))
    return log.withColumns({"admitted_prediction": predicted, "outcome": outcome})


def confusion_counts(
    log: DataFrame, group_cols: Sequence[Column | str] = (MODEL_COLUMN,)
) -> DataFrame:
    """Count true and false positives and negatives per group."""
    predicted = prediction(col("score"))
    count_aggs = [
        count_if((col(LABEL) == actual_label) & (predicted == predicted_label)).alias(
            name
        )
        for name, (actual_label, predicted_label) in _CONFUSION_CELLS.items()
    ]
    return filter_valid_cases(log).groupBy(*group_cols).agg(*count_aggs)


def confusion_matrix(log: DataFrame) -> DataFrame:
    """Return each model's confusion matrix, with actual labels as rows and predicted labels as columns."""
    tp, fp, fn, tn = map(col, _CONFUSION_CELLS)
    matrix = {
        0: {"predicted_0": tn, "predicted_1": fp},
        1: {"predicted_0": fn, "predicted_1": tp},
    }
    return confusion_counts(log).select(MODEL_COLUMN, stack_cases(LABEL, matrix))


def daily_confusion(log: DataFrame) -> DataFrame:
    """Compute confusion counts, recall and precision per model and day."""
    tp, fp, fn, _ = map(col, _CONFUSION_CELLS)
    counts_df = confusion_counts(
        log, [MODEL_COLUMN, col("scored_at").cast("date").alias("score_date")]
    )
    return counts_df.withColumns(
        {"recall": ratio_or_zero(tp, tp + fn), "precision": ratio_or_zero(tp, tp + fp)}
    )


def class_report(log: DataFrame) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per observed class, plus averages and accuracy."""
    tp, fp, fn, tn = map(col, _CONFUSION_CELLS)
    classes = {
        "0": {"right": tn, "made": tn + fn, "support": tn + fp},
        "1": {"right": tp, "made": tp + fp, "support": tp + fn},
    }
    correct = col("right")
    predicted = col("made")
    support = col("support")
    metrics = {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }
    class_df = (
        confusion_counts(log)
        .select(MODEL_COLUMN, stack_cases("class", classes))
        .filter(predicted + support > 0)
    )

    # Every report line is a weighted mean over classes; accuracy equals support-weighted recall.
    line = col("line")
    report_lines = explode(
        array("class", lit("accuracy"), lit("macro avg"), lit("weighted avg"))
    )
    weight = when(line.isin("accuracy", "weighted avg"), support).otherwise(1)
    means = {
        name: F.sum(metric * weight) / F.sum(weight) for name, metric in metrics.items()
    }
    return (
        class_df.withColumn("line", report_lines)
        .groupBy(MODEL_COLUMN, "line")
        .agg(
            when(line != "accuracy", means["precision"]).alias("precision"),
            when(line != "accuracy", means["recall"]).alias("recall"),
            when(line != "accuracy", means["f1"])
            .otherwise(means["recall"])
            .alias("f1"),
            F.sum(support).alias("support"),
        )
    )


def recall_by_threshold(log: DataFrame) -> DataFrame:
    """Compute recall, precision and error counts per model at each threshold from 0 to 100 percent."""
    pct_col = "threshold_percent"
    counts_df = (
        filter_valid_cases(log)
        .groupBy(MODEL_COLUMN, threshold_index(col("score"), 100).alias(pct_col))
        .agg(*class_counts())
    )
    counts_map = map_from_entries(
        collect_list(struct(pct_col, struct("positives", "negatives")))
    )
    thresholds = explode(sequence(lit(0), lit(100)))
    grid_df = (
        counts_df.groupBy(MODEL_COLUMN)
        .agg(counts_map.alias("counts"))
        .withColumn(pct_col, thresholds)
    )

    def sum_counts(field: str, window: Window) -> Column:
        return coalesce(
            F.sum(try_element_at("counts", col(pct_col))[field]).over(window), lit(0)
        )

    model_window = Window.partitionBy(MODEL_COLUMN)
    cumulative_window = model_window.orderBy(desc(pct_col))
    tp = sum_counts("positives", cumulative_window)
    fp = sum_counts("negatives", cumulative_window)
    total_positives = sum_counts("positives", model_window)
    return grid_df.select(
        MODEL_COLUMN,
        pct_col,
        (tp + fp).alias("flagged"),
        fp.alias("false_alarms"),
        (total_positives - tp).alias("missed_admissions"),
        ratio_or_zero(tp, total_positives).alias("recall"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
    )


def class_counts() -> list[Column]:
    """Return aggregates that count admitted rows as ``positives`` and non-admitted rows as ``negatives``."""
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def threshold_index(score: Column, steps: int) -> Column:
    """Return the largest k with ``score >= k / steps``. Due to float error, flooring would bin 0.29 at 28 percent."""
    nearest = rint(score * steps)
    return when(score >= nearest / steps, nearest).otherwise(nearest - 1).cast("int")
