"""Calibration metrics for model scores, and isotonic calibration of scores into probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit

from wardline.operators.isotonic import fit_isotonic_rates
from wardline.plans.decisions import MODEL_COLUMN, threshold_index, filter_valid_cases
from wardline.plans.features import LABEL


def calibration_table(predictions_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Return the mean score, observed admission rate and Brier score for each model and score band."""
    score = col("score")
    band = least(threshold_index(score, num_bands), lit(num_bands - 1))
    error = score - col(LABEL)
    return (
        filter_valid_cases(predictions_df)
        .groupBy(MODEL_COLUMN, band.alias("band"))
        .agg(
            count("*").alias("cases"),
            avg(score).alias("mean_score"),
            avg(LABEL).alias("admission_rate"),
            avg(error * error).alias("brier_score"),
        )
    )


def calibrate_scores(predictions_df: DataFrame) -> DataFrame:
    """Return the admission probability for each model and distinct score, calibrated by isotonic regression."""
    points_df = (
        filter_valid_cases(predictions_df)
        .groupBy(MODEL_COLUMN, "score")
        .agg(count("*").alias("cases"), F.sum(LABEL).alias("positives"))
    )
    return fit_isotonic_rates(points_df, [MODEL_COLUMN]).select(
        MODEL_COLUMN,
        "score",
        "cases",
        col("fitted_rate").alias("calibrated_probability"),
    )
