"""Model evaluation queries over logged scores and ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.plans import calibration, decisions, ranking
from wardline.plans.decisions import MODEL_COLUMN
from wardline.queries import sql
from wardline.sources.tables import SCORED_CASES


def _roc_auc_sql(cases_sql: str, group_columns: str) -> str:
    """Build SQL that computes ROC-AUC per group from the mid-ranks of the admitted cases."""
    return f"""(
    SELECT {group_columns}, count(*) FILTER (admitted = 1) AS positives, count(*) FILTER (admitted = 0) AS negatives,
        (mean(mid_rank) FILTER (admitted = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
        mean((score >= 0.5)::INT) AS flagged_rate, mean((score >= 0.5)::INT) FILTER (admitted = 1) AS recall,
        mean((score >= 0.5)::INT) FILTER (admitted = 0) AS false_alarm_rate
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
          FROM {cases_sql} WINDOW by_score AS (PARTITION BY {group_columns} ORDER BY score))
    GROUP BY {group_columns})"""


THRESHOLD_PREDICTIONS_SQL = """
SELECT case_id, model_name, admitted, score,
    if(score BETWEEN 0 AND 1, if(score < 0.5, 0, 1), NULL) AS admitted_prediction,
    ['tn', 'fn', 'fp', 'tp'][1 + admitted + 2 * admitted_prediction] AS outcome
FROM scored_cases"""


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold each logged probability at 0.5 and label it as TP, FP, TN or FN for error analysis."""
    return decisions.with_outcomes(
        SCORED_CASES.read(spark, data_dir).select(
            "case_id", MODEL_COLUMN, "admitted", "score"
        )
    )


ROC_AUC_BY_MODEL_SQL = f"""
SELECT model_name, positives, negatives, roc_auc,
    roc_auc IS NOT NULL AND rank() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM {_roc_auc_sql(sql.VALID_SCORED_CASES, "model_name")}"""


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and flag the best model."""
    metrics = ranking.ranking_quality(SCORED_CASES.read(spark, data_dir))
    return ranking.with_best_model(metrics.drop("average_precision"))


ROC_AUC_INTERVALS_SQL = f"""
SELECT model_name, mean(outscores) FILTER (admitted = 1) AS roc_auc,
    sqrt(var_samp(outscores) FILTER (admitted = 1) / count(*) FILTER (admitted = 1)
         + var_samp(outscores) FILTER (admitted = 0) / count(*) FILTER (admitted = 0)) AS standard_error,
    roc_auc - 1.959963984540054 * standard_error AS low, roc_auc + 1.959963984540054 * standard_error AS high,
    low > 0.5 AS beats_chance
FROM (SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER own_class - count(*) OVER own_class) / 2
          / nullif(count(*) OVER (PARTITION BY model_name) - count(*) OVER (PARTITION BY model_name, admitted), 0)
          AS outscores
      FROM {sql.VALID_SCORED_CASES}
      WINDOW everyone AS (PARTITION BY model_name ORDER BY score),
          own_class AS (PARTITION BY model_name, admitted ORDER BY score))
GROUP BY model_name"""


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC with a 95 percent confidence interval, to distinguish weak signal from chance."""
    return ranking.roc_auc_intervals(SCORED_CASES.read(spark, data_dir))


_CASES_ON_CURVE = f"""(
    SELECT model_name, admitted, score AS threshold,
        count(*) FILTER (admitted = 1) OVER flagged AS true_positives,
        count(*) FILTER (admitted = 0) OVER flagged AS false_positives,
        count(*) FILTER (admitted = 1) OVER model AS positives,
        count(*) FILTER (admitted = 0) OVER model AS negatives, mean(admitted) OVER flagged AS "precision"
    FROM {sql.VALID_SCORED_CASES}
    WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY score DESC))"""
ROC_CURVE_POINTS_SQL = f"""
SELECT DISTINCT model_name, threshold, true_positives, false_positives, true_positives / nullif(positives, 0) AS tpr,
    false_positives / nullif(negatives, 0) AS fpr, "precision"
FROM {_CASES_ON_CURVE}"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve, with the precision at that threshold."""
    return ranking.roc_curve(SCORED_CASES.read(spark, data_dir))


AVERAGE_PRECISION_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS cases, positives,
    coalesce(mean("precision") FILTER (admitted = 1), 0) AS average_precision
FROM {_CASES_ON_CURVE}
GROUP BY model_name, positives"""


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, the stepwise area under its precision-recall curve."""
    metrics = ranking.ranking_quality(SCORED_CASES.read(spark, data_dir))
    case_count = (col("positives") + col("negatives")).alias("cases")
    return metrics.select(MODEL_COLUMN, case_count, "positives", "average_precision")


CONFUSION_BY_MODEL_SQL = "FROM " + sql.union_for_each(
    "0 1",
    f"""SELECT model_name, @ AS admitted, count(*) FILTER (cases.admitted = @ AND score < 0.5) AS predicted_0,
        count(*) FILTER (cases.admitted = @ AND score >= 0.5) AS predicted_1
    FROM {sql.VALID_SCORED_CASES} AS cases
    GROUP BY model_name""",
)


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5, with one row per true label."""
    return decisions.confusion_matrix(SCORED_CASES.read(spark, data_dir))


_CLASS_METRICS_SQL = sql.union_for_each(
    "0 1",
    """SELECT model_name, '@' AS line, coalesce(mean(is_right) FILTER (predicted = @), 0) AS "precision",
        coalesce(mean(is_right) FILTER (admitted = @), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (admitted = @) AS support
    FROM decided
    GROUP BY model_name HAVING bool_or(@ IN (admitted, predicted))""",
)
CLASS_REPORT_BY_MODEL_SQL = f"""
WITH decided AS (SELECT *, (score >= 0.5)::INT AS predicted, (predicted = admitted)::INT AS is_right FROM {sql.VALID_SCORED_CASES}),
    classes AS {_CLASS_METRICS_SQL}
FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, mean(is_right), count(*) FROM decided GROUP BY model_name
UNION ALL SELECT model_name, 'macro avg', mean("precision"), mean(recall), mean(f1), sum(support)::BIGINT
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support),
              sum(support)::BIGINT
          FROM classes GROUP BY model_name"""


def class_report_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support at 0.5, plus accuracy and macro/weighted averages."""
    return decisions.class_report(SCORED_CASES.read(spark, data_dir))


RECALL_BY_THRESHOLD_SQL = f"""
SELECT model_name, threshold_percent, count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND admitted = 0) AS false_alarms,
    count(*) FILTER (NOT is_flagged AND admitted = 1) AS missed_admissions,
    coalesce(mean(is_flagged::INT) FILTER (admitted = 1), 0) AS recall,
    coalesce(mean(admitted) FILTER (is_flagged), 0) AS "precision"
FROM (SELECT *, score >= threshold_percent / 100 AS is_flagged
      FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM {sql.VALID_SCORED_CASES}))
GROUP BY model_name, threshold_percent"""


def recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall, precision and false positive and false negative counts at each threshold."""
    return decisions.recall_by_threshold(SCORED_CASES.read(spark, data_dir))


LOWEST_COST_THRESHOLD_SQL = f"""
SELECT DISTINCT ON (model_name, miss_cost) model_name, miss_cost, threshold, false_positives AS false_alarms,
    positives - true_positives AS missed_admissions, false_alarms + miss_cost * missed_admissions AS total_cost
FROM (SELECT *, unnest([1, 2, 5, 10]) AS miss_cost FROM {_CASES_ON_CURVE})
ORDER BY total_cost, threshold DESC"""


def lowest_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost decision threshold for several false negative costs."""
    return ranking.lowest_cost_thresholds(SCORED_CASES.read(spark, data_dir))


CALIBRATION_TABLE_SQL = f"""
SELECT model_name, len(list_filter(range(1, 10), lambda tenths: score >= tenths / 10))::INT AS band,
    count(*) AS cases, mean(score) AS mean_score, mean(admitted) AS admission_rate,
    mean((score - admitted) ** 2) AS brier_score
FROM {sql.VALID_SCORED_CASES}
GROUP BY ALL"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed admission rates across ten score bins."""
    return calibration.calibration_table(SCORED_CASES.read(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration per model that maps its scores to observed admission probabilities."""
    return calibration.calibrate_scores(SCORED_CASES.read(spark, data_dir))


_CASES_BY_GROUP = sql.union_for_each(
    "gender race", f"SELECT *, '@' AS feature, @ AS value FROM {sql.VALID_SCORED_CASES}"
)
MODEL_BIAS_BY_GROUP_SQL = f"""
SELECT model_name, feature, value, positives + negatives AS cases, flagged_rate, recall, false_alarm_rate, roc_auc
FROM {_roc_auc_sql(_CASES_BY_GROUP, "model_name, feature, value")}"""


def model_bias_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's predicted positive rate, recall, false positive rate and ROC-AUC by gender and by race."""
    return ranking.bias_by_group(SCORED_CASES.read(spark, data_dir))


def approx_monthly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC-AUC to within 0.005, to detect performance degradation."""
    return ranking.approx_monthly_roc_auc(SCORED_CASES.read(spark, data_dir))
