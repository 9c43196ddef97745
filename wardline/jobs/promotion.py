"""Train a challenger on newer encounters and promote it only if it beats the champion on a temporal holdout."""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from wardline.functions.times import month_start
from wardline.jobs.training import SERVING_LEARNER, save_first_model
from wardline.models import store
from wardline.models.admission import PREDICTION, PROBABILITY, fit_model
from wardline.models.holdout import four_decimals
from wardline.models.learners import Learner
from wardline.operators.reshape import stack_cases
from wardline.operators.splits import TEST_FRACTION
from wardline.operators.staging import (
    checkpoint,
    checkpoint_to_parquet,
    ensure_parallelism,
)
from wardline.plans import decisions, gold, ranking
from wardline.plans.features import (
    LABEL,
    SERVING_FEATURES,
    filter_labelled,
    training_set,
)
from wardline.plans.silver import clean_encounters
from wardline.schemas import SILVER_COLUMNS
from wardline.sources import paths
from wardline.sources.csv_export import read_export
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import replace_table

logger = logging.getLogger(__name__)

SERVED, CHALLENGER = 1, 2

_FEATURES = [name.removesuffix("_id") for name in SERVING_FEATURES.columns]


def promote_if_better(
    spark: SparkSession,
    silver_path: str,
    export_path: str,
    model_path: str,
    export_format: str = "csv",
    learner: Learner = SERVING_LEARNER,
) -> DataFrame:
    """Promote the challenger if it beats the champion's ROC-AUC on the most recent 20% of the export.

    Version 1 is the champion, the currently served model; if there is none, it is first trained from silver.
    Version 2 is the challenger, trained on silver and the rest of the export. It is saved without being served, with
    the comparison in its ``evaluation`` table, and promotion is the final step. A rerun on the same input reuses it.

    Returns the holdout rows with both models' probabilities and the resulting ``served_version``, 1 or 2.
    """
    history_df = read_silver(spark, silver_path)
    cleaned_df = clean_encounters(read_export(spark, export_path, export_format))
    labelled_df = checkpoint_to_parquet(
        filter_labelled(cleaned_df).dropna(subset="event_date").select(*SILVER_COLUMNS)
    )
    is_holdout = _is_in_holdout_period(labelled_df)
    if not store.served_versions(spark, model_path):
        save_first_model(history_df, model_path, learner)
    challenger = _get_or_train_challenger(
        history_df.union(labelled_df.filter(~is_holdout)), model_path, learner
    )
    champion = max(
        version
        for version in store.served_versions(spark, model_path)
        if version != challenger
    )

    test_df = ensure_parallelism(
        labelled_df.filter(is_holdout).select(
            "patient_id", "event_datetime", *_FEATURES, LABEL
        )
    )
    scored_df = checkpoint(
        _with_predictions(
            _with_predictions(test_df, champion, SERVED), challenger, CHALLENGER
        )
    )
    evaluation_df = replace_table(
        _evaluate_versions(scored_df), paths.join(challenger, "evaluation")
    )
    auc_by_version = dict(
        evaluation_df.filter(col("month").isNull())
        .select("version", "roc_auc")
        .collect()
    )
    champion_auc = auc_by_version.get(SERVED)
    challenger_auc = auc_by_version.get(CHALLENGER)
    logger.info(
        "Test ROC-AUC %s when served, %s after retraining",
        four_decimals(champion_auc),
        four_decimals(challenger_auc),
    )
    should_promote = challenger_auc is not None and challenger_auc > champion_auc
    if should_promote:
        store.serve(spark, challenger)
        logger.info("Now serving %s", challenger)
    return scored_df.withColumn(
        "served_version", lit(CHALLENGER if should_promote else SERVED)
    )


def _is_in_holdout_period(labelled_df: DataFrame) -> Column:
    """Return a predicate for the shortest trailing date range that contains at least ``TEST_FRACTION`` of the rows.

    The unpartitioned windows stay small because they run over one row per date.
    """
    event_date = col("event_date")
    daily_count = col("count")
    running_count = F.sum(daily_count).over(Window.orderBy(event_date.desc()))
    total_count = F.sum(daily_count).over(Window.partitionBy())
    meets_test_fraction = (
        running_count * TEST_FRACTION.denominator
        >= total_count * TEST_FRACTION.numerator
    )
    cutoffs_df = (
        labelled_df.groupBy(event_date)
        .count()
        .select(when(meets_test_fraction, unix_date(event_date)).alias("cutoff"))
    )
    return unix_date(event_date) >= lit(cutoffs_df.agg(F.max("cutoff")).first()[0])


def _get_or_train_challenger(
    silver: DataFrame, model_path: str, learner: Learner
) -> str:
    """Return the path of the model version for this data and learner, training it if it does not exist yet."""
    row_hash = xxhash64(to_json(struct(*_FEATURES, LABEL))).cast("decimal(38)")
    data_checksum = tuple(silver.agg(count("*"), F.sum(row_hash)).first())
    fingerprint = hashlib.sha256(repr((data_checksum, learner)).encode()).hexdigest()
    if existing_version := store.find_version(
        silver.sparkSession, model_path, fingerprint
    ):
        return existing_version
    departments = gold.department_dimension(silver)
    train_df = checkpoint_to_parquet(
        training_set(gold.encounter_fact(silver, departments), SERVING_FEATURES)
    )
    return store.save_version(
        fit_model(train_df, SERVING_FEATURES, learner),
        departments,
        model_path,
        fingerprint,
    )


def _with_predictions(
    df: DataFrame, version_path: str, version_number: int
) -> DataFrame:
    model, departments = store.load_version(df.sparkSession, version_path)
    scored_df = model.score(gold.with_department_id(df, departments)).drop(PREDICTION)
    return scored_df.select(
        *df.columns, col(PROBABILITY).alias(f"probability_v{version_number}")
    )


def _evaluate_versions(scored_df: DataFrame) -> DataFrame:
    """Compute ROC-AUC and recall per version and ``month``. Rows with a null month hold the overall metrics."""
    scores = stack_cases(
        "version",
        {
            version: {"score": col(f"probability_v{version}")}
            for version in (SERVED, CHALLENGER)
        },
    )
    months = explode(array(month_start(col("event_datetime")), lit(None)))
    predictions_df = scored_df.select(LABEL, scores, months.alias("month")).withColumn(
        "part", struct("version", "month")
    )
    recall = avg(when(col(LABEL) == 1, decisions.prediction(col("score")))).alias(
        "recall"
    )
    recall_df = predictions_df.groupBy("part").agg(count("*").alias("cases"), recall)
    return (
        ranking.ranking_quality(predictions_df, ["part"])
        .join(recall_df, "part")
        .select("part.*", "cases", "roc_auc", "recall")
    )
