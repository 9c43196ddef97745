"""Training, explanation and scoring queries for admission models."""

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import NoTrainingDataError
from wardline.jobs import promotion, scoring, training
from wardline.jobs.warehouse import build_fact
from wardline.models import explain
from wardline.models.holdout import hold_out, without_scores
from wardline.models.learners import Boosting, Learner, Logistic
from wardline.operators.draws import RANDOM_KEY
from wardline.operators.splits import stratified_split
from wardline.plans import gold
from wardline.plans.features import (
    EXPLORATION_FEATURES,
    LABEL,
    SERVING_FEATURES,
    collect_fill_values,
    value_counts,
)
from wardline.queries.features import exploration_set, training_set
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import CALLS, HISTORY, RAW, REQUESTS
from wardline.sources.warehouse import Warehouse
from wardline.streaming.predictions import score_calls
from wardline.streaming.sinks import Run
from wardline.streaming.sources import replay


def train_admission_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the serving random forest; return the labelled rows with test set scores."""
    warehouse = _build_fact_warehouse(spark, data_dir)
    try:
        return training.train(
            spark, warehouse.location, create_scratch_folder(spark, "model")
        ).holdout.rows
    except NoTrainingDataError:
        return without_scores(
            training.train_test_split_fact(warehouse.read(gold.ENCOUNTER_FACT))
        ).drop(RANDOM_KEY)


def select_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fully grown and depth-limited forests on the same split and save the best model."""
    return training.select_depth(
        spark,
        _build_fact_warehouse(spark, data_dir).location,
        create_scratch_folder(spark, "model"),
    )


def promote_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the export's earlier encounters and promote the new model if it performs better.

    Return the export's latest encounters scored by both versions, along with the version now being served.
    """
    input_paths = HISTORY.path(data_dir), RAW.path(data_dir)
    return promotion.promote_if_better(
        spark, *input_paths, create_scratch_folder(spark, "model"), "parquet"
    )


def train_admission_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline and return the labelled rows with test set scores."""
    return _train_and_score(spark, data_dir, Logistic())


def train_admission_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted challenger and return the labelled rows with test set scores."""
    return _train_and_score(spark, data_dir, Boosting())


def compare_admission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and a random forest on the same split, then select and evaluate the better model."""
    return training.compare_learners(
        HISTORY.read(spark, data_dir), create_scratch_folder(spark, "comparison")
    )


def time_split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forest on a temporal holdout to mirror production: train on earlier months, test on later ones."""
    return training.validate_temporal_holdout(
        gold.encounter_fact(HISTORY.read(spark, data_dir))
    )


def retrain_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw export to saved model and return per-stage counts and the ROC-AUC."""
    output_paths = [
        create_scratch_folder(spark, stage) for stage in ("silver", "gold", "model")
    ]
    return training.retrain(
        spark, RAW.path(data_dir), *output_paths, export_format="parquet"
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's admission odds ratio from a logistic regression fitted on all labelled encounters."""
    return explain.odds_ratios(exploration_set(spark, data_dir), EXPLORATION_FEATURES)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the serving random forest's seven features by importance."""
    split = training.train_test_split_silver(HISTORY.read(spark, data_dir))
    (holdout,) = hold_out(split, SERVING_FEATURES, [training.SERVING_LEARNER])
    return explain.feature_importance(holdout, SERVING_FEATURES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with a model trained on the history and return the stored predictions."""
    model_path = _train_and_save_model(spark, data_dir)
    return scoring.score_requests(
        spark,
        REQUESTS.path(data_dir),
        model_path,
        create_scratch_folder(spark, "answers"),
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature contributions to each valid request's prediction."""
    baseline_values = collect_fill_values(
        value_counts(training_set(spark, data_dir), SERVING_FEATURES), SERVING_FEATURES
    )
    paths = (
        REQUESTS.path(data_dir),
        _train_and_save_model(spark, data_dir),
        create_scratch_folder(spark, "explanations"),
    )
    return scoring.explain_requests(spark, *paths, baseline=baseline_values)


def score_new_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw export with a model trained on the history, using the model's department ID mapping."""
    model_path = _train_and_save_model(spark, data_dir)
    return scoring.score_export(
        spark,
        RAW.path(data_dir),
        model_path,
        create_scratch_folder(spark, "scored"),
        "parquet",
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of JSON requests with a model trained on the history and return the stored predictions."""
    model_path = _train_and_save_model(spark, data_dir)
    predictions_path = create_scratch_folder(spark, "answers")
    job = score_calls(
        replay(spark, CALLS, data_dir),
        model_path,
        predictions_path,
        Run(create_scratch_folder(spark, "progress")),
    )
    return job.finish().select(
        "call_id", "is_valid", "admitted_probability", "admitted_prediction"
    )


def _build_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    history_df = HISTORY.read(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "gold"))
    build_fact(warehouse, history_df, gold.department_dimension(history_df))
    return warehouse


def _train_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    try:
        return training.validate_random_holdout(HISTORY.read(spark, data_dir), learner)
    except NoTrainingDataError:
        return without_scores(
            stratified_split(exploration_set(spark, data_dir), LABEL)
        ).drop(RANDOM_KEY)


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_path = create_scratch_folder(spark, "model")
    training.save_first_model(HISTORY.read(spark, data_dir), model_path)
    return model_path
