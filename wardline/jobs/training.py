"""Training, comparing and validating admission models."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardline.jobs.ingest import ingest_export
from wardline.jobs.warehouse import build_gold
from wardline.models.admission import PROBABILITY, AdmissionModel, fit_model
from wardline.models.grown_forest import GrownForest
from wardline.models.holdout import Holdout, four_decimals, hold_out, without_scores
from wardline.models.learners import Forest, Learner, Logistic
from wardline.models.store import save_model
from wardline.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    class_sizes,
    select_split,
    stratified_split,
    time_split,
)
from wardline.operators.staging import (
    checkpoint,
    checkpoint_to_parquet,
    ensure_parallelism,
)
from wardline.plans import decisions, gold, ranking
from wardline.plans.features import (
    EXPLORATION_FEATURES,
    LABEL,
    SERVING_FEATURES,
    training_set,
)
from wardline.session import map_concurrently, run_concurrently
from wardline.sources import paths
from wardline.sources.csv_export import read_export
from wardline.sources.tables import replace_table
from wardline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SERVING_LEARNER = Forest()
CANDIDATE_LEARNERS = (Logistic(), Forest())
CANDIDATE_DEPTHS = (4, 8, 16, None)

_DEPTH_TRIALS_SCHEMA = (
    "max_depth int, train_rows bigint, test_rows bigint, mean_leaves double, "
    "train_roc_auc double, test_roc_auc double, is_best boolean"
)


class TrainingRun(NamedTuple):
    """A saved model's hold-out, and its ROC-AUC there."""

    holdout: Holdout
    roc_auc: float | None


def train_test_split_fact(fact: DataFrame) -> DataFrame:
    """The fact's labelled rows with the served features, a random fifth of them marked as test."""
    return stratified_split(training_set(fact, SERVING_FEATURES), LABEL)


def train_test_split_silver(
    silver: DataFrame, departments: DataFrame | None = None
) -> DataFrame:
    """``served_split`` straight from silver, under the given department numbering or else its own.

    The keyed rows are stored first. The split has two branches, and Spark would join and shuffle all rows for each.
    """
    return train_test_split_fact(
        checkpoint_to_parquet(
            training_set(gold.encounter_fact(silver, departments), SERVING_FEATURES)
        )
    )


def train(
    spark: SparkSession,
    warehouse_path: str,
    model_path: str,
    learner: Learner = SERVING_LEARNER,
) -> TrainingRun:
    """Train on four fifths of the labelled fact, report the quality on the rest, and replace the saved model."""
    warehouse = Warehouse(spark, warehouse_path)
    warehouse.require_complete()
    departments = warehouse.read(gold.DEPARTMENT_DIMENSION)
    (holdout,) = hold_out(
        train_test_split_fact(warehouse.read(gold.ENCOUNTER_FACT)),
        SERVING_FEATURES,
        [learner],
    )
    roc_auc, *_ = run_concurrently(
        spark,
        holdout.report_roc_auc,
        holdout.report_classes,
        lambda: save_model(holdout.model, departments, model_path),
    )
    logger.info("Saved the admission model to %s", model_path)
    return TrainingRun(holdout, roc_auc)


def save_first_model(
    silver: DataFrame, model_path: str, learner: Learner = SERVING_LEARNER
) -> None:
    """Save the model that ``train`` would, straight from silver and without its reports."""
    departments = gold.department_dimension(silver)
    split = train_test_split_silver(silver, departments)
    save_model(
        fit_model(select_split(split, TRAIN), SERVING_FEATURES, learner),
        departments,
        model_path,
    )


def select_depth(
    spark: SparkSession,
    warehouse_path: str,
    model_path: str,
    depths: Sequence[int | None] = CANDIDATE_DEPTHS,
    learner: GrownForest = GrownForest(),
) -> DataFrame:
    """Compare forests of these depths, None being no limit, and save the best; return one row per depth.

    One forest is grown fully and then cut back. The highest test ROC-AUC wins, and on a tie the shallowest. The test
    probabilities are written to ``depth_trials`` beside the model. Train rows that lack a class give no rows.
    """
    warehouse = Warehouse(spark, warehouse_path)
    warehouse.require_complete()
    split = train_test_split_fact(warehouse.read(gold.ENCOUNTER_FACT))
    if not all(train_sizes := class_sizes(select_split(split, TRAIN), LABEL)):
        logger.warning("The train rows lack a class, so no depth can be chosen")
        return spark.createDataFrame([], _DEPTH_TRIALS_SCHEMA)
    *encoding, grown = fit_model(
        select_split(split, TRAIN), SERVING_FEATURES, learner
    ).pipeline.stages
    forests = {
        depth: grown.cut_at(depth)
        for depth in sorted(set(depths), key=lambda depth: (depth is None, depth))
    }
    models = {
        depth: AdmissionModel(PipelineModel([*encoding, forest]))
        for depth, forest in forests.items()
    }

    def scores(depth: int | None) -> DataFrame:
        columns = (
            lit(depth).cast("int").alias("max_depth"),
            SPLIT,
            LABEL,
            col(PROBABILITY).alias("score"),
        )
        return checkpoint_to_parquet(
            models[depth].score(ensure_parallelism(split)).select(*columns)
        )

    log = reduce(DataFrame.unionByName, map_concurrently(spark, scores, models))
    replace_table(
        select_split(log, TEST).drop(SPLIT), paths.join(model_path, "depth_trials")
    )
    quality = ranking.ranking_quality(log, ["max_depth", SPLIT]).collect()
    roc_auc = {(row.max_depth, row[SPLIT]): row.roc_auc for row in quality}
    best = max(models, key=lambda depth: roc_auc[depth, TEST] or 0.0)
    save_model(models[best], warehouse.read(gold.DEPARTMENT_DIMENSION), model_path)
    logger.info(
        "Saved the forest of depth %s, with test ROC-AUC %s",
        best,
        four_decimals(roc_auc[best, TEST]),
    )
    sizes = sum(train_sizes), select_split(split, TEST).count()
    trials = [
        (
            depth,
            *sizes,
            forest.mean_leaves(),
            roc_auc[depth, TRAIN],
            roc_auc[depth, TEST],
            depth == best,
        )
        for depth, forest in forests.items()
    ]
    return spark.createDataFrame(trials, _DEPTH_TRIALS_SCHEMA)


def retrain(
    spark: SparkSession,
    export_path: str,
    silver_path: str,
    warehouse_path: str,
    model_path: str,
    export_format: str = "csv",
    learner: Learner = SERVING_LEARNER,
) -> DataFrame:
    """Take an export through silver and gold to a newly saved model; return one row of each stage's counts."""
    silver = ingest_export(spark, export_path, silver_path, export_format)
    warehouse = build_gold(spark, silver_path, warehouse_path)
    holdout, roc_auc = train(spark, warehouse_path, model_path, learner)
    stages = {
        "raw_rows": read_export(spark, export_path, export_format),
        "silver_rows": silver,
        "labelled_rows": holdout.rows,
        "departments": warehouse.read(gold.DEPARTMENT_DIMENSION),
        "train_rows": holdout.train,
        "test_rows": holdout.scored_test,
    }
    counts = run_concurrently(spark, *[rows.count for rows in stages.values()])
    schema = ", ".join([*(f"{name} bigint" for name in stages), "roc_auc double"])
    return spark.createDataFrame([(*counts, roc_auc)], schema)


def validate_random_holdout(silver: DataFrame, learner: Learner) -> DataFrame:
    """Hold out a random fifth of the labelled encounters, report the ROC-AUC there, and return all the rows."""
    (holdout,) = hold_out(
        stratified_split(training_set(silver, EXPLORATION_FEATURES), LABEL),
        EXPLORATION_FEATURES,
        [learner],
    )
    holdout.report_roc_auc()
    return holdout.rows


def validate_temporal_holdout(
    fact: DataFrame, learner: Learner = SERVING_LEARNER
) -> DataFrame:
    """Like ``try_learner`` for the served features, holding out the latest months as live use would.

    Nothing is scored if the earlier months lack a class.
    """
    dated = training_set(
        fact.withColumnRenamed("date_id", "event_date"), SERVING_FEATURES, "event_date"
    )
    split = time_split(checkpoint_to_parquet(dated), "event_date")
    if not all(class_sizes(select_split(split, TRAIN), LABEL)):
        logger.warning("The earlier months lack a class, so no model can be validated")
        return without_scores(split)
    (holdout,) = hold_out(split, SERVING_FEATURES, [learner])
    holdout.report_roc_auc()
    return holdout.rows


def compare_learners(
    silver: DataFrame,
    report_path: str,
    learners: Sequence[Learner] = CANDIDATE_LEARNERS,
) -> DataFrame:
    """Fit the learners on one split, write the winner's evaluation, and return one row per learner.

    The highest test ROC-AUC wins; where that does not decide, the learner that is listed first.
    """
    spark = silver.sparkSession
    holdouts = hold_out(
        stratified_split(training_set(silver, EXPLORATION_FEATURES), LABEL),
        EXPLORATION_FEATURES,
        learners,
    )
    scores = reduce(DataFrame.unionByName, [holdout.log for holdout in holdouts])
    log = replace_table(scores, paths.join(report_path, "test_scores"))
    quality = checkpoint(ranking.ranking_quality(log))
    by_name = {row[decisions.MODEL_COLUMN]: row for row in quality.collect()}
    best = max(
        (by_name[learner.name] for learner in learners),
        key=lambda row: row.roc_auc or 0.0,
    )
    logger.info(
        "Best model %s: ROC-AUC %s, average precision %s",
        best[decisions.MODEL_COLUMN],
        four_decimals(best.roc_auc),
        four_decimals(best.average_precision),
    )

    is_best = col(decisions.MODEL_COLUMN) == best[decisions.MODEL_COLUMN]
    _write_evaluation(log.filter(is_best), report_path)
    return quality.select(
        decisions.MODEL_COLUMN,
        lit(holdouts[0].train.count()).cast("long").alias("train_rows"),
        (col("positives") + col("negatives")).alias("test_rows"),
        "roc_auc",
        when(col("roc_auc").isNotNull(), col("average_precision")).alias(
            "average_precision"
        ),
        is_best.alias("is_best"),
    )


def _write_evaluation(log: DataFrame, report_path: str) -> None:
    def write(report: Callable[[DataFrame], DataFrame]) -> None:
        replace_table(report(log), paths.join(report_path, report.__name__))

    reports = (decisions.class_report, decisions.confusion_matrix, ranking.roc_curve)
    run_concurrently(log.sparkSession, *[partial(write, report) for report in reports])
