"""Model explainability: odds ratios and feature importance."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from wardline.models.admission import PROBABILITY, AdmissionModel, fit_model
from wardline.models.counted_forest import HistogramForestModel
from wardline.models.holdout import Holdout
from wardline.models.learners import Logistic
from wardline.operators.ordering import top_rows
from wardline.operators.splits import class_sizes
from wardline.operators.staging import checkpoint
from wardline.plans.features import LABEL, FeatureSet
from wardline.plans.ranking import ranking_quality


def odds_ratios(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Fit logistic regression to convergence and return each term's odds ratio for admission.

    The result is empty unless both classes are present, since the odds are otherwise undefined.
    """
    ratios = []
    if all(class_sizes(df, LABEL)):
        model = fit_model(df, features, Logistic(penalty_tolerance=1e-7))
        terms = [("intercept", None), *model.terms]
        (regression,) = model.predictors
        coefficients = [regression.intercept, *regression.coefficients.toArray()]
        ratios = [
            (*term, math.exp(coefficient))
            for term, coefficient in zip(terms, coefficients, strict=True)
        ]
    return df.sparkSession.createDataFrame(
        ratios, "feature string, category string, odds_ratio double"
    )


def feature_importance(holdout: Holdout, features: FeatureSet) -> DataFrame:
    """Rank a tree model's features by importance.

    ``importance`` is the feature's share of the impurity decrease, summed over its one-hot indicators. This measure
    is biased towards high-cardinality features, so ``roc_auc_loss`` also reports the drop in test ROC-AUC when the
    feature is ablated and the model has to use its imputed value.
    """
    importances = _impurity_importances(holdout.model, features)
    importance_map = map_from_arrays(
        lit(list(importances)), lit(list(importances.values()))
    )

    ablated_feature = col("feature")
    exploded = holdout.scored_test.select(
        *features.columns, LABEL, explode(lit(list(importances))).alias("feature")
    )
    masked = exploded.withColumns(
        {name: when(ablated_feature != name, col(name)) for name in features.columns}
    )
    scored = holdout.model.score(masked).unionByName(
        holdout.scored_test, allowMissingColumns=True
    )
    # Without the checkpoint, each of the evaluation's filters on the score would run the forest again.
    predictions = checkpoint(
        scored.select(ablated_feature, LABEL, col(PROBABILITY).alias("score"))
    )
    metrics = ranking_quality(predictions, ["feature"])

    baseline_auc = F.max(when(ablated_feature.isNull(), col("roc_auc"))).over(
        Window.partitionBy()
    )
    summary = metrics.select(
        ablated_feature,
        try_element_at(importance_map, ablated_feature).alias("importance"),
        (baseline_auc - col("roc_auc")).alias("roc_auc_loss"),
    )
    return top_rows(
        summary.dropna(subset="feature"),
        [desc("importance"), "feature"],
        len(features.columns),
    )


def _impurity_importances(
    model: AdmissionModel, features: FeatureSet
) -> dict[str, float]:
    importances = dict.fromkeys(features.columns, 0.0)
    if isinstance(forest := model.pipeline.stages[-1], HistogramForestModel):
        return importances | dict(
            zip(model.used_features, forest.impurity_shares().tolist(), strict=True)
        )
    group_importances = [
        group.featureImportances.toArray() for group in model.predictors
    ]
    term_importances = np.average(
        group_importances,
        axis=0,
        weights=[group.getNumTrees for group in model.predictors],
    )
    for term, importance in zip(model.terms, term_importances, strict=True):
        importances[term.feature] += float(importance)
    return importances
