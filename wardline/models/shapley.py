"""Per-prediction feature contributions, computed as exact Shapley values against a baseline."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from wardline.models.admission import PROBABILITY, AdmissionModel
from wardline.models.encoding import NUMBERS
from wardline.models.forest_effects import forest_shap_values, get_broadcastable_trees
from wardline.models.grown_forest import point
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint, ensure_parallelism
from wardline.plans.features import FeatureSet


def compute_shap_values(
    model: AdmissionModel,
    df: DataFrame,
    features: FeatureSet,
    key_col: str,
    baseline: Mapping[str, object],
) -> DataFrame:
    """Return the probability, ``baseline_probability`` and per-feature SHAP values for each unique ``key_col``.

    Each row is evaluated on every feature subset. Excluded features take their baseline value, falling back to the
    model's imputed value. If the model is a broadcastable forest, subsets are evaluated in the task that holds the row.
    """
    spark = df.sparkSession
    feature_cols = features.columns
    used_features = model.used_features
    if not (forest := get_broadcastable_trees(spark, model)):
        return _compute_shap_values_by_join(model, df, features, key_col, baseline)

    baseline_values = [
        lit(baseline.get(name)).cast(dtype).alias(name)
        for name, dtype in df.select(*feature_cols).dtypes
    ]
    baseline_df = spark.range(1, numPartitions=1).select(*baseline_values)
    imputer = model.pipeline.stages[0]
    shap_values = forest_shap_values(
        spark,
        forest,
        *imputer.transform(baseline_df).select(size(NUMBERS), point()).first(),
    )
    scored_df = model.score(
        ensure_parallelism(checkpoint(df.select(key_col, *feature_cols)))
    )
    shap_by_feature = {
        name: (
            col("_effects")[used_features.index(name)]
            if name in used_features
            else lit(0.0)
        )
        for name in feature_cols
    }
    return (
        imputer.transform(scored_df)
        .withColumn("_effects", shap_values)
        .select(
            key_col,
            PROBABILITY,
            lit(model.score(baseline_df).first()[PROBABILITY]).alias(
                "baseline_probability"
            ),
            *[
                shap_value.alias(f"{name}_effect")
                for name, shap_value in shap_by_feature.items()
            ],
        )
    )


def _compute_shap_values_by_join(
    model: AdmissionModel,
    df: DataFrame,
    features: FeatureSet,
    key_col: str,
    baseline: Mapping[str, object],
) -> DataFrame:
    """Compute SHAP values for any model. Most masked inputs repeat, so they are deduplicated before scoring."""
    subset = col("subset")
    feature_cols = features.columns
    full_mask = 2 ** len(feature_cols) - 1
    masked_features = {
        name: when(getbit(subset, lit(bit)) == 1, col(name)).otherwise(
            lit(baseline.get(name)).cast(dtype)
        )
        for bit, (name, dtype) in enumerate(df.select(*feature_cols).dtypes)
    }
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    hash_inputs = [*feature_cols, *map(isnull, feature_cols)]
    masked_df = (
        ensure_parallelism(checkpoint(df.select(key_col, *feature_cols)))
        .withColumn("subset", explode(sequence(lit(0), lit(full_mask))))
        .withColumns(masked_features)
        .withColumns(
            {
                "question": xxhash64(*hash_inputs),
                "check": xxhash64(*reversed(hash_inputs)),
            }
        )
    )
    distinct_inputs_df = ensure_parallelism(
        checkpoint(masked_df.select("question", "check", *feature_cols).distinct())
    )
    predictions_df = model.score(distinct_inputs_df).select(
        "question", "check", PROBABILITY
    )
    return (
        lookup_join(masked_df, predictions_df, ["question", "check"])
        .groupBy(key_col)
        .agg(
            F.max(when(subset == full_mask, col(PROBABILITY))).alias(PROBABILITY),
            F.max(when(subset == 0, col(PROBABILITY))).alias("baseline_probability"),
            *[
                _shap_value(bit, len(feature_cols)).alias(f"{name}_effect")
                for bit, name in enumerate(feature_cols)
            ],
        )
    )


def _shap_value(bit: int, num_features: int) -> Column:
    """Return a feature's SHAP value as a weighted sum of the predictions for all subsets.

    Subsets that contain the feature are added and the rest are subtracted. A subset's weight is the fraction of
    feature permutations in which exactly its other members precede this feature.
    """
    weights = [
        (1 if subset >> bit & 1 else -1)
        / (
            num_features
            * math.comb(num_features - 1, (subset & ~(1 << bit)).bit_count())
        )
        for subset in range(2**num_features)
    ]
    subset_weights = expr(f"array({', '.join(f'{weight!r}D' for weight in weights)})")
    return F.sum(subset_weights[col("subset")] * col(PROBABILITY))
