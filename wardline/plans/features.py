"""Feature engineering for the admission model: feature sets, imputation and encoding."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from wardline.functions.numbers import null_if_nan
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import with_position
from wardline.operators.quantiles import quantiles_from_counts
from wardline.operators.reshape import stack_cases, fill_missing_labels
from wardline.operators.staging import Measured, checkpoint, checkpoint_and_measure

LABEL = "admitted"


class FeatureSet(NamedTuple):
    """A model's feature columns in table order, and the subset that is categorical."""

    columns: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def numeric(self) -> tuple[str, ...]:
        """The names of the non-categorical features."""
        return tuple(name for name in self.columns if name not in self.categorical)

    def categories_only(self) -> "FeatureSet":
        """Return a feature set with only the categorical features."""
        return FeatureSet(self.categorical, self.categorical)


# Fact table columns the served model is trained on. Prediction requests must supply the same features.
SERVING_FEATURES = FeatureSet(
    columns=(
        "age",
        "gender",
        "race",
        "department_id",
        "event_hour",
        "event_dayofweek",
        "wait_time_minutes",
    ),
    categorical=("gender", "race", "department_id"),
)

# Features used to compare candidate models, read directly from silver.
EXPLORATION_FEATURES = FeatureSet(
    columns=(
        "age",
        "wait_time_minutes",
        "event_hour",
        "event_dayofweek",
        "event_month",
        "department",
        "gender",
        "race",
    ),
    categorical=("department", "gender", "race"),
)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(col(LABEL).isin(0, 1))


def training_set(
    df: DataFrame, features: FeatureSet, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, the features and the label from the labelled rows."""
    return filter_labelled(df).select(*passthrough_cols, *features.columns, LABEL)


def class_weights(df: DataFrame) -> DataFrame:
    """Compute balanced class weights, so that every observed class has the same total weight."""
    encounters, global_window = (
        col("encounters"),
        Window.partitionBy(),
    )  # At most two rows, one per class.
    counts_df = filter_labelled(df).groupBy(LABEL).agg(count("*").alias("encounters"))
    return counts_df.withColumn(
        "weight", avg(encounters).over(global_window) / encounters
    )


def unpivot_features(
    df: DataFrame, features: FeatureSet, *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the value in ``number``, ``category`` or both.

    Numeric categories populate both, so ordering by the two sorts ids numerically and strings by code point.
    """
    dtypes = dict(df.dtypes)
    values = {
        name: {
            "number": null_if_nan(lit(None) if dtypes[name] == "string" else col(name)),
            "category": (col(name) if name in features.categorical else lit(None)).cast(
                "string"
            ),
        }
        for name in features.columns
    }
    return df.select(*passthrough_cols, stack_cases("feature", values))


def value_counts(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Count rows per feature value, including nulls. A single scan provides all statistics needed for encoding."""
    return checkpoint(
        unpivot_features(df, features).groupBy("feature", "number", "category").count()
    )


def imputation_values(counts_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute each feature's null count and fill value (exact median or categorical mode) from ``value_counts``."""
    is_missing = col("number").isNull() & col("category").isNull()
    most_frequent = F.min(
        when(col("category").isNotNull(), struct(-col("count"), "number", "category"))
    )
    summary_df = counts_df.groupBy("feature").agg(
        F.sum(when(is_missing, col("count"))).alias("missing_rows"),
        most_frequent["category"].alias("fill_category"),
    )
    numeric_counts_df = counts_df.filter(col("feature").isin(*features.numeric))
    medians_df = quantiles_from_counts(
        numeric_counts_df, ["feature"], "number", {"fill_number": 0.5}
    )
    return (
        fill_missing_labels(summary_df, "feature", features.columns)
        .join(broadcast(medians_df), "feature", "left")
        .select(
            "feature",
            coalesce("missing_rows", lit(0)).alias("missing_rows"),
            "fill_number",
            "fill_category",
        )
    )


def collect_fill_values(
    counts_df: DataFrame, features: FeatureSet
) -> dict[str, float | str | None]:
    """Collect ``imputation_values`` into a dict keyed by feature. Features with no non-null values map to None."""
    return {
        row.feature: (
            row.fill_category
            if row.feature in features.categorical
            else row.fill_number
        )
        for row in imputation_values(counts_df, features).collect()
    }


def impute(
    df: DataFrame, features: FeatureSet, fill_values: dict[str, float | str | None]
) -> DataFrame:
    """Impute missing feature values. Numeric features are cast to double, since a median may be fractional."""
    cast_df = df.withColumns(
        {name: null_if_nan(col(name)) for name in features.numeric}
    )
    dtypes = dict(cast_df.dtypes)
    return cast_df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in fill_values.items()
        }
    )


def approx_medians(
    df: DataFrame, features: FeatureSet, accuracy: int = 10_000
) -> DataFrame:
    """Estimate numeric feature medians from fixed-size sketches, with relative rank error up to ``1 / accuracy``."""
    values_df = df.select(
        stack_cases(
            "feature",
            {name: {"value": null_if_nan(col(name))} for name in features.numeric},
        )
    )
    estimates_df = values_df.groupBy("feature").agg(
        count("value").alias("present_rows"),
        count_if(col("value").isNull()).alias("missing_rows"),
        percentile_approx("value", 0.5, accuracy).alias("median"),
    )
    return fill_missing_labels(estimates_df, "feature", features.numeric).fillna(
        0, ["present_rows", "missing_rows"]
    )


def build_vocabulary(counts_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Assign each category in ``value_counts`` a feature vector index (``slot``), after the numeric features."""
    categories_df = counts_df.filter(col("category").isNotNull())
    order_by = [
        array_position(lit(list(features.categorical)), col("feature")),
        "number",
        "category",
    ]
    vector_index = (col("position") - 1 + len(features.numeric)).cast("int")
    return with_position(categories_df, order_by).select(
        "feature",
        "category",
        vector_index.alias("slot"),
        col("count").alias("encounters"),
    )


def with_feature_array(
    df: DataFrame, vocab_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Add a ``features`` array of numeric values, then one-hot categories. Unknown categories encode as all zeros."""
    vocab = checkpoint_and_measure(vocab_df)
    cardinalities = dict(vocab.rows.groupBy("feature").count().collect())
    feature_arrays = [array(*[col(name).cast("double") for name in features.numeric])]
    indexed_df, offset = df, len(features.numeric)
    for name in features.categorical:
        indexed_df = _with_category_index(indexed_df, vocab, name)
        size = cardinalities.get(name, 0)
        feature_arrays.append(_one_hot_encode(col(f"{name}_slot") - offset, size))
        offset += size
    return indexed_df.select(*df.columns, concat(*feature_arrays).alias("features"))


def _with_category_index(df: DataFrame, vocab: Measured, feature: str) -> DataFrame:
    join_key = f"{feature}_text"
    columns = [col("category").alias(join_key), col("slot").alias(f"{feature}_slot")]
    feature_vocab = vocab.narrow(
        lambda vocab_df: vocab_df.filter(col("feature") == feature).select(*columns)
    )
    return lookup_join(
        df.withColumn(join_key, col(feature).cast("string")), feature_vocab, [join_key]
    )


def _one_hot_encode(index: Column, size: int) -> Column:
    one_hot = array_insert(array_repeat(lit(0.0), size - 1), index + 1, lit(1.0))
    return coalesce(one_hot, array_repeat(lit(0.0), size))
