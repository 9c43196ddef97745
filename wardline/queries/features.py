"""Feature engineering queries that prepare the encounter history for training."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import splits
from wardline.operators.draws import RANDOM_KEY
from wardline.plans import features, gold, leakage
from wardline.plans.features import EXPLORATION_FEATURES, LABEL, SERVING_FEATURES
from wardline.queries import sql
from wardline.sources.tables import HISTORY

TRAINING_SET_SQL = (
    f"SELECT {', '.join(SERVING_FEATURES.columns)}, admitted FROM {sql.TRAINING_ROWS}"
)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with the seven features used to train the serving model."""
    return features.training_set(
        gold.encounter_fact(HISTORY.read(spark, data_dir)), SERVING_FEATURES
    )


EXPLORATION_SET_SQL = f"SELECT {', '.join(EXPLORATION_FEATURES.columns)}, admitted FROM {sql.TRAINING_ROWS}"


def exploration_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with the eight features used to compare candidate models."""
    return features.training_set(HISTORY.read(spark, data_dir), EXPLORATION_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled encounters 80/20 into train and test sets, stratified by label."""
    labelled_df = features.training_set(
        HISTORY.read(spark, data_dir),
        EXPLORATION_FEATURES,
        "patient_id",
        "event_datetime",
    )
    return splits.stratified_split(labelled_df, LABEL).drop(RANDOM_KEY)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows in the random split that share a patient or an identical example with the train set."""
    return leakage.split_leakage(
        stratified_split(spark, data_dir), EXPLORATION_FEATURES
    )


_MEDIANS = sql.union_for_each(
    sql.SERVING_NUMERIC_FEATURES,
    """SELECT '@' AS feature, count(*) - count(@) AS missing_rows, median(@::DOUBLE) AS fill_number,
        NULL::TEXT AS fill_category
    FROM training""",
)
_MODES = sql.union_for_each(
    sql.SERVING_CATEGORICAL_FEATURES,
    """SELECT '@', count(*) - count(@), NULL,
        (SELECT @::TEXT FROM training WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)
    FROM training""",
)
IMPUTATION_VALUES_SQL = (
    f"WITH training AS {sql.TRAINING_ROWS} FROM {_MEDIANS} UNION ALL FROM {_MODES}"
)


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serving feature's imputation value: the median if numeric, the mode if categorical."""
    return features.imputation_values(
        features.value_counts(training_set(spark, data_dir), SERVING_FEATURES),
        SERVING_FEATURES,
    )


IMPUTED_TRAINING_SET_SQL = f"""
WITH fills AS ({IMPUTATION_VALUES_SQL})
SELECT coalesce(age, numbers['age']) AS age, coalesce(gender, texts['gender']) AS gender,
    coalesce(race, texts['race']) AS race, coalesce(department_id, texts['department_id']::BIGINT) AS department_id,
    coalesce(event_hour, numbers['event_hour']) AS event_hour,
    coalesce(event_dayofweek, numbers['event_dayofweek']) AS event_dayofweek,
    coalesce(wait_time_minutes, numbers['wait_time_minutes']) AS wait_time_minutes, admitted
FROM (SELECT *, (SELECT map(list(feature), list(fill_number)) FROM fills) AS numbers,
          (SELECT map(list(feature), list(fill_category)) FROM fills) AS texts
      FROM {sql.TRAINING_ROWS})"""


def imputed_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with missing values imputed, before encoding."""
    training_df = training_set(spark, data_dir)
    return features.impute(
        training_df,
        SERVING_FEATURES,
        features.collect_fill_values(
            features.value_counts(training_df, SERVING_FEATURES), SERVING_FEATURES
        ),
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputing the five numeric exploration features."""
    return features.approx_medians(
        exploration_set(spark, data_dir), EXPLORATION_FEATURES
    )


_CATEGORIES = sql.union_for_each(
    sql.SERVING_CATEGORICAL_FEATURES,
    """SELECT '@' AS feature, @::TEXT AS category, rank() OVER (ORDER BY @) AS place, count(*) AS encounters
    FROM training WHERE @ IS NOT NULL GROUP BY @""",
)
CATEGORY_VOCABULARY_SQL = f"""
WITH training AS {sql.TRAINING_ROWS}
SELECT feature, category, (3 + rank() OVER (ORDER BY feature = 'department_id', feature, place))::INT AS slot,
    encounters
FROM {_CATEGORIES}"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gender, race and department to its one-hot index in the feature vector."""
    counts_df = features.value_counts(
        training_set(spark, data_dir), SERVING_FEATURES.categories_only()
    )
    return features.build_vocabulary(counts_df, SERVING_FEATURES)


CLASS_WEIGHTS_SQL = """
SELECT admitted, count(*) AS encounters,
    (SELECT count(admitted) / count(DISTINCT admitted) FROM encounter_history) / count(*) AS weight
FROM encounter_history
WHERE admitted IN (0, 1)
GROUP BY admitted"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the admission label."""
    return features.class_weights(HISTORY.read(spark, data_dir))
