"""Validation, encoding and drift detection queries for prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.scoring import split_requests
from wardline.operators.staging import ensure_parallelism
from wardline.plans import drift, requests
from wardline.plans.features import SERVING_FEATURES, with_feature_array
from wardline.queries import sql
from wardline.queries.features import (
    CATEGORY_VOCABULARY_SQL,
    category_vocabulary,
    training_set,
)
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import CALLS, REQUESTS

VALIDATE_REQUESTS_SQL = f"SELECT DISTINCT request_id, is_valid, failed_fields FROM {sql.REQUESTS_WITH_VALIDATION}"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected requests separately and return each request's validation status and failed fields."""
    valid_df, rejected_df = split_requests(
        spark, REQUESTS.path(data_dir), create_scratch_folder(spark, "requests")
    )
    requests_df = valid_df.unionByName(rejected_df.drop("failed_fields"))
    return requests.validate(requests_df).select(
        "request_id", "is_valid", "failed_fields"
    )


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON request bodies into typed, range-checked fields and report validation failures."""
    return requests.parse_bodies(ensure_parallelism(CALLS.read(spark, data_dir))).drop(
        "received_at", "body"
    )


REQUEST_FEATURE_VECTORS_SQL = f"""
SELECT request_id, [age, event_hour, event_dayofweek, wait_time_minutes] || list_transform(
    slots, lambda slot: (slot IN ('gender=' || gender, 'race=' || race, 'department_id=' || department_id))::DOUBLE
) AS features
FROM (SELECT *, (SELECT coalesce(list(feature || '=' || category ORDER BY slot), [])
                 FROM ({CATEGORY_VOCABULARY_SQL})) AS slots
      FROM {sql.VALID_REQUESTS})"""


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid requests as feature vectors, with categories unseen in training encoded as all zeros."""
    encoded_df = with_feature_array(
        _read_valid_requests(spark, data_dir),
        category_vocabulary(spark, data_dir),
        SERVING_FEATURES,
    )
    return encoded_df.select("request_id", "features")


UNKNOWN_REQUEST_CATEGORIES_SQL = f"WITH training AS {sql.TRAINING_ROWS} FROM " + sql.union_for_each(
    sql.SERVING_CATEGORICAL_FEATURES,
    f"""SELECT '@' AS feature, @::TEXT AS category, count(*) AS requests, min(requested_at) AS first_seen,
        max(requested_at) AS last_seen
    FROM {sql.VALID_REQUESTS} ANTI JOIN training USING (@)
    GROUP BY ALL""",
)


def unknown_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request genders, races and department IDs unseen in training, which the model silently ignores."""
    return drift.unknown_categories(
        _read_valid_requests(spark, data_dir), training_set(spark, data_dir)
    )


_PROPORTION_DIFFS = """(
    SELECT month_start, x, sum(share) AS gap, sum(requests)::BIGINT AS requests, bool_or(share < 0) AS is_trained,
        sum(sum(share)) OVER (PARTITION BY month_start ORDER BY x) AS running_gap
    FROM (SELECT month_start, @ AS x, 1 / count(*) OVER (PARTITION BY month_start) AS share, 1 AS requests FROM sent
          UNION ALL
          SELECT unnest((SELECT list(DISTINCT month_start) FROM sent)), @, -1 / count(*) OVER (), 0
          FROM training WHERE @ IS NOT NULL)
    GROUP BY month_start, x)"""
_DRIFT_DISTANCES = sql.union_for_each(
    f"{sql.SERVING_NUMERIC_FEATURES} {sql.SERVING_CATEGORICAL_FEATURES}",
    f"""SELECT month_start, '@' AS feature, sum(requests)::BIGINT AS requests,
        CASE WHEN NOT bool_or(is_trained) THEN NULL
             WHEN '@' IN ('gender', 'race', 'department_id') THEN sum(abs(gap)) / 2
             ELSE max(abs(running_gap)) END AS distance
    FROM {_PROPORTION_DIFFS}
    GROUP BY month_start""",
)
REQUEST_FEATURE_DRIFT_SQL = f"""
WITH training AS {sql.TRAINING_ROWS},
    sent AS (SELECT *, date_trunc('month', requested_at)::DATE AS month_start FROM {sql.VALID_REQUESTS})
FROM {_DRIFT_DISTANCES}"""


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift between incoming requests and the training data."""
    return drift.monthly_drift(
        _read_valid_requests(spark, data_dir), training_set(spark, data_dir)
    )


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.valid_requests(REQUESTS.read(spark, data_dir))
