"""Batch-score requests and new encounters with the saved admission model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardline.models.shapley import compute_shap_values
from wardline.models.store import load_model
from wardline.operators.staging import ensure_parallelism
from wardline.plans import gold
from wardline.plans.features import LABEL, SERVING_FEATURES
from wardline.plans.requests import rejected_requests, valid_requests
from wardline.plans.silver import clean_encounters
from wardline.schemas import REQUESTS
from wardline.session import run_concurrently
from wardline.sources import outputs, paths
from wardline.sources.csv_export import read_export
from wardline.sources.tables import read_table, replace_table


def split_requests(
    spark: SparkSession, requests_path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate requests, overwrite the ``valid`` and ``rejected`` tables under ``output_path`` and return both."""
    requests_df = read_table(spark, requests_path, REQUESTS, "Request table")
    return _write_accepted_and_rejected(
        valid_requests(requests_df), "valid", requests_df, output_path
    )


def score_requests(
    spark: SparkSession, requests_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score valid requests, overwrite ``answers`` and ``rejected`` under ``output_path`` and return ``answers``."""
    requests_df = read_table(spark, requests_path, REQUESTS, "Request table")
    valid_df = ensure_parallelism(
        valid_requests(requests_df).drop("requested_at"), source=requests_df
    )
    predictions_df = load_model(spark, model_path).model.score(valid_df)
    return _write_accepted_and_rejected(
        predictions_df, "answers", requests_df, output_path
    )[0]


def explain_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    baseline: Mapping[str, object] | None = None,
) -> DataFrame:
    """Overwrite the output table with the SHAP values of each valid request and return the written table.

    SHAP values are relative to the ``baseline`` request, which defaults to the model's imputation values.
    """
    outputs.require_no_overlap(spark, output_path, requests_path, model_path)
    valid_df = valid_requests(
        read_table(spark, requests_path, REQUESTS, "Request table")
    )
    model = load_model(spark, model_path).model
    return replace_table(
        compute_shap_values(
            model, valid_df, SERVING_FEATURES, "request_id", baseline or {}
        ),
        output_path,
    )


def score_export(
    spark: SparkSession,
    export_path: str,
    model_path: str,
    output_path: str,
    export_format: str = "csv",
) -> DataFrame:
    """Clean and score every encounter in an export, overwrite the output table and return the written table.

    Department ids come from the mapping saved with the model, not from the current warehouse.
    """
    outputs.require_no_overlap(spark, output_path, export_path, model_path)
    export_df = read_export(spark, export_path, export_format)
    model, departments = load_model(spark, model_path)
    enriched_df = gold.with_department_id(clean_encounters(export_df), departments)
    encounters_df = enriched_df.select(
        "patient_id", "event_datetime", *SERVING_FEATURES.columns, LABEL
    )
    return replace_table(
        model.score(ensure_parallelism(encounters_df, source=export_df)), output_path
    )


def _write_accepted_and_rejected(
    accepted_df: DataFrame, table_name: str, requests_df: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    written_accepted_df, written_rejected_df = run_concurrently(
        requests_df.sparkSession,
        lambda: replace_table(accepted_df, paths.join(output_path, table_name)),
        lambda: replace_table(
            rejected_requests(requests_df), paths.join(output_path, "rejected")
        ),
    )
    return written_accepted_df, written_rejected_df
