"""Streaming jobs that validate and score prediction requests and monitor model performance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, year

from wardline.functions.times import hour_start, year_month
from wardline.models.admission import PREDICTION, PROBABILITY
from wardline.models.store import load_model
from wardline.operators.staging import ensure_parallelism
from wardline.plans import decisions
from wardline.plans.requests import parse_bodies, validate
from wardline.streaming.repeats import deduplicate_stream
from wardline.streaming.sinks import (
    Run,
    StreamJob,
    append_to,
    state_on_disk,
    upsert_into,
)


def score_calls(
    calls_df: DataFrame, model_path: str, predictions_path: str, run: Run
) -> StreamJob:
    """Append one row per JSON call: the saved model's prediction or, if rejected, the invalid fields and body."""
    model = load_model(calls_df.sparkSession, model_path).model
    is_valid = col("is_valid")
    predictions_df = model.score(
        parse_bodies(ensure_parallelism(calls_df))
    ).withColumns(
        {
            "body": when(~is_valid, col("body")),
            **{name: when(is_valid, col(name)) for name in (PROBABILITY, PREDICTION)},
        }
    )
    return append_to(predictions_df, predictions_path, run)


def validate_requests(
    requests: DataFrame, counts_path: str, quarantine_path: str, run: Run
) -> StreamJob:
    """Maintain hourly counts of valid, rejected and retried requests, and quarantine each rejected request once."""
    validated_df = validate(requests)
    is_valid = col("is_valid")
    attempts_df = validated_df.select(
        "request_id", hour_start(col("requested_at")).alias("hour_start"), is_valid
    )

    # In the union, each request appears once with is_valid set, plus once per attempt with is_valid null.
    deduplicated_df = deduplicate_stream(attempts_df, "request_id")
    hourly_counts_df = (
        deduplicated_df.unionByName(
            attempts_df.select("hour_start"), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(
            count_if(is_valid).alias("valid_requests"),
            count_if(~is_valid).alias("rejected_requests"),
            (count_if(is_valid.isNull()) - count(is_valid)).alias("retries"),
        )
    )
    rejected_df = deduplicate_stream(
        validated_df.filter(~is_valid).drop("is_valid"), "request_id"
    )
    with state_on_disk(requests.sparkSession):
        counts_job = upsert_into(
            hourly_counts_df,
            counts_path,
            run.branch("counts"),
            ["hour_start"],
            year_month(col("hour_start")),
        )
        quarantine_job = append_to(
            rejected_df, quarantine_path, run.branch("quarantine")
        )
    return StreamJob([*counts_job.queries, *quarantine_job.queries], counts_job.read)


def model_monitor(log: DataFrame, monitor_path: str, run: Run) -> StreamJob:
    """Maintain each model's daily confusion matrix, recall and precision from a stream of scored cases."""
    keys = [decisions.MODEL_COLUMN, "score_date"]
    return upsert_into(
        decisions.daily_confusion(log), monitor_path, run, keys, year("score_date")
    )
