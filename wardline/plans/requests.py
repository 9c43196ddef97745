"""Validation of prediction requests, as typed rows or JSON bodies. The row-level steps also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import IntegralType, StringType

from wardline.functions import json_text
from wardline.functions.numbers import Bounds, failed_check_names
from wardline.operators.reshape import with_columns_no_pushdown
from wardline.plans.features import SERVING_FEATURES
from wardline.schemas import REQUESTS

# Valid ranges for request fields. Fields not listed here only need to be non-null.
FIELD_BOUNDS = {
    "age": Bounds(0, 120),
    "event_hour": Bounds(0, 23),
    "event_dayofweek": Bounds(0, 6),
    "wait_time_minutes": Bounds(low=0),
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate on all request columns, since a retry resends an identical row."""
    return requests.select(*REQUESTS.fieldNames()).distinct()


def validate(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``failed_fields``, which lists the fields that are missing or out of bounds."""
    failures = {
        name: ~_is_valid_field(name, col(name)) for name in SERVING_FEATURES.columns
    }
    return requests.withColumns(
        {
            "is_valid": ~greatest(*failures.values()),
            "failed_fields": failed_check_names(failures),
        }
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated valid requests, with feature columns in training order."""
    return (
        validate(deduplicate_requests(requests))
        .filter("is_valid")
        .select("request_id", "requested_at", *SERVING_FEATURES.columns)
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated invalid requests with their ``failed_fields``."""
    return validate(
        deduplicate_requests(validate(requests).filter(~col("is_valid")))
    ).drop("is_valid")


def parse_bodies(calls: DataFrame) -> DataFrame:
    """Parse each call's JSON ``body`` into typed columns and add ``is_valid`` and ``failed_fields``.

    A field that is missing, null, of the wrong type or out of bounds is set to null and listed in
    ``failed_fields``. A body that is not exactly one strict JSON object fails as a whole and is listed as 'body'.
    """
    request = col("request")
    parsed = with_columns_no_pushdown(
        calls,
        {"request": json_text.parse_object(col("body"), SERVING_FEATURES.columns)},
    )
    extracted = parsed.withColumns(
        {
            name: _extract_field_text(name, json_text.token(request, name))
            for name in SERVING_FEATURES.columns
        }
    )
    typed = with_columns_no_pushdown(
        extracted,
        {name: _cast_field_value(name, col(name)) for name in SERVING_FEATURES.columns},
    )
    fields = [
        when(_is_valid_field(name, col(name)), col(name))
        .cast(REQUESTS[name].dataType)
        .alias(name)
        for name in SERVING_FEATURES.columns
    ]
    failed_fields = when(request.isNotNull(), col("failed_fields")).otherwise(
        lit(["body"])
    )
    return validate(typed).select(
        *calls.columns, *fields, "is_valid", failed_fields.alias("failed_fields")
    )


def _is_valid_field(name: str, value: Column) -> Column:
    return (
        value.isNotNull() & FIELD_BOUNDS[name].contain(value)
        if name in FIELD_BOUNDS
        else value.isNotNull()
    )


def _extract_field_text(name: str, token: Column) -> Column:
    is_string = isinstance(REQUESTS[name].dataType, StringType)
    return json_text.as_string(token) if is_string else json_text.as_numeral(token)


def _cast_field_value(name: str, text: Column) -> Column:
    data_type = REQUESTS[name].dataType
    return (
        json_text.parse_exact_long(text)
        if isinstance(data_type, IntegralType)
        else text.try_cast(data_type)
    )
