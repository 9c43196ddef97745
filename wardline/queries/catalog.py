"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import UnknownNameError
from wardline.queries import (
    evaluation,
    exploration,
    features,
    ingestion,
    models,
    privacy,
    requests,
    streams,
    warehouse,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL statement, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, vars(module).get(f"{name.upper()}_SQL"))
    for module in (
        ingestion,
        warehouse,
        exploration,
        features,
        requests,
        evaluation,
        models,
        privacy,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def find_query(name: str) -> Query:
    """Return the query with the given name, or raise ``UnknownNameError``."""
    if name not in QUERIES:
        raise UnknownNameError("query", name, list(QUERIES))
    return QUERIES[name]
