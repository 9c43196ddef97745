"""Aggregations for the four measures shared by all marts and breakdowns, and their additive components."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

# Maps each mean column to the encounter column it averages.
MEAN_SOURCE_COLUMNS = {
    "avg_wait_time_minutes": "wait_time_minutes",
    "avg_satisfaction_score": "satisfaction_score",
    "admission_rate": "admitted",
}
MEASURE_COLUMNS = ["total_encounters", *MEAN_SOURCE_COLUMNS]

_TOTAL_COLUMNS = [
    "total_encounters",
    *(
        f"{source}_{suffix}"
        for source in MEAN_SOURCE_COLUMNS.values()
        for suffix in ("sum", "count")
    ),
]


def measure_aggs() -> list[Column]:
    """Return aggregates for the encounter count and the three means. Each mean ignores nulls in its own column."""
    return [
        count("*").alias("total_encounters"),
        *(avg(source).alias(name) for name, source in MEAN_SOURCE_COLUMNS.items()),
    ]


def additive_aggs() -> list[Column]:
    """Return sum and count aggregates that, unlike means, can be rolled up across days or loads."""
    aggs = [count("*").alias("total_encounters")]
    for source in MEAN_SOURCE_COLUMNS.values():
        aggs += [
            F.sum(source).alias(f"{source}_sum"),
            count(source).alias(f"{source}_count"),
        ]
    return aggs


def rollup_aggs() -> list[Column]:
    """Return aggregates that roll up the output of ``additive_aggs``."""
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def means_from_totals() -> dict[str, Column]:
    """Compute the three means from the output of ``additive_aggs``, keyed by column name."""
    return {
        name: try_divide(f"{source}_sum", f"{source}_count")
        for name, source in MEAN_SOURCE_COLUMNS.items()
    }
