"""Named metrics served from the data marts, and chart data for the dashboard."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, desc, lit

from wardline.errors import UnknownNameError
from wardline.operators.ordering import top_rows, with_position
from wardline.plans.gold import DAILY_MART, DEPARTMENT_MART

SERVED_MEASURES = ["total_encounters", "avg_wait_time_minutes", "admission_rate"]

# Placeholder that JSON clients expect for a null date.
MISSING_DATE = "NaT"


class Metric(NamedTuple):
    """A metric definition: its source mart, key column and sort order."""

    mart: str
    key: str
    order: Callable[[], list[Column]]

    def records(self, mart_df: DataFrame) -> DataFrame:
        """Return the metric's rows, numbered in sort order and ready for JSON serialisation."""
        return cast_dates_to_string(
            with_position(mart_df.select(self.key, *SERVED_MEASURES), self.order())
        )


def _order_by_volume_desc() -> list[Column]:
    return [desc("total_encounters"), asc("department")]


def _order_by_date_asc() -> list[Column]:
    return [asc_nulls_last("event_date")]


METRICS = {
    "department_metrics": Metric(DEPARTMENT_MART, "department", _order_by_volume_desc),
    "daily_volume": Metric(DAILY_MART, "event_date", _order_by_date_asc),
}


def find_metric(name: str) -> Metric:
    """Look up a metric by name, raising ``UnknownNameError`` if it does not exist."""
    if name not in METRICS:
        raise UnknownNameError("metric", name, list(METRICS))
    return METRICS[name]


def cast_dates_to_string(df: DataFrame) -> DataFrame:
    """Cast columns with 'date' in their name (case-insensitive) to string, since JSON has no date type."""
    date_cols = [name for name in df.columns if "date" in name.lower()]
    return df.withColumns(
        {
            name: coalesce(col(name).cast("string"), lit(MISSING_DATE))
            for name in date_cols
        }
    )


def daily_series(mart_df: DataFrame) -> DataFrame:
    """Return the three daily chart series in long format. Null dates cannot be plotted and are excluded."""
    return _unpivot_measures(
        mart_df.filter(col("event_date").isNotNull()), ["event_date"]
    )


def top_department_series(mart_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the three bar chart series for the ``top_n`` departments by encounter volume, in long format."""
    top_departments_df = top_rows(
        mart_df.select("department", *SERVED_MEASURES), _order_by_volume_desc(), top_n
    )
    return _unpivot_measures(top_departments_df, ["position", "department"])


def _unpivot_measures(mart_df: DataFrame, id_cols: list[str]) -> DataFrame:
    return mart_df.unpivot(id_cols, SERVED_MEASURES, "measure", "value")
