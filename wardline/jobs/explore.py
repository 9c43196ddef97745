"""Exploratory data analysis report for a silver table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.staging import checkpoint
from wardline.plans import exploration
from wardline.plans.features import LABEL
from wardline.session import run_concurrently
from wardline.sources import paths
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import replace_table

logger = logging.getLogger(__name__)

TOP_DEPARTMENTS = 10


def explore(spark: SparkSession, silver_path: str, report_path: str) -> DataFrame:
    """Write the tables for the report's charts, log a preview of the data, and return summary statistics."""
    silver = read_silver(spark, silver_path)

    def write_report_table(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, paths.join(report_path, name))

    preview, label_counts, boxplot, top_departments = run_concurrently(
        spark,
        lambda: write_report_table("preview", exploration.preview(silver)).toPandas(),
        lambda: checkpoint(exploration.label_counts(silver)),
        lambda: write_report_table("wait_boxplot", exploration.wait_boxplot(silver)),
        lambda: write_report_table(
            "top_departments",
            exploration.department_admission_rates(silver, TOP_DEPARTMENTS),
        ),
    )
    write_report_table("label_distribution", label_counts.dropna().orderBy(LABEL))
    logger.info(
        "First encounters:\n%s", preview.to_string(index=False, max_colwidth=40)
    )
    return exploration.summary(
        len(silver.columns), label_counts, boxplot, top_departments
    )
