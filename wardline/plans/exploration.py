"""Exploratory analysis of silver encounters: class balance, wait times by label and admission rates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    get,
    greatest,
    least,
    lit,
    lower,
    percentile_approx,
    when,
)

from wardline.functions.text import MISSING_CATEGORY
from wardline.operators.ordering import top_rows, with_position
from wardline.operators.quantiles import exact_quantiles, quantiles_from_counts
from wardline.operators.reshape import stack_cases
from wardline.operators.staging import checkpoint
from wardline.plans.features import EXPLORATION_FEATURES, LABEL, filter_labelled

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WAIT_COLUMN = "wait_time_minutes"
_IQR_MULTIPLIER = 1.5


def preview(silver: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the label and exploration features of the earliest encounters."""
    columns = [LABEL, *EXPLORATION_FEATURES.columns]
    return (
        silver.orderBy(*map(asc_nulls_last, ["event_datetime", *columns]))
        .limit(num_rows)
        .select(*columns)
    )


def label_counts(silver: DataFrame) -> DataFrame:
    """Count encounters per label, including unlabelled ones."""
    return silver.groupBy(LABEL).agg(count("*").alias("encounters"))


def label_distribution(silver: DataFrame) -> DataFrame:
    """Compute each label's share of all encounters and of labelled encounters."""
    encounters = col("encounters")
    labelled_encounters = when(col(LABEL).isNotNull(), encounters)
    global_window = Window.partitionBy()  # At most three rows: labels 0, 1 and null.
    return label_counts(silver).withColumns(
        {
            "share_of_all": encounters / F.sum(encounters).over(global_window),
            "share_of_labelled": labelled_encounters
            / F.sum(labelled_encounters).over(global_window),
        }
    )


def wait_boxplot(silver: DataFrame) -> DataFrame:
    """Compute exact wait time quartiles, whiskers and outlier counts per label in a single scan."""
    wait = col(_WAIT_COLUMN)
    low = col("low_fence")
    high = col("high_fence")
    counts_df = checkpoint(_labelled_waits(silver).groupBy(LABEL, wait).count())
    return (
        _with_fences(
            counts_df,
            quantiles_from_counts(counts_df, [LABEL], _WAIT_COLUMN, QUARTILES),
        )
        .groupBy(LABEL)
        .agg(
            F.sum("count").alias("encounters"),
            *[F.max(name).alias(name) for name in QUARTILES],
            least(F.min(when(wait >= low, wait)), F.max("q1")).alias("whisker_low"),
            greatest(F.max(when(wait <= high, wait)), F.max("q3")).alias(
                "whisker_high"
            ),
            F.sum(when(wait.between(low, high), 0).otherwise(col("count"))).alias(
                "outliers"
            ),
        )
    )


def wait_outliers(silver: DataFrame) -> DataFrame:
    """Return encounters whose wait time falls outside the IQR fences for their label."""
    wait = col(_WAIT_COLUMN)
    low = col("low_fence")
    high = col("high_fence")
    waits_df = _labelled_waits(silver)
    return (
        _with_fences(
            waits_df, exact_quantiles(waits_df, [LABEL], _WAIT_COLUMN, QUARTILES)
        )
        .filter(~wait.between(low, high))
        .select(
            "patient_id",
            "event_datetime",
            "department",
            LABEL,
            wait,
            when(wait < low, "low").otherwise("high").alias("side"),
            when(wait < low, low).otherwise(high).alias("fence"),
        )
    )


def approx_wait_quartiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate wait time quartiles per department and label, with relative rank error up to ``1 / accuracy``."""
    estimates = percentile_approx(
        _WAIT_COLUMN, list(QUARTILES.values()), accuracy
    ).alias("estimates")
    return (
        _labelled_waits(silver)
        .groupBy("department", LABEL)
        .agg(count("*").alias("encounters"), estimates)
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("estimates")
    )


def department_admission_rates(
    silver: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank departments by admission rate, optionally keeping only the ``top_n``. Excludes missing referrals."""
    rates_df = (
        silver.filter(lower("department") != MISSING_CATEGORY)
        .groupBy("department")
        .agg(
            count(LABEL).alias("labelled_encounters"),
            avg(LABEL).alias("admission_rate"),
        )
    )
    order_by = [desc_nulls_last("admission_rate"), "department"]
    return (
        with_position(rates_df, order_by)
        if top_n is None
        else top_rows(rates_df, order_by, top_n)
    )


def summary(
    column_count: int,
    labels_df: DataFrame,
    boxplot_df: DataFrame,
    top_departments_df: DataFrame,
) -> DataFrame:
    """Combine key statistics from the exploration tables into one row per section and item."""
    label = coalesce(col(LABEL).cast("string"), lit("missing"))
    shape = {
        "rows": {"value": coalesce("rows", lit(0))},
        "columns": {"value": lit(column_count).cast("long")},
    }
    sections = {
        "shape": labels_df.agg(F.sum("encounters").alias("rows")).select(
            stack_cases("item", shape)
        ),
        "admitted": labels_df.select(label, "encounters"),
        "median_wait": boxplot_df.select(label, "median"),
        "top_department": top_departments_df.select("department", "admission_rate"),
    }
    section_dfs = [
        df.toDF("item", "value").select(
            lit(section).alias("section"), "item", col("value").cast("double")
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def _labelled_waits(silver: DataFrame) -> DataFrame:
    return filter_labelled(silver).filter(col(_WAIT_COLUMN).isNotNull())


def _with_fences(waits_df: DataFrame, quartiles_df: DataFrame) -> DataFrame:
    margin = _IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences_df = quartiles_df.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )
    return waits_df.join(
        broadcast(fences_df), LABEL
    )  # Safe to broadcast: one row per label.
