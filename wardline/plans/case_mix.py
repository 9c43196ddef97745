"""Case-mix adjustment for comparing departments, since one may admit more simply because its patients are older."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide

from wardline.functions.text import MISSING_CATEGORY
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint
from wardline.plans.features import LABEL, filter_labelled
from wardline.plans.reports import age_decade


def standardised_admissions(silver_df: DataFrame) -> DataFrame:
    """Compare observed and expected admissions per department, indirectly standardised by age and gender.

    The expected rate for each labelled encounter is the hospital-wide rate for its gender and age decade, with
    unknown ages in a separate group. ``admission_ratio`` is above 1 when a department admits more than expected.
    ``z_score`` expresses the same difference in standard deviations, to distinguish random variation in small
    departments from a real difference.
    """
    strata = {"age_decade": age_decade(), "gender": col("gender")}
    stratum_keys = [
        coalesce(column, lit(MISSING_CATEGORY)).alias(name)
        for name, column in strata.items()
    ]
    aggregates = count("*").alias("encounters"), F.sum(LABEL).alias("admissions")
    counts_df = checkpoint(
        filter_labelled(silver_df).groupBy("department", *stratum_keys).agg(*aggregates)
    )
    stratum_rates_df = counts_df.groupBy(*strata).agg(
        (F.sum("admissions") / F.sum("encounters")).alias("rate")
    )

    encounters = col("encounters")
    rate = col("rate")
    observed = F.sum("admissions")
    expected = F.sum(encounters * rate)
    stddev = sqrt(F.sum(encounters * rate * (1 - rate)))
    return (
        lookup_join(counts_df, stratum_rates_df, list(strata))
        .groupBy("department")
        .agg(
            F.sum(encounters).alias("labelled_encounters"),
            observed.alias("admissions"),
            expected.alias("expected_admissions"),
            try_divide(observed, expected).alias("admission_ratio"),
            try_divide(observed - expected, stddev).alias("z_score"),
        )
    )
