"""Survival analysis of the time to a patient's return visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, lead, product

from wardline.functions.patients import normalize_patient_id
from wardline.plans.features import LABEL, filter_labelled


def return_survival(silver: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to the next visit, per admission outcome.

    A visit groups a patient's encounters on one day and counts as admitted if any of them does. Visits with no
    return are right-censored at the last date in the data, so recent visits do not bias the curve upwards. The
    daily grain also bounds each window partition by the number of days, however many encounters an ID has.
    """
    event_date = col("event_date")
    encounters = silver.withColumn(
        "patient", normalize_patient_id(col("patient_id"))
    ).dropna(subset=["patient", "event_date"])
    visits = encounters.groupBy("patient", event_date).agg(F.max(LABEL).alias(LABEL))
    with_next_visit = visits.withColumn(
        "next_day",
        lead(event_date).over(Window.partitionBy("patient").orderBy(event_date)),
    )

    observed_until = coalesce("next_day", silver.agg(F.max(event_date)).scalar())
    duration_counts = (
        filter_labelled(with_next_visit)
        .withColumn("days", datediff(observed_until, event_date))
        .groupBy(LABEL, "days")
        .agg(count("*").alias("ended"), count("next_day").alias("returns"))
    )
    outcome_window = Window.partitionBy(LABEL)
    at_risk = F.sum("ended").over(outcome_window.orderBy(desc("days"))).alias("at_risk")
    survival_probability = product(1 - col("returns") / col("at_risk")).over(
        outcome_window.orderBy("days")
    )
    return duration_counts.select(LABEL, "days", at_risk, "returns").withColumn(
        "share_not_returned", survival_probability
    )
