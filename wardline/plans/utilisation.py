"""Point-in-time history of a patient's hospital utilisation, as of each encounter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, lit

from wardline.functions.times import MICROS_PER_MINUTE, to_epoch_micros
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import running_totals
from wardline.operators.staging import checkpoint_and_measure
from wardline.session import get_hot_key_threshold

_PASSTHROUGH_COLUMNS = ["patient_id", "event_datetime", "department", "admitted"]


def prior_utilisation(silver: DataFrame) -> DataFrame:
    """For each encounter, count the patient's strictly earlier encounters and admissions and minutes since the last.

    Most patients' encounters fit in one window partition. Hot keys, such as the placeholder ID for unidentified
    patients, can cover a large part of the table, so they are counted in range buckets to avoid skew.
    """
    has_patient_and_time = (
        col("patient_id").isNotNull() & col("event_datetime").isNotNull()
    )
    encounters = silver.filter(has_patient_and_time).select(
        *_PASSTHROUGH_COLUMNS, to_epoch_micros(col("event_datetime")).alias("time")
    )
    is_hot_key = col("count") > get_hot_key_threshold(silver.sparkSession)
    hot_keys = checkpoint_and_measure(
        encounters.groupBy("patient_id").count().filter(is_hot_key).select("patient_id")
    )

    if hot_keys.count == 0:
        utilisation = _utilisation_by_window(encounters)
    else:
        non_skewed = _utilisation_by_window(
            lookup_join(encounters, hot_keys, ["patient_id"], "anti")
        )
        utilisation = non_skewed.unionByName(
            _utilisation_by_slices(
                lookup_join(encounters, hot_keys, ["patient_id"], "semi")
            )
        )
    return utilisation.unionByName(
        silver.filter(~has_patient_and_time).select(*_PASSTHROUGH_COLUMNS),
        allowMissingColumns=True,
    )


def _utilisation_by_window(encounters: DataFrame) -> DataFrame:
    prior_window = (
        Window.partitionBy("patient_id")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    admissions = count_if(col("admitted") == 1)
    return _select_utilisation_columns(
        encounters,
        count("*").over(prior_window),
        admissions.over(prior_window),
        F.max("time").over(prior_window),
    )


def _utilisation_by_slices(encounters: DataFrame) -> DataFrame:
    counts_by_time = encounters.groupBy("patient_id", "time").agg(
        count("*").alias("encounters"),
        count_if(col("admitted") == 1).alias("admissions"),
    )
    history = running_totals(
        counts_by_time,
        ["patient_id"],
        ["time"],
        ["encounters", "admissions"],
        maxima=["time"],
    )
    prior_columns = ["encounters_before", "admissions_before", "time_before"]
    joined = lookup_join(
        encounters,
        history.select("patient_id", "time", *prior_columns),
        ["patient_id", "time"],
    )
    return _select_utilisation_columns(joined, *map(col, prior_columns))


def _select_utilisation_columns(
    encounters: DataFrame,
    prior_encounters: Column,
    prior_admissions: Column,
    last_time: Column,
) -> DataFrame:
    minutes = call_function("div", col("time") - last_time, lit(MICROS_PER_MINUTE))
    return encounters.select(
        *_PASSTHROUGH_COLUMNS,
        prior_encounters.alias("prior_encounters"),
        prior_admissions.alias("prior_admissions"),
        minutes.alias("minutes_since_last"),
    )
