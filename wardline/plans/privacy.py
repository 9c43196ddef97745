"""Pseudonymise encounters for sharing and flag records that are past their retention period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, lit, when, year

from wardline.functions.patients import hmac_pseudonym, normalize_patient_id
from wardline.operators.joins import lookup_join
from wardline.operators.staging import Measured

MIN_GROUP_SIZE = 5
EXPIRED = "_expired"

_MAX_AGE_DECADE = 90
_PASSTHROUGH_COLUMNS = (
    "department",
    "wait_time_minutes",
    "satisfaction_score",
    "admitted",
)


def pseudonymised_extract(
    silver: DataFrame, secret: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Replace patient ids with HMAC pseudonyms, and generalise dates to years and ages to decades.

    Year, age decade, gender and race are quasi-identifiers that together could re-identify a patient, so they are
    ``masked`` where fewer than ``min_group_size`` identified patients share the combination.
    """
    age = col("age")
    quasi_identifiers = {
        "event_year": year("event_date"),
        "age_decade": when(age >= _MAX_AGE_DECADE, _MAX_AGE_DECADE)
        .otherwise(age - age % 10)
        .cast("int"),
        "gender": col("gender"),
        "race": col("race"),
    }
    # Build non-null join keys, since nulls never match in an equi-join.
    join_keys = {
        f"{name}_key": concat_ws("=", lit(name), value)
        for name, value in quasi_identifiers.items()
    }
    keyed_df = silver.withColumns(
        {"patient": normalize_patient_id(col("patient_id")), **join_keys}
    )
    group_sizes_df = keyed_df.groupBy(*join_keys).agg(
        count_distinct("patient").alias("patients")
    )
    is_masked = col("patients").isNull()
    return lookup_join(
        keyed_df,
        group_sizes_df.filter(col("patients") >= min_group_size),
        list(join_keys),
    ).select(
        hmac_pseudonym(col("patient"), secret).alias("patient_key"),
        *[
            when(~is_masked, value).alias(name)
            for name, value in quasi_identifiers.items()
        ],
        *_PASSTHROUGH_COLUMNS,
        is_masked.alias("masked"),
    )


def find_inactive_patients(contacts_df: DataFrame, cutoff: Column) -> DataFrame:
    """Return each ``patient`` whose latest ``event_date`` is before the cutoff."""
    identified_df = contacts_df.select(
        normalize_patient_id(col("patient_id")).alias("patient"), "event_date"
    ).dropna()
    last_contacts_df = identified_df.groupBy("patient").agg(
        F.max("event_date").alias("last_contact")
    )
    return last_contacts_df.filter(col("last_contact") < cutoff)


def with_expiry(
    df: DataFrame, date_col: str, inactive_patients: Measured, cutoff: Column
) -> DataFrame:
    """Add ``EXPIRED``: true for all rows of inactive patients, and for pre-cutoff rows without a patient id."""
    lookup = inactive_patients.narrow(
        lambda patients_df: patients_df.toDF("_patient", "_last_contact")
    )
    joined_df = lookup_join(
        df.withColumn("_patient", normalize_patient_id(col("patient_id"))),
        lookup,
        ["_patient"],
    )
    last_contact = when(col("_patient").isNull(), col(date_col)).otherwise(
        col("_last_contact")
    )
    return joined_df.withColumn(EXPIRED, (last_contact < cutoff).eqNullSafe(True)).drop(
        "_patient", "_last_contact"
    )
