"""Detection of encounters that have multiple versions in silver because a site resent them with changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from wardline.functions.numbers import failed_check_names
from wardline.functions.patients import normalize_patient_id

# Encounter fields used by the marts and models, excluding the timestamp.
COMPARED_FIELDS = (
    "gender",
    "age",
    "race",
    "department",
    "satisfaction_score",
    "wait_time_minutes",
    "admitted",
)


def conflicting_versions(silver: DataFrame) -> DataFrame:
    """Return the version count and conflicting fields for each identified patient and timestamp with multiple rows.

    Null is treated as different from any non-null value. If ``conflicting_fields`` is empty, the rows differ only
    in formatting, but each is still counted in the marts.
    """
    key_columns = ["patient_id", "event_datetime"]
    encounters = silver.withColumn(
        "patient_id", normalize_patient_id(col("patient_id"))
    ).dropna(subset=key_columns)
    # Hashes make nulls comparable, and their fixed width avoids a sort-based aggregation.
    conflict_checks = {
        name: F.min(xxhash64(name)) < F.max(xxhash64(name)) for name in COMPARED_FIELDS
    }
    return (
        encounters.groupBy(*key_columns)
        .agg(
            count("*").alias("versions"),
            failed_check_names(conflict_checks).alias("conflicting_fields"),
        )
        .filter(col("versions") > 1)
    )
