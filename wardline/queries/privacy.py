"""Pseudonymisation and retention queries for personal data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.patients import derive_hmac_keys
from wardline.jobs import privacy
from wardline.jobs.warehouse import build_gold
from wardline.queries import sql
from wardline.sources import paths
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.silver_table import replace_silver
from wardline.sources.tables import HISTORY

# This example secret is public and provides no security. Pass the real secret to the ``publish-extract`` command.
EXAMPLE_SECRET = "extract-test-key"
RETENTION_CUTOFF = date(2023, 1, 1)

_INNER_KEY, _OUTER_KEY = (key.hex() for key in derive_hmac_keys(EXAMPLE_SECRET))

PUBLISH_PSEUDONYMISED_EXTRACT_SQL = f"""
WITH coarse AS (
    SELECT *, {sql.NORMALISED_PATIENT_ID} AS patient, year(event_date)::INT AS year, if(age >= 90, 90, age - age % 10)::INT AS decade
    FROM encounter_history),
judged AS (SELECT *, count(DISTINCT patient) OVER (PARTITION BY year, decade, gender, race) < 5 AS masked FROM coarse)
SELECT sha256(unhex('{_OUTER_KEY}' || sha256(unhex('{_INNER_KEY}') || encode(patient)))) AS patient_key,
    if(masked, NULL, year) AS event_year, if(masked, NULL, decade) AS age_decade, if(masked, NULL, gender) AS gender,
    if(masked, NULL, race) AS race, department, wait_time_minutes, satisfaction_score, admitted, masked
FROM judged"""


def publish_pseudonymised_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the analyst extract with HMAC pseudonyms, generalised ages and dates, and small groups masked."""
    return privacy.publish_extract(
        spark,
        HISTORY.path(data_dir),
        create_scratch_folder(spark, "extract"),
        EXAMPLE_SECRET,
    )


APPLY_RETENTION_POLICY_SQL = f"""
SELECT * EXCLUDE (patient) FROM (SELECT *, {sql.NORMALISED_PATIENT_ID} AS patient FROM encounter_history)
QUALIFY coalesce(
    if(patient IS NULL, event_date, max(event_date) OVER (PARTITION BY patient)) >= DATE '{RETENTION_CUTOFF}', true)"""


def apply_retention_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete patients last seen before 2023 from the silver and fact tables and return the remaining silver rows."""
    silver_path = paths.join(create_scratch_folder(spark, "lake"), "silver")
    warehouse_path = create_scratch_folder(spark, "gold")
    replace_silver(HISTORY.read(spark, data_dir), silver_path)
    build_gold(spark, silver_path, warehouse_path)
    return privacy.apply_retention(spark, silver_path, warehouse_path, RETENTION_CUTOFF)
