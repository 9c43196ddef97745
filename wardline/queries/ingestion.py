"""Queries that ingest raw exports, feeds and delivered files into silver and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from wardline.functions.time_layouts import COMMON_LAYOUTS
from wardline.functions.times import to_epoch_micros
from wardline.jobs import ingest
from wardline.plans import deliveries, quality, silver, versions
from wardline.queries import sql
from wardline.schemas import BRONZE_COLUMNS, DELIVERED_SILVER, SILVER_COLUMNS
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import DELIVERIES, FEED, RAW, read_or_empty

SILVER_ENCOUNTERS_SQL = f"FROM {sql.clean_bronze('encounters_raw')}"


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate and range-check the raw export without writing the result."""
    return silver.clean_encounters(RAW.read(spark, data_dir))


INGEST_MIXED_TIME_LAYOUTS_SQL = (
    f"FROM {sql.clean_bronze('encounters_raw', sql.common_time)}"
)


def ingest_mixed_time_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an export with any mix of common timestamp formats and return the stored silver table."""
    return ingest.ingest_export(
        spark,
        RAW.path(data_dir),
        create_scratch_folder(spark, "silver"),
        "parquet",
        COMMON_LAYOUTS,
    )


MERGE_FEED_INTO_SILVER_SQL = (
    f"FROM {sql.clean_bronze(f'(FROM encounters_raw UNION ALL FROM {sql.FEED_ROWS})')}"
)


def merge_feed_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export, merge the feed in three incremental batches and return the stored silver table."""
    silver_path = create_scratch_folder(spark, "silver")
    ingest.ingest_export(spark, RAW.path(data_dir), silver_path, "parquet")
    for batch_df in _split_into_batches(FEED.read(spark, data_dir), 3):
        ingest.merge_feed(batch_df, silver_path)
    return read_silver(spark, silver_path).select(*SILVER_COLUMNS)


_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in versions.COMPARED_FIELDS
)
CONFLICTING_ENCOUNTERS_SQL = f"""
SELECT {sql.NORMALISED_PATIENT_ID} AS patient_id, event_datetime, count(*) AS versions,
    list_filter([{_CONFLICTING_FIELDS}], lambda name: name IS NOT NULL) AS conflicting_fields
{MERGE_FEED_INTO_SILVER_SQL}
WHERE {sql.NORMALISED_PATIENT_ID} IS NOT NULL AND event_datetime IS NOT NULL
GROUP BY 1, 2 HAVING versions > 1"""


def conflicting_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters with multiple versions across the export and feed, and list their conflicting fields."""
    bronze_df = RAW.read(spark, data_dir).unionByName(
        FEED.read(spark, data_dir).select(*BRONZE_COLUMNS)
    )
    return versions.conflicting_versions(silver.clean_encounters(bronze_df))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return the stored silver rows from the accepted files."""
    silver_path = create_scratch_folder(spark, "silver")
    ingest.ingest_deliveries(
        DELIVERIES.read(spark, data_dir),
        silver_path,
        create_scratch_folder(spark, "audit"),
    )
    return read_or_empty(spark, silver_path, DELIVERED_SILVER).select(
        *DELIVERED_SILVER.names
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and extra columns in each delivered file's header."""
    return deliveries.check_headers(DELIVERIES.read(spark, data_dir))


def csv_records_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into bronze rows, mapping columns by header name."""
    return deliveries.bronze_records(DELIVERIES.read(spark, data_dir))


RAW_MISSING_PROFILE_SQL = "FROM " + sql.union_for_each(
    " ".join(BRONZE_COLUMNS),
    f"""SELECT '@' AS column_name, count(*) - count(@) AS null_rows,
        count(*) FILTER (@ IN {sql.MISSING_VALUE_MARKERS}) AS marker_rows, count({sql.unmarked("@")}) AS present_rows,
        count(*) FILTER ({sql.strip_whitespace("@")} <> @) AS padded_rows
    FROM encounters_raw""",
)


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value markers and whitespace-padded values in each raw column."""
    return quality.missing_profile(RAW.read(spark, data_dir))


DEDUP_RAW_ENCOUNTERS_SQL = f"FROM {sql.deduplicate_with_counts('encounters_raw')}"


def dedup_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows using the ingestion rules and count the occurrences of each."""
    return silver.count_duplicates(RAW.read(spark, data_dir))


EVENT_TIME_SOURCES_SQL = f"""
SELECT coalesce(first_choice, second_choice)::DATE AS event_date,
    CASE WHEN first_choice IS NULL THEN if(second_choice IS NULL, 'none', 'fallback')
         WHEN second_choice IS NULL THEN 'merged_only'
         ELSE if(first_choice = second_choice, 'both_agree', 'both_differ') END AS time_source,
    count(*) AS row_count
FROM (SELECT {sql.minute("merged")} AS first_choice,
          {sql.minute("(patient_admission_date || ' ' || patient_admission_time)")} AS second_choice
      FROM encounters_raw)
GROUP BY ALL"""


def event_time_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, how often the merged timestamp matches the date and time columns or falls back to them."""
    return quality.event_time_sources(RAW.read(spark, data_dir))


NUMERIC_COERCION_REPORT_SQL = "FROM " + sql.union_for_each(
    "patient_age patient_waittime patient_satisfaction_score",
    f"""SELECT '@' AS column_name, count(*) - count(text) AS missing_rows, count(text) - count(x) AS unreadable_rows,
        count(x) - count(valid) AS out_of_range_rows, count(valid) AS valid_rows,
        min(valid) AS min_valid, max(valid) AS max_valid, mean(valid) AS mean_valid
    FROM (SELECT {sql.unmarked("@")} AS text, {sql.parse_number("@")} AS x,
              CASE '@' WHEN 'patient_age' THEN 120 WHEN 'patient_waittime' THEN x ELSE 10 END AS highest,
              if(x BETWEEN 0 AND highest, x, NULL) AS valid
          FROM encounters_raw)""",
)


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid raw ages, wait times and satisfaction scores."""
    return quality.numeric_coercion_report(RAW.read(spark, data_dir))


ADMISSION_FLAG_SPELLINGS_SQL = f"""
SELECT coalesce(flag, 'nan') AS spelling, admitted, sum(copies)::BIGINT AS row_count
FROM {sql.cast_to_silver("encounters_raw")}
GROUP BY ALL"""


def admission_flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct admission flag value with its parsed label, to identify unmapped values."""
    return quality.flag_spellings(RAW.read(spark, data_dir))


REJECTED_ENCOUNTERS_SQL = f"""
SELECT patient_id, event_datetime, department, age, wait_time_minutes, satisfaction_score,
    list_where(['age', 'wait_time_minutes', 'satisfaction_score'],
               [{sql.INVALID_AGE}, {sql.INVALID_WAIT}, {sql.INVALID_SATISFACTION}]) AS failed_rules
FROM {sql.cast_to_silver("encounters_raw")}
WHERE {sql.OUT_OF_RANGE}"""


def rejected_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine encounters that fail the range checks and return the stored rows."""
    return ingest.quarantine_rejected(
        RAW.read(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


INGEST_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM encounters_raw) AS raw_rows, coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (fate = 'age') AS dropped_age, count(*) FILTER (fate = 'wait') AS dropped_wait,
    count(*) FILTER (fate = 'satisfaction') AS dropped_satisfaction, count(*) FILTER (fate = 'kept') AS silver_rows,
    count(*) FILTER (fate = 'kept' AND admitted = 1) AS admitted_rows,
    count(*) FILTER (fate = 'kept' AND admitted = 0) AS not_admitted_rows,
    count(*) FILTER (fate = 'kept' AND admitted IS NULL) AS unlabelled_rows
FROM (SELECT *, CASE WHEN {sql.INVALID_AGE} THEN 'age' WHEN {sql.INVALID_WAIT} THEN 'wait'
                     WHEN {sql.INVALID_SATISFACTION} THEN 'satisfaction' ELSE 'kept' END AS fate
      FROM {sql.cast_to_silver("encounters_raw")})"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw row count in one row: duplicates, rejected rows by check and silver rows by label."""
    return quality.ingest_audit(RAW.read(spark, data_dir))


def _split_into_batches(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into similarly sized batches using approximate quantiles of ``sent_at``."""
    sent_at_micros = to_epoch_micros(col("sent_at"))
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        feed_df.agg(percentile_approx(sent_at_micros, quantiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((sent_at_micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [feed_df.filter(batch_index == index) for index in range(num_batches)]
