"""Queries for the star schema, its marts and metrics, and their full and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.functions.measures import MEASURE_COLUMNS
from wardline.jobs import incremental
from wardline.jobs import warehouse as jobs
from wardline.operators.staging import checkpoint, checkpoint_to_parquet
from wardline.plans import gold, metrics
from wardline.plans.silver import clean_encounters, clean_without_deduplication
from wardline.queries import sql
from wardline.schemas import BRONZE_COLUMNS
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import FEED, HISTORY, RAW
from wardline.sources.warehouse import Warehouse

DIM_DATE_SQL = """
SELECT event_date AS date_id, year(event_date) AS year, month(event_date) AS month, day(event_date) AS day,
    isodow(event_date) % 7 AS day_of_week
FROM encounter_history
GROUP BY event_date HAVING count(event_date) > 0"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct encounter dates."""
    return gold.date_dimension(HISTORY.read(spark, data_dir))


DIM_DEPARTMENT_SQL = f"SELECT DISTINCT department_id, department FROM {sql.HISTORY_WITH_DEPARTMENT_ID} WHERE department_id > 0"


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension, assigning surrogate keys in name order."""
    return gold.department_dimension(HISTORY.read(spark, data_dir))


FACT_ENCOUNTER_SQL = f"""
SELECT patient_id, event_date AS date_id, department_id, department, gender, race, age, wait_time_minutes,
    satisfaction_score, event_hour, event_dayofweek, event_month, admitted
FROM {sql.HISTORY_WITH_DEPARTMENT_ID}"""


def fact_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter fact table with date and department foreign keys."""
    return gold.encounter_fact(HISTORY.read(spark, data_dir))


GOLD_DAILY_VOLUME_SQL = (
    f"SELECT event_date, {sql.MEASURES} FROM encounter_history GROUP BY ALL"
)


def gold_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: encounter count, mean wait, mean satisfaction and admission rate per day."""
    return gold.daily_volume(HISTORY.read(spark, data_dir))


GOLD_DEPARTMENT_WAITS_SQL = f"""
SELECT rank() OVER (ORDER BY avg_wait_time_minutes DESC NULLS LAST, department) AS position, *
FROM (SELECT department_id, department, {sql.MEASURES} FROM {sql.HISTORY_WITH_DEPARTMENT_ID} GROUP BY ALL)"""


def gold_department_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department mart: the daily mart's measures per department, ranked by descending mean wait."""
    return gold.department_waits(HISTORY.read(spark, data_dir))


BUILD_GOLD_WAREHOUSE_SQL = f"""
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::BIGINT AS encounters FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'dim_department', count(*), NULL FROM ({DIM_DEPARTMENT_SQL})
UNION ALL SELECT 'fact_encounter', count(*), count(*) FROM encounter_history
UNION ALL SELECT 'gold_daily_volume', count(DISTINCT [event_date]), count(*) FROM encounter_history
UNION ALL SELECT 'gold_department_waits', count(DISTINCT [department]), count(*) FROM encounter_history"""


def build_gold_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five gold tables and return each stored table's row and encounter counts for reconciliation."""
    return jobs.reconcile(
        jobs.build_gold(
            spark, HISTORY.path(data_dir), create_scratch_folder(spark, "gold")
        )
    )


REFRESH_RAW_TO_MARTS_SQL = f"""
WITH silver AS {sql.with_department_id(sql.clean_bronze("encounters_raw"))}
SELECT if(grouping(event_date) = 0, 'daily', 'department') AS mart, event_date, department_id, department,
    {sql.MEASURES}
FROM silver
GROUP BY GROUPING SETS ((event_date), (department_id, department))"""


def refresh_raw_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze-silver-gold pipeline end to end and return the union of both stored marts."""
    output_paths = [
        create_scratch_folder(spark, stage) for stage in ("silver", "gold", "metrics")
    ]
    warehouse = jobs.refresh(
        spark, RAW.path(data_dir), *output_paths, export_format="parquet"
    )
    daily_df = warehouse.read(gold.DAILY_MART).withColumn("mart", lit("daily"))
    department_df = warehouse.read(gold.DEPARTMENT_MART).withColumn(
        "mart", lit("department")
    )
    marts_df = daily_df.unionByName(department_df, allowMissingColumns=True)
    return marts_df.select(
        "mart", "event_date", "department_id", "department", *MEASURE_COLUMNS
    )


UNMATCHED_FACT_ROWS_SQL = f"""
SELECT department, event_date IS NULL AS lacks_date, NOT ({sql.HAS_DEPARTMENT}) AS lacks_department,
    count(*) AS total_encounters, count(*) / (SELECT count(*) FROM encounter_history) AS share_of_fact
FROM encounter_history
WHERE lacks_date OR lacks_department
GROUP BY 1, 2, 3"""


def unmatched_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fact rows that have no match in the date or department dimension."""
    return gold.unmatched_rows(HISTORY.read(spark, data_dir))


SERVE_DEPARTMENT_METRICS_SQL = f"""
SELECT rank() OVER (ORDER BY -total_encounters, department) AS position,
    * EXCLUDE (position, department_id, avg_satisfaction_score)
FROM ({GOLD_DEPARTMENT_WAITS_SQL})"""


def serve_department_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the department metric from the stored mart as JSON records, by descending encounter count."""
    return _publish("department_metrics", gold_department_waits(spark, data_dir))


SERVE_DAILY_VOLUME_SQL = f"""
SELECT rank() OVER (ORDER BY mart.event_date NULLS LAST) AS position,
    * EXCLUDE (avg_satisfaction_score) REPLACE (coalesce(strftime(event_date, '%Y-%m-%d'), 'NaT') AS event_date)
FROM ({GOLD_DAILY_VOLUME_SQL}) AS mart"""


def serve_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily volume metric from the stored mart as JSON records, with dates as strings."""
    return _publish("daily_volume", gold_daily_volume(spark, data_dir))


_CHART_METRICS = "total_encounters avg_wait_time_minutes admission_rate"
DASHBOARD_DAILY_SERIES_SQL = f"""
WITH days AS (FROM ({GOLD_DAILY_VOLUME_SQL}) WHERE event_date IS NOT NULL)
FROM {sql.union_for_each(_CHART_METRICS, "SELECT event_date, '@' AS measure, @::DOUBLE AS value FROM days")}"""


def dashboard_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's daily volume, wait time and admission rate series in long format."""
    return metrics.daily_series(gold_daily_volume(spark, data_dir))


DASHBOARD_TOP_DEPARTMENTS_SQL = f"""
WITH busiest AS (FROM ({SERVE_DEPARTMENT_METRICS_SQL}) WHERE position <= 15)
FROM {sql.union_for_each(_CHART_METRICS, "SELECT position, department, '@' AS measure, @::DOUBLE AS value FROM busiest")}"""


def dashboard_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three bar chart series for the top 15 departments by encounter count, in long format."""
    return metrics.top_department_series(
        gold.department_measures(HISTORY.read(spark, data_dir))
    )


UPSERT_DAILY_VOLUME_SQL = f"""
SELECT event_date, {sql.MEASURES},
    CASE count(is_new) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM (FROM encounter_history UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.clean_bronze(sql.FEED_ROWS)})
GROUP BY event_date"""


def upsert_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily mart from the history, then upsert the feed's new and late-arriving encounters."""
    mart_path = create_scratch_folder(spark, "daily_volume")
    incremental.upsert_daily_volume(
        HISTORY.read(spark, data_dir), mart_path, incremental.FIRST_LOAD
    )
    return incremental.upsert_daily_volume(
        clean_encounters(_read_feed_rows(spark, data_dir)), mart_path, "feed"
    )


REBUILD_GOLD_ID_SHIFT_SQL = f"""
WITH grown AS (FROM encounter_history UNION ALL FROM {sql.clean_bronze("encounters_raw")})
SELECT department, first_build.department_id AS old_department_id, second_build.department_id AS new_department_id,
    coalesce(first_build.department_id <> second_build.department_id, false) AS id_changed,
    count(*) AS total_encounters
FROM {sql.with_department_id("grown")} AS second_build
LEFT JOIN ({DIM_DEPARTMENT_SQL}) AS first_build USING (department)
WHERE second_build.department_id > 0
GROUP BY ALL"""


def rebuild_gold_id_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold in place with new silver rows and report changes to the department ids a saved model relies on."""
    history_df = HISTORY.read(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "gold"))
    jobs.rebuild(warehouse, history_df)
    old_ids_df = checkpoint(warehouse.read(gold.DEPARTMENT_DIMENSION))
    new_encounters_df = checkpoint_to_parquet(
        clean_encounters(RAW.read(spark, data_dir))
    )
    jobs.rebuild(warehouse, history_df.unionByName(new_encounters_df))
    return gold.compare_department_ids(old_ids_df, warehouse.read(gold.DEPARTMENT_MART))


EXTEND_DEPARTMENT_DIMENSION_SQL = f"""
SELECT rank() OVER (ORDER BY min(turn), department) AS department_id, department, arg_min(name, turn) AS added_by
FROM (SELECT department, 1 AS turn, 'history' AS name FROM encounter_history
      UNION ALL SELECT department, 2, 'export' FROM {sql.clean_bronze("encounters_raw")}
      UNION ALL SELECT department, 3, 'feed' FROM {sql.clean_bronze(sql.FEED_ROWS)})
WHERE {sql.HAS_DEPARTMENT}
GROUP BY department"""


def extend_department_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension after three incremental loads that preserve existing surrogate keys."""
    dimension_path = create_scratch_folder(spark, "departments")
    incremental.extend_departments(
        HISTORY.read(spark, data_dir), dimension_path, incremental.FIRST_LOAD
    )
    incremental.extend_departments(
        clean_without_deduplication(RAW.read(spark, data_dir)), dimension_path, "export"
    )
    return incremental.extend_departments(
        clean_without_deduplication(_read_feed_rows(spark, data_dir)),
        dimension_path,
        "feed",
    )


def _publish(metric_name: str, mart_df: DataFrame) -> DataFrame:
    spark = mart_df.sparkSession
    warehouse = Warehouse(spark, create_scratch_folder(spark, "gold"))
    warehouse.replace(metrics.find_metric(metric_name).mart, mart_df)
    return jobs.publish_metric(
        spark, warehouse.location, metric_name, create_scratch_folder(spark, "metric")
    )


def _read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEED.read(spark, data_dir).select(*BRONZE_COLUMNS)
