"""Reporting and exploratory analysis queries on the encounter history."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.explore import explore
from wardline.plans import (
    capacity,
    case_mix,
    exploration,
    forecast,
    reports,
    returns,
    utilisation,
)
from wardline.queries import sql
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import HISTORY

DEPARTMENT_MONTH_MART_SQL = f"""
SELECT *, total_encounters / sum(total_encounters) OVER (PARTITION BY year, month) AS share_of_month
FROM (SELECT year(event_date) AS year, month(event_date) AS month, department_id, department, {sql.MEASURES}
      FROM {sql.HISTORY_WITH_DEPARTMENT_ID}
      WHERE event_date IS NOT NULL AND department_id > 0
      GROUP BY ALL)"""


def department_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart measures by calendar month and department."""
    return reports.monthly_department_measures(HISTORY.read(spark, data_dir))


DAILY_VOLUME_TREND_SQL = """
SELECT DISTINCT ON (event_date) event_date, count(*) OVER (PARTITION BY event_date) AS total_encounters,
    count(*) OVER week AS week_encounters, mean(wait_time_minutes) OVER week AS week_avg_wait_time_minutes,
    mean(admitted) OVER week AS week_admission_rate
FROM encounter_history
WHERE event_date IS NOT NULL
WINDOW week AS (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day volume, wait time and admission rate per day to smooth out weekly seasonality."""
    return reports.weekly_trend(HISTORY.read(spark, data_dir))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily encounter volume for the next 28 days, with a backtest on the last 28."""
    return forecast.forecast_daily_volume(HISTORY.read(spark, data_dir))


TIME_PATTERN_RATES_SQL = "FROM " + sql.union_for_each(
    "event_hour event_dayofweek event_month",
    f"SELECT '@' AS feature, @ AS value, {sql.MEASURES} FROM encounter_history GROUP BY ALL",
)


def time_pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, wait time, satisfaction and admission rate by hour, by weekday and by month."""
    return reports.time_patterns(HISTORY.read(spark, data_dir))


DEMOGRAPHIC_ADMISSION_RATES_SQL = (
    "WITH people AS (SELECT *, (age - age % 10)::INT AS age_decade FROM encounter_history) FROM "
    + sql.union_for_each(
        "gender race age_decade",
        f"SELECT '@' AS feature, @::TEXT AS value, {sql.MEASURES} FROM people GROUP BY ALL",
    )
)


def demographic_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, wait time, satisfaction and admission rate by gender, by race and by age band."""
    return reports.demographics(HISTORY.read(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per department, per month and overall."""
    return reports.approx_distinct_patients(HISTORY.read(spark, data_dir))


PRIOR_UTILISATION_SQL = """
SELECT patient_id, event_datetime, department, admitted,
    if(is_traceable, count(*) OVER earlier, NULL) AS prior_encounters,
    if(is_traceable, count(nullif(admitted, 0)) OVER earlier, NULL) AS prior_admissions,
    if(is_traceable, date_sub('minute', max(event_datetime) OVER earlier, event_datetime), NULL) AS minutes_since_last
FROM (SELECT *, patient_id IS NOT NULL AND event_datetime IS NOT NULL AS is_traceable FROM encounter_history)
WINDOW earlier AS (PARTITION BY patient_id ORDER BY event_datetime RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"""


def prior_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with the patient's prior visit and admission counts."""
    return utilisation.prior_utilisation(HISTORY.read(spark, data_dir))


RETURN_VISIT_SURVIVAL_SQL = f"""
WITH visits AS (
    SELECT {sql.NORMALISED_PATIENT_ID} AS patient_id, event_date, max(admitted) AS admitted FROM encounter_history
    WHERE {sql.NORMALISED_PATIENT_ID} IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL),
spells AS (
    SELECT visit.admitted, later.event_date AS return_date,
        (coalesce(later.event_date, (SELECT max(event_date) FROM encounter_history)) - visit.event_date)::INT AS days
    FROM visits AS visit
    ASOF LEFT JOIN visits AS later ON visit.patient_id = later.patient_id AND visit.event_date < later.event_date
    WHERE visit.admitted IS NOT NULL)
SELECT *, product(1 - "returns" / at_risk) OVER (PARTITION BY admitted ORDER BY days) AS share_not_returned
FROM (SELECT DISTINCT admitted, days, count(*) OVER (PARTITION BY admitted ORDER BY days DESC) AS at_risk,
          count(return_date) OVER (PARTITION BY admitted, days) AS "returns"
      FROM spells)"""


def return_visit_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves of time to return visit, by admission outcome."""
    return returns.return_survival(HISTORY.read(spark, data_dir))


DAILY_PEAK_WAITING_SQL = """
WITH waits AS (
    SELECT department, event_datetime, epoch_us(event_datetime) AS arrival,
        arrival + ceil(least(wait_time_minutes * 60e6, 1e18))::BIGINT AS departure
    FROM encounter_history WHERE event_datetime IS NOT NULL AND wait_time_minutes IS NOT NULL),
midnights AS (
    SELECT DISTINCT department, unnest(range(
        event_datetime::DATE + INTERVAL 1 DAY,
        least(make_timestamp(departure), (SELECT max(event_datetime)::DATE + INTERVAL 2 DAY FROM waits)),
        INTERVAL 1 DAY))
    FROM waits),
seen AS (
    SELECT *, (SELECT count(*) FROM waits AS other WHERE other.department = own.department
               AND other.arrival <= epoch_us(moment) AND epoch_us(moment) < other.departure) AS waiting
    FROM (SELECT department, event_datetime AS moment, true AS arrives FROM waits
          UNION ALL SELECT *, false FROM midnights) AS own)
SELECT department, moment::DATE AS event_date, count(*) FILTER (arrives) AS arrivals, max(waiting) AS peak_waiting,
    first(moment ORDER BY waiting DESC, moment) AS peak_at
FROM seen
GROUP BY ALL"""


def daily_peak_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently waiting patients and its timestamp, per department and day."""
    return capacity.daily_peak_waiting(HISTORY.read(spark, data_dir))


_PREVIEW_COLUMNS = "admitted, age, wait_time_minutes, event_hour, event_dayofweek, event_month, department, gender, race"
ENCOUNTER_PREVIEW_SQL = f"SELECT {_PREVIEW_COLUMNS} FROM encounter_history ORDER BY event_datetime, {_PREVIEW_COLUMNS} LIMIT 5"


def encounter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and exploration features of the five earliest encounters."""
    return exploration.preview(HISTORY.read(spark, data_dir))


ADMISSION_DISTRIBUTION_SQL = """
SELECT admitted, count(*) AS encounters, count(*) / (SELECT count(*) FROM encounter_history) AS share_of_all,
    nullif(count(admitted), 0) / (SELECT count(admitted) FROM encounter_history) AS share_of_labelled
FROM encounter_history
GROUP BY admitted"""


def admission_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the admission label, with and without unlabelled encounters."""
    return exploration.label_distribution(HISTORY.read(spark, data_dir))


_WAITS_WITH_IQR_BOUNDS = """(
    SELECT *, wait_time_minutes AS wait, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM encounter_history
    JOIN (SELECT admitted, quantile_cont(wait_time_minutes, 0.25) AS q1, median(wait_time_minutes) AS median,
              quantile_cont(wait_time_minutes, 0.75) AS q3
          FROM encounter_history GROUP BY admitted) USING (admitted)
    WHERE wait_time_minutes IS NOT NULL)"""
WAIT_BOXPLOT_SQL = f"""
SELECT admitted, count(*) AS encounters, q1, median, q3, least(min(wait) FILTER (wait >= low), q1) AS whisker_low,
    greatest(max(wait) FILTER (wait <= high), q3) AS whisker_high,
    count(*) FILTER (wait < low OR wait > high) AS outliers
FROM {_WAITS_WITH_IQR_BOUNDS}
GROUP BY admitted, q1, median, q3"""


def wait_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of wait time by admission outcome."""
    return exploration.wait_boxplot(HISTORY.read(spark, data_dir))


WAIT_OUTLIERS_SQL = f"""
SELECT patient_id, event_datetime, department, admitted, wait_time_minutes, if(wait > high, 'high', 'low') AS side,
    if(wait > high, high, low) AS fence
FROM {_WAITS_WITH_IQR_BOUNDS}
WHERE wait < low OR wait > high"""


def wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters whose wait time is outside the 1.5 * IQR bounds for their admission outcome."""
    return exploration.wait_outliers(HISTORY.read(spark, data_dir))


def approx_wait_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wait time quartiles by department and admission outcome."""
    return exploration.approx_wait_quartiles(HISTORY.read(spark, data_dir))


DEPARTMENT_ADMISSION_RATES_SQL = """
SELECT rank() OVER (ORDER BY mean(admitted) DESC NULLS LAST, department) AS position, department,
    count(admitted) AS labelled_encounters, mean(admitted) AS admission_rate
FROM encounter_history
WHERE department NOT ILIKE 'nan'
GROUP BY department"""


def department_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by admission rate, excluding encounters with a missing department."""
    return exploration.department_admission_rates(HISTORY.read(spark, data_dir))


EXPLORE_ENCOUNTERS_SQL = f"""
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS value FROM encounter_history
UNION ALL SELECT 'shape', 'columns', count(*) FROM (DESCRIBE encounter_history)
UNION ALL SELECT 'admitted', coalesce(admitted::TEXT, 'missing'), encounters FROM ({ADMISSION_DISTRIBUTION_SQL})
UNION ALL SELECT 'median_wait', admitted::TEXT, median FROM ({WAIT_BOXPLOT_SQL})
UNION ALL SELECT 'top_department', department, admission_rate FROM ({DEPARTMENT_ADMISSION_RATES_SQL})
          WHERE position <= 10"""


def explore_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the EDA report; return data shape, label counts, median waits and top ten departments by admission rate."""
    return explore(
        spark, HISTORY.path(data_dir), create_scratch_folder(spark, "exploration")
    )


STANDARDISED_ADMISSION_RATIOS_SQL = """
SELECT department, count(*) AS labelled_encounters, sum(admitted)::BIGINT AS admissions,
    fsum(rate) AS expected_admissions, admissions / nullif(expected_admissions, 0) AS admission_ratio,
    (admissions - expected_admissions) / nullif(sqrt(fsum(rate * (1 - rate))), 0) AS z_score
FROM (SELECT *, mean(admitted) OVER (PARTITION BY floor(age)::INT // 10, gender) AS rate
      FROM encounter_history WHERE admitted IN (0, 1))
GROUP BY department"""


def standardised_admission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's observed-to-expected admission ratio, adjusted for age and gender."""
    return case_mix.standardised_admissions(HISTORY.read(spark, data_dir))
