"""Building blocks of the DuckDB statements that stand beside the queries."""

from collections.abc import Callable

from wardline.functions.text import MISSING_MARKERS
from wardline.schemas import (
    BRONZE_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    PLACEHOLDER_PATIENT_IDS,
)

MISSING_VALUE_MARKERS = (
    "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
)

MEASURES = """count(*) AS total_encounters, mean(wait_time_minutes) AS avg_wait_time_minutes,
    mean(satisfaction_score) AS avg_satisfaction_score, mean(admitted) AS admission_rate"""

HAS_DEPARTMENT = "NOT regexp_full_match(department, '(?i) *nan *')"

INVALID_AGE = "coalesce(age < 0 OR age > 120, false)"
INVALID_WAIT = "coalesce(wait_time_minutes < 0, false)"
INVALID_SATISFACTION = (
    "coalesce(satisfaction_score < 0 OR satisfaction_score > 10, false)"
)
OUT_OF_RANGE = f"({INVALID_AGE} OR {INVALID_WAIT} OR {INVALID_SATISFACTION})"

FEED_ROWS = f"(SELECT {', '.join(BRONZE_COLUMNS)} FROM encounter_feed)"

VALID_SCORED_CASES = (
    "(FROM scored_cases WHERE admitted IN (0, 1) AND score BETWEEN 0 AND 1)"
)

REQUESTS_WITH_VALIDATION = """(
    SELECT *, len(failed_fields) = 0 AS is_valid FROM (
        SELECT *, list_filter([
            if(age BETWEEN 0 AND 120, NULL, 'age'),
            if(gender IS NOT NULL, NULL, 'gender'),
            if(race IS NOT NULL, NULL, 'race'),
            if(department_id IS NOT NULL, NULL, 'department_id'),
            if(event_hour BETWEEN 0 AND 23, NULL, 'event_hour'),
            if(event_dayofweek BETWEEN 0 AND 6, NULL, 'event_dayofweek'),
            if(isfinite(wait_time_minutes) AND wait_time_minutes >= 0, NULL, 'wait_time_minutes')
        ], lambda name: name IS NOT NULL) AS failed_fields
        FROM admission_requests))"""

VALID_REQUESTS = f"(SELECT DISTINCT * FROM {REQUESTS_WITH_VALIDATION} WHERE is_valid)"


def unmarked(text: str) -> str:
    """The text, or null for a missing-value marker."""
    return f"if({text} IN {MISSING_VALUE_MARKERS}, NULL, {text})"


def strip_whitespace(text: str) -> str:
    """The text without outer Unicode white space."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


NORMALISED_PATIENT_ID = f"if({strip_whitespace('patient_id')} IN {['', *PLACEHOLDER_PATIENT_IDS]}, NULL, {strip_whitespace('patient_id')})"


def parse_number(text: str) -> str:
    """The finite decimal number that the text spells."""
    spelled = rf"regexp_extract({text}, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1)"
    return f"if(isfinite(try_cast({spelled} AS DOUBLE)), try_cast({spelled} AS DOUBLE), NULL)"


def minute(text: str) -> str:
    """The time that prints as exactly this text."""
    time = f"try_strptime({text}, '%d-%m-%Y %H:%M')"
    return f"if(strftime({time}, '%d-%m-%Y %H:%M') = {text} AND year({time}) > 0, {time}, NULL)"


def common_time(text: str) -> str:
    """The time that the text spells in any of the ordinary layouts."""
    clock = r"(?: +|t)(\d\d?:[0-5]\d(?::[0-5]\d)?|(?:0?[1-9]|1[0-2]):[0-5]\d(?::[0-5]\d)? ?[ap]m)"

    def part(shape: str, group: int) -> str:
        return f"regexp_extract(lower({strip_whitespace(text)}), '^({shape}){clock}$', {group})"

    dates = {
        r"\d{4}[-/]\d\d?[-/]\d\d?": ["%Y-%m-%d", "%Y/%m/%d"],
        r"\d\d?[-/]\d\d?[-/]\d{4}": ["%d-%m-%Y", "%d/%m/%Y", "%m-%d-%Y", "%m/%d/%Y"],
        r"\d\d? [a-z]+ \d{4}|[a-z]+ \d\d?, \d{4}": [
            "%d %B %Y",
            "%d %b %Y",
            "%B %d, %Y",
            "%b %d, %Y",
        ],
    }
    days = ", ".join(
        f"try_strptime({part(shape, 1)}, '{form}')"
        for shape, forms in dates.items()
        for form in forms
    )
    time = f"try_strptime(replace({part('.*?', 2)}, ' ', ''), ['%H:%M', '%H:%M:%S', '%I:%M%p', '%I:%M:%S%p'])"
    return f"list_filter([coalesce({days})::DATE + {time}::TIME], lambda moment: year(moment) > 0)[1]"


def deduplicate_with_counts(bronze: str, time: Callable[[str], str] = minute) -> str:
    """The distinct comparable rows of a bronze table, with their number of copies."""
    columns = ", ".join(
        f"{(time if column.bronze == 'merged' else unmarked)(column.bronze)} AS {column.silver}"
        for column in RAW_COLUMNS
    )
    return f"(SELECT *, count(*) AS copies FROM (SELECT {columns} FROM {bronze}) GROUP BY ALL)"


def cast_to_silver(bronze: str, time: Callable[[str], str] = minute) -> str:
    """The distinct rows of a bronze table with silver's columns, before the range checks."""
    numbers = ", ".join(
        f"{parse_number(name)} AS {name}"
        for name in ("age", "satisfaction_score", "wait_time_minutes")
    )
    texts = ", ".join(
        f"coalesce({strip_whitespace(name)}, 'nan') AS {name}"
        for name in ("gender", "race", "department")
    )
    arrival = time("(admission_date || ' ' || admission_time)")
    return f"""(
    SELECT *, coalesce(merged_datetime, arrival_datetime) AS event_datetime, event_datetime::DATE AS event_date,
        hour(event_datetime)::INT AS event_hour, (isodow(event_datetime) - 1)::INT AS event_dayofweek,
        month(event_datetime)::INT AS event_month,
        CASE WHEN flag IN ('admission', '1', 'true', 'yes') THEN 1
             WHEN flag IN ('not admission', '0', 'false', 'no') THEN 0 END AS admitted
    FROM (SELECT * REPLACE ({numbers}, {texts}), {arrival} AS arrival_datetime,
              lower({strip_whitespace("admitted_raw")}) AS flag
          FROM {deduplicate_with_counts(bronze, time)}))"""


def clean_bronze(bronze: str, time: Callable[[str], str] = minute) -> str:
    """The silver rows of a bronze table."""
    return f"(SELECT {', '.join(SILVER_COLUMNS)} FROM {cast_to_silver(bronze, time)} WHERE NOT {OUT_OF_RANGE})"


def with_department_id(silver: str) -> str:
    """Silver rows, each with its department's rank among the named departments."""
    rank = f"dense_rank() OVER (PARTITION BY {HAS_DEPARTMENT} ORDER BY department)"
    return (
        f"(SELECT *, if({HAS_DEPARTMENT}, {rank}, NULL) AS department_id FROM {silver})"
    )


def union_for_each(names: str, statement: str) -> str:
    """The union of the statement for each of the space-separated names, put in place of ``@``."""
    return (
        "("
        + " UNION ALL ".join(
            f"({statement.replace('@', name)})" for name in names.split()
        )
        + ")"
    )


HISTORY_WITH_DEPARTMENT_ID = with_department_id("encounter_history")
TRAINING_ROWS = f"(FROM {HISTORY_WITH_DEPARTMENT_ID} WHERE admitted IN (0, 1))"
SERVING_NUMERIC_FEATURES = "age event_hour event_dayofweek wait_time_minutes"
SERVING_CATEGORICAL_FEATURES = "gender race department_id"
