"""Explicit schemas for the tables that jobs read."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class RawColumn(NamedTuple):
    """The names of a required encounter column in the CSV header, bronze layer and silver layer."""

    header: str
    bronze: str
    silver: str


# The required columns of an encounter export, in the order in which sites send them.
RAW_COLUMNS = (
    RawColumn("Patient Id", "patient_id", "patient_id"),
    RawColumn("Patient Admission Date", "patient_admission_date", "admission_date"),
    RawColumn("Patient Admission Time", "patient_admission_time", "admission_time"),
    RawColumn("Merged", "merged", "merged_datetime"),
    RawColumn("Patient Gender", "patient_gender", "gender"),
    RawColumn("Patient Age", "patient_age", "age"),
    RawColumn("Patient Race", "patient_race", "race"),
    RawColumn("Department Referral", "department_referral", "department"),
    RawColumn("Patient Admission Flag", "patient_admission_flag", "admitted_raw"),
    RawColumn(
        "Patient Satisfaction Score", "patient_satisfaction_score", "satisfaction_score"
    ),
    RawColumn("Patient Waittime", "patient_waittime", "wait_time_minutes"),
)
REQUIRED_HEADERS = [column.header for column in RAW_COLUMNS]
BRONZE_COLUMNS = [column.bronze for column in RAW_COLUMNS]

# The placeholder id that sites use for all unidentified patients.
PLACEHOLDER_PATIENT_IDS = ("PT0000000000",)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_BRONZE_TYPES = dict.fromkeys(BRONZE_COLUMNS, StringType())

BRONZE = _schema(**_BRONZE_TYPES)

FEED = _schema(message_id=LongType(), sent_at=TimestampNTZType(), **_BRONZE_TYPES)

DELIVERIES = _schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    content=StringType(),
)

DELIVERY_AUDIT = _schema(
    file_id=LongType(),
    file_name=StringType(),
    status=StringType(),
    reason=StringType(),
    missing_columns=ArrayType(StringType()),
    records=LongType(),
    silver_rows=LongType(),
    unlabelled_rows=LongType(),
)

SILVER = _schema(
    patient_id=StringType(),
    admission_date=StringType(),
    admission_time=StringType(),
    merged_datetime=TimestampNTZType(),
    gender=StringType(),
    age=DoubleType(),
    race=StringType(),
    department=StringType(),
    satisfaction_score=DoubleType(),
    wait_time_minutes=DoubleType(),
    arrival_datetime=TimestampNTZType(),
    event_datetime=TimestampNTZType(),
    event_date=DateType(),
    event_hour=IntegerType(),
    event_dayofweek=IntegerType(),
    event_month=IntegerType(),
    admitted=IntegerType(),
)
SILVER_COLUMNS = SILVER.fieldNames()

DELIVERED_SILVER = StructType([DELIVERIES["file_id"], *SILVER])

# Metadata columns of a stored silver table: the fingerprint that identifies a row, and the partition column.
FINGERPRINT_COLUMN = "row_fingerprint"
FINGERPRINT_BYTES = 16
YEAR_COLUMN = "event_year"

FACT = _schema(
    patient_id=StringType(),
    date_id=DateType(),
    department_id=LongType(),
    department=StringType(),
    gender=StringType(),
    race=StringType(),
    age=DoubleType(),
    wait_time_minutes=DoubleType(),
    satisfaction_score=DoubleType(),
    event_hour=IntegerType(),
    event_dayofweek=IntegerType(),
    event_month=IntegerType(),
    admitted=IntegerType(),
)

DEPARTMENTS = _schema(department_id=LongType(), department=StringType())

REQUESTS = _schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    age=DoubleType(),
    gender=StringType(),
    race=StringType(),
    department_id=LongType(),
    event_hour=IntegerType(),
    event_dayofweek=IntegerType(),
    wait_time_minutes=DoubleType(),
)

CALLS = _schema(call_id=LongType(), received_at=TimestampNTZType(), body=StringType())

SCORED_CASES = _schema(
    case_id=LongType(),
    model_name=StringType(),
    scored_at=TimestampNTZType(),
    gender=StringType(),
    race=StringType(),
    admitted=IntegerType(),
    score=DoubleType(),
)
