"""Small input rows, ordinary except for what a test changes. All patients are made up for the tests."""

import csv
import io
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.plans.features import SERVING_FEATURES
from wardline.schemas import BRONZE_COLUMNS, REQUIRED_HEADERS

MONDAY_MORNING = datetime(2024, 3, 4, 9, 30)
HEADER = ",".join(REQUIRED_HEADERS)


def make_bronze_row(**overrides):
    """Build a bronze row."""
    values = [
        "PT1",
        "04-03-2024",
        "09:30",
        "04-03-2024 09:30",
        "F",
        "45",
        "Avel",
        "Renal",
        "Admission",
        "7",
        "30",
    ]
    return {**dict(zip(BRONZE_COLUMNS, values, strict=True)), **overrides}


def make_message(message_id, **overrides):
    """Build a feed message."""
    return {
        "message_id": message_id,
        "sent_at": MONDAY_MORNING,
        **make_bronze_row(**overrides),
    }


def make_encounter(timestamp=MONDAY_MORNING, **overrides):
    """Build a silver encounter row."""
    return {
        "patient_id": "PT1",
        "admission_date": timestamp and timestamp.strftime("%d-%m-%Y"),
        "admission_time": timestamp and timestamp.strftime("%H:%M"),
        "merged_datetime": timestamp,
        "gender": "F",
        "age": 45.0,
        "race": "Avel",
        "department": "Renal",
        "satisfaction_score": 7.0,
        "wait_time_minutes": 30.0,
        "arrival_datetime": timestamp,
        "event_datetime": timestamp,
        "event_date": timestamp and timestamp.date(),
        "event_hour": timestamp and timestamp.hour,
        "event_dayofweek": timestamp and timestamp.weekday(),
        "event_month": timestamp and timestamp.month,
        "admitted": 1,
        **overrides,
    }


def make_request_fields(**overrides):
    """Build the seven feature fields of a prediction request."""
    return {
        **dict(
            zip(
                SERVING_FEATURES.columns,
                [45.0, "F", "Avel", 1, 9, 0, 30.0],
                strict=True,
            )
        ),
        **overrides,
    }


def make_request(request_id, timestamp=MONDAY_MORNING, **overrides):
    """Build a typed prediction request row."""
    return {
        "request_id": request_id,
        "requested_at": timestamp,
        **make_request_fields(**overrides),
    }


def make_request_body(**overrides):
    """Build the JSON body of a prediction request."""
    return json.dumps(make_request_fields(**overrides))


def make_calls(bodies, first_id=0):
    """Build one API call row per JSON body."""
    return [
        {"call_id": call_id, "received_at": MONDAY_MORNING, "body": body}
        for call_id, body in enumerate(bodies, first_id)
    ]


def make_scored_case(admitted, score, **overrides):
    """Build a row of the model scoring log."""
    defaults = {
        "case_id": 1,
        "model_name": "forest",
        "scored_at": MONDAY_MORNING,
        "gender": "F",
        "race": "Avel",
    }
    return {**defaults, "admitted": admitted, "score": score, **overrides}


def make_deliveries(contents, first_id=0):
    """Build one file delivery row per CSV string."""
    return [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "received_at": MONDAY_MORNING,
            "content": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]


def make_csv_text(rows):
    """Serialize bronze rows as a CSV export. Extra columns keep their names in the header."""
    buffer = io.StringIO()
    extra_columns = (
        [name for name in rows[0] if name not in BRONZE_COLUMNS] if rows else []
    )
    csv.writer(buffer, lineterminator="\n").writerows(
        [[*REQUIRED_HEADERS, *extra_columns], *(row.values() for row in rows)]
    )
    return buffer.getvalue()


def make_df(spark, rows, schema):
    """Create a DataFrame from row dicts with the given schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path, rows, schema):
    """Write the rows to a single Parquet file and return its path."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def read_rows(table, data_dir):
    """Read a source table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table.path(data_dir)).to_pylist()
