"""Rows that sit on every boundary. All are made up for the tests, including the deliberately corrupted text."""

from datetime import datetime, timedelta
from math import inf, nan

from tests.building import (
    HEADER,
    MONDAY_MORNING,
    make_request_body,
    make_calls,
    make_scored_case,
    make_csv_text,
    make_deliveries,
    make_encounter,
    make_bronze_row,
    make_request,
)
from wardline.functions.text import MISSING_MARKERS
from wardline.schemas import BRONZE_COLUMNS
from wardline.sources import tables

NUMBER_STRINGS = [
    None,
    "",
    "NaN",
    "NAN",
    "inf",
    "Infinity",
    "0",
    "-0",
    "-1",
    "10",
    "10.5",
    "11",
    "120",
    "120.01",
    "45.0",
    " 45 ",
    "\t5\n",
    "\u00a05",
    "+6",
    ".5",
    "3.",
    "1.2e2",
    "1E-2",
    "1e999",
    "1e",
    ".",
    "3d",
    "52F",
    "0x10",
    "12,5",
    "8/10",
    "\u0664\u0665",
]
TIMESTAMP_STRINGS = [
    None,
    "nan",
    "soon",
    "31-03-2024 02:30",
    "27-10-2024 02:30",
    "29-02-2024 23:59",
    "29-02-2023 10:00",
    "01-01-1900 00:00",
    "04-03-0000 09:30",
    "04-03-2024 24:00",
    "04-13-2024 09:30",
    "4-3-2024 9:30",
    "04/03/2024 09:30",
    "04-03-2024 09:30:15",
    "04-03-2024 09:30\n",
    " 04-03-2024 09:30",
    "2024-03-04 09:30",
]
ADMISSION_FLAGS = [
    None,
    "N/A",
    "ADMISSION",
    "\u3000yes\u00a0",
    "Not Admission",
    "not  admission",
    "1",
    "1.0",
    "False",
    "y",
    " ",
]
DEPARTMENTS = [
    "",
    " ",
    "nan",
    "NaN",
    "NAN",
    " nan ",
    "nanny",
    "None",
    "renal",
    "\u00a0Renal\t",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5eWard",
    "\U0001f3e5",
    "Ear, Nose",
    'The "Annex"',
    "It's ${here}\\",
    "a=b",
    "two\nlines",
    "note " * 400,
]

RAW = [
    *[make_bronze_row()] * 60,
    dict.fromkeys(BRONZE_COLUMNS),
    *(
        make_bronze_row(patient_id=marker, patient_gender=marker)
        for marker in MISSING_MARKERS
    ),
    *(make_bronze_row(patient_age=text) for text in NUMBER_STRINGS),
    *(
        make_bronze_row(patient_waittime=text, patient_satisfaction_score=text)
        for text in NUMBER_STRINGS
    ),
    make_bronze_row(
        patient_age="130",
        patient_waittime="-5",
        patient_satisfaction_score="11",
        department_referral="Rejected only",
    ),
    *(make_bronze_row(merged=text) for text in TIMESTAMP_STRINGS),
    *(
        make_bronze_row(merged=text, patient_admission_time=None)
        for text in TIMESTAMP_STRINGS
    ),
    *(make_bronze_row(patient_admission_flag=text) for text in ADMISSION_FLAGS),
    *(
        make_bronze_row(department_referral=text, patient_race=text)
        for text in [None, "Allergy", *DEPARTMENTS]
    ),
]

_MESSAGES = [
    *RAW[::3],
    make_bronze_row(department_referral="Burns"),
    make_bronze_row(merged="02-01-2025 08:00"),
    make_bronze_row(patient_age="45 "),
]
FEED = [
    {
        "message_id": message_id,
        "sent_at": MONDAY_MORNING + timedelta(hours=message_id),
        **row,
    }
    for message_id, row in [*enumerate(_MESSAGES), *enumerate(_MESSAGES[:30])]
]

_TIMESTAMPS = [
    None,
    datetime(1900, 1, 1, 5, 59),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 7, 6),
    datetime(2024, 1, 8, 6, 0, 59),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 3, 30),
]
_NULL_MEASURES = {
    "wait_time_minutes": None,
    "satisfaction_score": None,
    "admitted": None,
    "age": None,
}
HISTORY = [
    *[make_encounter()] * 20,
    *(
        make_encounter(ts, patient_id=patient_id, admitted=0)
        for ts in _TIMESTAMPS
        for patient_id in ("PT1", "PT2", "PT2", "", None)
    ),
    *(
        make_encounter(
            patient_id=f"PT{i}",
            department=name,
            race=name,
            admitted=i % 2,
            wait_time_minutes=i,
        )
        for i, name in enumerate(DEPARTMENTS)
    ),
    *(
        make_encounter(wait_time_minutes=wait, age=age, gender="nan")
        for wait, age in [(0, 0), (31, 9.99), (9999, 120)]
    ),
    make_encounter(None, department="nan"),
    make_encounter(datetime(2024, 5, 5), department="Unmeasured", **_NULL_MEASURES),
    make_encounter(**{**_NULL_MEASURES, "admitted": 0}),
]

REQUESTS = [
    *[make_request(0)] * 15,
    *(
        make_request(
            request_id,
            MONDAY_MORNING + timedelta(days=2 * request_id),
            **{field: value},
        )
        for request_id, (field, value) in enumerate(
            [
                *(("age", age) for age in (None, nan, inf, -0.1, -0.0, 120, 120.5)),
                *(
                    ("wait_time_minutes", wait)
                    for wait in (None, nan, inf, -1, 0, 1e300)
                ),
                *(("event_hour", hour) for hour in (None, -1, 0, 23, 24)),
                *(("event_dayofweek", day) for day in (None, 6, 7)),
                *(
                    ("department_id", department_id)
                    for department_id in (None, 0, -4, 10, 2**62, 2**62 + 1)
                ),
                *(
                    (name, text)
                    for name in ("gender", "race")
                    for text in (None, "", " F", "nan")
                ),
            ],
            start=1,
        )
    ),
    *[
        make_request(
            99, datetime(2024, 3, 31, 2, 30), age=None, race=None, event_hour=30
        )
    ]
    * 2,
]

_SCORES = [
    None,
    0.0,
    0.07,
    0.1,
    0.29,
    0.3,
    0.1 + 0.2,
    0.49999999999999994,
    0.5,
    0.58,
    0.7,
    1.0,
]
SCORED_CASES = [
    *[make_scored_case(1, 0.5)] * 20,
    *(
        make_scored_case(admitted, score)
        for admitted in (0, 1, None)
        for score in _SCORES
    ),
    *(
        make_scored_case(int(score > 0.2), score, model_name="Sharp", gender=None)
        for score in _SCORES[1:]
    ),
    *(
        make_scored_case(int(score > 0.2), score, model_name="sharp", race="nan")
        for score in _SCORES[1:]
    ),
    make_scored_case(
        1, 0.9, model_name="only admitted", scored_at=datetime(2024, 3, 31, 2, 30)
    ),
    make_scored_case(
        0, 0.1, model_name="never admitted", scored_at=datetime(2024, 4, 1)
    ),
    make_scored_case(1, None, model_name="never scored"),
]

_RECORD = make_csv_text([make_bronze_row()]).splitlines()[1]
CSV_FILES = [
    None,
    "",
    "\ufeff\n \t\r\n",
    HEADER,
    HEADER.replace(",", ";") + "\n" + _RECORD.replace(",", ";"),
    HEADER.replace("Merged", "merged ") + "\n" + _RECORD,
    HEADER.replace("Merged", '"Merged') + "\n" + _RECORD,
    "\ufeff\r\n"
    + HEADER.replace("Merged", '"Merged"')
    + f"\r\n{_RECORD}\r\n  \r\n{_RECORD}\r\n",
    ",".join(reversed(HEADER.split(",")))
    + "\n"
    + ",".join(reversed(_RECORD.split(","))),
    f"{HEADER},Site,Patient Age,,Site\n{_RECORD},north,99\n{_RECORD},south,99\n{_RECORD},south,99,N/A,\n",
    f'{HEADER}\nPT2,04-03-2024\n""\n,\nPT "3",back\\slash\nPT4\rstill,"N/A"\n"PT5"tail,"a\r\n\r\nb"',
    f"{HEADER}\n{_RECORD}\n{_RECORD},surplus\n",
    f'{HEADER}\n{_RECORD}\n"PT6,never closed\n{_RECORD}\n',
    f'{HEADER}\n"PT7""',
    make_csv_text(RAW),
]

REQUEST_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    f"[{make_request_body()}]",
    make_request_body(),
    f" \n{make_request_body()}\r\n\t",
    make_request_body()[:-1],
    make_request_body() + " x",
    make_request_body() + make_request_body(),
    make_request_body() + "," + make_request_body(),
    make_request_body() + ',{"end":true}',
    make_request_body() + "]}",
    "\ufeff" + make_request_body(),
    make_request_body().replace('"', "'"),
    make_request_body().replace("}", ",}"),
    make_request_body().replace('"age"', "age"),
    make_request_body().replace("age", "Age"),
    make_request_body().replace("age", "\\u0061ge"),
    make_request_body().replace("{", '{"age": "old", '),
    make_request_body().replace("}", ', "age": null}'),
    make_request_body().replace("{", "{/* note */"),
    make_request_body().replace("Avel", "Av\nel"),
    make_request_body().replace("Avel", "Av\\qel"),
    *(
        make_request_body().replace("45.0", text)
        for text in ("045", "+45", ".5", "4.5e1", "-0", "1e999", "NaN", "Infinity")
    ),
    *(
        make_request_body(age=value)
        for value in (
            None,
            True,
            "45",
            "-0.0",
            "45.",
            "",
            "old",
            "NaN",
            [45],
            {"age": 45},
            120,
            120.5,
        )
    ),
    *(
        make_request_body(gender=value)
        for value in (None, 1, True, "", " F ", ["F"], 'say "F"\\', "\U0001f3e5", "~")
    ),
    *(
        make_request_body(event_hour=value)
        for value in (14.0, 14.5, "14", "14.0", False, 23, 24, -1, 2**32 + 1)
    ),
    *(
        make_request_body(department_id=value)
        for value in (
            0,
            -4,
            2**53 + 1,
            2**63 - 1,
            2**63,
            -(2**63),
            str(2**63 - 1),
            1e3,
            1e30,
        )
    ),
    make_request_body(
        extra={"age": 999, "items": [1, {"end": True}]},
        end=True,
        corrupt="x",
        comment="long " * 5000,
    ),
]

TABLES = [
    (tables.RAW, RAW),
    (tables.FEED, FEED),
    (tables.DELIVERIES, make_deliveries(CSV_FILES)),
    (tables.HISTORY, HISTORY),
    (tables.REQUESTS, REQUESTS),
    (tables.CALLS, make_calls(REQUEST_BODIES)),
    (tables.SCORED_CASES, SCORED_CASES),
]
