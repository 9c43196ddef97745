"""Loading exports, feeds and deliveries into silver, also after a stop."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, raise_error, udf

from tests import awkward
from tests.building import (
    HEADER,
    make_csv_text,
    make_deliveries,
    make_df,
    make_message,
    make_bronze_row,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.stopping import stopped_at
from wardline.errors import MalformedInputError, MissingColumnsError, MissingInputError
from wardline.jobs import ingest
from wardline.plans.silver import clean_encounters
from wardline.schemas import BRONZE, DELIVERIES, FEED, SILVER_COLUMNS
from wardline.sources.silver_table import read_silver, replace_silver


@pytest.fixture
def silver_path(tmp_path):
    return str(tmp_path / "silver")


@pytest.fixture
def ingest_text(spark, tmp_path, silver_path):
    def run(content):
        (tmp_path / "export.csv").write_text(content)
        return ingest.ingest_export(spark, str(tmp_path / "export.csv"), silver_path)

    return run


def test_a_csv_export_gives_the_same_silver_as_its_rows(spark, ingest_text):
    assert_same_rows(
        ingest_text(make_csv_text(awkward.RAW)),
        clean_encounters(make_df(spark, awkward.RAW, BRONZE)),
    )


def test_extra_columns_pass_and_tell_rows_apart(ingest_text):
    silver = ingest_text(
        make_csv_text(
            [make_bronze_row(**{"Site Code": site}) for site in ("N", "N", "S", "N/A")]
        )
    )
    assert_same_rows(silver.select("Site Code"), [("N",), ("S",), (None,)])


def test_the_extra_columns_of_every_load_can_be_read(spark, ingest_text, silver_path):
    ingest_text(make_csv_text([make_bronze_row(Site="N")]))
    ingest.merge_load(
        make_df(spark, [make_bronze_row()], BRONZE).selectExpr(
            "*", "'urgent' AS Triage"
        ),
        silver_path,
    )
    stored = read_silver(spark, silver_path, extra_columns=True)
    assert_same_rows(stored.select("Site", "Triage"), [("N", None), (None, "urgent")])


def test_the_standard_columns_are_found_without_opening_every_file(
    spark, ingest_text, tmp_path, silver_path
):
    ingest_text(make_csv_text([make_bronze_row()]))
    (tmp_path / "silver" / "event_year=2024" / "unreadable.parquet").write_text(
        "Damage made up for the test"
    )
    assert read_silver(spark, silver_path).columns == SILVER_COLUMNS


def test_an_unclosed_quote_stops_the_load_and_keeps_the_stored_table(
    spark, ingest_text, silver_path
):
    rows = [make_bronze_row(patient_id=f"PT{number}") for number in range(1000)]
    ingest_text(make_csv_text(rows))
    with pytest.raises(MalformedInputError, match="never closed in .*export.csv"):
        ingest_text(make_csv_text(rows).replace("PT10,", '"PT10,'))
    assert read_silver(spark, silver_path).count() == 1000


def test_times_that_the_layouts_cannot_read_are_reported(
    spark, ingest_text, tmp_path, silver_path, caplog
):
    times = ["2024-03-04T09:30", "3/4/2024 9:30", "N/A"]
    rows = [
        make_bronze_row(patient_age=str(age), merged=time, patient_admission_date=None)
        for age, time in enumerate(times)
    ]
    with caplog.at_level(logging.INFO, "wardline"):
        ingest_text(make_csv_text(rows))
        assert (
            "wardline.jobs.ingest",
            logging.WARNING,
            "3 rows have no event time",
        ) in caplog.record_tuples
        ingest.ingest_export(
            spark, str(tmp_path / "export.csv"), silver_path, layouts=["M/d/yyyy H:mm"]
        )
    assert "2 rows have no event time" in caplog.text
    assert "merged: 1 read, 1 missing, 1 unreadable" in caplog.text
    assert "date plus time: 0 read, 3 missing, 0 unreadable" in caplog.text


def test_a_rerun_replaces_every_year_and_reports_the_labels(ingest_text, caplog):
    ingest_text(make_csv_text([make_bronze_row(merged="01-01-2020 10:00")]))
    with caplog.at_level(logging.INFO, "wardline"):
        silver = ingest_text(
            make_csv_text(
                [
                    make_bronze_row(patient_admission_flag=flag)
                    for flag in ("yes", "no", "0", "?")
                ]
            )
        )
    assert_same_rows(silver.select("event_month"), [(3,)] * 4)
    assert "1 admitted, 2 not admitted, 1 unlabelled" in caplog.text


@pytest.mark.parametrize(
    ("rows", "report"),
    [
        ([], (0, 0, 0, 0, 0)),
        ([make_bronze_row(patient_age="130")], (0, 0, 0, 0, 0)),
        (
            [
                *[
                    make_bronze_row(patient_admission_flag=flag)
                    for flag in ("yes", "no", "0")
                ],
                dict.fromkeys(make_bronze_row()),
            ],
            (4, 1, 2, 1, 1),
        ),
    ],
    ids=["empty", "rejected", "null"],
)
def test_the_report_is_counted_while_the_table_is_written(
    ingest_text, monkeypatch, caplog, rows, report
):
    def replace_unreadably(*arguments):
        return replace_silver(*arguments).filter(
            raise_error("The table was read again").isNull()
        )

    monkeypatch.setattr(ingest, "replace_silver", replace_unreadably)
    with caplog.at_level(logging.INFO, "wardline"):
        ingest_text(make_csv_text(rows * 2))
    assert (
        sum(
            (
                record.args
                for record in caplog.records
                if record.name == ingest.__name__
            ),
            (),
        )
        == report
    )


def test_counted_rows_are_still_stored_in_date_order(ingest_text, tmp_path):
    ingest_text(
        make_csv_text(
            [
                make_bronze_row(merged=f"{day * 11 % 29:02}-01-2024 10:00")
                for day in range(1, 29)
            ]
        )
    )
    (file,) = tmp_path.glob("silver/event_year=2024/*.parquet")
    assert [date.day for date in pq.read_table(file)["event_date"].to_pylist()] == list(
        range(1, 29)
    )


def test_the_session_can_still_fit_and_apply_a_classifier_after_a_load(
    spark, ingest_text
):
    silver = ingest_text(
        make_csv_text(
            [
                make_bronze_row(patient_age=flag, patient_admission_flag=flag)
                for flag in "01"
            ]
        )
    )
    examples = silver.select(
        array_to_vector(array("age")).alias("features"), col("admitted").alias("label")
    )
    scored = LogisticRegression(maxIter=3).fit(examples).transform(examples)
    assert silver.sparkSession is spark
    assert_same_rows(scored.select("label", "prediction"), [(0, 0.0), (1, 1.0)])


def test_an_export_without_records_gives_an_empty_table(ingest_text):
    assert ingest_text(HEADER).count() == 0


def test_missing_columns_are_named_and_the_stored_table_is_kept(
    spark, ingest_text, silver_path
):
    ingest_text(make_csv_text([make_bronze_row()]))
    with pytest.raises(MissingColumnsError, match="Merged, Patient Age$"):
        ingest_text(
            make_csv_text([make_bronze_row()])
            .replace("Merged", "merged")
            .replace("Patient Age", "Years")
        )
    assert read_silver(spark, silver_path).count() == 1


def test_a_missing_export_is_named(spark, tmp_path, silver_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        ingest.ingest_export(spark, str(tmp_path / "nowhere"), silver_path)


def test_a_load_that_stopped_midway_can_be_repeated(
    spark, ingest_text, tmp_path, silver_path, any_size
):
    ingest_text(make_csv_text([make_bronze_row()]))
    messages = [
        make_message(1),
        make_message(2, patient_age="45.0"),
        *[make_message(3, merged="01-01-2025 10:00")] * 2,
    ]
    ingest.merge_feed(make_df(spark, messages, FEED), silver_path)
    (lost,) = tmp_path.glob("silver/*=2025/*.parquet")
    lost.unlink()

    for _ in range(2):
        ingest.merge_feed(make_df(spark, messages, FEED), silver_path)
        stored = read_silver(spark, silver_path)
        assert_same_rows(
            stored.select("event_month", "age"), [(3, 45.0), (3, 45.0), (1, 45.0)]
        )


@pytest.mark.parametrize(
    "time", [None, "01-01-0001 00:00", "10-10-1582 12:00", "31-12-9999 23:59"]
)
def test_a_repeat_is_recognised_whatever_its_date(spark, silver_path, time):
    for _ in range(2):
        ingest.merge_load(
            make_df(
                spark,
                [make_bronze_row(merged=time, patient_admission_date=None)],
                BRONZE,
            ),
            silver_path,
        )
    assert read_silver(spark, silver_path).count() == 1


def test_a_first_load_that_left_only_folders_can_be_repeated(
    spark, tmp_path, silver_path
):
    (tmp_path / "silver" / "event_year=2024").mkdir(parents=True)
    ingest.merge_load(make_df(spark, [make_bronze_row()], BRONZE), silver_path)
    assert read_silver(spark, silver_path).count() == 1


def test_deliveries_are_audited_and_loaded_once_even_after_a_stop(
    spark, tmp_path, silver_path
):
    audit_path = str(tmp_path / "audit")
    good = make_csv_text(
        [
            make_bronze_row(Site="N"),
            make_bronze_row(Site="N"),
            make_bronze_row(Site="S", patient_admission_flag="?"),
        ]
    )
    files = make_df(
        spark,
        make_deliveries(
            [good, good, HEADER.replace("Merged", "Joined"), good + '"open', None]
        ),
        DELIVERIES,
    )

    ingest.ingest_deliveries(files.filter("file_id = 0"), silver_path, audit_path)
    with stopped_at(ingest.delivered, "audit"):
        ingest.ingest_deliveries(files, silver_path, audit_path)
    for _ in range(2):
        ingest.ingest_deliveries(files, silver_path, audit_path)

    expected = [
        (0, "loaded", None, [], 3, 2, 1),
        (1, "loaded", None, [], 3, 2, 1),
        (2, "bad_header", "required columns are missing", ["Merged"], 0, 0, 0),
        (3, "malformed", "a quote is never closed", [], 0, 0, 0),
        (4, "bad_header", "unreadable file", HEADER.split(","), 0, 0, 0),
    ]
    assert_same_rows(ingest.read_audit(spark, audit_path).drop("file_name"), expected)
    stored = collect_tuples(
        read_silver(spark, silver_path, extra_columns=True).selectExpr(
            "file_id", "inline(extra_columns)"
        )
    )
    assert sorted(stored) == [
        (0, "Site", "N"),
        (0, "Site", "S"),
        (1, "Site", "N"),
        (1, "Site", "S"),
    ]


def test_a_delivery_is_read_once_for_silver_and_the_audit(spark, tmp_path, silver_path):
    reads = spark.sparkContext.accumulator(0)
    counted = udf(lambda content: reads.add(1) or content)("content")
    files = make_df(
        spark, make_deliveries([make_csv_text([make_bronze_row()])]), DELIVERIES
    ).withColumn("content", counted)
    ingest.ingest_deliveries(files, silver_path, str(tmp_path / "audit"))
    assert (read_silver(spark, silver_path).count(), reads.value) == (1, 1)


def test_a_rerun_replaces_the_quarantine(spark, tmp_path):
    for age in ("-1", "130"):
        bronze = make_df(spark, [make_bronze_row(patient_age=age)], BRONZE)
        quarantine = ingest.quarantine_rejected(bronze, str(tmp_path / "rejected"))
    assert_same_rows(quarantine.select("age"), [(130.0,)])
