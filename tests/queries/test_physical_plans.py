"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from tests.comparing import max_partition_fraction, get_physical_plan
from wardline.queries.catalog import find_query


@pytest.fixture
def plan(spark, small_data):
    return lambda name: get_physical_plan(find_query(name).run(spark, small_data))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("csv_header_check", 0),
        ("fact_encounter", 0),
        ("imputed_training_set", 0),
        ("threshold_predictions", 0),
        ("silver_encounters", 1),
        ("gold_daily_volume", 1),
        ("time_pattern_rates", 1),
        ("confusion_by_model", 1),
    ],
)
def test_plan_has_minimal_shuffles_one_scan_and_no_python_udfs(plan, name, shuffles):
    physical_plan = plan(name)
    assert physical_plan.count("Exchange hashpartitioning") == shuffles
    assert physical_plan.count("FileScan") == 1
    assert "Python" not in physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dim_date", {"event_date"}),
        ("admission_flag_spellings", {"patient_admission_flag"}),
        ("dashboard_daily_series", {"event_date", "wait_time_minutes", "admitted"}),
        ("calibration_table", {"model_name", "admitted", "score"}),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan(name))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_only_records_from_large_files_are_shuffled(plan):
    _, shuffle_input_plan = plan("csv_records_read").split("Exchange")
    assert re.search(r"Filter .*is_large#\d+.*\n.*Scan", shuffle_input_plan)


def test_filters_are_pushed_down(plan):
    assert "PushedFilters: [In(admitted, [0,1])]" in plan("training_set")


@pytest.mark.parametrize(
    "name",
    [
        "dim_department",
        "gold_department_waits",
        "roc_curve_points",
        "prior_utilisation",
    ],
)
def test_large_inputs_avoid_single_partition_sort(spark, small_data, name, as_if_large):
    assert max_partition_fraction(find_query(name).run(spark, small_data)) < 0.35
