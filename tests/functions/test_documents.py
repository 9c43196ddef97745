"""CSV and JSON reading against plain Python, on random garbage that is made up for the tests."""

import random

from pyspark.sql.functions import coalesce, col, lit, transform, try_element_at

from tests import brute_force
from tests.building import (
    HEADER,
    make_request_body,
    make_calls,
    make_deliveries,
    make_df,
)
from tests.comparing import assert_same_rows, max_partition_fraction, collect_tuples
from wardline.functions import csv_text
from wardline.plans.deliveries import bronze_records
from wardline.plans.requests import parse_bodies
from wardline.schemas import CALLS, DELIVERIES


def test_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "a",
        "\\",
        "\ufeff",
        "\U0001f3e5",
    ]
    contents = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]

    records = csv_text.records(col("content"))
    has_unclosed_quote = coalesce(
        csv_text.ends_inside_quotes(try_element_at(records, lit(-1))), lit(False)
    )
    deliveries_df = make_df(spark, make_deliveries(contents), DELIVERIES)
    expected = [
        (
            file_id,
            [file.header, *file.records] if file.header else [],
            file.ends_inside_quotes,
        )
        for file_id, file in enumerate(map(brute_force.read_csv, contents))
    ]
    assert_same_rows(
        deliveries_df.select(
            "file_id", transform(records, csv_text.fields), has_unclosed_quote
        ),
        expected,
    )


def test_large_file_is_fully_parsed_and_evenly_partitioned(spark, as_if_large):
    long_field = 'a "quoted",\nline ' * 100_000
    content = "\n".join(
        [
            HEADER,
            '"' + long_field.replace('"', '""') + '"',
            *[""] * 50_000,
            *["PT1"] * 50_000,
        ]
    )
    records_df = bronze_records(
        make_df(spark, make_deliveries([content]), DELIVERIES)
    ).select("record_no", "patient_id")
    assert sorted(collect_tuples(records_df)) == list(
        enumerate([long_field, *["PT1"] * 50_000], 1)
    )
    assert max_partition_fraction(records_df) < 0.3


def test_fuzzed_json_matches_reference_parser(spark):
    rng = random.Random(2)

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice([*'"\\{}[],: -.7e', ""])
            + text[pos + rng.randrange(3) :]
        )

    seed_bodies = [
        make_request_body(),
        make_request_body(age="45.5", event_hour=True),
        make_request_body(note={"age": [1, 'x"']}),
    ]
    bodies = [
        mutate(mutate(text) if rng.random() < 0.3 else text)
        for text in rng.choices(seed_bodies, k=5000)
    ]
    parsed_df = parse_bodies(make_df(spark, make_calls(bodies), CALLS)).drop(
        "received_at", "body"
    )
    assert_same_rows(
        parsed_df,
        [
            (call_id, *brute_force.parse_request_body(text))
            for call_id, text in enumerate(bodies)
        ],
    )


def test_integers_are_validated_and_parsed_without_precision_loss(spark):
    expected = {
        '"14.00000000000000000001"': None,
        "14.00000000000000000001": None,
        "1e-400": None,
        "1e19": None,
        "9223372036854775808.0": None,
        "9007199254740993.0": 2**53 + 1,
        "-9.223372036854775808E18": -(2**63),
        "1400e-2": 14,
        "0.0e999999999999": 0,
        '7, "note": [1e5, "\\" 1e5,", ' + "9" * 1200 + "]": 7,
    }
    bodies = [
        make_request_body(department_id="@").replace('"@"', literal)
        for literal in expected
    ]
    parsed_df = parse_bodies(make_df(spark, make_calls(bodies), CALLS)).select(
        "call_id", "department_id", "age"
    )
    assert_same_rows(
        parsed_df,
        [(call_id, value, 45.0) for call_id, value in enumerate(expected.values())],
    )
