"""Pseudonyms keep format and links, and can be undone. All addresses, numbers and secrets are made up for the test."""

import datetime
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.feistel import permute
from wardline.llm.pseudonyms import pseudonymise, depseudonymise
from wardline.llm.tables import DOCUMENTS

SECRET = "made up"
VALUES = {
    "email": [
        "Jo.Doe7@mail.example.com",
        "jo.doe7@mail.example.com",
        "für+x@example.org",
    ],
    "ip_address": ["192.0.2.14", "255.100.99.9"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "FR1420041010050500013M02606",
        "NO9386011117948",
    ],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "account_number": ["4111111111111112", "0000000000017"],
    "social_security_number": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+44 20 7946 0958"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "29-02-1984",
        "02/29/1984",
        "February 29, 1984",
        "29 February 1984",
    ],
}
NON_PII_VALUES = [
    "2023-02-30",
    "256.1.1.1",
    "1.2.3.4.5",
    "000-12-3456",
    "v2.0",
    "3.14159265358979",
    "a4111111111111111f",
]


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Return the pseudonyms of the sample values, keyed by PII type."""
    rows = [
        (doc_id, f"See {' or '.join(values)}.")
        for doc_id, values in enumerate(VALUES.values())
    ]
    by_type = {}
    for pii_type, row in zip(
        VALUES, pseudonymise(make_documents_df(spark, rows), SECRET).collect()
    ):
        by_type[pii_type] = (
            row.text.removeprefix("See ").removesuffix(".").split(" or ")
        )
        assert (row.n_replaced, row.replaced) == (
            len(VALUES[pii_type]),
            [(pii_type, value) for value in by_type[pii_type]],
        )
    return by_type


@pytest.mark.parametrize("radices", [[7], [10, 10], [3, 11, 2, 5]])
def test_each_key_produces_a_distinct_invertible_permutation(spark, radices):
    domain = list(map(list, product(*map(range, radices))))
    seen_permutations = []
    df = spark.createDataFrame(zip(domain), "plain array<int>")
    for key in map(lit, (SECRET, "another")):
        permuted_df = df.withColumn("hidden", permute(col("plain"), lit(radices), key))
        inverse_col = permute(col("hidden"), lit(radices), key, inverse=True)
        _, permuted, restored = map(
            list, zip(*collect_tuples(permuted_df.withColumn("restored", inverse_col)))
        )
        assert (
            sorted(permuted) == restored == domain and permuted not in seen_permutations
        )
        seen_permutations.append(permuted)


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for pii_type, values in VALUES.items():
        assert not set(values) & set(pseudonyms[pii_type])
        assert pii_type == "date" or list(map(shape, values)) == list(
            map(shape, pseudonyms[pii_type])
        )
    assert all(map(passes_luhn, pseudonyms["card"])) and not any(
        map(passes_luhn, pseudonyms["account_number"])
    )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip_address"]))


def test_preserves_iban_checksum_validity(pseudonyms):
    def is_valid(value):
        return (
            int(
                "".join(
                    str(int(char, 36)) for char in value[4:] + value[:4] if char != " "
                )
            )
            % 97
            == 1
        )

    assert (
        [*map(is_valid, pseudonyms["iban"])]
        == [*map(is_valid, VALUES["iban"])]
        == [True, True, True, False]
    )
    assert pseudonyms["iban"][0].replace(" ", "") == pseudonyms["iban"][1]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%d-%m-%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    assert pseudonyms["card"][0] == extract_digits(pseudonyms["card"][1])
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )


def test_depseudonymise_requires_the_correct_secret(spark):
    rows = [
        (1, ", ".join(value for values in VALUES.values() for value in values)),
        (2, "1900-01-01 2099-12-31T10:00"),
    ]
    pseudonymised_df = make_documents_df(
        spark,
        collect_tuples(
            pseudonymise(make_documents_df(spark, rows), SECRET).select(
                "doc_id", "text"
            )
        ),
    )
    assert_same_rows(
        depseudonymise(pseudonymised_df, SECRET).select("doc_id", "text"), rows
    )
    assert not set(
        collect_tuples(
            depseudonymise(pseudonymised_df, "another").select("doc_id", "text")
        )
    ) & set(rows)


def test_edge_case_rows_non_pii_and_excluded_types_are_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        (1, " and ".join(NON_PII_VALUES)),
        (2, "7" * 50_000 + "a.@" * 50_000),
        (3, "4111111111111112"),
    ]
    pii_types = set(VALUES) - {"account_number"}
    result_df = pseudonymise(
        with_conflicting_columns(make_documents_df(spark, rows)), SECRET, pii_types
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_replaced", "replaced"),
        [(*row, 0, []) for row in rows],
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert pseudonymise(make_documents_df(spark, []), SECRET).isEmpty()
    for secret, pii_types in [("", ["card"]), (SECRET, []), (SECRET, ["shoe_size"])]:
        with pytest.raises(ValueError):
            pseudonymise(make_documents_df(spark, []), secret, pii_types)


def test_full_table_round_trips_without_python_udfs(
    spark, medium_data, configure, dataframes_only
):
    configure({queries.PSEUDONYM_SECRET_CONF: SECRET})
    pseudonymised_df = queries.pseudonymised_documents(spark, medium_data)
    original_df = DOCUMENTS.read(spark, medium_data).select("doc_id", "text")
    text_before, text_after = (
        "\n".join(row.text for row in df.collect())
        for df in (original_df, pseudonymised_df)
    )
    pii_values = re.findall(
        r"\S+@[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}", text_before
    )
    assert len(pii_values) > 20 and not any(value in text_after for value in pii_values)
    assert_same_rows(
        depseudonymise(pseudonymised_df, SECRET).select("doc_id", "text"), original_df
    )
    assert not any(
        node in get_physical_plan(pseudonymised_df)
        for node in ("Python", "Arrow", "Pandas")
    )
