"""An export gives the same rows however it is split, or is refused. Damaged files are made up for the tests."""

import random

import pytest

from tests import brute_force
from tests.building import HEADER, make_csv_text, make_bronze_row
from tests.comparing import assert_same_rows, max_partition_fraction, get_physical_plan
from wardline.errors import MalformedInputError, MissingColumnsError
from wardline.sources.csv_export import read_export

ROWS = [make_bronze_row(patient_id=f"PT{number}") for number in range(1000)]
LINES = make_csv_text(ROWS).splitlines()


@pytest.fixture(params=[5000, 2**27], ids=["split", "whole"])
def read_files(spark, tmp_path, configure, request):
    def write_and_read(**contents):
        configure({"spark.sql.files.maxPartitionBytes": str(request.param)})
        for name, content in contents.items():
            (tmp_path / f"{name} file.csv").write_bytes(content.encode())
        return read_export(spark, str(tmp_path))

    return write_and_read


def values(rows):
    return [row.values() for row in rows]


def test_preserves_raw_values(read_files):
    rows = [
        make_bronze_row(
            patient_id=" 007 ",
            department_referral='Ear, "Nose"\nand \\Throat',
            **{"Site.Code": "N", "age": "?"},
        )
    ]
    export = read_files(only="\ufeff" + make_csv_text(rows))
    assert export.columns[-2:] == ["Site.Code", "extra_age"]
    assert_same_rows(export, values(rows))


@pytest.mark.parametrize(
    ("first", "then"), [("\n", "\r\n"), ("\r\n", "\n"), ("\n  \n", "\n\t\r\n")]
)
def test_handles_mixed_line_endings_and_blank_lines(read_files, first, then):
    export = read_files(
        only="\n" + first.join(LINES[:500]) + first + then.join(LINES[500:])
    )
    assert_same_rows(export, values(ROWS))
    assert "Exchange" not in get_physical_plan(export)


def test_unclosed_quote_raises_error_with_file_name(read_files):
    malformed_csv = "\n".join([*LINES[:11], '"' + LINES[11], *LINES[12:]])
    with pytest.raises(
        MalformedInputError, match="never closed in .*/damaged file.csv"
    ):
        read_files(
            sound=make_csv_text([make_bronze_row(department_referral="two\nlines")]),
            damaged=malformed_csv,
        )


def test_extra_columns_with_duplicate_names_are_prefixed(read_files):
    export = read_files(
        only=f"{HEADER},merged,Merged,Site,SITE,\n{LINES[1]},a,b,c,d,e\n"
    )
    assert export.columns[-5:] == [
        "extra_merged",
        "extra_extra_Merged",
        "Site",
        "extra_SITE",
        "extra_",
    ]
    assert_same_rows(export, [[*ROWS[0].values(), *"abcde"]])


@pytest.mark.parametrize("note", ['quoted, "twice"', "two\nlines"])
def test_large_file_is_read_in_parallel_alongside_small_files(
    spark, tmp_path, configure, as_if_large, note
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    large_file_rows = [{**row, "department_referral": note} for row in ROWS]
    small_file_rows = [make_bronze_row(patient_race="a\r\n\nb"), *ROWS[:30]]
    (tmp_path / "large.csv").write_text(make_csv_text(large_file_rows))
    for i, row in enumerate(small_file_rows):
        (tmp_path / f"small{i}.csv").write_text(make_csv_text([row]))
    export = read_export(spark, str(tmp_path))
    assert_same_rows(export, values(large_file_rows + small_file_rows))
    assert max_partition_fraction(export) < 0.5


def test_random_quoting_with_records_spanning_multiple_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    rng = random.Random(5)
    tokens = rng.choices(
        ['"', '\n"', '""', ',"', "\n", "\r\n", "\r", " ", "a", "\ufeff"], k=2500
    )
    content = f'{HEADER}\n"{"long" + chr(10) * 300}"\n{"".join(tokens)}\n'
    content += '"' * brute_force.read_csv(content).ends_inside_quotes
    (tmp_path / "export.csv").write_bytes(content.encode())
    records = brute_force.read_csv(content).records
    expected = [
        [value or None for value in (record + [""] * 11)[:11]] for record in records
    ]
    assert_same_rows(read_export(spark, str(tmp_path)), expected)


def test_rejects_files_with_mismatched_headers(read_files):
    reordered = make_csv_text([make_bronze_row()]).replace(
        HEADER, ",".join(reversed(HEADER.split(",")))
    )
    with pytest.raises(MalformedInputError, match="header of .* differs"):
        read_files(first=make_csv_text([make_bronze_row()]), second=reordered)


def test_ignores_empty_files_and_header_quoting(read_files):
    with pytest.raises(MissingColumnsError):
        read_files(empty="")
    export = read_files(
        plain=make_csv_text([make_bronze_row()]),
        quoted=make_csv_text([make_bronze_row()]).replace("Merged", '"Merged"'),
    )
    assert_same_rows(export, values([make_bronze_row()] * 2))


def test_pads_missing_fields_with_nulls_and_rejects_extra_fields(read_files):
    padded_df = read_files(short=f'{HEADER}\nPT1,"{"," * 20}"\n')
    assert_same_rows(padded_df, [("PT1", "," * 20, *[None] * 9)])
    assert padded_df.count() == 1
    with pytest.raises(
        Exception, match="A record dated 04-03-2024 has more fields than the header"
    ):
        read_files(
            long=make_csv_text([make_bronze_row()]).replace("Renal", "Ear, Nose")
        ).collect()
