"""Order-insensitive DataFrame assertions with floating-point tolerance, and query plan inspection helpers."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "date32[day]": "date",
    "timestamp[us]": "timestamp_ntz",
}


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        (
            collect_tuples(expected)
            if isinstance(expected, DataFrame)
            else map(tuple, expected)
        ),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``query`` in DuckDB on ``data_dir``."""
    expected = run_sql(query, data_dir)
    assert actual.dtypes == [
        (field.name, _spark_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition_id
        for *_, partition_id in collect_tuples(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).arrow().read_all()


def _spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"array<{_spark_type(arrow_type.value_type)}>"
    return _SPARK_TYPES.get(str(arrow_type), str(arrow_type))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding errors do not misalign actual and expected rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
