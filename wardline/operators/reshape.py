"""Helpers for projecting columns and reshaping DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, inline, lit, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but place them last and block predicate pushdown on them.

    Use this for expensive expressions that are filtered on later. Catalyst pushes a filter through a projection by
    inlining the expression at every reference. It cannot do so through a generator, so each is evaluated once per row.
    """
    passthrough_cols = [exact_name(name) for name in df.columns if name not in columns]
    computed_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, inline(array(computed_struct)))


def stack_cases(
    label_col: str, cases: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per case: its key in ``label_col``, then its named values."""
    structs = [
        struct(
            lit(key).alias(label_col),
            *[column.alias(name) for name, column in values.items()]
        )
        for key, values in cases.items()
    ]
    return inline(array(*structs))


def fill_missing_labels(
    report_df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per given label, with nulls for missing ones. The report must have at most one row per label."""
    labels_df = report_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return labels_df.join(broadcast(report_df), label_col, "left")


def exact_name(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
