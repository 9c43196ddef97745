"""Running totals and row numbers over groups of any size.

A window function processes a whole group in one task. Here rows are instead range-partitioned into similarly sized slices.
Windows run within each slice, and groups that span slice boundaries add the aggregates from their earlier slices.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wardline.operators.staging import (
    checkpoint,
    checkpoint_and_measure,
    partition_count,
)
from wardline.session import get_broadcast_threshold_bytes

_SLICE = "_slice"
_MAX_BROADCAST_GROUPS = 8


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    along: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    Each count column in ``sums`` produces ``<name>_before`` and the group's ``<name>_total``. Each column in ``maxima``
    produces ``<name>_before``, its maximum over the preceding rows. The ordering must have no ties, so aggregate first.
    If the sort key is ascending, numeric and non-null, pass it as ``along`` to save a shuffle and a checkpoint.
    """
    checkpointed_df = checkpoint(df)
    slice_aggregates = _window_aggregates(
        Window.partitionBy(_SLICE, *group_cols).orderBy(*order_by), sums, maxima
    )
    num_slices = partition_count(checkpointed_df)
    if num_slices <= 1:
        return (
            checkpointed_df.withColumn(_SLICE, spark_partition_id())
            .withColumns(slice_aggregates)
            .drop(_SLICE)
        )
    sliced_df = (
        _slice_by_range(checkpointed_df, [*group_cols, *order_by], num_slices)
        if along is None
        else _slice_by_quantiles(checkpointed_df, along, num_slices)
    )
    partial_df = sliced_df.repartitionById(num_slices, _SLICE).withColumns(
        slice_aggregates
    )
    return _merge_cross_slice_aggregates(
        partial_df,
        _compute_cross_slice_aggregates(sliced_df, group_cols, sums, maxima),
        group_cols,
        sums,
        maxima,
    ).drop(_SLICE)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number as the first column. The ordering must have no ties."""
    numbered_df = running_totals(df.withColumn("_row", lit(1)), [], order_by, ["_row"])
    return numbered_df.select((col("_row_before") + 1).alias(output_col), *df.columns)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).cast("long").alias("position"), "*"
    )


def _slice_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Tag each row with its range partition ID. The boundaries are sampled, so a checkpoint keeps them stable."""
    return checkpoint(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )


def _slice_by_quantiles(df: DataFrame, sort_key: Column, num_slices: int) -> DataFrame:
    """Bucket rows by approximate quantiles of ``sort_key``. The boundaries are constants, so no checkpoint is needed."""
    keyed_df = df.withColumn("_along", sort_key.cast("double"))
    boundaries = keyed_df.approxQuantile(
        "_along",
        [index / num_slices for index in range(1, num_slices)],
        0.1 / num_slices,
    )
    splits = sorted(
        {-math.inf, math.inf, *(list(filter(math.isfinite, boundaries)) or [0.0])}
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_along", outputCol=_SLICE, handleInvalid="keep"
    ).transform(keyed_df)
    return bucketed_df.withColumn(_SLICE, col(_SLICE).cast("int")).drop("_along")


def _window_aggregates(
    window: Window, sums: Sequence[str], maxima: Sequence[str]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in sums
        },
        **{f"{name}_total": F.sum(name).over(full_window) for name in sums},
        **{f"{name}_before": F.max(name).over(preceding_window) for name in maxima},
    }


def _compute_cross_slice_aggregates(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Compute aggregates across slices for groups that span several, with a broadcast hint if the result is small."""
    per_slice_df = sliced_df.groupBy(_SLICE, *group_cols).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    group_window = Window.partitionBy(*group_cols)
    aggregates = _window_aggregates(group_window.orderBy(_SLICE), sums, maxima)
    multi_slice_df = per_slice_df.withColumns(
        {**aggregates, "_slices": count("*").over(group_window)}
    ).filter(col("_slices") > 1)
    measured = checkpoint_and_measure(
        multi_slice_df.select(_SLICE, *group_cols, *aggregates)
    )
    carry_df = measured.rows.select(struct("*").alias("_carry"))
    has_few_groups = measured.count <= _MAX_BROADCAST_GROUPS * partition_count(
        sliced_df
    )
    return (
        broadcast(carry_df)
        if has_few_groups
        or measured.size_bytes <= get_broadcast_threshold_bytes(sliced_df.sparkSession)
        else carry_df
    )


def _merge_cross_slice_aggregates(
    df: DataFrame,
    carry_df: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    carry = col("_carry")
    merged_aggregates = {}
    for name in sums:
        merged_aggregates[f"{name}_before"] = col(f"{name}_before") + coalesce(
            carry[f"{name}_before"], lit(0)
        )
        merged_aggregates[f"{name}_total"] = coalesce(
            carry[f"{name}_total"], col(f"{name}_total")
        )
    for name in maxima:
        merged_aggregates[f"{name}_before"] = greatest(
            col(f"{name}_before"), carry[f"{name}_before"]
        )
    join_conditions = [col(key).eqNullSafe(carry[key]) for key in (_SLICE, *group_cols)]
    return (
        df.join(carry_df, join_conditions, "left")
        .withColumns(merged_aggregates)
        .drop("_carry")
    )
