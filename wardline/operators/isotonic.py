"""Exact isotonic regression of a rate on a score, for any number of groups at once.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Bounded runs of
scores are therefore pooled in parallel, and the few remaining blocks are pooled again with those of adjacent runs
until each group is a single run. The rates of a run's blocks are distinct fractions, so n cases produce at most
about n ** (2 / 3) blocks.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from wardline.operators.ordering import running_totals
from wardline.operators.staging import checkpoint_and_measure


def fit_isotonic_rates(
    points_df: DataFrame,
    group_cols: Sequence[str],
    run_length: int = 20_000,
    runs_per_merge: int = 64,
) -> DataFrame:
    """Add ``fitted_rate``, the non-decreasing function of ``score`` that best fits ``positives / cases``.

    ``points_df`` must have one row per group and score.
    """
    numbered_df = running_totals(
        points_df.withColumn("point", lit(1)),
        group_cols,
        ["score"],
        ["point"],
        along=col("score"),
    )
    indexed = checkpoint_and_measure(
        numbered_df.select(*points_df.columns, col("point_before").alias("first"))
    )

    span = run_length
    blocks_df = _pool_adjacent_violators(
        indexed.rows.withColumn("last", col("first")), group_cols, span
    )
    while span < indexed.count:
        span *= runs_per_merge
        blocks_df = _pool_adjacent_violators(blocks_df, group_cols, span)
    return _assign_block_rates(indexed.rows, blocks_df, group_cols, run_length).select(
        *points_df.columns, "fitted_rate"
    )


def _pool_adjacent_violators(
    blocks_df: DataFrame, group_cols: Sequence[str], span: int
) -> DataFrame:
    """Merge adjacent blocks within each run of ``span`` points until their rates are strictly increasing."""
    block_cols = ["first", "last", "cases", "positives"]

    def pool_run(run_pdf: pd.DataFrame) -> pd.DataFrame:
        pooled = []
        for first, last, cases, positives in (
            run_pdf[block_cols].sort_values("first").to_numpy().tolist()
        ):
            while pooled and pooled[-1][3] * cases >= positives * pooled[-1][2]:
                first, _, prev_cases, prev_positives = pooled.pop()
                cases += prev_cases
                positives += prev_positives
            pooled.append((first, last, cases, positives))
        result_pdf = run_pdf.head(len(pooled)).copy()
        result_pdf[block_cols] = pooled
        return result_pdf

    runs_df = blocks_df.select(
        *group_cols, floor(col("first") / span).alias("run"), *block_cols
    )
    return runs_df.groupBy(*group_cols, "run").applyInPandas(pool_run, runs_df.schema)


def _assign_block_rates(
    points_df: DataFrame,
    blocks_df: DataFrame,
    group_cols: Sequence[str],
    run_length: int,
) -> DataFrame:
    """Assign each point its block's rate by forward-filling from a marker row in every run the block overlaps."""
    first_run = floor(col("first") / run_length)
    last_run = floor(col("last") / run_length)
    markers_df = blocks_df.select(
        *group_cols,
        "first",
        explode(sequence(first_run, last_run)).alias("run"),
        (col("positives") / col("cases")).alias("block_rate"),
    )
    run_window = Window.partitionBy(*group_cols, "run").orderBy("first")
    return (
        points_df.withColumn("run", first_run)
        .unionByName(markers_df, allowMissingColumns=True)
        .withColumn("fitted_rate", F.max("block_rate").over(run_window))
        .where(col("block_rate").isNull())
    )
