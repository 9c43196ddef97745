"""Tests for source mixing by Poisson resampling: quantiles, target shares and row order."""

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_source_rates,
    explicit_weights,
    temperature_weights,
)


def make_corpus_df(spark):
    source = expr(
        "CASE WHEN id = 0 THEN 'tiny' WHEN id < 1000 THEN NULL WHEN id < 1100 THEN '' ELSE 'web' END"
    )
    return spark.range(10_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_poisson_quantile_for_small_and_large_means(spark):
    expected = []
    for mean in (1e-6, 0.3, 1.0, 7.5, 199.0, 201.0, 5000.0):
        cdf = list(
            accumulate(
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
                for k in range(6000)
            )
        )
        expected += [
            (draw, mean, bisect_right(cdf, draw))
            for draw in (1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999)
        ]
    df = spark.createDataFrame(expected, "draw double, mean double, count long")
    assert_same_rows(
        df.withColumn("count", poisson_quantile(col("draw"), col("mean"))), expected
    )


def test_sampling_rates_produce_target_shares(spark):
    rates_df = compute_source_rates(
        make_corpus_df(spark),
        explicit_weights({"web": 3, None: 1, "absent": 9}),
        epochs=2,
    )
    expected = [
        ("web", 35_600, 0.75, 60_000 / 35_600),
        (None, 3996, 0.25, 20_000 / 3996),
    ]
    assert_same_rows(rates_df, [*expected, ("tiny", 4, 0.0, 0.0), ("", 400, 0.0, 0.0)])


def test_output_matches_target_shares_and_is_uniformly_shuffled(spark, any_size):
    weights = {"web": 0.5, None: 0.3, "tiny": 0.2}
    mixed_df = mix_sources(make_corpus_df(spark), explicit_weights(weights))
    rows = mixed_df.collect()
    for sample in (rows, rows[:4000]):
        shares = {
            source: count / len(sample)
            for source, count in Counter(row.source for row in sample).items()
        }
        assert shares == pytest.approx(weights, abs=0.025)
    assert len(rows) == pytest.approx(10_000, rel=0.03)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    replicas = sorted(row.replica for row in rows if row.source == "tiny")
    assert replicas == list(range(len(replicas)))
    assert max_partition_fraction(mixed_df) < 0.3


def test_output_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned = (
        collect_tuples(mix_sources(df, temperature_weights()))
        for df in (make_corpus_df(spark), make_corpus_df(spark).repartition(5))
    )
    assert (
        baseline
        == repartitioned
        != collect_tuples(
            mix_sources(make_corpus_df(spark), temperature_weights(), seed=7)
        )
    )


@pytest.mark.parametrize(
    ("hot_id", "any_size"), [(7, "small"), (None, "large")], indirect=["any_size"]
)
def test_rows_sharing_a_hot_key_are_sampled_independently(
    spark, hot_id, any_size, dataframes_only
):
    skewed_df = make_corpus_df(spark).withColumn(
        "doc_id", when(col("doc_id") % 3 == 1, hot_id).otherwise(col("doc_id"))
    )
    mixed_df = mix_sources(skewed_df, temperature_weights(1))
    rows = collect_tuples(mixed_df)
    assert sum(doc_id == hot_id for doc_id, *_ in rows) == pytest.approx(3333, rel=0.06)
    assert len({shuffle_key for *_, shuffle_key in rows}) == len(rows)
    assert max_partition_fraction(mixed_df) < 0.3
    assert rows == collect_tuples(
        mix_sources(skewed_df.repartition(5), temperature_weights(1))
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumns(
        {"source": lit("web"), "Replica": lit(-1)}
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df), temperature_weights(), epochs=12, size=lit(1)
    )
    assert_same_rows(
        mixed_df.where("replica = 0").select("doc_id", "text"), make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(mixed_df.drop("text"))


def test_empty_input_unmatched_sources_and_negative_weights(spark):
    assert mix_sources(make_corpus_df(spark).limit(0), temperature_weights()).isEmpty()
    assert mix_sources(make_corpus_df(spark), explicit_weights({"absent": 1})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        explicit_weights({"web": -1})


def test_full_table_matches_reference_sql_without_python_udfs(
    spark, medium_data, dataframes_only
):
    mixed_df = queries.mixed_sources(spark, medium_data)
    assert_matches_sql(mixed_df, queries.MIXED_SOURCES_SQL, medium_data)
    assert not any(
        node in get_physical_plan(mixed_df) for node in ("Python", "Arrow", "Pandas")
    )
