"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import zlib

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.building import write_table
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks, validate_sequence_lengths
from tests.llm.test_simhash import reference_groups
from tests.queries.test_lost_executors import simulate_executor_loss
from wardline.llm.tables import DOCUMENTS, LABELS
from wardline.operators.staging import checkpoint_to_parquet


def run_stages_with_executor_loss(spark, docs_df, data_dir):
    """Yield each stage's output, simulating executor loss between planning and checkpointing it."""
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[:5] == DOCUMENTS.schema.fieldNames()
        stage_df = stage(spark, docs_df, data_dir)
        simulate_executor_loss(spark)
        docs_df = checkpoint_to_parquet(stage_df)
        yield docs_df


@pytest.fixture
def no_documents(tmp_path):
    for table in (DOCUMENTS, LABELS):
        write_table(table.path(str(tmp_path)), [], table.schema)
    return str(tmp_path)


def test_each_stage_applies_its_transformation(spark, medium_data):
    filtered_df, cleaned_df, deduped_df, mixed_df, packed_df = (
        run_stages_with_executor_loss(
            spark, DOCUMENTS.read(spark, medium_data), medium_data
        )
    )
    labels_df = LABELS.read(spark, medium_data)
    assert (
        labels_df.filter("quality = 1").join(filtered_df, "doc_id", "anti").count() <= 2
    )
    assert (
        labels_df.filter("quality = 0").join(filtered_df, "doc_id", "semi").count() <= 2
    )
    lines = [
        line
        for row in cleaned_df.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and cleaned_df.count() < filtered_df.count()
    assert cleaned_df.filter("n_chars <> length(text) OR text = ''").isEmpty()
    groups = reference_groups(collect_tuples(cleaned_df.select("doc_id", "text")))
    assert_same_rows(
        deduped_df.select("doc_id"), {(canonical_id,) for _, _, canonical_id in groups}
    )
    assert mixed_df.subtract(
        deduped_df
    ).isEmpty() and mixed_df.count() == pytest.approx(deduped_df.count(), rel=0.15)
    expected = [
        (*chunk, zlib.crc32(chunk[-1]))
        for chunk in reference_chunks(collect_tuples(mixed_df.select("doc_id", "text")))
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        len(validate_sequence_lengths(packed_df))
        <= sum(validate_sequence_lengths(packed_df)) / 2048 + 2
    )


@pytest.mark.parametrize(
    ("stage", "rows"), [(0, 12), (1, 12), (2, 8), (3, None), (4, None)]
)
def test_each_stage_handles_edge_case_rows(spark, no_documents, stage, rows):
    null_columns = {
        name: lit(None).cast(DOCUMENTS.schema[name].dataType)
        for name in ("lang", "source", "n_chars")
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()).withColumns(null_columns)
    )
    result = corpus_pipeline.STAGES[stage][1](spark, docs_df, no_documents).collect()
    assert len(result) == rows if rows else result


def test_empty_input_returns_empty_result(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).isEmpty()
