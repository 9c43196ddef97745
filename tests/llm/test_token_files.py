"""Tests for writing flat token files and recovering document boundaries at any block size."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardline.errors import MissingInputError
from wardline.llm.token_files import count_tokens, write_token_files
from wardline.llm.tokenizer import Vocabulary

SEPARATOR = 0x0102


def with_file_basename(counts_df):
    return counts_df.withColumn("file", substring_index("file", "/", -1))


def write_raw_token_file(path, lengths, id_bytes, terminated=True):
    """Write a token file and return the rows expected from ``count_tokens``.

    Consecutive ids 0x0200 and 0x0001 contain the separator's bytes at an unaligned offset.
    """
    ids = [
        token
        for length in lengths
        for token in [*([0x0200, 0x0001] * length)[:length], SEPARATOR]
    ]
    path.write_bytes(
        np.array(ids if terminated else ids[:-1], f"<u{id_bytes}").tobytes()
    )
    is_terminated = [terminated or i < len(lengths) - 1 for i in range(len(lengths))]
    return [
        (path.name, i, sum(lengths[:i]) + i, length, is_terminated[i])
        for i, length in enumerate(lengths)
    ]


@pytest.mark.parametrize(("block_tokens", "id_bytes"), [(1, 2), (7, 4), (10_000, 2)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, block_tokens, id_bytes, any_size
):
    rng = random.Random(1)
    expected = [
        *write_raw_token_file(
            tmp_path / "many.bin",
            [rng.choice([0, 0, 1, 6, 7, 40]) for _ in range(50)],
            id_bytes,
        ),
        *write_raw_token_file(
            tmp_path / "cut off 100%.bin", [3, 30], id_bytes, terminated=False
        ),
        *write_raw_token_file(
            tmp_path / "no_separator.bin", [21], id_bytes, terminated=False
        ),
        *write_raw_token_file(tmp_path / "empty.bin", [], id_bytes),
    ]
    with (tmp_path / "many.bin").open("ab") as token_file:
        token_file.write(b"\x02")
    assert_same_rows(
        with_file_basename(
            count_tokens(spark, str(tmp_path), SEPARATOR, id_bytes, block_tokens)
        ),
        expected,
    )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./files", tmp_path.as_uri()
    )
    expected = write_raw_token_file(tmp_path / "a.bin", [4, 0, 19], 2)
    assert_same_rows(
        with_file_basename(
            count_tokens(spark, "viewfs://tokens/files", SEPARATOR, block_tokens=5)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "separator"), [("word_bpe_49k.json", 49407), ("byte_bpe_50k.json", 50256)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, separator):
    vocabulary = Vocabulary.named(
        name, by_word=name.startswith("word"), special_tokens=False
    )
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in make_edge_case_rows()
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    write_token_files(docs_df, str(tmp_path / "tokens"), vocabulary, separator)
    written_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("tokens/part-*"))
    )
    assert np.frombuffer(written_bytes, "<u2").tolist() == [
        token for ids in expected for token in [*ids, separator]
    ]
    counts_df = count_tokens(
        spark, str(tmp_path / "tokens"), separator, block_tokens=50_000
    ).orderBy("file", "document")
    assert [row.n_tokens for row in counts_df.collect()] == list(map(len, expected))


def test_handles_empty_input_and_raises_on_missing_directory(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "tokens"),
        Vocabulary.named("word_bpe_49k.json"),
        0,
    )
    assert count_tokens(spark, str(tmp_path / "tokens"), 0).isEmpty()
    with pytest.raises(MissingInputError):
        count_tokens(spark, str(tmp_path / "absent"), 0)


@pytest.mark.parametrize(
    ("by_word", "id_bytes", "message"),
    [(True, 2, "heeds white space"), (False, 1, "not fit")],
)
def test_rejects_settings_that_would_corrupt_token_ids(
    spark, tmp_path, by_word, id_bytes, message
):
    vocabulary = Vocabulary.named("byte_bpe_50k.json", by_word=by_word)
    with pytest.raises(ValueError, match=message):
        write_token_files(
            make_documents_df(spark, []),
            str(tmp_path / "tokens"),
            vocabulary,
            0,
            id_bytes,
        )
