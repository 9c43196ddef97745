"""Tests for sequence packing: tokenization, chunk placement, and genetic search versus best-fit decreasing."""

import math
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.genetic import Island
from wardline.llm.packing import (
    SearchConfig,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from wardline.llm.tables import DOCUMENTS


def reference_chunks(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(queries.load_packing_vocabulary().path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_sequence_lengths(packed_df, capacity=2048):
    """Assert that sequences fit the capacity with no gaps or overlaps, and return their token counts."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_triplet_lengths(num_bins):
    """Return lengths that exactly fill ``num_bins`` bins of size 100, three per bin. Best fit misses this optimum."""
    pairs = np.random.default_rng(1).integers(26, 37, (num_bins, 2))
    return np.append(pairs, 100 - pairs.sum(axis=1))


def make_chunks_df(spark, lengths):
    return spark.createDataFrame(zip(map(int, lengths)), "length long")


@pytest.mark.parametrize("seed", range(5))
def test_mutation_and_crossover_produce_valid_packings(seed):
    rng = np.random.default_rng(seed)
    island = Island(rng.integers(1, 51, 1 + 30 * seed), 50, rng)
    receiver = np.arange(len(island.lengths))
    donor = island.founders(1)[0]
    for _ in range(100):
        receiver, donor = island.mutate(donor), island.crossover(receiver, donor)
        for packing in (receiver, donor):
            assert (
                packing.min() == 0
                and 0 < island.loads(packing).min() <= island.loads(packing).max() <= 50
            )


def test_crossover_inherits_full_bin_and_repacks_displaced_items():
    island = Island(np.array([6, 4, 3, 5]), 10, np.random.default_rng(1))
    child = island.crossover(
        receiver=np.array([0, 1, 0, 1]), donor=np.array([0, 0, 1, 2])
    )
    assert child[0] == child[1] != child[2] == child[3]


def test_genetic_search_uses_fewer_sequences_than_best_fit_decreasing(spark):
    best_fit_bins = (
        Island(make_triplet_lengths(40), 100, np.random.default_rng(0))
        .founders(1)[0]
        .max()
        + 1
    )
    packed_df = pack_chunks(
        make_chunks_df(spark, make_triplet_lengths(40)), 100, SearchConfig(births=100)
    )
    assert len(validate_sequence_lengths(packed_df, 100)) <= 42 < best_fit_bins


def test_sharded_packing_is_within_one_sequence_of_lower_bound(spark, as_if_large):
    lengths = [*np.random.default_rng(2).integers(1, 40, 3000), *[7] * 1500, 100]
    packed_df = pack_chunks(
        with_conflicting_columns(make_chunks_df(spark, lengths)),
        100,
        SearchConfig(shard_pieces=300, births=4),
    )
    sequence_lengths = validate_sequence_lengths(packed_df, 100)
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= math.ceil(sum(lengths) / 100) + 1
    )
    assert_conflicting_columns_preserved(packed_df)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        queries.load_packing_vocabulary(),
        0,
        512,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert (
            sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        reference_chunks(make_edge_case_rows(), 512),
    )


def test_per_word_encoding_matches_full_text_encoding(spark):
    # Synthetic fuzz input.
    rng = random.Random(1)
    fragments = [
        *"aAsStİΣéeß7²漢🙂\u1100\u1161\u0301 \n\x0b\x1c\x85\u3000",
        *string.punctuation,
    ]
    fragments += ["'ll", "</w>", "<|endoftext|>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(4000)
    ]
    assert_same_rows(
        chunk_documents(
            make_documents_df(spark, rows), queries.load_packing_vocabulary(), 0
        ),
        reference_chunks(rows),
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_documents(
        make_documents_df(spark, []), queries.load_packing_vocabulary(), 0
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(make_chunks_df(spark, [0, 5, 11]), 10)


def test_full_table_packs_into_minimum_number_of_sequences(spark, medium_data):
    packed_df = queries.packed_pieces(spark, medium_data)
    expected = reference_chunks(
        collect_tuples(DOCUMENTS.read(spark, medium_data).select("doc_id", "text"))
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk, zlib.crc32(ids)) for *chunk, ids in expected],
    )
    sequence_lengths = validate_sequence_lengths(packed_df)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 2048)
