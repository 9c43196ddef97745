"""Tests for SimHash clustering against brute-force reference fingerprints and edges."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, md5, when

from tests.comparing import assert_same_rows, max_partition_fraction, collect_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    find_components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    cluster_by_simhash,
)
from wardline.llm.tables import DOCUMENTS
from wardline.session import BROADCAST_THRESHOLD_BYTES


def reference_fingerprint(text, shingle_size=4):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    return find_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def reference_groups(rows, shingle_size=4, max_distance=4):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    components = reference_components(
        [fingerprint for _, fingerprint in fingerprints], max_distance
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_near_duplicates(count):
    rng = random.Random(2)
    originals = [generate_text(rng, 300).split(" ") for _ in range(5)]
    for doc_id in range(count):
        words = list(rng.choice(originals))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = generate_text(rng, 1).upper()
        yield doc_id, " ".join(words)


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize(("size", "distance", "block_rows"), [(4, 4, 512), (2, 3, 3)])
def test_clusters_match_reference_for_typical_and_edge_case_rows(
    spark, size, distance, block_rows
):
    rows = [
        *generate_near_duplicates(120),
        *make_edge_case_rows(),
        (950, "One\x0btwo"),
        (951, "one  TWO\n"),
        (952, "É"),
        (953, "é"),
    ]
    clusters_df = cluster_by_simhash(
        with_conflicting_columns(make_documents_df(spark, rows)),
        size,
        distance,
        block_rows,
    )
    expected = reference_groups(rows, size, distance)
    assert_same_rows(
        clusters_df,
        [
            (doc_id, fingerprint - (fingerprint >> 63 << 64), canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark, as_if_large):
    fingerprints = [
        2**62 ^ 1 << a ^ 1 << b for a, b in combinations(range(45), 2)
    ] + [2**62 ^ 0x3F, 2**62 ^ 0x7F << 50]
    edges = collect_tuples(
        find_near_duplicate_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"),
            4,
            block_rows=64,
        )
    )
    assert find_components(fingerprints, edges) == reference_components(fingerprints)
    assert len(edges) < len(fingerprints) ** 2 / 20


def test_keeps_exactly_one_row_per_cluster(spark, any_size):
    rows = [*generate_near_duplicates(40), *make_edge_case_rows()]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [*{(canonical_id,) for _, _, canonical_id in reference_groups(rows)}, (906,)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_heavy_duplication_does_not_skew_partitions(spark, as_if_large):
    doc_id = col("id").alias("doc_id")
    text = when(doc_id % 10 > 0, "one and the same text").otherwise(
        md5(doc_id.cast("string"))
    )
    clusters_df = cluster_by_simhash(
        spark.range(0, 2000, 1, 16).select(doc_id, text.alias("text"))
    )
    assert_same_rows(
        clusters_df.drop("fingerprint"), [(i, 1 if i % 10 else i) for i in range(2000)]
    )
    assert max_partition_fraction(clusters_df) < 0.75


def test_empty_input_returns_empty_result(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_full_table_matches_reference(spark, medium_data):
    expected = reference_groups(
        collect_tuples(DOCUMENTS.read(spark, medium_data).select("doc_id", "text"))
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]
    assert_same_rows(queries.simhash_duplicates(spark, medium_data), expected_hex)


def test_drops_duplicates_with_bloom_filter_above_broadcast_threshold(
    spark, as_if_large, configure
):
    configure({BROADCAST_THRESHOLD_BYTES: "320"})
    originals = [
        (doc_id, generate_text(random.Random(doc_id), 60)) for doc_id in range(60)
    ]
    duplicates = [(doc_id + 100, text) for doc_id, text in originals[:20]]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, [*originals, *duplicates, *originals[10:30]])
        )
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), originals)
    assert_conflicting_columns_preserved(deduped_df)
