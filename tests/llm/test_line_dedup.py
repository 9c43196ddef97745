"""Tests for line deduplication against a brute-force edit distance reference."""

import random
from functools import cache

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.line_dedup import drop_repeated_lines, within_edit_distance


@cache
def distance(first, second):
    if not first or not second:
        return len(first + second)
    substitution_cost = distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        distance(first[1:], second) + 1,
        distance(first, second[1:]) + 1,
    )


def reference_dedup(rows, max_edits, min_length):
    def is_duplicate(line, other):
        return line == other or (
            min(len(line), len(other)) >= min_length
            and distance(line, other) <= max_edits
        )

    seen = set()
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line.strip(), other) for other in seen
            ):
                kept_lines.append(line)
            seen.add(line.strip())
        yield doc_id, "\n".join(kept_lines), sum(
            bool(line.strip()) for line in kept_lines
        ), len(lines) - len(kept_lines)


def random_lines(rng, count):
    return ["".join(rng.choices("abé🙂 ", k=rng.randrange(10))) for _ in range(count)]


def test_within_edit_distance_matches_levenshtein_distance():
    lines = random_lines(random.Random(1), 60)
    for max_edits in range(4):
        assert all(
            within_edit_distance(a, b, max_edits) == (distance(a, b) <= max_edits)
            for a in lines
            for b in lines
        )


@pytest.mark.parametrize(
    ("edits", "least", "any_size"),
    [(0, 1, "small"), (1, 3, "large"), (2, 5, "small")],
    indirect=["any_size"],
)
def test_matches_reference_with_many_near_duplicates(spark, edits, least, any_size):
    rng = random.Random(2)
    rows = [
        (doc_id, "\n".join(random_lines(rng, 8)))
        for doc_id in rng.sample(range(-50, 50), 50)
    ]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows), edits, least),
        reference_dedup(rows, edits, least),
    )


def test_verifies_candidate_pairs_and_matches_against_removed_lines(spark):
    prefix = "a line that is long enough "
    rows = [
        (1, prefix + "abc"),
        (2, prefix + "bca"),
        (3, prefix + "abcd"),
        (4, prefix + "abcde"),
        (5, "short\nshirt\nshort"),
    ]
    expected = [
        (*rows[0], 1, 0),
        (*rows[1], 1, 0),
        (3, "", 0, 1),
        (4, "", 0, 1),
        (5, "short\nshirt", 2, 1),
    ]
    assert_same_rows(drop_repeated_lines(make_documents_df(spark, rows)), expected)


def test_removes_many_single_edit_variants_of_one_line(spark, as_if_large):
    line = "a footer that every page misspells"
    variants = [
        f"{line[:i]}{digit}{line[i + 1:]}"
        for i in range(len(line))
        for digit in "0123456789"
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, enumerate([line, *variants]))
    )
    assert_same_rows(
        deduped_df,
        [(0, line, 1, 0), *[(i + 1, "", 0, 1) for i in range(len(variants))]],
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(3), 30_000).replace("\n", " ")
    char_run = "z" * 30_000
    cases = [
        (None, "footer\nnameless", "nameless", 1, 1),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, " \r\n\n", " \r\n\n", 0, 0),
        *[(4, "twice\r\n\r\nfooter\r\n", "twice\r\n\r\nfooter\r\n", 2, 0)] * 2,
        (5, "one\n  footer", "one", 1, 1),
        (5, "footer\nother", "other", 1, 1),
        (6, f"{long_line}\n{char_run}", f"{long_line}\n{char_run}", 2, 0),
        (7, f"{long_line[:70_000]}{long_line[70_001:]}\n{char_run}z\nend", "end", 1, 2),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, [case[:2] for case in cases]))
    )
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "lines_kept", "lines_removed"), expected
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_full_table_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.deduplicated_lines(spark, small_data),
        queries.DEDUPLICATED_LINES_SQL,
        small_data,
    )
