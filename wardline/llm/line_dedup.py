"""Fuzzy line deduplication by edit distance, using a self-join on deletion neighbourhoods.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each, so all deletion
variants are hashed and joined, and the candidate pairs are verified (Bocek, Hunt and Stiller, "Fast similarity search
in large dictionaries"). A line has about ``length ** k`` variants, so two lossless pruning steps run first. Exact
duplicates are reduced to their first occurrence. Then lines that share no segment with another line are skipped:
``k`` edits leave one of ``k + 1`` segments intact, so such lines cannot have a near duplicate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardline.functions.binding import let
from wardline.llm.arrays import (
    SpanHashes,
    to_code_points,
    iter_decoded_texts,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    iter_complete_groups,
)
from wardline.llm.documents import (
    IDENTITY_COLUMNS,
    identity_keys,
    with_passthrough_columns,
    with_results,
)
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint
from wardline.session import get_shuffle_partitions

MAX_EDITS = 1
MIN_NEAR_LENGTH = 20

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "line"]
_TRIM_CHARS = " \t\r\f\v"
_UNUSED = -1
_BATCH_ROWS = 1 << 18


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_length: int = MIN_NEAR_LENGTH
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the counts ``lines_kept`` and ``lines_removed``.

    A line is removed if any earlier line, retained or not, equals it or is within ``max_edits`` character insertions,
    deletions or substitutions. Lines shorter than ``min_near_length`` must match exactly. Lines are ordered by
    document id, then by line number. Text is split on line feeds, and lines are compared after trimming ASCII
    whitespace. Blank lines are always retained and are not counted.

    No rows are dropped, and null and empty texts are unchanged. Null ids sort last, and a hash breaks ties between
    texts with the same id. Rows with the same id and text count as one document and get the same result. The counts
    overwrite existing columns with the same names; all other columns are preserved.
    """
    if not 0 <= max_edits < min_near_length:
        raise ValueError(
            "The edit bound must be from 0 to below the least length of a near match"
        )
    texts = docs.select(*identity_keys(), "text")
    unique_lines = _first_occurrences(texts, max_edits)
    candidates = _with_content(
        _find_candidate_lines(unique_lines.filter(col("length") >= min_near_length)),
        texts,
    )
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits)
    line_status = unique_lines.select(*_POSITION_COLUMNS).unionByName(
        near_duplicates.toDF(*IDENTITY_COLUMNS, "lost"), allowMissingColumns=True
    )
    retained_lines = line_status.groupBy(*IDENTITY_COLUMNS).agg(
        array_except(collect_list("line"), collect_list("lost")).alias("kept")
    )
    return _rebuild_texts(
        lookup_join(
            with_passthrough_columns(docs, *identity_keys(), "text"),
            retained_lines,
            IDENTITY_COLUMNS,
        )
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Runs in time linear in the line length."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within_edit_distance(
            left[prefix_length + i :], right[prefix_length + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first position, ``length`` and ``segments`` of each distinct line, without shuffling any text."""
    lines = texts.select(
        *IDENTITY_COLUMNS,
        posexplode(transform(split("text", "\n"), _trim_line)).alias("line", "content"),
    )
    non_blank_lines = lines.filter(col("content") != "").withColumn(
        "length", F.length("content")
    )
    segments = array(*_segment_keys(col("content"), col("length"), max_edits))
    # Treat lines as exact duplicates if the full-line hash and all segment hashes match.
    grouped = non_blank_lines.groupBy(
        xxhash64("content"), "length", segments.alias("segments")
    )
    return checkpoint(
        grouped.agg(F.min(struct(*_POSITION_COLUMNS)).alias("first")).select(
            "first.*", "length", "segments"
        )
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Iterator[Column]:
    """Yield hashes of the line's segments and of every substring that could be a segment of a shorter near duplicate.

    Some segment ``i`` stays intact with at most ``i`` edits before it and ``max_edits - i`` after it, which bounds its
    shift relative to either end (Li, Deng, Wang and Feng, "Pass-Join").
    """
    for length_diff in range(max_edits + 1):
        target_length = length - length_diff
        boundaries = [
            floor(target_length.cast("long") * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for i, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            for shift in range(
                max(-i, length_diff - max_edits + i),
                min(i, length_diff + max_edits - i) + 1,
            ):
                yield xxhash64(
                    target_length,
                    lit(i),
                    substring(line, start + shift + 1, end - start),
                )


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that share a segment with another line."""
    line_segments = lines.select(
        *_POSITION_COLUMNS, explode(array_distinct("segments")).alias("segment")
    )
    shared_segments = (
        line_segments.groupBy("segment")
        .count()
        .filter(col("count") > 1)
        .select("segment")
    )
    candidates = lookup_join(line_segments, shared_segments, ["segment"], "semi")
    return candidates.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set("line").alias("numbers")
    )


def _with_content(line_numbers: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``content`` of the given lines and add a ``rank`` that increases with position across partitions."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct(i.alias("line"), _trim_line(lines[i]).alias("content")),
        )

    candidate_docs = lookup_join(texts, line_numbers, IDENTITY_COLUMNS, "inner")
    lines = checkpoint(
        candidate_docs.select(
            *IDENTITY_COLUMNS, inline(let(split("text", "\n"), select_lines))
        ).distinct()
    )
    partitioned = lines.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), *_POSITION_COLUMNS
    )
    return checkpoint(
        partitioned.sortWithinPartitions(_POSITION_COLUMNS).withColumn(
            "rank", monotonically_increasing_id()
        )
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct lines that are within ``max_edits`` of an earlier line."""
    gaps = [f"gap_{i}" for i in range(max_edits)]
    schema = ", ".join(f"{name} long" for name in ("variant", "rank", *gaps))
    candidates = checkpoint(
        lines.select("rank", "content")
        .mapInArrow(partial(_emit_variants, gaps=gaps), schema)
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(partial(_join_variants, gaps=gaps), "rank long, earlier long")
        .distinct()
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                within_edit_distance(*pair, max_edits)
                for pair in zip(iter_decoded_texts(left), iter_decoded_texts(right))
            ],
            pa.bool_(),
        )

    earlier_lines = lines.select("rank", "content").toDF("earlier", "earlier_content")
    # The join key can be skewed: a single line may be the earlier side of most pairs.
    earlier_lookup = earlier_lines.join(
        candidates.select("earlier").distinct(), "earlier", "semi"
    )
    pairs = lookup_join(candidates, earlier_lookup, ["earlier"], "inner").join(
        lines, "rank"
    )
    return (
        pairs.filter(is_near_duplicate("content", "earlier_content"))
        .select(*_POSITION_COLUMNS)
        .distinct()
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], gaps: list[str]
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(np.concatenate(buffer, axis=1)), ["variant", "rank", *gaps]
        )

    buffer, num_rows = [], 0
    for batch in batches:
        for rank, line in zip(
            batch["rank"].to_pylist(), iter_decoded_texts(batch["content"])
        ):
            for variants in _generate_deletion_variants(line, rank, len(gaps)):
                buffer.append(variants)
                num_rows += variants.shape[1]
                if num_rows >= _BATCH_ROWS:
                    yield build_batch()
                    buffer, num_rows = [], 0
    if buffer:
        yield build_batch()


def _generate_deletion_variants(
    line: str, rank: int, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield blocks with one column per deletion variant: its hash, the line's rank and its gaps.

    Each gap encodes a deletion's position in the variant and its index among adjacent deletions.
    """
    hashes = SpanHashes(to_code_points(line))
    for deletions in _iter_deletion_positions(len(line), max_edits):
        num_deletions, num_variants = deletions.shape
        starts = np.vstack([np.zeros(num_variants, int), deletions + 1])
        ends = np.vstack([deletions, np.full(num_variants, len(line))])
        block = np.full((2 + max_edits, num_variants), _UNUSED, np.int64)
        block[0] = (
            hashes.of(starts, ends, moved_by=np.arange(num_deletions + 1)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        block[1] = rank
        gap_positions = deletions - np.arange(num_deletions)[:, None]
        for i, position in enumerate(gap_positions):
            block[2 + i] = position * max_edits + (gap_positions[:i] == position).sum(
                axis=0
            )
        yield block


def _iter_deletion_positions(length: int, max_deletions: int) -> Iterator[np.ndarray]:
    """Yield all sorted combinations of up to ``max_deletions`` positions as columns, one block per shared prefix."""
    yield np.empty((0, 1), int)
    for prefix_length in range(max_deletions):
        for prefix in combinations(range(length - 1), prefix_length):
            last_positions = np.arange(prefix[-1] + 1 if prefix else 0, length)
            yield np.vstack(
                [
                    *(np.full(len(last_positions), position) for position in prefix),
                    last_positions,
                ]
            )


def _join_variants(
    batches: Iterator[pa.RecordBatch], gaps: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pair lines with earlier lines that share a variant, avoiding an all-pairs comparison.

    Lines with the same gaps are within the edit bound of one another, so each is paired with the earliest, which
    represents the group. Each differing gap costs an edit, so groups can only match if one has an unused edit.
    Lines are distinct here, so the rows per variant are bounded by its length and the alphabet, not the corpus size.
    """
    for table, variants in iter_complete_groups(batches, ["variant"]):
        rows = np.stack(
            [variants, *[table[name].to_numpy() for name in (*gaps, "rank")]]
        )
        rows = rows[:, np.bincount(variants)[variants] > 1]
        rows = rows[:, np.lexsort(rows[::-1])]
        is_earliest = run_start_mask(*rows[:-1])
        representatives = rows[:, is_earliest]
        yield _build_pairs_batch(
            rows[-1], representatives[-1][np.cumsum(is_earliest) - 1]
        )
        variants = representatives[0]
        group_gaps = representatives[1:-1]
        ranks = representatives[-1]
        probe_indices = np.flatnonzero((group_gaps == _UNUSED).any(axis=0))
        starts = np.searchsorted(variants, variants[probe_indices])
        sizes = np.bincount(variants)[variants[probe_indices]]
        for batch_slice in iter_batch_slices(sizes, _BATCH_ROWS):
            left = np.repeat(probe_indices[batch_slice], sizes[batch_slice])
            right = concat_ranges(starts[batch_slice], sizes[batch_slice])
            combined_gaps = np.sort(
                np.vstack([group_gaps[:, left], group_gaps[:, right]]), axis=0
            )
            is_within_bound = np.count_nonzero(
                np.diff(combined_gaps, axis=0), axis=0
            ) <= len(gaps)
            yield _build_pairs_batch(
                ranks[left[is_within_bound]], ranks[right[is_within_bound]]
            )


def _build_pairs_batch(
    left_ranks: np.ndarray, right_ranks: np.ndarray
) -> pa.RecordBatch:
    pairs = np.stack(
        [np.maximum(left_ranks, right_ranks), np.minimum(left_ranks, right_ranks)]
    )[:, left_ranks != right_ranks]
    return pa.record_batch(list(np.unique(pairs, axis=1).copy()), ["rank", "earlier"])


def _rebuild_texts(df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``kept``."""
    retained_indices = coalesce("kept", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(_trim_line(line) == "", i))
        )

        def build_result(indices: Column) -> Column:
            text = array_join(transform(indices, lambda i: lines[i]), "\n")
            return struct(
                text.alias("text"),
                (array_size(lines) - array_size(indices)).alias("removed"),
            )

        return let(sort_array(concat(retained_indices, blank_indices)), build_result)

    return with_results(
        df.withColumn("result", let(split("text", "\n"), rebuild_text)),
        text=col("result.text"),
        lines_kept=size(retained_indices),
        lines_removed=coalesce("result.removed", lit(0)),
    )
