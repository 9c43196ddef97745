"""Parallel CSV record reader that applies the same parsing rules regardless of file size.

In most files every line is a record. When a quoted value contains a line break, parsing a line depends on the
preceding lines. Each line, and therefore any sequence of lines, preserves, toggles or sets the quote state (inside
or outside quotes). The state at the start of each file split can thus be derived from a summary of earlier splits.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    replace,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardline.errors import MalformedInputError
from wardline.functions import csv_text
from wardline.operators.staging import checkpoint

_SPLIT_KEYS = ["file", "offset"]
_HEADER_LINES = 100


class CsvFiles(NamedTuple):
    """The raw column names from the files' common header, and one ``record`` per row, including header rows."""

    header: list[str]
    records: DataFrame


def read_records(spark: SparkSession, location: str) -> CsvFiles:
    """Read the file or folder. Records end with LF or CRLF; blank lines and a leading byte-order mark are skipped.

    Mismatched headers or an unclosed quote raise ``MalformedInputError`` eagerly, naming the offending files.
    """
    lines_df = spark.read.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        "value",
    )
    file_summaries_df = checkpoint(_summarise_files(lines_df))
    header_key = struct("first_line", "file")
    min_header, max_header, has_line_breaks = file_summaries_df.agg(
        F.min(header_key), F.max(header_key), some("has_line_breaks")
    ).first()
    if min_header and min_header.first_line != max_header.first_line:
        raise MalformedInputError(
            f"The header of {unquote(min_header.file)} differs from that of {unquote(max_header.file)}"
        )
    raw_records_df = lines_df.select("value")
    if has_line_breaks:
        # The driver already holds the file listing, so collecting is safe. A literal filter prunes files in both scans.
        is_multiline_file = col("file").isin(
            [row.file for row in file_summaries_df.filter("has_line_breaks").collect()]
        )
        raw_records_df = (
            lines_df.filter(~is_multiline_file)
            .select("value")
            .union(_assemble_records(lines_df.filter(is_multiline_file)))
        )
    records_df = raw_records_df.filter(_is_non_blank()).select(
        _strip_carriage_return(col("value")).alias("record")
    )
    return CsvFiles(
        (
            _parse_header(lines_df.filter(col("file") == min_header.file))
            if min_header
            else []
        ),
        records_df,
    )


def _is_non_blank() -> Column:
    return (col("value") > "!") | ~col("value").rlike(r"\A[ \t]*+\r?\z")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _line_ends_inside_quotes(line: Column, starts_inside_quotes: bool) -> Column:
    text = concat(lit('"'), line) if starts_inside_quotes else line
    return when(line.contains('"'), csv_text.ends_inside_quotes(text)).otherwise(
        starts_inside_quotes
    )


def _summarise_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``first_line`` hash, ignoring quotes, and whether any of its lines ends inside quotes."""
    line = col("value")
    # A numeric ordering key lets Spark aggregate the lines without sorting them.
    line_position = col("offset") + monotonically_increasing_id() % 2**33 / 2**33
    return (
        lines_df.filter(_is_non_blank())
        .withColumn("place", line_position)
        .groupBy("file")
        .agg(
            min_by(
                xxhash64(replace(_strip_carriage_return(line), lit('"'))), "place"
            ).alias("first_line"),
            some(_line_ends_inside_quotes(line, False)).alias("has_line_breaks"),
        )
    )


def _parse_header(lines_df: DataFrame) -> list[str]:
    leading_text = "".join(
        f"{line.value}\n"
        for line in lines_df.filter(_is_non_blank()).head(_HEADER_LINES)
    )
    return (
        lines_df.sparkSession.range(1)
        .select(csv_text.fields(csv_text.extract_first_record(lit(leading_text))))
        .first()[0]
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble records by merging lines within each split, then merging fragments that cross split boundaries."""
    ends_open_from_outside, ends_open_from_inside = (
        _line_ends_inside_quotes(col("value"), state) for state in (False, True)
    )
    transition_columns = {
        "number": monotonically_increasing_id(),
        "flips": (ends_open_from_outside & ~ends_open_from_inside).cast("int"),
        "sets": when(
            ends_open_from_outside == ends_open_from_inside,
            ends_open_from_outside.cast("int"),
        ),
    }
    # Checkpoint to fix the split boundaries, which could differ in a second scan of the files.
    checkpointed_df = checkpoint(lines_df.withColumns(transition_columns))
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("number")
    file_window = Window.partitionBy("file").orderBy("offset")

    transitions_df = _accumulate_transitions(
        checkpointed_df.filter("flips = 1 OR sets IS NOT NULL").drop("value"),
        split_window,
    )
    split_summaries_df = transitions_df.groupBy(*_SPLIT_KEYS).agg(
        *[max_by(name, "number").alias(name) for name in ("flips", "sets")]
    )
    splits_df = _accumulate_transitions(
        checkpointed_df.select(*_SPLIT_KEYS)
        .distinct()
        .join(split_summaries_df, _SPLIT_KEYS, "left")
        .fillna(0, "flips"),
        file_window,
    )
    splits_df = checkpoint(_with_quote_states(splits_df, file_window, lit(0)))
    unclosed_quote_row = (
        splits_df.groupBy("file")
        .agg(max_by("after", "offset").alias("after"))
        .filter("after = 1")
        .first()
    )
    if unclosed_quote_row:
        raise MalformedInputError(
            f"A quote is never closed in {unquote(unclosed_quote_row.file)}"
        )

    with_initial_state_df = checkpointed_df.join(
        splits_df.select(*_SPLIT_KEYS, col("before").alias("start")), _SPLIT_KEYS
    )
    fragments_df = _merge_continuations(
        _with_quote_states(
            _accumulate_transitions(with_initial_state_df, split_window),
            split_window,
            col("start"),
        ),
        _SPLIT_KEYS,
        ["number"],
    )
    is_complete_record = (col("before") == 0) & (col("after") == 0)
    cross_split_df = _merge_continuations(
        fragments_df.filter(~is_complete_record), ["file"], ["offset", "number"]
    )
    return (
        fragments_df.filter(is_complete_record)
        .select("value")
        .union(cross_split_df.select("value"))
    )


def _accumulate_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each transition with all earlier ones. A transition optionally ``sets`` the state, then ``flips`` it."""
    preceding_flips = F.sum("flips").over(window) - col("flips")
    rebased_df = transitions_df.withColumns(
        {"sets": col("sets") + preceding_flips, "flips": F.sum("flips").over(window)}
    )
    return rebased_df.withColumn("sets", last("sets", ignorenulls=True).over(window))


def _with_quote_states(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state (1 inside quotes, 0 outside) ``before`` and ``after`` each accumulated transition."""
    with_end_state_df = transitions_df.withColumn(
        "after", (coalesce("sets", initial_state) + col("flips")) % 2
    )
    return with_end_state_df.withColumn(
        "before", coalesce(lag("after").over(window), initial_state)
    )


def _merge_continuations(
    fragments_df: DataFrame, partition_columns: list[str], order_columns: list[str]
) -> DataFrame:
    """Append each fragment that starts inside quotes to the previous one, and index the results in ``number``."""
    record_number = F.sum(1 - col("before")).over(
        Window.partitionBy(*partition_columns).orderBy(*order_columns)
    )
    sorted_fragments = sort_array(
        collect_list(struct(*order_columns, "before", "after", "value"))
    )
    return (
        fragments_df.withColumn("begun", record_number)
        .groupBy(*partition_columns, col("begun").alias("number"))
        .agg(
            array_join(sorted_fragments["value"], "\n").alias("value"),
            sorted_fragments[0]["before"].alias("before"),
            element_at(sorted_fragments, -1)["after"].alias("after"),
        )
    )
