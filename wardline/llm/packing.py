"""Pack documents into training sequences with an island-model genetic algorithm, splitting only oversized documents.

Chunks are hash-partitioned into shards of bounded size, so each shard has the corpus's length distribution. Each
shard is solved by a ring of islands that evolve in separate tasks and migrate their best packing after every epoch.
The search uses only lengths; token ids stay in a staged table. Each shard's least-filled sequence is then repacked
together with those of the other shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardline.llm.arrays import run_start_mask
from wardline.llm.documents import (
    with_passthrough_columns,
    valid_utf8_text,
    with_results,
)
from wardline.llm.genetic import Island
from wardline.llm.tokenizer import Vocabulary, make_text_encoder
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint, checkpoint_to_parquet
from wardline.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ISLANDS_SCHEMA = "shard long, island long, is_migrant boolean, items binary, lengths binary, packings binary"
_PLACEMENTS_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_leftover boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Per-shard settings for the genetic search. Runtime scales linearly with each size or count."""

    shard_pieces: int = 16_384
    islands: int = 4
    population: int = 4
    epochs: int = 3
    births: int = 24
    """Number of offspring per island per epoch."""
    seed: int = 42


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Run ``chunk_documents`` and ``pack_chunks``, returning each chunk with its token ids and placement."""
    return pack_chunks(
        chunk_documents(docs, vocabulary, eos_id, capacity), capacity, config
    )


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` (32-bit
    little-endian). A null or empty text yields only ``eos_id``. Rows are processed independently: duplicate rows yield
    duplicate chunks, and null ids stay null. Other columns are ignored, and empty input gives an empty result.
    """
    encode = make_text_encoder(docs.sparkSession, vocabulary, _ID_BYTES)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encode(batches):
            yield _build_chunk_batch(
                batch["doc_id"],
                [encoded_doc + eos_bytes for encoded_doc in token_ids.to_pylist()],
                capacity,
            )

    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        chunk_batches, _CHUNKS_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` so that every sequence is filled contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. No shard uses more sequences than best-fit decreasing would.
    Duplicate rows and chunks of equal length are placed separately. The two new columns overwrite existing columns
    with the same names.
    """
    length, item_id = col("length"), col("item")
    staged = checkpoint_to_parquet(
        with_passthrough_columns(
            chunks, length.cast("long"), monotonically_increasing_id().alias("item")
        )
    )
    is_invalid = length.isNull() | ~length.between(1, capacity)
    num_invalid, num_partial = staged.agg(
        count_if(is_invalid), count_if(length < capacity)
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {capacity}"
        )
    placements = _assign_placements(
        staged.filter(length < capacity), num_partial, capacity, config
    )
    if num_partial > config.shard_pieces:
        leftovers = placements.filter("is_leftover")
        placements = placements.filter(~col("is_leftover")).unionByName(
            _assign_placements(leftovers, leftovers.count(), capacity, config)
        )
    packed_chunks = lookup_join(
        staged, placements.select("item", "sequence_id", "offset"), ["item"]
    )
    return with_results(
        packed_chunks,
        sequence_id=coalesce("sequence_id", item_id),
        offset=coalesce("offset", lit(0)),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    columns = {
        "token_ids": token_ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumns(columns)
        .drop("parts")
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded_docs: list[bytes], capacity: int
) -> pa.RecordBatch:
    chunk_bytes = capacity * _ID_BYTES
    index_pairs = [
        (row, i)
        for row, token_ids in enumerate(encoded_docs)
        for i in range(math.ceil(len(token_ids) / chunk_bytes))
    ]
    token_ids = [
        encoded_docs[row][i * chunk_bytes : (i + 1) * chunk_bytes]
        for row, i in index_pairs
    ]
    row_indices, chunk_indices = np.array(index_pairs).T.copy()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": [len(chunk) // _ID_BYTES for chunk in token_ids],
            "token_ids": pa.array(token_ids, pa.binary()),
        }
    )


def _assign_placements(
    items: DataFrame, num_items: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Assign each item a sequence and offset. A sequence takes its first item's id, so shards need no coordination."""
    num_shards = max(1, math.ceil(num_items / config.shard_pieces))
    num_partitions = min(
        2 * num_shards * config.islands, get_shuffle_partitions(items.sparkSession)
    )
    islands = items.select(
        pmod(xxhash64("item", lit(num_items)), num_shards).alias("shard"),
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        "item",
        "length",
    )

    def evolve_islands(df: DataFrame, epoch: int) -> DataFrame:
        grouped = df.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        return grouped.applyInArrow(
            lambda table: _run_epoch(table, epoch, capacity, config), _ISLANDS_SCHEMA
        )

    for epoch in range(config.epochs):
        islands = evolve_islands(islands, epoch)
    migrants_by_shard = islands.filter("is_migrant").groupBy("shard")
    return checkpoint(
        migrants_by_shard.applyInArrow(
            lambda table: _get_best_placements(table, capacity), _PLACEMENTS_SCHEMA
        )
    )


def _run_epoch(
    table: pa.Table, epoch: int, capacity: int, config: SearchConfig
) -> pa.Table:
    """Evolve one island for an epoch. Return its population and a copy of its best packing for the next island."""
    shard_id = table["shard"][0].as_py()
    island_id = table["island"][0].as_py()
    rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
    if epoch:
        items, lengths, population = _deserialize_population(table)
        island = Island(lengths, capacity, rng)
    else:
        items, lengths = (
            column.to_numpy()
            for column in table.sort_by("item").select(["item", "length"])
        )
        island = Island(lengths, capacity, rng)
        population = island.founders(config.population)
    packings = np.array(
        island.evolve(population, config.population, config.births), np.int32
    )
    return pa.table(
        {
            "shard": [shard_id] * 2,
            "island": [island_id, (island_id + 1) % config.islands],
            "is_migrant": [False, True],
            "items": [items.tobytes()] * 2,
            "lengths": [lengths.tobytes()] * 2,
            "packings": [packings.tobytes(), packings[0].tobytes()],
        }
    )


def _deserialize_population(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's items, lengths and packings. Packings are sorted so their order is independent of the shuffle."""
    items, lengths = (
        np.frombuffer(table[name][0].as_py(), np.int64) for name in ("items", "lengths")
    )
    packings = np.frombuffer(b"".join(sorted(table["packings"].to_pylist())), np.int32)
    return items, lengths, list(packings.astype(np.int64).reshape(-1, len(items)))


def _get_best_placements(table: pa.Table, capacity: int) -> pa.Table:
    items, lengths, packings = _deserialize_population(table)
    island = Island(lengths, capacity, np.random.default_rng(0))
    best_packing = min(packings, key=island.cost)
    order = np.argsort(best_packing, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = best_packing[order]
    bin_starts = np.flatnonzero(run_start_mask(bins))[bins]
    offsets = np.cumsum(lengths) - lengths
    placements = {
        "sequence_id": items[bin_starts],
        "offset": offsets - offsets[bin_starts],
    }
    return pa.table(
        {
            "item": items,
            "length": lengths,
            **placements,
            "is_leftover": bins == island.loads(best_packing).argmin(),
        }
    )
