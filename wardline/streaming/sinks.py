"""Append and upsert sinks for streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardline.sources import outputs, paths
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.tables import read_or_empty

# State with an entry per input row outgrows the heap, so it is kept in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store (one per stateful operator per partition) preallocates 4 MB of disk when opened.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval such as '10 seconds', the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def branch(self, name: str) -> "Run":
        """Return a copy that checkpoints to the ``name`` subdirectory, as each query needs its own checkpoint."""
        return replace(self, checkpoint=paths.join(self.checkpoint, name))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamJob:
    """A job's active streaming queries and a reader for its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def append_to(
    stream_df: DataFrame, location: str, run: Run, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table with exactly-once semantics."""
    outputs.require_resumable(stream_df.sparkSession, location, run.checkpoint)
    query = run.start(
        stream_df.writeStream.format("parquet")
        .option("path", location)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        [query],
        lambda: read_or_empty(stream_df.sparkSession, location, stream_df.schema),
    )


def upsert_into(
    aggregated_df: DataFrame,
    location: str,
    run: Run,
    keys: Sequence[str],
    partition_expr: Column,
) -> StreamJob:
    """Upsert a streaming aggregation into a ``KeyedTable``. Each micro-batch emits only the rows it updated."""
    table = KeyedTable(
        aggregated_df.sparkSession, location, aggregated_df.schema, keys, partition_expr
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob([run.start(writer)], table.read)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    missing_config = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)
