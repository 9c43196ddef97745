"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, however late its duplicates arrive. The state store holds only the keys.

    Unlike in batch mode, streaming ``dropDuplicates`` has no map-side combine, so a producer stuck in a retry
    loop would overload one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([key])
