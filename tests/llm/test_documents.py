"""Tests for the helpers shared by the text operators."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from wardline.llm.documents import limit_text_batches


def test_limits_arrow_batch_size_for_long_texts(spark):
    limit_text_batches(spark)
    texts_df = spark.range(0, 1000, 1, 1).select(
        repeat(lit("word "), 4000).alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes_df.collect()) < 4 << 20
