"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each document's replica count is drawn from
a Poisson distribution with that mean, so the same rule downsamples large sources and upsamples small ones. Random
values are derived from hashes, so the result is deterministic across clusters and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    md5,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from wardline.functions.binding import let
from wardline.llm.documents import with_passthrough_columns, with_results
from wardline.operators.joins import lookup_join
from wardline.operators.staging import measure_materialised, checkpoint_to_parquet
from wardline.session import get_shuffle_partitions

TEMPERATURE = 2.0
SEED = 42

_UNIFORM_HEX_DIGITS = 13
_REPLICAS_PER_BATCH = 256
_TAIL_STDDEVS = 9


def temperature_weights(temperature: float = TEMPERATURE) -> Column:
    """Return weights that are proportional to source size at temperature 1 and more uniform at higher temperatures."""
    return F.pow("size", 1 / temperature)


def explicit_weights(weights: Mapping[str | None, float]) -> Column:
    """Return the given weight for each listed source and 0 for all others. The key ``None`` matches a null source."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def compute_source_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    ``weight`` is an expression over ``source`` and ``size``, such as ``temperature_weights`` or ``explicit_weights``;
    it is normalised over the sources present. The expected output size is ``epochs`` times the corpus size. A
    document's size is given by ``size`` (its character count by default) and is at least 1.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("Epochs must be finite and not negative")
    document_size = greatest(length("text") if size is None else size, lit(1))
    sources = checkpoint_to_parquet(
        docs.groupBy("source")
        .agg(F.sum(document_size).alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample documents at the rates from ``compute_source_rates`` and return them in random order.

    Adds a zero-based ``replica`` index and a ``shuffle_key`` by which the output is globally sorted. These overwrite
    existing columns with the same names; all other columns are preserved. Null is treated as a separate source, and
    null and empty texts are sampled like any other. Rows are sampled independently, including duplicate rows and rows
    with null or duplicate ids. The result is empty if the input is empty or every source present has zero weight.
    """
    source_key = coalesce(
        concat(lit("="), col("source").cast("string")), lit("")
    ).alias("source_key")
    rates = measure_materialised(
        compute_source_rates(docs, weight, epochs, size)
        .filter(col("rate") > 0)
        .select(source_key, "rate")
    )
    sampling_key = concat_ws(":", lit(seed), col("doc_id").cast("string")).alias("name")
    keyed_docs = _with_unique_sampling_keys(
        with_passthrough_columns(
            docs, source_key, sampling_key, xxhash64("source", "text").alias("content")
        )
    )
    docs_with_rates = lookup_join(keyed_docs, rates, ["source_key"], "inner")
    docs_with_counts = docs_with_rates.withColumn(
        "copies", poisson_quantile(_hash_to_uniform(col("name")), col("rate"))
    )

    num_replicas = col("copies")
    batch_start = col("first")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    batch_starts = when(
        num_replicas > 0, sequence(lit(0), num_replicas - 1, lit(_REPLICAS_PER_BATCH))
    )
    batches = docs_with_counts.withColumn("first", explode(batch_starts))
    if rates.rows.filter(col("rate") > _REPLICAS_PER_BATCH).count():
        # Repartition to avoid skew: otherwise the few tasks that read a tiny source would write all of its replicas.
        batches = batches.repartition(num_partitions, "name", "first")
    replicas = batches.withColumn(
        "replica",
        explode(
            sequence(
                batch_start, least(batch_start + _REPLICAS_PER_BATCH, num_replicas) - 1
            )
        ),
    )
    keyed_replicas = replicas.withColumn(
        "shuffle_key", _hash_to_uniform(concat_ws(":", "name", "replica"))
    )
    # The keys are uniform, so the range boundaries are known without the sampling pass of ``orderBy``.
    shuffled = keyed_replicas.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    result_columns = {column: col(column) for column in ("replica", "shuffle_key")}
    return with_results(shuffled, **result_columns).sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``. The mean must be positive.

    The PMF is summed only over counts near the mean; the remaining tail mass is below double precision.
    For a large mean, the first term is computed with Stirling's series because ``exp(-mean)`` would underflow.
    """
    half_width = _TAIL_STDDEVS * sqrt(mean)
    min_count = when(mean > 200, floor(mean - half_width)).otherwise(0)
    log_factorial = (
        min_count * (log(min_count) - 1)
        + log(2 * math.pi * min_count) / 2
        + try_divide(lit(1 / 12), min_count)
    )
    initial_pmf = exp(min_count * log(mean) - mean - coalesce(log_factorial, lit(0.0)))

    def build_state(quantile: Column, pmf: Column, previous_cdf: Column) -> Column:
        return struct(
            quantile.alias("quantile"), pmf.alias("mass"), previous_cdf.alias("below")
        )

    def invert_cdf(target: Column) -> Column:
        def update_state(acc: Column, count: Column) -> Column:
            cdf = acc["below"] + acc["mass"]
            next_state = build_state(count + 1, acc["mass"] * mean / (count + 1), cdf)
            return when(cdf <= target, next_state).otherwise(acc)

        counts = sequence(min_count, ceil(mean + half_width) + _TAIL_STDDEVS)
        return aggregate(
            counts, build_state(min_count, initial_pmf, lit(0.0)), update_state
        )["quantile"]

    return let(probability, invert_cdf)


def _with_unique_sampling_keys(df: DataFrame) -> DataFrame:
    """Make duplicate ``name`` keys unique by appending the ``content`` hash and a row number among identical rows.

    Rows with the same key would get the same replica count and land in the same partitions. Rows are numbered per
    input partition and offset by the counts of earlier partitions, so no single task has to process a whole key.
    """
    duplicate_keys = measure_materialised(
        checkpoint_to_parquet(
            df.groupBy("name").count().filter(col("count") > 1).select("name")
        )
    )
    if not duplicate_keys.count:
        return df
    group_keys = ["name", "task"]
    key_columns = {
        "name": concat_ws("/", "name", "content"),
        "task": spark_partition_id(),
    }
    duplicates = checkpoint_to_parquet(
        lookup_join(df, duplicate_keys, ["name"], "semi").withColumns(key_columns)
    )
    offset = F.sum("count").over(Window.partitionBy("name").orderBy("task")) - col(
        "count"
    )
    partition_offsets = checkpoint_to_parquet(
        duplicates.groupBy(group_keys)
        .count()
        .select(*group_keys, offset.alias("before"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy(group_keys).orderBy("task")
    )
    duplicates_with_offsets = lookup_join(
        duplicates, measure_materialised(partition_offsets), group_keys
    )
    rekeyed = duplicates_with_offsets.withColumn(
        "name", concat_ws("/", "name", row_number)
    ).drop("task", "before")
    return lookup_join(df, duplicate_keys, ["name"], "anti").unionByName(rekeyed)


def _hash_to_uniform(key: Column) -> Column:
    return conv(substring(md5(key), 1, _UNIFORM_HEX_DIGITS), 16, 10).cast(
        "long"
    ) / float(16**_UNIFORM_HEX_DIGITS)
