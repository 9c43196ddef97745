"""SparkSession defaults, library configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardline.functions.time_layouts import listed_layouts

BROADCAST_THRESHOLD_BYTES = "spark.wardline.broadcastBytes"
MAX_CACHED_FOREST_ROWS = "spark.wardline.cachedForestRows"
MAX_FILES_PER_BATCH = "spark.wardline.filesPerBatch"
HOT_KEY_THRESHOLD = "spark.wardline.hotKeyRows"
MAX_STORED_VECTOR_ROWS = "spark.wardline.storedVectorRows"
TIMESTAMP_FORMATS = "spark.wardline.timeLayouts"
MAX_VOCABULARY_BYTES = "spark.wardline.vocabularyBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster size and shuffle partition count are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("wardline")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session and its configuration to isolate work that uses an ``Observation``.

    In Spark 4.1, a session that has used one can no longer be serialised to tasks, which newly fitted classifiers need.
    """
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_BYTES, str(64 * 1024 * 1024)))


def get_max_cached_forest_rows(spark: SparkSession) -> int:
    """Return the training row limit for fitting a random forest with Spark ML, which caches kilobytes per row."""
    return int(spark.conf.get(MAX_CACHED_FOREST_ROWS, "300000"))


def get_max_stored_vector_rows(spark: SparkSession) -> int:
    """Return the training row limit for Spark ML regression, which reads each row's stored vector every iteration."""
    return int(spark.conf.get(MAX_STORED_VECTOR_ROWS, "300000"))


def get_max_files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of files per micro-batch, so that a backlog is processed incrementally."""
    return int(spark.conf.get(MAX_FILES_PER_BATCH, "1000"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD, "20000"))


def time_layouts(spark: SparkSession) -> tuple[str, ...]:
    """Return the timestamp formats that sites use, in order of preference."""
    return listed_layouts(spark.conf.get(TIMESTAMP_FORMATS, "dd-MM-yyyy HH:mm"))


def get_max_vocabulary_bytes(spark: SparkSession) -> int:
    """Return the maximum category vocabulary size allowed in training, as it ships to every executor with the model."""
    return int(spark.conf.get(MAX_VOCABULARY_BYTES, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that the cluster is not idle during an action's final stages."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
