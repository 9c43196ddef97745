"""Output location checks that prevent Spark from silently deleting or hiding data."""

from pyspark.sql import SparkSession

from wardline.errors import OutputError
from wardline.sources import paths

_NON_MARKER_GLOB = "[!_]*"
_DATA_OR_PARTITION_GLOB = "{part-*,*=*}"

# The streaming file sink logs each micro-batch's files here, and readers of the table ignore all other files.
_STREAM_METADATA_DIR = "_spark_metadata"


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Fail unless the location is empty or holds a table, even a partial one. Overwriting deletes all its contents."""
    if _is_occupied(spark, location) and not paths.exists(
        spark, paths.join(location, _DATA_OR_PARTITION_GLOB)
    ):
        raise OutputError(
            f"{location} holds something other than a table, which replacing it would destroy"
        )


def require_no_overlap(
    spark: SparkSession, output: str, *protected_locations: str
) -> None:
    """Fail if overwriting the output would delete any of the ``protected_locations``."""
    output_prefix = paths.join(paths.qualify(spark, output), "")
    for location in protected_locations:
        if paths.join(paths.qualify(spark, location), "").startswith(output_prefix):
            raise OutputError(f"Replacing {output} would destroy {location}")


def require_appendable(spark: SparkSession, location: str) -> None:
    """Fail if the table belongs to a stream, since no reader would see what a batch job adds to it."""
    if paths.exists(spark, paths.join(location, _STREAM_METADATA_DIR)):
        raise OutputError(
            f"{location} belongs to a stream, and rows that another job adds would stay invisible"
        )


def require_resumable(
    spark: SparkSession, location: str, checkpoint_location: str
) -> None:
    """Fail unless the location is empty or is the sink of a stream that can resume from ``checkpoint_location``.

    The sink's metadata log would hide rows written by another job. A stream that restarts without its checkpoint
    also resets its batch id to 0, so it would skip every batch whose id is already in the log.
    """
    metadata_path = paths.join(location, _STREAM_METADATA_DIR)
    if _is_occupied(spark, location) and not paths.exists(spark, metadata_path):
        raise OutputError(
            f"{location} holds data from another job, which a stream would make invisible"
        )
    if paths.exists(spark, paths.join(metadata_path, "[0-9]*")) and not paths.exists(
        spark, paths.join(checkpoint_location, "offsets", "*")
    ):
        raise OutputError(
            f"{location} was written by a stream whose progress is not at {checkpoint_location}"
        )


def _is_occupied(spark: SparkSession, location: str) -> bool:
    return paths.is_file(spark, location) or paths.exists(
        spark, paths.join(location, _NON_MARKER_GLOB)
    )
