"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from wardline.errors import MissingInputError


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([folder.rstrip("/"), *segments])


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists. Glob patterns are supported."""
    file_system, path = resolve(spark, location)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def require(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``MissingInputError``, naming the expected input and its location, if the location does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"{description} not found at {location}")


def qualify(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = resolve(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = resolve(spark, location)
    file_system.create(path).close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a marker file."""
    file_system, path = resolve(spark, location)
    if not file_system.rename(path, resolve(spark, new_location)[1]):
        raise OSError(f"Could not rename {location} to {new_location}")


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
