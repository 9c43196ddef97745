"""Scratch storage for intermediate data, kept in the shared checkpoint directory so it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from wardline.errors import SettingError
from wardline.sources import paths

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(paths.qualify(spark, configured_dir) + "/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise SettingError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            _delete_on_exit(spark, tempfile.mkdtemp(prefix="wardline-"))
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared checkpoint directory. It is deleted when the application exits."""
    return _delete_on_exit(
        spark, paths.join(get_shared_folder(spark), f"{prefix}_{uuid.uuid4().hex}")
    )


def _delete_on_exit(spark: SparkSession, location: str) -> str:
    file_system, path = paths.resolve(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location
