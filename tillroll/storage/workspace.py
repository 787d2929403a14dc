"""Shared storage, accessible to all executors, for checkpoints and default output paths."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import StorageError
from tillroll.session import is_local
from tillroll.storage.files import child

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def configured_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint folder, or None if it is not set."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = configured_folder(spark)
    if not folder and not is_local(spark):
        raise StorageError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillroll-"))
    return folder or sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared folder."""
    return child(shared_folder(spark), f"tillroll-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path to ``name`` under ``output_dir`` (default: :func:`new_temp_folder`)."""
    return child(output_dir or new_temp_folder(spark), name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
