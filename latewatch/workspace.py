"""Helpers for storing intermediate results in a shared directory that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from latewatch.filesystem import FileSystem
from latewatch.session import unless_configured

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Batches are cached only briefly, and compressing one takes about as long as reading it.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="latewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return temp_dir


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit target."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    path = scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        FileSystem(spark, path).remove_own_folder(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to the shared directory, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint a large, event-level DataFrame to the shared directory as Parquet.

    Parquet is far smaller than the output of ``checkpoint`` and supports column pruning.
    """
    return _round_trip_parquet(
        rows, scratch_dir(rows.sparkSession, "spool"), compression
    )


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame backed by a temporary Parquet checkpoint.

    Unlike ``checkpoint_to_parquet``, this deletes the files on exit so that they don't accumulate
    in long-running jobs.
    """
    with temporary_dir(rows.sparkSession, "spool") as path:
        yield _round_trip_parquet(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded batch and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        with unless_configured(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
            yield rows
    finally:
        rows.unpersist()


def _round_trip_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
