"""Parquet sinks with atomic, idempotent writes.

Each table supports a single writer and any number of concurrent readers.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.filesystem import FileSystem
from latewatch.sources.tables import exclude_revision_files, empty_table, stream_parquet

# Number of superseded versions each writer retains, since readers may still be using them.
_RETAINED_OLD_VERSIONS = 10


class VersionedTable:
    """A table stored as versioned full snapshots.

    Overwriting in place would leave readers without data during the write and lose the table if
    the job failed. Instead, each snapshot goes to a new ``version-N-*`` directory, and readers use
    the highest version with a ``_SUCCESS`` marker. A writer only deletes versions it wrote itself;
    versions from earlier runs are left to the deployment's retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, path)
        self._written: list[str] = []

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._current()[0]

    def has_reached(self, version: int) -> bool:
        return self.version() >= version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``.

        If there is no such snapshot, return an empty DataFrame, provided the schema is known.
        """
        _, version_dir = self._current(version)
        if version_dir is None and self.schema is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        if version_dir is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.load(version_dir, "parquet", self.schema)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return the new snapshot.

        Streaming jobs pass the batch ID as ``version`` so that replaying a batch is a no-op.
        """
        self.schema = self.schema or rows.schema
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version > current_version:
            path = f"{self.path}/version-{version:010d}-{uuid.uuid4().hex}"
            writer = rows.select(*self.schema.names).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
            self._written.append(path)
            if len(self._written) > _RETAINED_OLD_VERSIONS + 1:
                self._files.remove_own_folder(self._written.pop(0))
        return self.read()

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, matching on ``keys`` with null-safe equality."""
        self.schema = self.schema or rows.schema
        return self.replace(
            null_safe_anti_join(self.read(), rows, keys).unionByName(rows)
        )

    def _current(self, max_version: int | None = None) -> tuple[int, str | None]:
        for marker in reversed(self._files.glob(f"{self.path}/version-*/_SUCCESS")):
            version_dir = marker.removesuffix("/_SUCCESS")
            version = int(version_dir.rsplit("-", 2)[1])
            if max_version is None or version <= max_version:
                return version, version_dir
        return -1, None


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``other_df`` on ``keys``, treating nulls as equal."""
    other_keys = other_df.select(F.struct(*keys).alias("_taken"))
    return rows.join(other_keys, F.struct(*keys) == F.col("_taken"), "left_anti")


class BatchTable:
    """An append-only table in which each batch is committed atomically and exactly once.

    Each batch is written to a hidden staging directory and renamed to ``batch=N``, so any Parquet
    reader or file stream can consume the table. Like a streaming checkpoint, this requires a file
    system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, path)

    def create_if_absent(self) -> None:
        """Create the table directory so that a stream can start before the first batch exists."""
        if not self._files.exists(self.path):
            self._files.make_folder(self.path)

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self.folder(batch_id))

    def last_number(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        batch_dirs = self._files.glob(f"{self.path}/batch=*")
        return max(
            (int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs), default=-1
        )

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def append(
        self, rows: DataFrame, batch_id: int, rows_per_file: int | None = None
    ) -> None:
        """Write ``rows`` as batch ``batch_id``, unless that batch is already committed."""
        if not self.has(batch_id):
            staging_dir = f"{self.path}/_incoming-{uuid.uuid4().hex}"
            options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
            rows.select(*self.schema.names).write.options(**options).parquet(
                staging_dir
            )
            self._files.rename(staging_dir, self.folder(batch_id))

    def append_unless_empty(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch if non-empty. ``rows`` is evaluated twice, so it should be cheap."""
        if not rows.isEmpty():
            self.append(rows, batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        path = self.path if batch_id is None else self.folder(batch_id)
        if not self._files.exists(path):
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)
        return exclude_revision_files(df) if batch_id is None else df

    def stream(self) -> DataFrame:
        """Read the table as a stream, even if it is still empty."""
        self.create_if_absent()
        return stream_parquet(self.spark, self.path, self.schema)


class PartitionedTable:
    """A table with named partitions, where a write replaces only the affected partitions.

    Each write goes to a new ``revision-N-*`` directory and is committed by a manifest mapping each
    partition to its current directory. As with ``VersionedTable``, readers see the latest committed
    revision and a writer only deletes its own expired revisions. The ``batch=N`` directories of a
    ``BatchTable`` at the same path also count as partitions, so a table can be revised while it is
    still being appended to.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, path)
        self._last_use: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return self._current()[0]

    def has_reached(self, version: int) -> bool:
        return self.version() >= version

    def parts(self) -> dict[str, str]:
        """Map each partition name to its directory, relative to the table root."""
        batches = (
            path.rpartition("/")[2] for path in self._files.glob(f"{self.path}/batch=*")
        )
        partition_dirs = {name: name for name in batches} | self._current()[1]
        return {name: path for name, path in partition_dirs.items() if path}

    def parts_with(self, condition: Column) -> list[str]:
        """Return the names of the partitions with at least one row matching ``condition``."""
        partitions = self.parts()
        if not partitions:
            return []
        parent_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
        matched_dirs = set(
            self.read().filter(condition).agg(F.collect_set(parent_dir)).first()[0]
        )
        return [
            name
            for name, path in partitions.items()
            if path.rpartition("/")[2] in matched_dirs
        ]

    def read(self, partition_names: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partitions = self.parts()
        selected = (
            partitions.keys()
            if partition_names is None
            else partitions.keys() & set(partition_names)
        )
        if not selected:
            return empty_table(self.spark, self.schema)
        paths = (f"{self.path}/{partitions[name]}" for name in selected)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(
        self,
        partition_names: Collection[str],
        rows: DataFrame,
        partition_expr: Column,
        version: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions with ``rows``, partitioned by ``partition_expr``.

        Streaming jobs pass the batch ID as ``version`` so that replaying a batch is a no-op.
        ``rebalance`` minimizes the number of output files at the cost of a shuffle.
        """
        current_version, partitions = self._current()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        revision = f"revision-{version:010d}-{uuid.uuid4().hex}"
        output_df = rows.select(
            *self.schema.names, partition_expr.cast("string").alias("part")
        )
        if rebalance:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.parquet(f"{self.path}/{revision}", partitionBy="part")

        # Batch directories stay on disk, so record their removal with a tombstone.
        for name in partition_names:
            partitions.pop(name, None)
        partitions |= {
            name: None for name in partition_names if name.startswith("batch=")
        }
        for partition_dir in self._files.glob(f"{self.path}/{revision}/part=*"):
            name = partition_dir.rpartition("/part=")[2]
            if name in partitions:
                raise ValueError(
                    f"Rows belong to the part {name}, which is not being replaced."
                )
            partitions[name] = f"{revision}/part={name}"
        self._files.write_json(f"{self.path}/{revision}/_parts.json", partitions)
        self._last_use[revision] = version
        self._clear_away(
            version, {path.split("/")[0] for path in partitions.values() if path}
        )

    def _clear_away(self, version: int, active_revisions: set[str]) -> None:
        for revision, last_used_version in list(self._last_use.items()):
            if revision in active_revisions:
                self._last_use[revision] = version
            elif last_used_version < version - _RETAINED_OLD_VERSIONS:
                self._files.remove_own_folder(f"{self.path}/{revision}")
                del self._last_use[revision]

    def _current(self) -> tuple[int, dict[str, str | None]]:
        manifest_paths = self._files.glob(f"{self.path}/revision-*/_parts.json")
        if not manifest_paths:
            return -1, {}
        return int(manifest_paths[-1].rsplit("-", 2)[1]), self._files.read_json(
            manifest_paths[-1]
        )
