"""Move old rows from the scored table into a compacted archive partitioned by day."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.filesystem import FileSystem
from latewatch.functions.clock import day
from latewatch.sinks.parquet import PartitionedTable, null_safe_anti_join
from latewatch.sinks.topics import TOPIC_PLACE
from latewatch.sources.stored import SCORED_ROWS

logger = logging.getLogger(__name__)

# Stored events are keyed by id, and rows from the streaming jobs by sequence number.
_KEY_COLUMNS = ("id", "seq")
_ROW_SCHEMA = StructType([*SCORED_ROWS, *TOPIC_PLACE])

# Name prefix of the partitions holding rows that remain in the live table after a run.
_REMAINDER_PREFIX = "rest-"


class CompactionResult(NamedTuple):
    """Number of rows moved, and active file counts across both tables before and after a run."""

    rows_moved: int
    files_before: int
    files_after: int


class TieredEvents:
    """A live table and its archive. A scoring job may keep appending to the live table.

    Cleanup of obsolete files is left to the deployment's retention policy.
    """

    def __init__(self, spark: SparkSession, live_path: str, archive_path: str):
        self.live = PartitionedTable(spark, live_path, _ROW_SCHEMA)
        self.archive = PartitionedTable(spark, archive_path, _ROW_SCHEMA)
        fs = FileSystem(spark, live_path)
        has_unknown_partitions = any(
            not name.startswith(("batch=", _REMAINDER_PREFIX))
            for name in self.live.parts()
        )
        if (
            has_unknown_partitions
            or fs.is_file(live_path)
            or fs.glob(f"{live_path}/*.parquet")
        ):
            raise ValueError(
                f"{live_path} is not a table that grows by batch=N folders."
            )

    def archive_before(self, cutoff: date) -> CompactionResult:
        """Move rows dated before ``cutoff`` to the archive. Rows with a null timestamp stay live.

        Only the affected archive and live partitions are rewritten. Rows are removed from the live
        table only after they are verified in the archive, so a rerun completes an interrupted run.
        """
        files_before = self._files()
        is_expired = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
        partitions = self.live.parts_with(is_expired)
        df, rows_moved = self.live.read(partitions), 0
        if partitions:
            expired = df.filter(is_expired)
            rows_moved, days = expired.agg(
                F.count("*"), F.collect_set(day("ts").cast("string"))
            ).first()
            self._add(self._unarchived(expired, days))
            if not self._unarchived(expired, days).isEmpty():
                raise RuntimeError(
                    f"{self.archive.path} lacks rows that were just written to it."
                )
            retained = df.filter(F.col("ts").isNull() | ~is_expired)
            self.live.replace(
                partitions,
                retained,
                F.lit(f"{_REMAINDER_PREFIX}{self.live.version() + 1}"),
            )
        result = CompactionResult(rows_moved, files_before, self._files())
        logger.info("Moved %d rows to the archive; %d files became %d", *result)
        return result

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``tier`` column identifying each row's source."""
        live = self.live.read().withColumn("tier", F.lit("live"))
        return live.union(self.archive.read().withColumn("tier", F.lit("archive")))

    def _unarchived(self, df: DataFrame, days: list[str]) -> DataFrame:
        return null_safe_anti_join(df, self.archive.read(days), _KEY_COLUMNS)

    def _add(self, df: DataFrame) -> None:
        if days := df.agg(F.collect_set(day("ts").cast("string"))).first()[0]:
            self.archive.replace(days, df.union(self.archive.read(days)), day("ts"))

    def _files(self) -> int:
        return sum(
            len(table.read().inputFiles()) for table in (self.live, self.archive)
        )
