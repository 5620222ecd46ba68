"""Stream a directory of Parquet files ordered by a position column.

Spark's file source orders files by modification time, which is unrelated to row order, so it is
only used to discover new files. Their rows are split into bounded position ranges, the boundaries
are saved in a manifest, and each range is read with a pushed-down filter. Processing order is
therefore independent of modification times, file sizes and cluster size.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.filesystem import FileSystem
from latewatch.sources.tables import (
    ensure_min_parallelism,
    rows_per_batch,
    stream_parquet,
)
from latewatch.workspace import spooled

# A file is read once per range it overlaps. Files that would exceed this limit are sorted first.
_MAX_READS_PER_FILE = 2

# Spark packs a scan into slightly more tasks than there are cores, leaving most cores idle during
# the last wave. Splitting a range with many files into up to this many scans shortens that wave.
_MAX_SCANS = 3


class OrderedFileSource:
    """Streams an append-only Parquet table ordered by its unique ``position`` column.

    Files in the same micro-batch may overlap and arrive in any order. A later file that starts at
    or below the high-water mark fails the job rather than changing its results. If a ``lane``
    column is given, such as a topic partition, the high-water mark is tracked per partition, so
    partitions may lag behind one another.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        position: str = "seq",
        lane: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.position = position
        self.lane = lane

    def arrivals(self) -> DataFrame:
        """Stream only the ``_file``, ``_lane`` and ``_position`` metadata of new rows."""
        return self.rows().select("_file", "_lane", "_position")

    def rows(self) -> DataFrame:
        """Stream full rows with metadata, for jobs that can process all available data at once."""
        stream = stream_parquet(self.spark, self.path, self.schema, is_bounded=False)
        return self._located(stream)

    def admit(self, batch_df: DataFrame, batch_id: int, manifest_dir: str) -> None:
        """Validate that micro-batch ``batch_id`` is in order and record its high-water marks."""
        self._manifest(
            _collect_position_ranges(batch_df), batch_id, manifest_dir, cuts=[]
        )

    def ranges(
        self, batch_df: DataFrame, batch_id: int, manifest_dir: str
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield ``(df, step)`` for each position range of the micro-batch, in ascending order.

        Step numbers continue from the previous micro-batch. A retry after a failure yields the
        same ranges with the same step numbers.
        """
        file_stats = _collect_position_ranges(batch_df)
        num_ranges = math.ceil(
            sum(stats.rows for stats in file_stats) / rows_per_batch(self.spark)
        )
        manifest = self._manifest(
            file_stats,
            batch_id,
            manifest_dir,
            _compute_range_boundaries(batch_df, "_position", num_ranges),
        )
        ranges = manifest["ranges"]

        with ExitStack() as stack:
            read_counts = (
                (s.file, sum(_overlaps(s, *bounds) for bounds in ranges))
                for s in file_stats
            )
            files_to_sort = {
                file for file, count in read_counts if count > _MAX_READS_PER_FILE
            }
            if files_to_sort:
                num_tasks = len(ranges) * self.spark.sparkContext.defaultParallelism
                partitioned_df = self._read(files_to_sort).repartitionByRange(
                    num_tasks, self.position
                )
                sorted_df = stack.enter_context(
                    spooled(partitioned_df.sortWithinPartitions(self.position))
                )
                file_stats = [
                    stats for stats in file_stats if stats.file not in files_to_sort
                ]
                file_stats += _collect_position_ranges(self._located(sorted_df))
            for step, (low, high) in enumerate(ranges, manifest["first_step"]):
                overlapping = [
                    stats for stats in file_stats if _overlaps(stats, low, high)
                ]
                df = self._read_in_short_tasks({stats.file for stats in overlapping})
                df = df.filter(F.col(self.position).between(low, high))
                yield ensure_min_parallelism(
                    df, sum(stats.rows for stats in overlapping)
                ), step

    def _manifest(
        self,
        file_stats: Sequence[Row],
        batch_id: int,
        manifest_dir: str,
        cuts: list[int],
    ) -> dict:
        """Load the micro-batch's manifest, or create it from the range boundaries in ``cuts``."""
        fs = FileSystem(self.spark, manifest_dir)
        if fs.exists(f"{manifest_dir}/{batch_id}.json"):
            return fs.read_json(f"{manifest_dir}/{batch_id}.json")

        previous = {"first_step": 0, "ranges": [], "reached": {}}
        if batch_id:
            previous = fs.read_json(f"{manifest_dir}/{batch_id - 1}.json")
        high_water_marks = dict(previous["reached"])
        for stats in file_stats:
            if stats.low <= previous["reached"].get(stats.lane, -math.inf):
                raise RuntimeError(
                    f"{stats.file} is out of order: it starts at {self.position} {stats.low}, "
                    f"but rows up to {previous['reached'][stats.lane]} have been taken already."
                )
            high_water_marks[stats.lane] = max(
                stats.high, high_water_marks.get(stats.lane, stats.high)
            )

        ranges = []
        if file_stats:
            low = min(s.low for s in file_stats)
            high = max(s.high for s in file_stats)
            cuts = [boundary for boundary in cuts if boundary < high]
            ranges = list(
                zip([low, *(boundary + 1 for boundary in cuts)], [*cuts, high])
            )
        first_step = previous["first_step"] + len(previous["ranges"])
        manifest = {
            "first_step": first_step,
            "ranges": ranges,
            "reached": high_water_marks,
        }
        fs.write_json(f"{manifest_dir}/{batch_id}.json", manifest)
        return manifest

    def _read(self, paths: set[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *sorted(paths), recursiveFileLookup=True
        )

    def _read_in_short_tasks(self, paths: set[str]) -> DataFrame:
        num_scans = min(
            max(len(paths) // self.spark.sparkContext.defaultParallelism, 1), _MAX_SCANS
        )
        path_groups = (
            set(sorted(paths)[offset::num_scans]) for offset in range(num_scans)
        )
        return reduce(
            lambda left, right: left.union(right), map(self._read, path_groups)
        )

    def _located(self, df: DataFrame) -> DataFrame:
        partition_key = F.concat_ws("", self.lane or F.lit(""))
        metadata_cols = {
            "_file": F.col("_metadata.file_path"),
            "_position": F.col(self.position),
        }
        return df.withColumns({**metadata_cols, "_lane": partition_key})


def split_into_ordered_batches(
    df: DataFrame, position: str, num_batches: int
) -> list[DataFrame]:
    """Split a static DataFrame into similarly sized batches in ascending ``position`` order."""
    filters = (
        F.col(position) <= bound
        for bound in _compute_range_boundaries(df, position, num_batches)
    )
    filter_pairs = itertools.pairwise([F.lit(False), *filters, F.lit(True)])
    return [df.filter(~previous & current) for previous, current in filter_pairs]


def _compute_range_boundaries(
    df: DataFrame, position: str, num_ranges: int
) -> list[int]:
    """Return the inclusive upper bound of every range but the last, using approximate quantiles."""
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    bounds = (
        quantiles
        and df.agg(F.percentile_approx(position, quantiles, 100 * num_ranges)).first()[
            0
        ]
    )
    return sorted(set(bounds or []))


def _collect_position_ranges(df: DataFrame) -> list[Row]:
    """Collect the min and max position and the row count per ``file`` and ``lane``.

    The result takes about as much driver memory as Spark's own file listing.
    """
    file_stats = df.groupBy("_file", F.col("_lane").alias("lane")).agg(
        F.min("_position").alias("low"),
        F.max("_position").alias("high"),
        F.count("*").alias("rows"),
    )
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    return file_stats.withColumn("file", path).drop("_file").collect()


def _overlaps(stats: Row, low: int, high: int) -> bool:
    return stats.low <= high and low <= stats.high
