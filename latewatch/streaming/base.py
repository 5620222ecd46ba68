"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import closing, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latewatch.filesystem import FileSystem
from latewatch.session import unless_configured
from latewatch.sources.ordered import OrderedFileSource
from latewatch.workspace import cached, spooled

REFRESH_INTERVAL = "3 seconds"

# Either a streaming DataFrame processed in arrival order, or a file source processed in row order.
Source = DataFrame | OrderedFileSource

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class that pairs a streaming transformation with a micro-batch handler.

    Spark commits a batch only after ``process`` returns, and replays it with the same batch ID
    after a failure. Writes are idempotent because the tables skip IDs they have already committed.
    """

    output_mode = "append"

    # Whether to materialize each batch before processing it, to avoid recomputation. Unnecessary
    # when ``transform`` only filters.
    keeps_batch = True

    # Whether the streaming state of ``transform`` is unbounded and needs the RocksDB state store.
    has_growing_state = False

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.manifests = f"{self.target}/checkpoint/ranges"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(
        self, source: Source, interval: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start a query triggered every ``interval``. If None, process available data and stop."""
        if isinstance(source, OrderedFileSource):
            stream_df, batch_handler = self.in_order(source)
        else:
            stream_df = self.transform(source)
            batch_handler = self._run_batch
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self._checkpoint_folder())

        # These settings can't change once checkpointed, so avoid Spark's general-purpose defaults.
        state_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        if self.has_growing_state:
            state_conf |= _ROCKSDB_STATE_STORE_CONF
        with unless_configured(self.spark, state_conf):
            return writer.foreachBatch(batch_handler).start()

    def catch_up(self, source: Source) -> None:
        """Process all available data and block until the query terminates."""
        self.start(source, interval=None).awaitTermination()

    def in_order(
        self, source: OrderedFileSource
    ) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
        """Return the stream and batch handler for ordered files. ``transform`` must be stateless."""

        def process_ranges(arrivals_df: DataFrame, batch_id: int) -> None:
            with closing(
                source.ranges(arrivals_df, batch_id, self.manifests)
            ) as ranges:
                for range_df, range_batch_id in ranges:
                    self._run_batch(self.transform(range_df), range_batch_id, cached)

        return source.arrivals(), process_ranges

    def _checkpoint_folder(self) -> str:
        """Create and return the checkpoint directory, raising if a previous one has been lost.

        A new checkpoint would restart batch IDs at 0, and existing tables would skip those batches.
        """
        fs = FileSystem(self.spark, self.target)
        checkpoint_dir = f"{self.target}/checkpoint"
        marker_path = f"{self.target}/_started"
        if fs.exists(marker_path) and not fs.exists(checkpoint_dir):
            raise RuntimeError(
                f"{self.target} has lost its checkpoint; use a new target"
            )
        fs.make_folder(checkpoint_dir)
        fs.make_folder(marker_path)
        return checkpoint_dir

    def _run_batch(
        self, batch_df: DataFrame, batch_id: int, materialize: Callable = spooled
    ) -> None:
        """Process a batch, materializing it first if ``keeps_batch`` is set.

        Writing to Parquet also evaluates the whole batch, which Spark requires for stateful queries.
        """
        with materialize(batch_df) if self.keeps_batch else nullcontext(batch_df) as df:
            self.process(df, batch_id)
