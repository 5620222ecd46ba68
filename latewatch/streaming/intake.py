"""Streaming ingestion jobs: deduplication, file loading and context enrichment."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.clock import is_rush_hour
from latewatch.functions.columns import all_not_null
from latewatch.operators.context import Context
from latewatch.schemas import (
    BOOLEAN,
    DOUBLE,
    FEED_MESSAGES,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from latewatch.sinks.parquet import BatchTable
from latewatch.sources.history import (
    HISTORY_EVENTS,
    is_valid_record,
    parse_exports,
    filter_valid_records,
)
from latewatch.sources.ordered import OrderedFileSource
from latewatch.streaming.base import StreamingJob
from latewatch.streaming.scoring import FeedJob
from latewatch.workspace import spooled

LEDGER = make_schema(
    file_id=LONG,
    file_name=STRING,
    status=STRING,
    loaded_records=LONG,
    rejected_records=LONG,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
)
COMPLETED_EVENTS = make_schema(
    seq=LONG,
    ts=TIMESTAMP_NTZ,
    route=STRING,
    station=STRING,
    delay_min=DOUBLE,
    weather=STRING,
    event=STRING,
    is_rush=BOOLEAN,
)


class DeduplicatingJob(StreamingJob):
    """Base class for jobs that deduplicate on ``text``, keeping the lowest ``position``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all copies to
    one task. Instead, the state stores the minimum position per SHA-256 digest (a few dozen bytes
    regardless of text length), and that position is joined back to the batch's rows.
    """

    output_mode = "update"
    has_growing_state = True
    text: str
    position: str

    def transform(self, stream_df: DataFrame) -> DataFrame:
        non_null_df = stream_df.filter(all_not_null(self.text))
        digest = F.unhex(F.sha2(self.text, 256)).alias("_digest")
        min_positions_df = (
            non_null_df.groupBy(digest)
            .agg(F.min(self.position).alias("_first"))
            .drop("_digest")
        )
        return non_null_df.unionByName(min_positions_df, allowMissingColumns=True)

    def in_order(
        self, source: OrderedFileSource
    ) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
        """Process all available files as one batch, since order within a batch doesn't matter."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with spooled(batch_df) as df:
                source.admit(
                    df.filter(all_not_null("_position")), batch_id, self.manifests
                )
                self.process(df, batch_id)

        return self.transform(source.rows()), process_batch

    def first_sightings(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows in the batch that are the first occurrence of their text."""
        min_positions_df = batch_df.select(F.col("_first").alias(self.position))
        return batch_df.drop("_first").join(
            min_positions_df, self.position, "left_semi"
        )


class MessageDeduplicator(DeduplicatingJob):
    """Write the first message for each distinct payload to a folder topic, in sequence order."""

    text = "payload"
    position = "seq"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.messages = BatchTable(spark, f"{self.target}/messages", FEED_MESSAGES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.append(self.first_sightings(batch_df).orderBy("seq"), batch_id)


class HistoryIngest(DeduplicatingJob):
    """Load each distinct CSV export into ``events`` once, and record every file in ``ledger``."""

    text = "content"
    position = "file_id"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = BatchTable(spark, f"{self.target}/events", HISTORY_EVENTS)
        self.ledger = BatchTable(spark, f"{self.target}/ledger", LEDGER)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.select("file_id", "file_name").filter(
            all_not_null("file_id")
        )
        new_files_df = self.first_sightings(batch_df).repartition(
            self.spark.sparkContext.defaultParallelism
        )
        with spooled(parse_exports(new_files_df)) as records_df:
            self.events.append_unless_empty(filter_valid_records(records_df), batch_id)
            self.ledger.append(_build_ledger_entries(files_df, records_df), batch_id)


def _build_ledger_entries(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's load status and statistics. Unparsed files are marked as duplicates."""
    valid_ts = F.when(is_valid_record(), F.col("ts"))
    has_missing_column = F.bool_or(F.col("reason") == "missing_column")
    file_stats_df = records_df.groupBy("file_id").agg(
        F.when(has_missing_column, "missing_column")
        .otherwise("loaded")
        .alias("status"),
        F.count(valid_ts).alias("loaded_records"),
        (F.max("record_no") - F.count(valid_ts)).alias("rejected_records"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
    duplicate_defaults = {
        "status": "repeat",
        "loaded_records": 0,
        "rejected_records": 0,
    }
    return files_df.join(file_stats_df, "file_id", "left").fillna(duplicate_defaults)


class ContextEnrichment(FeedJob):
    """Append valid messages to ``events`` with missing context filled in and a rush-hour flag."""

    def __init__(self, spark: SparkSession, target: str, context: Context):
        super().__init__(spark, target)
        self.events = BatchTable(spark, f"{self.target}/events", COMPLETED_EVENTS)
        self._context = context

    def process_valid(self, events_df: DataFrame, batch_id: int) -> None:
        if not events_df.isEmpty():
            enriched_df = self._context.complete(events_df).withColumn(
                "is_rush", is_rush_hour("ts")
            )
            self.events.append(enriched_df, batch_id)
