"""Archive valid input as typed events and quarantine rejected rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from latewatch.sinks.parquet import VersionedTable
from latewatch.sources.csv_files import read_exports
from latewatch.sources.history import filter_valid_records
from latewatch.sources.messages import decode_messages, valid_messages
from latewatch.workspace import spooled

logger = logging.getLogger(__name__)


def archive_feed(messages: DataFrame, target: str) -> DataFrame:
    """Write valid messages as typed events for replay and querying; return the written rows."""
    events = valid_messages(decode_messages(messages)).drop("received_at_ms")
    return VersionedTable(messages.sparkSession, target).replace(events)


def load_export(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the valid records of a single CSV file of any size as typed events and return them."""
    with spooled(read_exports(spark, path)) as records:
        headers = records.filter("record_no = 0").select("detail").take(2)
        if len(headers) != 1:
            raise ValueError(f"{path} is not one file.")
        if headers[0].detail:
            raise ValueError(f"{path} has no column {headers[0].detail!r}.")
        return VersionedTable(spark, target).replace(
            filter_valid_records(records).drop("file_id")
        )


def quarantine(rejected: DataFrame, target: str) -> DataFrame:
    """Write rejected rows, log the row count per ``reason``, and return the written rows."""
    written = VersionedTable(rejected.sparkSession, target).replace(rejected)
    counts = dict(sorted(written.groupBy("reason").count().collect()))
    logger.info("Quarantined in %s: %s", target, counts or "nothing")
    return written
