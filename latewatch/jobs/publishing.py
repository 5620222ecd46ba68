"""Publish delay events to a topic as JSON messages."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.context import Context
from latewatch.sinks.topics import Encoding, Topic
from latewatch.sources.events import is_scorable
from latewatch.sources.history import (
    FILE_ORDER,
    REQUIRED_COLUMNS,
    filter_valid_records,
    without_context,
)
from latewatch.sources.messages import encode_message, now_ms
from latewatch.workspace import spooled

logger = logging.getLogger(__name__)


def enrich_and_publish(events: DataFrame, context: Context, topic: Topic) -> int:
    """Enrich valid events with hourly weather and calendar labels, then publish them."""
    return _publish(events.filter(is_scorable()), ["seq"], context.add_to, topic)


def publish_history(events: DataFrame, topic: Topic) -> int:
    """Publish valid records from CSV exports in file order."""
    return _publish(events, FILE_ORDER, without_context, topic)


def replay_history(parsed: DataFrame, topic: Topic) -> int:
    """Publish the valid parsed CSV records and warn about files missing a required column."""
    with spooled(parsed) as records:
        header_errors = records.filter(F.col("reason") == "missing_column")
        errors_by_column = header_errors.groupBy("detail").agg(
            F.count("*"), F.min("file_id")
        )
        for column, count, file_id in errors_by_column.take(len(REQUIRED_COLUMNS)):
            logger.warning(
                "No column %r in %d file(s), such as file %d", column, count, file_id
            )
        return publish_history(filter_valid_records(records), topic)


def _publish(
    events: DataFrame, order: Sequence[str], enrich_fn: Callable, topic: Topic
) -> int:
    """Publish events and return the count. Tasks timestamp each message at write time."""
    sent_count = topic.publish(
        events, order, Encoding(encode_message(now_ms()), enrich_fn)
    )
    logger.info("Sent %d events", sent_count)
    return sent_count
