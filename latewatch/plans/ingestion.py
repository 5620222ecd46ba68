"""Ingestion queries for lookup tables, CSV history and the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.jobs.archiving import archive_feed, quarantine
from latewatch.jobs.lookups import build_weather_lookup, merge_calendar
from latewatch.jobs.publishing import enrich_and_publish, replay_history
from latewatch.operators.context import Context
from latewatch.plans import shared_sql as sql
from latewatch.sinks.topics import FolderTopic
from latewatch.sources.history import (
    take_first_valid_records,
    parse_exports,
    filter_rejected_records,
)
from latewatch.sources.messages import MESSAGE, decode_messages, rejected_messages
from latewatch.sources.tables import read_table, read_text_table
from latewatch.sources.weather import explode_hourly_weather
from latewatch.workspace import scratch_dir


def weather_hours_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode saved weather responses into hourly rows with measurements and a category."""
    return explode_hourly_weather(read_table(spark, data_dir, "weather_responses"))


WEATHER_HOURS_UNPACK_SQL = f"SELECT * FROM {sql.WEATHER_HOURS}"


def weather_lookup_build(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Write and return a lookup table with one weather category per hour."""
    responses = read_table(spark, data_dir, "weather_responses")
    return build_weather_lookup(responses, target or scratch_dir(spark, "weather"))


WEATHER_LOOKUP_BUILD_SQL = f"SELECT * FROM {sql.WEATHER_LOOKUP}"


def calendar_lookup_merge(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Upsert the pending calendar files into a copy of the calendar, and return the copy."""
    files = read_table(spark, data_dir, "calendar_files")
    calendar = read_table(spark, data_dir, "calendar_days")
    return merge_calendar(files, calendar, target or scratch_dir(spark, "calendar"))


CALENDAR_LOOKUP_MERGE_SQL = """
WITH objects AS MATERIALIZED (
    FROM calendar_files WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
)
SELECT date_key, event, file_id FROM (
    SELECT entry.key AS date_key, entry.value ->> '$' AS event, file_id, entry.id AS place
    FROM objects, json_each(content) AS entry
    UNION ALL
    SELECT date_key, event, NULL, NULL FROM calendar_days
)
QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY file_id DESC NULLS LAST, place DESC) = 1
"""


def history_replay_publish(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Publish the valid CSV records to a folder topic and return the decoded messages."""
    topic = FolderTopic(spark, target or scratch_dir(spark, "topic"))
    replay_history(
        parse_exports(read_text_table(spark, data_dir, "history_files")), topic
    )
    return _decode_published_messages(topic).drop("event")


HISTORY_REPLAY_PUBLISH_SQL = f"""
SELECT file_id, record_no, ts, route, station, delay_min, 'unknown' AS weather, false AS injected
FROM {sql.VALID_RECORDS}
"""


def history_quarantine(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Quarantine invalid CSV records and files, and return them with their rejection reasons."""
    records = parse_exports(read_text_table(spark, data_dir, "history_files"))
    return quarantine(
        filter_rejected_records(records), target or scratch_dir(spark, "quarantine")
    )


HISTORY_QUARANTINE_SQL = f"""
SELECT file_id, record_no, reason, detail FROM {sql.HISTORY_RECORDS} WHERE reason IS NOT NULL
"""


def first_valid_history_events(
    spark: SparkSession, data_dir: str, *, n: int = 5_000
) -> DataFrame:
    """Return the first ``n`` valid CSV history records in file order, for a bounded replay."""
    return take_first_valid_records(
        read_text_table(spark, data_dir, "history_files"), n
    )


FIRST_VALID_HISTORY_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_id, record_no) AS event_no,
    file_id, record_no, ts, route, station, delay_min
FROM {sql.VALID_RECORDS}
QUALIFY event_no <= 5000
"""


def event_enrich_publish(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Enrich and publish the valid delay events, and return the decoded messages."""
    topic = FolderTopic(spark, target or scratch_dir(spark, "topic"))
    events = read_table(spark, data_dir, "delay_events")
    enrich_and_publish(events, Context.load(spark, data_dir), topic)
    return _decode_published_messages(topic)


EVENT_ENRICH_PUBLISH_SQL = f"""
SELECT seq, ts, route, station, delay_min, coalesce(weather, 'unknown') AS weather, event, injected
FROM {sql.VALID_EVENTS} {sql.CONTEXT_JOINS}
"""


def feed_decode_archive(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Write and return the feed's valid messages as typed events."""
    messages = read_text_table(spark, data_dir, "feed_messages")
    return archive_feed(messages, target or scratch_dir(spark, "archive"))


FEED_DECODE_ARCHIVE_SQL = f"""
SELECT seq, ts, route, station, delay_min, weather, event, injected, produced_at_ms, latency_ms
FROM {sql.VALID_MESSAGES}
"""


def feed_quarantine(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Quarantine messages that can't be scored, and return them with their rejection reasons."""
    decoded = decode_messages(read_text_table(spark, data_dir, "feed_messages"))
    return quarantine(
        rejected_messages(decoded), target or scratch_dir(spark, "quarantine")
    )


FEED_QUARANTINE_SQL = f"""
SELECT seq, payload, reason FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def _decode_published_messages(topic: FolderTopic) -> DataFrame:
    messages = topic.last_published().withColumn(
        "message", F.from_json("payload", MESSAGE)
    )
    return messages.select("origin.*", "message.*").drop("produced_at_ms")
