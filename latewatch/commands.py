"""Entry points for the production jobs, parameterized by source and target.

A topic is a directory or ``kafka://host:port/name``. A streaming job runs until it is stopped,
unless ``once`` is set, in which case it processes the available data and exits. A database is
specified by its JDBC ``url`` and, optionally, ``driver``, ``user`` and ``password``.
"""

from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from latewatch import schemas
from latewatch.detectors.grouped import GROUP_THRESHOLD
from latewatch.detectors.rolling import DEFAULT_RULE
from latewatch.detectors.rule import RollingRule
from latewatch.jobs import archiving, backfill, exports, lookups, publishing
from latewatch.jobs.compaction import TieredEvents
from latewatch.operators.context import Context
from latewatch.sinks.database import Database, DatabaseTable, DetectorSink
from latewatch.sinks.topics import open_topic
from latewatch.sources.csv_files import read_exports
from latewatch.sources.files import read_weather_responses
from latewatch.sources.history import FILE_ORDER, parse_exports, filter_valid_records
from latewatch.sources.ordered import OrderedFileSource
from latewatch.sources.stored import (
    read_lookup,
    read_parquet,
    read_scored,
    stream_scored,
)
from latewatch.streaming import live_reports, system
from latewatch.streaming.base import REFRESH_INTERVAL, Source, StreamingJob
from latewatch.streaming.database_dashboard import DatabaseDashboard
from latewatch.streaming.intake import (
    ContextEnrichment,
    HistoryIngest,
    MessageDeduplicator,
)
from latewatch.streaming.low_latency import LiveScoring, QuarantineJob
from latewatch.streaming.scoring import AnomalyAlerts, BatchScoring, RollingScoring
from latewatch.workspace import spooled

_LIVE_REPORTS = {
    "summaries": live_reports.LiveSummaries,
    "recent": live_reports.LiveRecentAnomalies,
    "status": live_reports.StationStatus,
    "surges": live_reports.RouteSurges,
    "episodes": live_reports.AnomalyEpisodes,
}


def build_weather(spark: SparkSession, *, source: str, target: str) -> None:
    """Build the hourly weather lookup table from saved weather archive JSON responses."""
    lookups.build_weather_lookup(read_weather_responses(spark, source), target)


def load_csv(spark: SparkSession, *, source: str, target: str) -> None:
    """Load one CSV export of any size into a table of typed events, preserving record order."""
    archiving.load_export(spark, source, target)


def replay_history(
    spark: SparkSession, *, source: str, topic: str, limit: int = 0, partitions: int = 1
) -> None:
    """Publish CSV exports, from files or a .parquet table of files, up to an optional limit."""
    if source.rstrip("/").endswith(".parquet"):
        records = parse_exports(read_parquet(spark, source, schemas.HISTORY_FILES))
    else:
        records = read_exports(spark, source)
    if limit:
        limited_records = (
            filter_valid_records(records).orderBy(*FILE_ORDER).limit(limit)
        )
        publishing.publish_history(
            limited_records, open_topic(spark, topic, partitions)
        )
    else:
        publishing.replay_history(records, open_topic(spark, topic, partitions))


def publish_events(
    spark: SparkSession,
    *,
    source: str,
    topic: str,
    weather: str = "",
    calendar: str = "",
    partitions: int = 1,
) -> None:
    """Publish a table of delay events, enriched with weather and calendar labels."""
    events = read_parquet(spark, source, schemas.DELAY_EVENTS)
    context = _context(spark, weather, calendar)
    publishing.enrich_and_publish(events, context, open_topic(spark, topic, partitions))


def publish_and_score(
    spark: SparkSession,
    *,
    source: str,
    topic: str,
    target: str,
    weather: str = "",
    calendar: str = "",
    partitions: int = 4,
) -> None:
    """Score delay events into TARGET/scored via a file-based topic, and check for data loss."""
    events = read_parquet(spark, source, schemas.DELAY_EVENTS)
    system.publish_and_score(
        events, _context(spark, weather, calendar), topic, target, partitions
    )


def ingest_history(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Stream a table of CSV exports into TARGET/events, and record each file in TARGET/ledger."""
    file_source = OrderedFileSource(spark, source, schemas.HISTORY_FILES, "file_id")
    _run_streaming_job(HistoryIngest(spark, target), file_source, interval, once)


def complete_context(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    weather: str = "",
    calendar: str = "",
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Append a topic's events to TARGET/events, filling in missing weather and calendar fields."""
    job = ContextEnrichment(spark, target, _context(spark, weather, calendar))
    _run_streaming_job(job, open_topic(spark, topic).subscribe(), interval, once)


def drop_resends(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Deduplicate a topic's messages into the file-based topic TARGET/messages."""
    _run_streaming_job(
        MessageDeduplicator(spark, target),
        open_topic(spark, topic).subscribe(),
        interval,
        once,
    )


def score_feed(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    threshold: float = DEFAULT_RULE.threshold,
    window: int = DEFAULT_RULE.window,
    min_samples: int = DEFAULT_RULE.min_samples,
    url: str = "",
    table: str = "scored_events",
    driver: str = "",
    user: str = "",
    password: str = "",
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Score a topic with the rolling detector into TARGET/scored and, optionally, a database."""
    input_topic, sink = open_topic(spark, topic), None
    if url:
        database = Database.configured(spark, url, driver, user, password)
        sink = DetectorSink(
            spark, database, table, RollingScoring.detector, input_topic.address
        )
    job = RollingScoring(
        spark, target, RollingRule(threshold, window, min_samples), sink
    )
    _run_streaming_job(job, input_topic.subscribe(), interval, once)


def score_feed_by_batch(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    threshold: float = GROUP_THRESHOLD,
    url: str = "",
    table: str = "scored_events",
    driver: str = "",
    user: str = "",
    password: str = "",
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Score a topic with the batch detector into TARGET/scored and, optionally, a database."""
    input_topic, sink = open_topic(spark, topic), None
    if url:
        database = Database.configured(spark, url, driver, user, password)
        sink = DetectorSink(
            spark, database, table, BatchScoring.detector, input_topic.address
        )
    _run_streaming_job(
        BatchScoring(spark, target, threshold, sink),
        input_topic.subscribe(),
        interval,
        once,
    )


def score_live(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    threshold: float = DEFAULT_RULE.threshold,
    url: str = "",
    table: str = "scored_events",
    driver: str = "",
    user: str = "",
    password: str = "",
    once: bool = False,
) -> None:
    """Run a low-latency variant of score-feed, for topics without a large backlog."""
    input_topic, sink = open_topic(spark, topic), None
    if url:
        database = Database.configured(spark, url, driver, user, password)
        sink = DetectorSink(
            spark, database, table, RollingScoring.detector, input_topic.address
        )
    job_intervals = {
        LiveScoring(spark, target, RollingRule(threshold), sink): "0 seconds",
        QuarantineJob(spark, f"{target}/rejects"): "1 minute",
    }
    queries = [
        job.start(input_topic.subscribe(), None if once else interval)
        for job, interval in job_intervals.items()
    ]
    while not all([query.awaitTermination(1) for query in queries]):
        continue


def score_new_events(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    threshold: float = DEFAULT_RULE.threshold,
) -> None:
    """Score the delay events added to a table since the last run into TARGET/scored."""
    job = backfill.ScheduledScoring(spark, target, RollingRule(threshold))
    job.run(read_parquet(spark, source, schemas.DELAY_EVENTS))


def raise_alerts(
    spark: SparkSession,
    *,
    source: str,
    stations: str,
    target: str,
    threshold: float = DEFAULT_RULE.threshold,
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Stream a table of delay events and append an alert to TARGET/alerts for each anomaly."""
    stations_df = read_parquet(spark, stations, schemas.STATIONS)
    job = AnomalyAlerts(spark, target, stations_df, RollingRule(threshold))
    _run_streaming_job(
        job, OrderedFileSource(spark, source, schemas.DELAY_EVENTS), interval, once
    )


def archive_events(
    spark: SparkSession, *, live: str, archive: str, cutoff: date
) -> None:
    """Move rows dated before CUTOFF from a scored table to an archive partitioned by day."""
    TieredEvents(spark, live, archive).archive_before(cutoff)


def refresh_dashboard(
    spark: SparkSession,
    *,
    source: str,
    stations: str,
    target: str,
    table: str = "scored_events",
    driver: str = "",
    user: str = "",
    password: str = "",
) -> None:
    """Rebuild the six dashboard reports from scored Parquet files or a table at a JDBC URL."""
    stations_df = read_parquet(spark, stations, schemas.STATIONS)
    if source.startswith("jdbc:"):
        database = Database.configured(spark, source, driver, user, password)
        with spooled(DatabaseTable(spark, database, table).read()) as snapshot:
            exports.refresh_dashboard(snapshot, stations_df, target)
    else:
        exports.refresh_dashboard(read_scored(spark, source), stations_df, target)


def follow_database(
    spark: SparkSession,
    *,
    url: str,
    stations: str,
    target: str,
    table: str = "scored_events",
    driver: str = "",
    user: str = "",
    password: str = "",
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Refresh the six dashboard reports in TARGET/reports as a database table changes."""
    events = DatabaseTable(
        spark, Database.configured(spark, url, driver, user, password), table
    )
    stations_df = read_parquet(spark, stations, schemas.STATIONS)
    dashboard = DatabaseDashboard(spark, events, stations_df, target)
    if once:
        dashboard.refresh()
    else:
        dashboard.start(interval).awaitTermination()


def follow_hotspots(
    spark: SparkSession,
    *,
    source: str,
    stations: str,
    target: str,
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Update the hotspot report in TARGET/report as rows are added to a scored table."""
    job = live_reports.LiveHotspots(
        spark, target, read_parquet(spark, stations, schemas.STATIONS)
    )
    _run_streaming_job(job, stream_scored(spark, source), interval, once)


def follow_report(
    spark: SparkSession,
    *,
    report: Literal["summaries", "recent", "status", "surges", "episodes"],
    source: str,
    target: str,
    interval: str = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Update the selected live report in TARGET/report as rows are added to a scored table."""
    _run_streaming_job(
        _LIVE_REPORTS[report](spark, target),
        stream_scored(spark, source),
        interval,
        once,
    )


def _context(spark: SparkSession, weather: str, calendar: str) -> Context:
    return Context(
        read_lookup(spark, weather, schemas.WEATHER_LOOKUP),
        read_lookup(spark, calendar, schemas.CALENDAR_DAYS),
    )


def _run_streaming_job(
    job: StreamingJob, source: Source, interval: str, once: bool
) -> None:
    job.start(source, None if once else interval).awaitTermination()


COMMANDS = (
    build_weather,
    load_csv,
    replay_history,
    publish_events,
    publish_and_score,
    ingest_history,
    complete_context,
    drop_resends,
    score_feed,
    score_feed_by_batch,
    score_live,
    score_new_events,
    raise_alerts,
    archive_events,
    refresh_dashboard,
    follow_database,
    follow_hotspots,
    follow_report,
)
