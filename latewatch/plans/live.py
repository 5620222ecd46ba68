"""Queries that stream all available stored events into a live report, then return the report."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.plans import dashboard
from latewatch.plans import shared_sql as sql
from latewatch.sources.tables import read_table, stream_table
from latewatch.streaming.base import StreamingJob
from latewatch.streaming.live_reports import (
    AnomalyEpisodes,
    LiveHotspots,
    LiveRecentAnomalies,
    LiveSummaries,
    RouteSurges,
    StationStatus,
)
from latewatch.workspace import scratch_dir


def live_hotspots(spark: SparkSession, data_dir: str, *, target: str = "") -> DataFrame:
    """Update the station hotspot report as scored events arrive."""
    stations = read_table(spark, data_dir, "stations")
    return _follow(
        LiveHotspots(spark, target or scratch_dir(spark, "live"), stations), data_dir
    )


LIVE_HOTSPOTS_SQL = dashboard.STATION_HOTSPOTS_SQL


def live_summary_reports(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Update the hourly, weather, event-day and headline reports as scored events arrive."""
    return _follow(LiveSummaries(spark, target or scratch_dir(spark, "live")), data_dir)


LIVE_SUMMARY_REPORTS_SQL = (
    f"SELECT * FROM ({dashboard.SUMMARY_LINES_SQL}) WHERE events > 0"
)


def live_recent_anomalies(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Track the 15 latest anomalies as scored events arrive."""
    return _follow(
        LiveRecentAnomalies(spark, target or scratch_dir(spark, "live")), data_dir
    )


LIVE_RECENT_ANOMALIES_SQL = dashboard.RECENT_ANOMALIES_SQL


def stream_station_status(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Track each station's latest delay and last anomaly timestamp."""
    return _follow(StationStatus(spark, target or scratch_dir(spark, "live")), data_dir)


STREAM_STATION_STATUS_SQL = """
SELECT station, id, ts, route, delay_min, is_anomaly,
    max(ts) FILTER (is_anomaly) OVER (PARTITION BY station) AS last_anomaly_ts
FROM stored_events WHERE ts IS NOT NULL AND station IS NOT NULL AND isfinite(delay_min)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, id DESC) = 1
"""


def stream_route_surges(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Find one-hour sliding windows per route with >= 3 anomalies and an anomaly rate >= 20%."""
    return _follow(RouteSurges(spark, target or scratch_dir(spark, "live")), data_dir)


STREAM_ROUTE_SURGES_SQL = f"""
SELECT route, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(earlier) AS window_start,
    {sql.EVENT_COUNTS}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM stored_events)
WHERE ts IS NOT NULL AND route IS NOT NULL
GROUP BY route, window_start
HAVING anomalies >= 3 AND 5 * anomalies >= events
"""


def stream_anomaly_episodes(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Sessionize each route's anomalies into episodes, splitting on gaps of over 15 minutes."""
    return _follow(
        AnomalyEpisodes(spark, target or scratch_dir(spark, "live")), data_dir
    )


STREAM_ANOMALY_EPISODES_SQL = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY route ORDER BY ts) > INTERVAL 15 MINUTES AS is_new
    FROM stored_events WHERE is_anomaly AND ts IS NOT NULL AND route IS NOT NULL
)
SELECT route, min(ts) AS started, max(ts) AS ended, count(*) AS anomalies,
    count(DISTINCT station) AS stations, max(delay_min) FILTER (isfinite(delay_min)) AS max_delay
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY route ORDER BY ts) AS episode FROM gaps)
GROUP BY route, episode
"""


def _follow(job: StreamingJob, data_dir: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, data_dir, "stored_events"))
    return job.report.read()
