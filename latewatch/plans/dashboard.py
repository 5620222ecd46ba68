"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.jobs.exports import refresh_dashboard
from latewatch.plans import shared_sql as sql
from latewatch.reports.dashboard import (
    RECENT_ANOMALIES,
    TOP_HOTSPOTS,
    Tally,
    latest_anomalies,
    map_markers,
    report_lines,
    worst_stations,
)
from latewatch.sources.tables import read_table
from latewatch.workspace import scratch_dir


def station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapped stations by anomaly count, with anomaly rate, mean delay and coordinates."""
    return _tally(spark, data_dir).hotspots(read_table(spark, data_dir, "stations"))


STATION_HOTSPOTS_SQL = sql.hotspots("stored_events")


def top_hotspots(
    spark: SparkSession, data_dir: str, *, n: int = TOP_HOTSPOTS
) -> DataFrame:
    """Return the top ``n`` mapped stations, ranked by anomaly count."""
    return worst_stations(station_hotspots(spark, data_dir), n)


TOP_HOTSPOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY anomalies DESC, station)::INT AS rank, * EXCLUDE (lat, lon)
FROM ({STATION_HOTSPOTS_SQL}) QUALIFY rank <= 10 ORDER BY rank
"""


def hotspot_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map marker per station, sized by anomaly count and coloured by anomaly rate."""
    return map_markers(station_hotspots(spark, data_dir))


HOTSPOT_MAP_MARKERS_SQL = f"""
SELECT station, lat, lon, events, anomalies, rate,
    8 + 22 * anomalies / greatest(max(anomalies) OVER (), 1) AS radius,
    120 * (1 - rate / greatest(max(rate) OVER (), 1)) AS hue
FROM ({STATION_HOTSPOTS_SQL})
"""


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count and mean delay by hour of day."""
    return _tally(spark, data_dir).hourly_patterns().drop("events")


_HOURS = f"""(
    SELECT hour(ts)::INT AS hour, {sql.EVENT_COUNTS},
        {sql.rounded_mean_sql("delay_min", 1)} AS avg_delay
    FROM stored_events GROUP BY hour
)"""
HOURLY_PATTERNS_SQL = (
    f"SELECT hour, anomalies, avg_delay FROM {_HOURS} ORDER BY hour NULLS LAST"
)


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate for each weather condition."""
    return _tally(spark, data_dir).impact_of("weather")


WEATHER_IMPACT_SQL = f"""
SELECT weather, {sql.EVENT_COUNTS}, {sql.percent_sql("anomalies", "events")} AS anomaly_pct
FROM stored_events GROUP BY weather ORDER BY anomaly_pct DESC, weather NULLS LAST
"""


def event_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate for each type of event day and for regular days."""
    return _tally(spark, data_dir).impact_of("event")


EVENT_DAY_IMPACT_SQL = f"""
SELECT event, {sql.EVENT_COUNTS}, {sql.percent_sql("anomalies", "events")} AS anomaly_pct
FROM (SELECT coalesce(event, 'Regular day') AS event, is_anomaly FROM stored_events)
GROUP BY event ORDER BY anomaly_pct DESC, event
"""


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall event count, anomaly count and mean latency."""
    return _tally(spark, data_dir).overall_stats()


OVERALL_STATS_SQL = f"""
SELECT events AS total, anomalies, avg_latency_ms FROM (
    SELECT {sql.EVENT_COUNTS}, {sql.rounded_mean_sql("latency_ms", 0)} AS avg_latency_ms
    FROM stored_events
)
"""


def recent_anomalies(
    spark: SparkSession, data_dir: str, *, n: int = RECENT_ANOMALIES
) -> DataFrame:
    """Return the latest ``n`` anomalies, ranked by event time."""
    return latest_anomalies(read_table(spark, data_dir, "stored_events"), n)


RECENT_ANOMALIES_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC NULLS FIRST, id DESC)::INT AS rank,
    id, ts, route, station, delay_min,
    round(try_cast(zscore AS DECIMAL(38, 12)), 2)::DOUBLE AS zscore
FROM stored_events WHERE is_anomaly QUALIFY rank <= 15 ORDER BY rank
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Publish all six reports from one snapshot of the scored table and return their rows."""
    events_df = read_table(spark, data_dir, "stored_events")
    stations_df = read_table(spark, data_dir, "stations")
    target = target or scratch_dir(spark, "dashboard")
    return report_lines(refresh_dashboard(events_df, stations_df, target))


SUMMARY_LINES_SQL = f"""
SELECT 'patterns' AS report, hour::VARCHAR AS label, events, anomalies, avg_delay AS measure
FROM {_HOURS}
UNION ALL SELECT 'weather', * FROM ({WEATHER_IMPACT_SQL})
UNION ALL SELECT 'events', * FROM ({EVENT_DAY_IMPACT_SQL})
UNION ALL SELECT 'stats', 'all', * FROM ({OVERALL_STATS_SQL})
"""
DASHBOARD_REFRESH_SQL = f"""
{SUMMARY_LINES_SQL}
UNION ALL SELECT 'hotspots', station, events, anomalies, rate FROM ({STATION_HOTSPOTS_SQL})
UNION ALL SELECT 'recent', id::VARCHAR, 1, 1, zscore FROM ({RECENT_ANOMALIES_SQL})
"""


def _tally(spark: SparkSession, data_dir: str) -> Tally:
    return Tally.of(read_table(spark, data_dir, "stored_events"))
