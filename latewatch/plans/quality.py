"""Queries that measure detection accuracy, latency, throughput and lookup coverage."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.detectors.rule import THRESHOLD, RollingRule
from latewatch.jobs.evaluation import evaluate_feed
from latewatch.plans import shared_sql as sql
from latewatch.reports import accuracy, coverage, delivery
from latewatch.sources.events import read_valid_events
from latewatch.sources.messages import decode_messages, valid_messages
from latewatch.sources.tables import read_table, read_text_table
from latewatch.sources.weather import weather_by_hour
from latewatch.workspace import scratch_dir


def detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall of stored predictions against ground truth."""
    return accuracy.compute_precision_recall(
        read_table(spark, data_dir, "stored_events")
    )


DETECTION_ACCURACY_SQL = (
    f"SELECT {sql.CONFUSION_COUNTS}, {sql.PRECISION_RECALL} FROM stored_events"
)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall separately by route, weather and hour."""
    return accuracy.compute_precision_recall_by_segment(
        read_table(spark, data_dir, "stored_events")
    )


ACCURACY_BY_SEGMENT_SQL = f"""
SELECT dimension, segment, {sql.CONFUSION_COUNTS}, count(*) - tp - fp - fn AS tn,
    {sql.PRECISION_RECALL}
FROM (
    SELECT is_anomaly, injected, unnest(['route', 'weather', 'hour']) AS dimension,
        unnest([route, weather, hour(ts)::VARCHAR]) AS segment
    FROM stored_events WHERE is_anomaly IS NOT NULL AND injected IS NOT NULL
)
GROUP BY dimension, segment
"""


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve over stored z-scores, for choosing a paging threshold."""
    return accuracy.compute_precision_recall_curve(
        read_table(spark, data_dir, "stored_events")
    )


SCORE_CUTOFF_CURVE_SQL = f"""
SELECT *, {sql.PRECISION_RECALL} FROM (
    SELECT DISTINCT floor(4 * zscore) / 4 AS cutoff,
        count(*) FILTER (injected) OVER (ORDER BY cutoff DESC) AS tp,
        count(*) FILTER (NOT injected) OVER (ORDER BY cutoff DESC) AS fp,
        count(*) FILTER (injected) OVER () - tp AS fn
    FROM stored_events WHERE isfinite(zscore) AND injected IS NOT NULL
)
"""


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to detection for each burst of ground-truth incidents on a route."""
    return accuracy.compute_time_to_detection(
        read_table(spark, data_dir, "stored_events")
    )


INCIDENT_DETECTION_DELAY_SQL = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY route ORDER BY ts) > INTERVAL 15 MINUTES AS is_new
    FROM stored_events WHERE injected AND ts IS NOT NULL AND route IS NOT NULL
)
SELECT route, min(ts) AS started, max(ts) AS ended, count(*) AS events,
    count(*) FILTER (is_anomaly) AS flagged, min(ts) FILTER (is_anomaly) AS detected_at,
    (epoch_us(detected_at) - epoch_us(started)) / 1e6 AS detection_s
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY route ORDER BY ts) AS burst FROM gaps)
GROUP BY route, burst
"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50 and p95 latency from publishing to scoring."""
    return delivery.compute_exact_latency_percentiles(
        read_table(spark, data_dir, "stored_events")
    )


_PERCENTILES = (
    "quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95"
)
LATENCY_PERCENTILES_SQL = f"""
SELECT count(*) AS measured, {_PERCENTILES} FROM stored_events WHERE isfinite(latency_ms)
"""


def detector_benchmark_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Run the whole feed through the rolling detector; return throughput, latency and accuracy."""
    messages = read_text_table(spark, data_dir, "feed_messages")
    return evaluate_feed(
        messages, target or scratch_dir(spark, "trial"), RollingRule(threshold)
    )


DETECTOR_BENCHMARK_REPORT_SQL = f"""
SELECT count(*) AS events, (max(received_at_ms) - min(produced_at_ms)) / 1000 AS elapsed_s,
    CASE WHEN elapsed_s > 0 THEN events / elapsed_s END AS events_per_s,
    {_PERCENTILES}, {sql.CONFUSION_COUNTS}, {sql.PRECISION_RECALL}
FROM {sql.rolling_scores_sql(sql.VALID_MESSAGES)}
"""


def feed_throughput_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput and the backlog of messages sent but not yet scored."""
    decoded = decode_messages(read_text_table(spark, data_dir, "feed_messages"))
    return delivery.compute_hourly_backlog(valid_messages(decoded))


FEED_THROUGHPUT_BACKLOG_SQL = f"""
SELECT *, received / 3600 AS events_per_s,
    sum(sent - received) OVER (ORDER BY hour_no)::BIGINT AS backlog
FROM (
    SELECT floor(clock / 3600000)::BIGINT AS hour_no,
        count(*) FILTER (is_sent) AS sent, count(*) FILTER (NOT is_sent) AS received
    FROM (
        SELECT unnest([produced_at_ms, received_at_ms]) AS clock, unnest([true, false]) AS is_sent
        FROM {sql.VALID_MESSAGES}
    )
    GROUP BY hour_no
)
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order events for each route."""
    return delivery.compute_lateness_profile(read_valid_events(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT route, count(*) AS events, count(*) FILTER (late_s > 0) AS late_events,
    count(*) FILTER (late_s > 600) AS over_10_min, count(*) FILTER (late_s > 3600) AS over_1_hour,
    count(*) FILTER (late_s > 86400) AS over_1_day, max(late_s) AS max_late_s
FROM (
    SELECT route,
        (epoch_us(max(ts) OVER (PARTITION BY route ORDER BY seq)) - epoch_us(ts)) / 1e6 AS late_s
    FROM {sql.VALID_EVENTS}
)
GROUP BY route
"""


def station_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops missing from ``stations`` or ``route_stops`` and suggest likely station names."""
    tables = ("stored_events", "stations", "route_stops")
    return coverage.find_unmatched_stops(
        *(read_table(spark, data_dir, name) for name in tables)
    )


STATION_REFERENCE_AUDIT_SQL = f"""
SELECT *, CASE WHEN NOT has_coordinates THEN (
    SELECT min(station) FROM stations
    WHERE lower(trim(station, ' ')) = lower(trim(seen.station, ' '))
) END AS suggested_station
FROM (
    SELECT route, station,
        EXISTS (FROM stations WHERE station = stored.station) AS has_coordinates,
        EXISTS (FROM route_stops WHERE route = stored.route AND station = stored.station)
            AS on_route,
        {sql.EVENT_COUNTS}
    FROM stored_events AS stored GROUP BY route, station
) AS seen
WHERE NOT (has_coordinates AND on_route)
"""


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with delay events but no weather data, for backfilling."""
    weather = weather_by_hour(read_table(spark, data_dir, "weather_responses"))
    return coverage.find_weather_gaps(
        read_table(spark, data_dir, "delay_events"), weather
    )


WEATHER_COVERAGE_GAPS_SQL = f"""
SELECT min(start) AS first_hour, max(start) AS last_hour, count(*) AS hours,
    sum(n)::BIGINT AS events
FROM (
    SELECT date_trunc('hour', ts) AS start, count(*) AS n,
        start - to_hours(row_number() OVER (ORDER BY start)) AS run
    FROM delay_events ANTI JOIN {sql.WEATHER_LOOKUP} ON hour_key = strftime(ts, '%Y-%m-%dT%H')
    WHERE ts IS NOT NULL
    GROUP BY start
)
GROUP BY run
"""


def weather_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather labels on stored events with the archived weather for the same hour."""
    weather = weather_by_hour(read_table(spark, data_dir, "weather_responses"))
    return coverage.compute_weather_agreement(
        read_table(spark, data_dir, "stored_events"), weather
    )


WEATHER_LABEL_AUDIT_SQL = f"""
SELECT stored.weather AS sent_weather, hours.weather AS archived_weather,
    count(DISTINCT date_trunc('hour', ts)) AS hours, {sql.EVENT_COUNTS}
FROM stored_events AS stored {sql.CONTEXT_JOINS}
WHERE ts IS NOT NULL
GROUP BY sent_weather, archived_weather
"""
