"""Queries on how disruptions propagate through the network and cluster geographically."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.plans import shared_sql as sql
from latewatch.reports import disruptions, zones
from latewatch.sources.tables import read_table


def anomaly_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each anomaly to the next non-anomalous event at the same stop."""
    return disruptions.compute_recovery_times(
        read_table(spark, data_dir, "stored_events")
    )


ANOMALY_RECOVERY_TIME_SQL = """
WITH reports AS (
    FROM stored_events WHERE ts IS NOT NULL AND route IS NOT NULL AND station IS NOT NULL
)
SELECT flagged.id, flagged.route, flagged.station, flagged.ts, normal.ts AS recovered_at,
    (epoch_us(normal.ts) - epoch_us(flagged.ts)) / 1e6 AS recovery_s
FROM (FROM reports WHERE is_anomaly) AS flagged
ASOF LEFT JOIN (FROM reports WHERE NOT is_anomaly) AS normal
    ON normal.route = flagged.route AND normal.station = flagged.station AND flagged.ts < normal.ts
"""


def interchange_knock_on(
    spark: SparkSession, data_dir: str, *, minutes: int = 15
) -> DataFrame:
    """Count anomalies followed within ``minutes`` by one on another route at the same station."""
    return disruptions.compute_knock_on_effects(
        read_table(spark, data_dir, "stored_events"), minutes
    )


INTERCHANGE_KNOCK_ON_SQL = """
WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY station, route) AS anomalies
    FROM stored_events WHERE is_anomaly AND ts IS NOT NULL
)
SELECT station, from_route, to_route, anomalies, count(*) AS followed, avg(gap_s) AS avg_gap_s
FROM (
    SELECT leader.id, station, leader.route AS from_route, follower.route AS to_route,
        leader.anomalies, min(epoch_us(follower.ts) - epoch_us(leader.ts)) / 1e6 AS gap_s
    FROM flagged AS leader JOIN flagged AS follower USING (station)
    WHERE follower.route <> leader.route
        AND follower.ts > leader.ts AND follower.ts <= leader.ts + INTERVAL 15 MINUTES
    GROUP BY ALL
)
GROUP BY ALL
"""


def network_incidents(
    spark: SparkSession, data_dir: str, *, minutes: int = 10
) -> DataFrame:
    """Cluster anomalies that are close in time and adjacent on the network into incidents."""
    stored_events = read_table(spark, data_dir, "stored_events")
    return disruptions.cluster_incidents(
        stored_events, read_table(spark, data_dir, "route_stops"), minutes
    )


NETWORK_INCIDENTS_SQL = """
WITH RECURSIVE flagged AS MATERIALIZED (
    FROM stored_events WHERE is_anomaly AND ts IS NOT NULL AND station IS NOT NULL
), around AS (
    SELECT a.station AS here, b.station AS there
    FROM route_stops AS a JOIN route_stops AS b USING (route) WHERE abs(a.stop_no - b.stop_no) = 1
    UNION SELECT station, station FROM flagged
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM flagged AS a JOIN around ON a.station = here JOIN flagged AS b ON b.station = there
    WHERE abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600e6
), reach AS (
    FROM links
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT incident_id, min(ts) AS started, max(ts) AS ended, count(*) AS anomalies,
    count(DISTINCT station) AS stations, count(DISTINCT route) AS routes
FROM flagged JOIN (SELECT id, min(other) AS incident_id FROM reach GROUP BY id) USING (id)
GROUP BY incident_id
"""


def hotspot_zones(
    spark: SparkSession, data_dir: str, *, metres: float = 750.0
) -> DataFrame:
    """Cluster neighbouring stations with above-average anomaly rates into zones."""
    stored_events = read_table(spark, data_dir, "stored_events")
    return zones.find_hotspot_zones(
        stored_events, read_table(spark, data_dir, "stations"), metres
    )


HOTSPOT_ZONES_SQL = f"""
WITH RECURSIVE hot AS MATERIALIZED (
    FROM (
        FROM (SELECT station, {sql.EVENT_COUNTS} FROM stored_events GROUP BY station)
        QUALIFY anomalies * sum(events) OVER () > events * sum(anomalies) OVER ()
    ) JOIN stations USING (station)
), placed AS MATERIALIZED (
    SELECT station, radians(lat) AS lat, radians(lon) AS lon FROM hot
    WHERE isfinite(lat) AND isfinite(lon)
), links AS MATERIALIZED (
    SELECT a.station, b.station AS other FROM placed AS a, placed AS b
    WHERE sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
        <= sin(750 / 6371000 / 2) ** 2
), reach AS (
    SELECT station, station AS other FROM hot
    UNION SELECT reach.station, links.other FROM reach JOIN links ON links.station = reach.other
)
SELECT station, events, anomalies, zone, count(*) OVER (PARTITION BY zone) AS zone_stations,
    sum(anomalies) OVER (PARTITION BY zone)::BIGINT AS zone_anomalies
FROM hot JOIN (SELECT station, min(other) AS zone FROM reach GROUP BY station) USING (station)
"""
