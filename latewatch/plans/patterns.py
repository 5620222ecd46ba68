"""Queries on temporal anomaly patterns and the conditions associated with anomalies."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.plans import shared_sql as sql
from latewatch.reports import conditions, trends
from latewatch.sources.events import read_valid_events
from latewatch.sources.tables import read_table


def rush_hour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's rush-hour and off-peak anomaly rates."""
    return conditions.compute_rush_hour_lift(
        read_table(spark, data_dir, "stored_events")
    )


RUSH_HOUR_IMPACT_SQL = f"""
SELECT route,
    count(*) FILTER (rush) AS rush_events,
    count(*) FILTER (rush AND is_anomaly) AS rush_anomalies,
    count(*) FILTER (NOT rush) AS other_events,
    count(*) FILTER (NOT rush AND is_anomaly) AS other_anomalies,
    CASE WHEN rush_events > 0 AND other_anomalies > 0
        THEN (rush_anomalies / rush_events) / (other_anomalies / other_events) END AS lift
FROM (SELECT *, {sql.IS_RUSH} AS rush FROM stored_events WHERE ts IS NOT NULL)
GROUP BY route
"""


def context_impact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of anomaly rates over route, weather, rush hour and event day."""
    return conditions.build_condition_cube(read_table(spark, data_dir, "stored_events"))


CONTEXT_IMPACT_CUBE_SQL = f"""
SELECT grouping(route, weather, is_rush, is_event_day)::INT AS rolled_up,
    route, weather, is_rush, is_event_day, {sql.EVENT_COUNTS},
    {sql.percent_sql("anomalies", "events")} AS anomaly_pct
FROM (
    SELECT *, {sql.IS_RUSH} AS is_rush, coalesce(event <> 'Regular day', false) AS is_event_day
    FROM stored_events WHERE ts IS NOT NULL
)
GROUP BY CUBE (route, weather, is_rush, is_event_day)
HAVING count(*) > 0
"""


def event_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event day's anomaly rate with nearby non-event days on the same weekday."""
    stored_events = read_table(spark, data_dir, "stored_events")
    return conditions.compute_event_day_lift(
        stored_events, read_table(spark, data_dir, "calendar_days")
    )


EVENT_DAY_LIFT_SQL = f"""
WITH days AS (
    SELECT ts::DATE AS day, calendar_days.event, {sql.EVENT_COUNTS}
    FROM stored_events LEFT JOIN calendar_days ON date_key = strftime(ts, '%Y-%m-%d')
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT special.*,
    coalesce(sum(plain.events), 0)::BIGINT AS control_events,
    coalesce(sum(plain.anomalies), 0)::BIGINT AS control_anomalies,
    CASE WHEN control_anomalies > 0
        THEN (special.anomalies / special.events) / (control_anomalies / control_events) END AS lift
FROM days AS special
LEFT JOIN days AS plain ON plain.event IS NULL AND abs(plain.day - special.day) IN (7, 14, 21, 28)
WHERE special.event IS NOT NULL
GROUP BY special.day, special.event, special.events, special.anomalies
"""


def adjusted_station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mapped station's excess anomalies, adjusted for event volume and conditions."""
    stored_events = read_table(spark, data_dir, "stored_events")
    return conditions.compute_excess_anomalies(
        stored_events, read_table(spark, data_dir, "stations")
    )


ADJUSTED_STATION_HOTSPOTS_SQL = f"""
SELECT station, {sql.EVENT_COUNTS}, sum(rate) AS expected,
    (anomalies - expected) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS surprise
FROM (
    SELECT *, avg((is_anomaly IS TRUE)::INT) OVER (
        PARTITION BY {sql.IS_RUSH}, (weather = 'rain') IS TRUE, (weather = 'snow') IS TRUE,
            (event <> 'Regular day') IS TRUE
    ) AS rate
    FROM stored_events WHERE ts IS NOT NULL
)
SEMI JOIN stations USING (station)
GROUP BY station
"""


def weekday_hour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by route, weekday and hour, distinguishing recurring issues from one-offs."""
    return trends.compute_weekly_recurrence(
        read_table(spark, data_dir, "stored_events")
    )


WEEKDAY_HOUR_PATTERNS_SQL = f"""
SELECT route, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, {sql.EVENT_COUNTS},
    count(DISTINCT ts::DATE) AS active_days,
    count(DISTINCT ts::DATE) FILTER (is_anomaly) AS anomaly_days,
    anomaly_days / active_days AS recurrence
FROM stored_events WHERE ts IS NOT NULL AND route IS NOT NULL
GROUP BY route, weekday, hour
"""


def route_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's rolling seven-day anomaly rate with the previous seven days."""
    return trends.compute_seven_day_trend(read_table(spark, data_dir, "stored_events"))


ROUTE_ANOMALY_TREND_SQL = f"""
WITH days AS (
    SELECT route, ts::DATE AS day, {sql.EVENT_COUNTS}
    FROM stored_events WHERE ts IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT today.route, today.day,
        sum(past.events) FILTER (today.day - past.day < 7)::BIGINT AS events_7d,
        sum(past.anomalies) FILTER (today.day - past.day < 7)::BIGINT AS anomalies_7d,
        sum(past.events) FILTER (today.day - past.day >= 7) AS earlier_events,
        sum(past.anomalies) FILTER (today.day - past.day >= 7) AS earlier_anomalies
    FROM days AS today
    JOIN days AS past ON past.route = today.route AND today.day - past.day BETWEEN 0 AND 13
    GROUP BY today.route, today.day
)
SELECT route, day, events_7d, anomalies_7d, {sql.percent_sql("anomalies_7d", "events_7d")} AS pct_7d,
    {sql.percent_sql("earlier_anomalies", "earlier_events")} AS previous_pct_7d
FROM spans
"""


def top_stations_per_route(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Return the top ``n`` stations by anomaly count for each route."""
    return trends.get_top_stations_per_route(
        read_table(spark, data_dir, "stored_events"), n
    )


TOP_STATIONS_PER_ROUTE_SQL = f"""
SELECT route, row_number() OVER (PARTITION BY route ORDER BY anomalies DESC, station)::INT AS rank,
    station, events, anomalies, anomalies / sum(anomalies) OVER (PARTITION BY route) AS route_share
FROM (
    SELECT route, station, {sql.EVENT_COUNTS} FROM stored_events
    WHERE route IS NOT NULL AND station IS NOT NULL GROUP BY ALL
)
WHERE anomalies > 0
QUALIFY rank <= 3
"""


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how consistently stations rank in the weekly top ten by anomaly count."""
    stored_events = read_table(spark, data_dir, "stored_events")
    return trends.find_persistent_hotspots(
        stored_events, read_table(spark, data_dir, "stations")
    )


PERSISTENT_HOTSPOTS_SQL = """
WITH listed AS (
    SELECT station, date_trunc('week', ts)::DATE AS week,
        row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, station) AS rank
    FROM stored_events JOIN stations USING (station)
    WHERE is_anomaly AND ts IS NOT NULL
    GROUP BY station, week
    QUALIFY rank <= 10
), streaks AS (
    SELECT *, week - 7 * row_number() OVER (PARTITION BY station ORDER BY week)::INT AS streak
    FROM listed
)
SELECT station, count(*) AS weeks_in_top, max(weeks) AS longest_streak,
    min(rank)::INT AS best_rank, max(week) AS last_week
FROM (SELECT *, count(*) OVER (PARTITION BY station, streak) AS weeks FROM streaks)
GROUP BY station
"""


def route_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week drift in each route's delays with a Kolmogorov-Smirnov test."""
    return trends.compute_weekly_drift(read_valid_events(spark, data_dir))


ROUTE_DELAY_DRIFT_SQL = f"""
WITH paired AS (
    SELECT route, delay_min, later = 0 AS is_current,
        date_trunc('week', ts)::DATE + later AS week_start
    FROM (SELECT *, unnest([0, 7]) AS later FROM {sql.VALID_EVENTS})
), curves AS (
    SELECT route, week_start,
        count(*) FILTER (is_current) OVER week AS events,
        count(*) FILTER (NOT is_current) OVER week AS previous_events,
        count(*) FILTER (is_current) OVER (week ORDER BY delay_min) / events
            - count(*) FILTER (NOT is_current) OVER (week ORDER BY delay_min) / previous_events
            AS gap
    FROM paired WINDOW week AS (PARTITION BY route, week_start)
)
SELECT route, week_start, events, previous_events, max(abs(gap)) AS distance,
    distance > 1.63 * sqrt(1 / events + 1 / previous_events) AS drifted
FROM curves WHERE events > 0 AND previous_events > 0
GROUP BY route, week_start, events, previous_events
"""
