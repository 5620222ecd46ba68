"""Approximate queries that trade a small, known error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from latewatch.jobs.rollups import roll_up_delay_quantiles
from latewatch.reports import sketches
from latewatch.sources.events import read_valid_events
from latewatch.sources.tables import read_table
from latewatch.workspace import scratch_dir


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles within 0.2% rank error."""
    return sketches.estimate_daily_latency(read_table(spark, data_dir, "stored_events"))


def approx_delay_quantile_rollup(
    spark: SparkSession, data_dir: str, *, target: str = ""
) -> DataFrame:
    """Write weekly delay sketches per route and return their quantiles, within 2% rank error."""
    events = read_valid_events(spark, data_dir)
    return roll_up_delay_quantiles(events, target or scratch_dir(spark, "sketches"))


def approx_disrupted_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct served and disrupted station-hours within 5%, ignoring duplicates."""
    return sketches.estimate_distinct_station_hours(
        read_table(spark, data_dir, "stored_events")
    )


def approx_frequent_trouble_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (route, station, hour) heavy hitters with at least 0.1% of all anomalies."""
    return sketches.find_anomaly_heavy_hitters(
        read_table(spark, data_dir, "stored_events")
    )


APPROX_FREQUENT_TROUBLE_SPOTS_SQL = """
SELECT route, station, hour(ts)::INT AS hour, count(*) AS anomalies,
    sum(count(*)) OVER ()::BIGINT AS total_anomalies
FROM stored_events
WHERE is_anomaly AND ts IS NOT NULL AND route IS NOT NULL AND station IS NOT NULL
GROUP BY route, station, hour
QUALIFY 1000 * anomalies >= total_anomalies
"""
