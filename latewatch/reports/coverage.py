"""Data quality reports on lookup table coverage and mismatches with the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import hour_number, hour_start
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import event_counts, sums
from latewatch.operators.context import known_hours
from latewatch.operators.segments import cumulative_agg, split_by_range
from latewatch.workspace import checkpoint


def find_unmatched_stops(
    scored: DataFrame, stations: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Find (route, station) pairs that fail to match ``stations`` or ``route_stops``.

    For a station without coordinates, suggest a known name that differs only in case or in
    leading or trailing spaces.
    """
    name_key = F.lower(F.trim("station"))
    mapped = stations.select("station", F.lit(True).alias("has_coordinates"))
    known_stops = route_stops.select(
        "route", "station", F.lit(True).alias("on_route")
    ).distinct()
    suggested = stations.groupBy(name_key.alias("spelling")).agg(
        F.min("station").alias("similar")
    )
    return (
        scored.groupBy("route", "station")
        .agg(*event_counts())
        .withColumn("spelling", name_key)
        .join(known_stops, ["route", "station"], "left")
        .join(mapped, "station", "left")
        .join(suggested, "spelling", "left")
        .fillna(False)
        .filter(~F.col("has_coordinates") | ~F.col("on_route"))
        .select(
            "route",
            "station",
            "has_coordinates",
            "on_route",
            "events",
            "anomalies",
            F.when(~F.col("has_coordinates"), F.col("similar")).alias(
                "suggested_station"
            ),
        )
    )


def find_weather_gaps(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Find runs of consecutive hours that have events but no entry in the weather lookup."""
    missing_hours = checkpoint(
        events.filter(all_not_null("ts"))
        .groupBy(hour_number("ts").alias("hour_no"))
        .count()
        .join(known_hours(weather), "hour_no", "left")
        .filter(F.col("weather").isNull())
    )
    numbered = split_by_range(missing_hours, "hour_no", width=4096).accumulate(
        place=cumulative_agg(F.sum, F.lit(1))
    )
    gaps = numbered.groupBy((F.col("hour_no") - F.col("place")).alias("run")).agg(
        hour_start(F.min("hour_no")).alias("first_hour"),
        hour_start(F.max("hour_no")).alias("last_hour"),
        F.count("*").alias("hours"),
        F.sum("count").alias("events"),
    )
    return gaps.drop("run")


def compute_weather_agreement(scored: DataFrame, weather: DataFrame) -> DataFrame:
    """Count timestamped events by producer-reported weather and current lookup weather.

    This measures how much stale or missing weather data at the producer distorts the weather
    report. ``archived_weather`` is null for hours missing from the lookup.
    """
    archived = known_hours(weather).withColumnRenamed("weather", "archived_weather")
    return (
        scored.filter(all_not_null("ts"))
        .groupBy(
            hour_number("ts").alias("hour_no"), F.col("weather").alias("sent_weather")
        )
        .agg(*event_counts())
        .join(archived, "hour_no", "left")
        .groupBy("sent_weather", "archived_weather")
        .agg(F.count("*").alias("hours"), *sums("events", "anomalies"))
    )
