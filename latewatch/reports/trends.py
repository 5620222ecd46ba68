"""Trend reports: recurring anomalies, persistent hotspots and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import day, week_start
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import event_counts, sums
from latewatch.functions.numbers import percent
from latewatch.operators.ranking import top_per_group
from latewatch.operators.segments import overall_agg, cumulative_agg, split_large_keys
from latewatch.workspace import checkpoint

# The two-sample Kolmogorov-Smirnov coefficient for a significance level of 1%.
DRIFT_COEFFICIENT = 1.63


def compute_weekly_recurrence(scored: DataFrame) -> DataFrame:
    """Compute the fraction of active days with an anomaly for each route, weekday and hour."""
    hourly = (
        scored.filter(all_not_null("ts", "route"))
        .groupBy("route", day("ts").alias("day"), F.hour("ts").alias("hour"))
        .agg(*event_counts())
    )
    slot_counts = hourly.groupBy(
        "route", (F.weekday("day") + 1).alias("weekday"), "hour"
    ).agg(
        *sums("events", "anomalies"),
        F.count("*").alias("active_days"),
        F.count_if(F.col("anomalies") > 0).alias("anomaly_days"),
    )
    return slot_counts.withColumn(
        "recurrence", F.col("anomaly_days") / F.col("active_days")
    )


def compute_seven_day_trend(scored: DataFrame) -> DataFrame:
    """Compute anomaly rates per route and day over the trailing and prior seven calendar days."""
    daily = (
        scored.filter(all_not_null("ts", "route"))
        .groupBy("route", day("ts").alias("day"))
        .agg(*event_counts())
    )
    route_window = Window.partitionBy("route").orderBy(F.unix_date("day"))
    (events, anomalies), (previous_events, previous_anomalies) = (
        (F.sum("events").over(frame), F.sum("anomalies").over(frame))
        for frame in (
            route_window.rangeBetween(-6, 0),
            route_window.rangeBetween(-13, -7),
        )
    )
    return daily.select(
        "route",
        "day",
        events.alias("events_7d"),
        anomalies.alias("anomalies_7d"),
        percent(anomalies, events).alias("pct_7d"),
        percent(previous_anomalies, previous_events).alias("previous_pct_7d"),
    )


def get_top_stations_per_route(scored: DataFrame, n: int = 3) -> DataFrame:
    """Return each route's top ``n`` stations by anomaly count, with their share of its total."""
    stops = (
        scored.filter(all_not_null("route", "station"))
        .groupBy("route", "station")
        .agg(*event_counts())
        .filter(F.col("anomalies") > 0)
    )
    share = F.col("anomalies") / F.sum("anomalies").over(Window.partitionBy("route"))
    ranked = top_per_group(
        stops.withColumn("route_share", share),
        n,
        ["route"],
        [F.desc("anomalies"), "station"],
    )
    return ranked.select(
        "route", "rank", "station", "events", "anomalies", "route_share"
    )


def find_persistent_hotspots(
    scored: DataFrame, stations: DataFrame, n: int = 10
) -> DataFrame:
    """Count each mapped station's total and consecutive weeks in the top ``n`` by anomalies."""
    weekly = (
        scored.filter("is_anomaly")
        .filter(all_not_null("ts"))
        .groupBy("station", week_start("ts").alias("week"))
        .count()
        .join(stations.select("station"), "station")
    )
    ranked = top_per_group(weekly, n, ["week"], [F.desc("count"), "station"])
    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to one date.
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("week"))
    streaks = (
        ranked.withColumn("streak", F.date_sub("week", row_number * 7))
        .groupBy("station", "streak")
        .agg(
            F.count("*").alias("weeks"),
            F.min("rank").alias("rank"),
            F.max("week").alias("week"),
        )
    )
    return streaks.groupBy("station").agg(
        F.sum("weeks").alias("weeks_in_top"),
        F.max("weeks").alias("longest_streak"),
        F.min("rank").alias("best_rank"),
        F.max("week").alias("last_week"),
    )


def compute_weekly_drift(
    events: DataFrame, coefficient: float = DRIFT_COEFFICIENT
) -> DataFrame:
    """Compute the week-over-week Kolmogorov-Smirnov distance of each route's delays.

    This detects gradual drift, which a rolling baseline adapts to without flagging anomalies.
    """
    histogram = events.groupBy(
        "route", week_start("ts").alias("week"), "delay_min"
    ).count()
    is_current = F.col("days_later") == 0
    aligned_counts = checkpoint(
        histogram.withColumn("days_later", F.explode(F.lit([0, 7]))).select(
            "route",
            F.date_add("week", "days_later").alias("week_start"),
            "delay_min",
            F.when(is_current, F.col("count")).otherwise(0).alias("current"),
            F.when(is_current, 0).otherwise(F.col("count")).alias("previous"),
        )
    )
    cdfs = split_large_keys(
        aligned_counts, ["route", "week_start"], ["delay_min"]
    ).accumulate(
        current_so_far=cumulative_agg(F.sum, "current"),
        previous_so_far=cumulative_agg(F.sum, "previous"),
        events=overall_agg(F.sum, "current"),
        previous_events=overall_agg(F.sum, "previous"),
    )
    current_size = F.col("events")
    previous_size = F.col("previous_events")
    cdf_diff = (
        F.col("current_so_far") / current_size
        - F.col("previous_so_far") / previous_size
    )
    distances = (
        cdfs.filter((current_size > 0) & (previous_size > 0))
        .groupBy("route", "week_start", "events", "previous_events")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )
    critical_value = coefficient * F.sqrt(1 / current_size + 1 / previous_size)
    return distances.withColumn("drifted", F.col("distance") > critical_value)
