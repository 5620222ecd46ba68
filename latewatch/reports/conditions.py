"""Anomaly rates by rush hour, weather and event day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import day, is_rush_hour
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import (
    condition_indicators,
    event_counts,
    is_event_day,
    sums,
)
from latewatch.functions.numbers import percent
from latewatch.operators.context import event_days
from latewatch.operators.lookup import Lookup
from latewatch.workspace import checkpoint


def compute_rush_hour_lift(scored: DataFrame) -> DataFrame:
    """Compute the ratio of each route's rush-hour anomaly rate to its off-peak rate."""
    is_rush = is_rush_hour("ts")
    is_anomaly = F.col("is_anomaly")
    route_counts = (
        scored.filter(all_not_null("ts"))
        .groupBy("route")
        .agg(
            F.count_if(is_rush).alias("rush_events"),
            F.count_if(is_rush & is_anomaly).alias("rush_anomalies"),
            F.count_if(~is_rush).alias("other_events"),
            F.count_if(~is_rush & is_anomaly).alias("other_anomalies"),
        )
    )
    return route_counts.withColumn("lift", _compute_lift("rush_", "other_"))


def build_condition_cube(scored: DataFrame) -> DataFrame:
    """Build a cube of anomaly rates over route, weather, rush hour and event day.

    ``rolled_up`` is the grouping ID, a bitmask of the aggregated dimensions (8, 4, 2 and 1
    respectively) that distinguishes subtotals from null values. Events are pre-aggregated because
    the cube expands each row into sixteen.
    """
    keys = ("route", "weather", "is_rush", "is_event_day")
    base_counts = (
        scored.filter(all_not_null("ts"))
        .withColumns({"is_rush": is_rush_hour("ts"), "is_event_day": is_event_day()})
        .groupBy(*keys)
        .agg(*event_counts())
    )
    cube = base_counts.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sums("events", "anomalies")
    )
    anomaly_pct = percent("anomalies", "events").alias("anomaly_pct")
    return cube.select("rolled_up", *keys, "events", "anomalies", anomaly_pct)


def compute_event_day_lift(
    scored: DataFrame, calendar: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compute the ratio of each event day's anomaly rate to that of its control days.

    Control days are non-event days on the same weekday within ``weeks`` weeks. Event days come
    from the calendar; the labels stored with the events are ignored.
    """
    daily = (
        scored.filter(all_not_null("ts"))
        .groupBy(day("ts").alias("day"))
        .agg(*event_counts())
    )
    is_control = F.col("event").isNull()
    control_offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    exploded = daily.join(event_days(calendar), "day", "left").withColumn(
        "offset",
        F.explode(F.when(is_control, F.lit(control_offsets)).otherwise(F.lit([0]))),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    comparison = exploded.groupBy(F.date_add("day", "offset").alias("day")).agg(
        F.max("event").alias("event"),
        *(sum_if(name, ~is_control).alias(name) for name in ("events", "anomalies")),
        *(
            sum_if(name, is_control).alias(f"control_{name}")
            for name in ("events", "anomalies")
        ),
    )
    return comparison.filter(all_not_null("event")).withColumn(
        "lift", _compute_lift("", "control_")
    )


def compute_excess_anomalies(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare observed and expected anomaly counts for each mapped station.

    The plain hotspot report is biased towards the busiest stations. Here ``expected`` adjusts for
    traffic and conditions by giving each timestamped event the network-wide anomaly rate for the
    same rush hour, weather and event day. ``surprise`` is the excess in standard deviations.
    """
    indicators = condition_indicators()
    strata = checkpoint(
        scored.filter(all_not_null("ts"))
        .groupBy(
            "station",
            *(indicator.alias(name) for name, indicator in indicators.items()),
        )
        .agg(*event_counts())
    )
    rates = strata.groupBy(*indicators).agg(
        (F.sum("anomalies") / F.sum("events")).alias("rate")
    )
    mean = F.col("events") * F.col("rate")
    excess = F.sum("anomalies") - F.sum(mean)
    stddev = F.sqrt(F.sum(mean * (1 - F.col("rate"))))
    return (
        Lookup(rates, *indicators)
        .join(strata)
        .groupBy("station")
        .agg(
            *sums("events", "anomalies"),
            F.sum(mean).alias("expected"),
            F.try_divide(excess, stddev).alias("surprise"),
        )
        .join(stations.select("station"), "station")
    )


def _compute_lift(target: str, control: str) -> Column:
    """Return the ratio of anomaly rates for two count column prefixes, or null if undefined."""
    rates = (
        F.try_divide(f"{prefix}anomalies", f"{prefix}events")
        for prefix in (target, control)
    )
    return F.try_divide(*rates)
