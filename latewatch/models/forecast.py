"""Forecast daily anomaly counts per route, one week ahead."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import day
from latewatch.functions.columns import all_not_null
from latewatch.operators.context import event_days
from latewatch.workspace import checkpoint

_DAYS_PER_WEEK = 7

# Lookback window for the network's average weekly level. Shorter histories are used in full.
_LEVEL_WEEKS = 8

# Pseudocount added to a ratio's numerator and denominator, keeping it near 1 for small samples.
_PRIOR_ANOMALIES = 20

# Maximum factor by which calendar effects can scale the weekly total from the recent level.
_MAX_SWING_FACTOR = 1.5


def forecast_week(
    scored: DataFrame, route_stops: DataFrame, calendar: DataFrame, start_date: date
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` per listed route for the week from ``start_date``.

    ``naive`` is the count one week earlier. Daily counts per route are too noisy to forecast
    directly, so the network total is forecast from its recent level, weekday seasonality and the
    calendar, then allocated to routes. Only days before ``start_date`` are used for training.
    """
    routes = route_stops.select("route").distinct()
    daily = checkpoint(
        scored.where(all_not_null("ts"))
        .groupBy("route", day("ts").alias("day"))
        .agg(F.count_if("is_anomaly").alias("anomalies"))
        .join(routes, "route")
    )
    history = daily.where(F.col("day") < start_date)
    totals = _forecast_network(history, event_days(calendar), start_date)

    exploded_totals = F.posexplode(F.lit(totals)).alias("ahead", "total")
    forecasts = (
        routes.join(_route_shares(history), "route", "left")
        .select("route", "share", exploded_totals)
        .select(
            "route",
            F.date_add(F.lit(start_date), "ahead").alias("day"),
            (F.col("share") * F.col("total")).alias("forecast"),
        )
    )
    previous_week = daily.withColumn("day", F.date_add("day", _DAYS_PER_WEEK))
    return (
        forecasts.join(
            daily.withColumnRenamed("anomalies", "actual"), ["route", "day"], "left"
        )
        .join(
            previous_week.withColumnRenamed("anomalies", "naive"),
            ["route", "day"],
            "left",
        )
        .select("route", "day", "actual", "naive", "forecast")
        .fillna(0)
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for each of ``forecast`` and ``naive``."""
    return forecasts.agg(
        *(
            F.sum((F.col(name) - F.col("actual")) ** 2).alias(name)
            for name in ("forecast", "naive")
        )
    )


def _route_shares(history: DataFrame) -> DataFrame:
    """Return each route's share of anomalies, capping outlier days as they are unlikely to recur."""
    daily_p90 = F.percentile("anomalies", 0.9).over(Window.partitionBy("route"))
    capped = history.withColumn("anomalies", F.least("anomalies", 1.5 * daily_p90 + 2))
    weights = capped.groupBy("route").agg((F.sum("anomalies") + 0.5).alias("weight"))
    total_weight = weights.agg(F.sum("weight")).scalar()
    return weights.select("route", (F.col("weight") / total_weight).alias("share"))


def _forecast_network(
    history: DataFrame, events: DataFrame, start_date: date
) -> list[float]:
    """Forecast the network-wide anomaly count for each of the seven days from ``start_date``."""
    weekdays = _weekday_totals(history, events, start_date)
    total = weekdays.sum()
    if not total.anomalies:
        return [0.0] * _DAYS_PER_WEEK

    daily_mean = total.anomalies / total.days
    baseline = daily_mean * _smoothed_ratio(
        weekdays.anomalies, daily_mean * weekdays.days
    )
    event_factor = _smoothed_ratio(total.on_event_days, baseline @ weekdays.event_days)
    non_event_factor = _smoothed_ratio(
        total.anomalies - total.on_event_days,
        baseline @ (weekdays.days - weekdays.event_days),
    )

    day_offset = F.datediff("day", F.lit(start_date))
    event_offsets = (
        events.where(day_offset.between(0, _DAYS_PER_WEEK - 1))
        .agg(F.collect_set(day_offset))
        .first()[0]
    )
    weights = (
        baseline
        / baseline.sum()
        * np.where(baseline.index.isin(event_offsets), event_factor, non_event_factor)
    )
    calendar_factor = np.clip(weights.sum(), 1 / _MAX_SWING_FACTOR, _MAX_SWING_FACTOR)
    history_days = history.agg(F.datediff(F.lit(start_date), F.min("day"))).first()[0]
    weekly_level = total.recent / min(_LEVEL_WEEKS, history_days / _DAYS_PER_WEEK)
    return (weights / weights.sum() * calendar_factor * weekly_level).tolist()


def _weekday_totals(
    history: DataFrame, events: DataFrame, start_date: date
) -> pd.DataFrame:
    """Return network-wide counts for all seven weekdays, starting with that of ``start_date``."""
    is_event = F.col("event").isNotNull()
    is_recent = F.col("day") >= start_date - timedelta(weeks=_LEVEL_WEEKS)
    weekday = F.pmod(F.datediff("day", F.lit(start_date)), F.lit(_DAYS_PER_WEEK)).alias(
        "weekday"
    )
    daily = (
        history.groupBy("day")
        .agg(F.sum("anomalies").alias("n"))
        .join(events, "day", "left")
    )
    totals = daily.groupBy(weekday).agg(
        F.count("*").alias("days"),
        F.sum("n").alias("anomalies"),
        F.count_if(is_event).alias("event_days"),
        F.sum(F.col("n") * is_event.cast("int")).alias("on_event_days"),
        F.sum(F.col("n") * is_recent.cast("int")).alias("recent"),
    )
    return (
        totals.toPandas()
        .set_index("weekday")
        .reindex(range(_DAYS_PER_WEEK), fill_value=0)
    )


def _smoothed_ratio(
    observed: pd.Series | float, expected: pd.Series | float
) -> pd.Series | float:
    return (observed + _PRIOR_ANOMALIES) / (expected + _PRIOR_ANOMALIES)
