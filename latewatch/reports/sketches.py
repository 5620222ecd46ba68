"""Approximate aggregations using mergeable sketches.

A single scan of the events builds one sketch per period. Overall estimates are computed by merging
those sketches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import day, hour_number, week_start
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import sums
from latewatch.functions.numbers import is_finite
from latewatch.workspace import checkpoint

ALL_PERIODS = "all"
UNDATED = "undated"

# KLL sizes for rank errors of about 0.04% and 0.3% at 99% confidence.
_LATENCY_SKETCH_SIZE = 8_000
_DELAY_SKETCH_SIZE = 1_000

# HyperLogLog with this many index bits has a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15


def estimate_daily_latency(scored: DataFrame) -> DataFrame:
    """Estimate latency percentiles per date, for rows with a null timestamp, and overall."""
    daily = (
        scored.filter(is_finite("latency_ms"))
        .groupBy(day("ts").alias("period"))
        .agg(
            F.kll_sketch_agg_double("latency_ms", _LATENCY_SKETCH_SIZE).alias("sketch")
        )
    )
    return _estimate_quantiles(
        daily, [], "measured", {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def build_weekly_delay_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size KLL ``sketch`` of delays for each route and week (``period``)."""
    return events.groupBy("route", week_start("ts").alias("period")).agg(
        F.kll_sketch_agg_double("delay_min", _DELAY_SKETCH_SIZE).alias("sketch")
    )


def estimate_delay_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall delay quantiles per route using only the weekly sketches."""
    return _estimate_quantiles(sketches, ["route"], "events", {"p50": 0.5, "p90": 0.9})


def estimate_distinct_station_hours(scored: DataFrame) -> DataFrame:
    """Estimate distinct counts of served and disrupted station-hours, by week and overall."""
    station_hour = F.xxhash64("station", hour_number("ts"))
    metrics = {
        "station_hours": station_hour,
        "disrupted_station_hours": F.when(F.col("is_anomaly"), station_hour),
    }
    sketches = (
        F.hll_sketch_agg(v, _DISTINCT_SKETCH_BITS).alias(k) for k, v in metrics.items()
    )
    weekly = (
        scored.filter(all_not_null("ts", "station"))
        .groupBy(week_start("ts").alias("period"))
        .agg(F.count("*").alias("events"), *sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metrics
    )
    return (
        _add_all_periods_rollup(weekly)
        .groupBy("period")
        .agg(*sums("events"), *estimates)
    )


def find_anomaly_heavy_hitters(scored: DataFrame, one_in_n: int = 1_000) -> DataFrame:
    """Find (route, station, hour) groups with at least ``1 / one_in_n`` of all anomalies.

    Key cardinality is bounded by the network size, and partial aggregation runs before the shuffle.
    Exact counts therefore cost no more than a sketch would, and have no approximation error.
    """
    counts = checkpoint(
        scored.filter("is_anomaly")
        .filter(all_not_null("ts", "route", "station"))
        .groupBy("route", "station", F.hour("ts").alias("hour"))
        .agg(F.count("*").alias("anomalies"))
    )
    total = F.lit(counts.agg(*sums("anomalies")).first()[0]).cast("long")
    return counts.filter(F.col("anomalies") * one_in_n >= total).withColumn(
        "total_anomalies", total
    )


def _add_all_periods_rollup(sketches: DataFrame) -> DataFrame:
    """Emit each sketch twice: with its period cast to string, and with ``ALL_PERIODS``."""
    period_label = F.coalesce(F.col("period").cast("string"), F.lit(UNDATED))
    return sketches.withColumn(
        "period", F.explode(F.array(period_label, F.lit(ALL_PERIODS)))
    )


def _estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], count_col: str, ranks: Mapping[str, float]
) -> DataFrame:
    merged = (
        _add_all_periods_rollup(sketches)
        .groupBy(*keys, "period")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    return merged.select(
        *keys,
        "period",
        F.kll_sketch_get_n_double("sketch").alias(count_col),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(k)
            for k, p in ranks.items()
        ),
    )
