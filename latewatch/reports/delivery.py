"""Event delivery metrics: latency, throughput, backlog and out-of-order arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import seconds_between
from latewatch.functions.measures import sums
from latewatch.functions.numbers import floor_divide, is_finite
from latewatch.operators.quantiles import exact_percentiles
from latewatch.operators.segments import (
    preceding_agg,
    cumulative_agg,
    split_by_range,
    split_large_keys,
)
from latewatch.workspace import checkpoint

_SECONDS_PER_HOUR = 3_600
_MS_PER_HOUR = 1_000 * _SECONDS_PER_HOUR

# Maps each count column to its lateness threshold in seconds (exclusive).
_LATENESS_BANDS = {
    "late_events": 0,
    "over_10_min": 600,
    "over_1_hour": 3_600,
    "over_1_day": 86_400,
}


def compute_exact_latency_percentiles(scored: DataFrame) -> DataFrame:
    """Return exactly one row with the count and exact p50 and p95 of the finite latencies."""
    valid_latencies = scored.filter(is_finite("latency_ms"))
    return exact_percentiles(valid_latencies, "latency_ms", {"p50": 0.5, "p95": 0.95})


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Return exactly one row with valid messages per second, from first sent to last received."""
    elapsed = (F.max("received_at_ms") - F.min("produced_at_ms")) / 1000
    return messages.agg(
        F.count("*").alias("events"),
        elapsed.alias("elapsed_s"),
        F.when(elapsed > 0, F.count("*") / elapsed).alias("events_per_s"),
    )


def compute_hourly_backlog(messages: DataFrame) -> DataFrame:
    """Count valid messages sent and received per epoch hour, and the end-of-hour backlog.

    High latency indicates queueing if there is a backlog, and slow processing otherwise. The
    backlog can be negative if clock skew puts the producer ahead.
    """
    message_hours = F.array(
        F.floor(F.col("produced_at_ms") / _MS_PER_HOUR),
        floor_divide("received_at_ms", _MS_PER_HOUR),
    )
    hourly = checkpoint(
        messages.select(F.posexplode(message_hours).alias("received", "hour_no"))
        .withColumn("sent", 1 - F.col("received"))
        .groupBy("hour_no")
        .agg(*sums("sent", "received"))
    )
    hourly_backlog = split_by_range(hourly, "hour_no", width=4096).accumulate(
        backlog=cumulative_agg(F.sum, F.col("sent") - F.col("received"))
    )
    rate = (F.col("received") / _SECONDS_PER_HOUR).alias("events_per_s")
    return hourly_backlog.select("hour_no", "sent", "received", rate, "backlog")


def compute_lateness_profile(events: DataFrame) -> DataFrame:
    """Summarize event lateness per route, relative to the maximum event time seen so far."""
    arrivals = split_large_keys(events.select("route", "seq", "ts"), ["route"], ["seq"])
    lateness = F.greatest(seconds_between("ts", "latest"), F.lit(0.0))
    lags = arrivals.accumulate(latest=preceding_agg(F.max, "ts")).withColumn(
        "late_s", lateness
    )
    return lags.groupBy("route").agg(
        F.count("*").alias("events"),
        *(
            F.count_if(F.col("late_s") > secs).alias(name)
            for name, secs in _LATENESS_BANDS.items()
        ),
        F.max("late_s").alias("max_late_s"),
    )
