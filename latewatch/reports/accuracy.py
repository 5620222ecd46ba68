"""Evaluate stored anomaly flags and scores against the ground-truth label, without rescoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import minutes, seconds_between
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import confusion_counts, sums, with_precision_recall
from latewatch.functions.numbers import is_finite
from latewatch.operators.segments import overall_agg, cumulative_agg, split_by_range
from latewatch.operators.timeline import with_session_start
from latewatch.workspace import checkpoint

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def compute_precision_recall(
    scored: DataFrame, label_col: str = "injected"
) -> DataFrame:
    """Return exactly one row with the confusion counts, precision and recall."""
    return with_precision_recall(scored.agg(*confusion_counts(label_col)))


def compute_precision_recall_by_segment(scored: DataFrame) -> DataFrame:
    """Compute precision and recall by route, by weather and by hour of day in a single scan."""
    dimensions = ("route", "weather", "hour")
    count_cols = ("tp", "fp", "fn", "tn")
    true_negatives = F.count_if(~F.col("is_anomaly") & ~F.col("injected")).alias("tn")
    base_counts = (
        scored.filter(all_not_null("is_anomaly", "injected"))
        .groupBy("route", "weather", F.hour("ts").alias("hour"))
        .agg(*confusion_counts(), true_negatives)
        .withColumn("hour", F.col("hour").cast("string"))
    )
    segments = base_counts.unpivot(
        list(count_cols), list(dimensions), "dimension", "segment"
    )
    return with_precision_recall(
        segments.groupBy("dimension", "segment").agg(*sums(*count_cols))
    )


def compute_precision_recall_curve(
    scored: DataFrame, steps_per_unit: int = 4
) -> DataFrame:
    """Compute precision and recall per ``cutoff``, treating scores at or above it as positive."""
    score, label = F.col("zscore"), F.col("injected")
    floored = F.floor(score * steps_per_unit) / steps_per_unit
    cutoff = F.when(F.abs(score) < _DOUBLE_INTEGRAL_THRESHOLD, floored).otherwise(score)
    score_bins = checkpoint(
        scored.filter(is_finite(score) & label.isNotNull())
        .groupBy(cutoff.alias("cutoff"))
        .agg(F.count_if(label).alias("real"), F.count_if(~label).alias("ordinary"))
        .withColumn("downwards", -F.col("cutoff"))
    )
    curve = split_by_range(score_bins, "downwards", width=1024).accumulate(
        tp=cumulative_agg(F.sum, "real"),
        fp=cumulative_agg(F.sum, "ordinary"),
        incidents=overall_agg(F.sum, "real"),
    )
    false_negatives = (F.col("incidents") - F.col("tp")).alias("fn")
    return with_precision_recall(curve.select("cutoff", "tp", "fp", false_negatives))


def compute_time_to_detection(scored: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Compute the time to the first flagged event of each true incident, or null if undetected.

    Labelled events are sessionized into incidents per route, with a maximum gap of
    ``gap_minutes``. Staff need only the first alert, so a missed incident matters far more than
    per-event recall suggests.
    """
    counts_by_ts = checkpoint(
        scored.filter("injected")
        .filter(all_not_null("ts", "route"))
        .groupBy("route", F.col("ts").alias("started"))
        .agg(F.count("*").alias("events"), F.count_if("is_anomaly").alias("flagged"))
        .withColumn("ended", F.col("started"))
    )
    detected_at = F.min(F.when(F.col("flagged") > 0, F.col("ended"))).alias(
        "detected_at"
    )
    return (
        with_session_start(counts_by_ts, ["route"], minutes(gap_minutes), "incident")
        .groupBy("route", F.col("incident").alias("started"))
        .agg(F.max("ended").alias("ended"), *sums("events", "flagged"), detected_at)
        .withColumn("detection_s", seconds_between("started", "detected_at"))
    )
