"""Counts and ratios shared by the reports on scored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import is_rush_hour

# Display value for days without a calendar label. Some writers store this instead of null.
REGULAR_DAY = "Regular day"


def is_event_day() -> Column:
    return F.coalesce(F.col("event") != REGULAR_DAY, F.lit(False))


def condition_indicators() -> dict[str, Column]:
    """Return a 0/1 indicator for each condition thought to make incidents more likely."""
    conditions = {
        "rush": is_rush_hour("ts"),
        "rain": F.col("weather").eqNullSafe("rain"),
        "snow": F.col("weather").eqNullSafe("snow"),
        "event_day": is_event_day(),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def event_counts() -> list[Column]:
    """Return the ``events`` and ``anomalies`` aggregates. A null flag is not an anomaly."""
    return [F.count("*").alias("events"), F.count_if("is_anomaly").alias("anomalies")]


def confusion_counts(label: str = "injected") -> list[Column]:
    """Return the ``tp``, ``fp`` and ``fn`` aggregates, ignoring rows with a null flag or label."""
    predicted = F.col("is_anomaly")
    actual = F.col(label)
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
    ]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each count column, keeping its name and defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to confusion counts. A zero denominator gives 0."""
    tp = F.col("tp")
    return counts.withColumns(
        {
            "precision": tp / F.greatest(tp + F.col("fp"), F.lit(1)),
            "recall": tp / F.greatest(tp + F.col("fn"), F.lit(1)),
        }
    )
