"""Validate typed delay events for scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.columns import all_not_null
from latewatch.functions.numbers import is_finite
from latewatch.sources.tables import read_table

_REQUIRED_COLUMNS = ("ts", "route", "station", "delay_min")


def is_scorable() -> Column:
    """Return true if all required columns are non-null and the delay is finite, otherwise false."""
    return all_not_null(*_REQUIRED_COLUMNS) & is_finite("delay_min")


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with the first failed check as ``reason``."""
    null_reasons = (
        F.when(F.col(name).isNull(), f"missing_{name}") for name in _REQUIRED_COLUMNS
    )
    reason = F.coalesce(*null_reasons, F.lit("bad_delay"))
    return events.filter(~is_scorable()).withColumn("reason", reason)


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorable rows of ``delay_events``, including duplicates."""
    return read_table(spark, data_dir, "delay_events").filter(is_scorable())
