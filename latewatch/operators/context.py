"""Enrichment of events with weather and calendar labels by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.clock import day, hour_number, parse_datetime_strict
from latewatch.operators.lookup import Lookup
from latewatch.session import run_concurrently
from latewatch.sources.tables import read_optional_table
from latewatch.sources.weather import UNKNOWN_WEATHER, weather_by_hour


def known_hours(weather: DataFrame) -> DataFrame:
    """Return the weather lookup keyed by ``hour_no``, dropping rows with a malformed hour key."""
    hour_start = parse_datetime_strict(
        F.concat("hour_key", F.lit(":00")), r"\d{4}-\d\d-\d\dT\d\d:00", "timestamp_ntz"
    )
    return weather.select(hour_number(hour_start).alias("hour_no"), "weather").dropna()


def event_days(calendar_df: DataFrame) -> DataFrame:
    """Return named calendar entries keyed by ``day``, dropping rows with a malformed date key."""
    date = parse_datetime_strict("date_key", r"\d{4}-\d\d-\d\d", "date")
    return calendar_df.select(date.alias("day"), "event").dropna()


class Context:
    """Weather and calendar lookups for enriching batch or streaming events.

    The few lookup keys are parsed once to avoid formatting every event's timestamp. The joins
    preserve the row count, and weather is not forward-filled between hours.
    """

    def __init__(self, weather: DataFrame, calendar_df: DataFrame):
        self._weather, self._calendar = run_concurrently(
            weather.sparkSession,
            lambda: Lookup(known_hours(weather).toDF("_hour", "_weather"), "_hour"),
            lambda: Lookup(event_days(calendar_df).toDF("_day", "_event"), "_day"),
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Context":
        """Load ``weather_responses`` and ``calendar_days``, treating a missing table as empty."""
        responses_df = read_optional_table(spark, data_dir, "weather_responses")
        calendar_df = read_optional_table(spark, data_dir, "calendar_days")
        return cls(weather_by_hour(responses_df), calendar_df)

    def add_to(self, events_df: DataFrame) -> DataFrame:
        """Set ``weather`` and ``event`` from the lookups, defaulting to ``unknown`` and null."""
        defaults = {
            "weather": F.lit(UNKNOWN_WEATHER),
            "event": F.lit(None).cast("string"),
        }
        return self.complete(events_df.withColumns(defaults))

    def complete(self, events_df: DataFrame) -> DataFrame:
        """Fill ``weather`` if null or ``unknown`` and ``event`` if null, keeping other values."""
        keyed_df = events_df.withColumns(
            {"_hour": hour_number("ts"), "_day": day("ts")}
        )
        joined_df = self._calendar.join(self._weather.join(keyed_df))
        known_weather = F.when(F.col("weather") != UNKNOWN_WEATHER, F.col("weather"))
        filled_cols = {
            "weather": F.coalesce(known_weather, "_weather", "weather"),
            "event": F.coalesce("event", "_event"),
        }
        return joined_df.withColumns(filled_cols).select(*events_df.columns)
