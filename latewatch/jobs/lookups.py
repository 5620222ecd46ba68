"""Build and update the weather and calendar lookup tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.schemas import LONG, STRING, WEATHER_LOOKUP, make_schema
from latewatch.sinks.parquet import VersionedTable
from latewatch.sources.calendar import parse_calendar_entries
from latewatch.sources.weather import weather_by_hour

logger = logging.getLogger(__name__)

MERGED_CALENDAR_SCHEMA = make_schema(date_key=STRING, event=STRING, file_id=LONG)


def build_weather_lookup(responses: DataFrame, target: str) -> DataFrame:
    """Rebuild the weather lookup at ``target`` from ``responses`` and return it."""
    table = VersionedTable(responses.sparkSession, target, WEATHER_LOOKUP)
    written = table.replace(weather_by_hour(responses))
    logger.info("Saved the weather of %d hours to %s", written.count(), target)
    return written


def merge_calendar(files: DataFrame, initial: DataFrame, target: str) -> DataFrame:
    """Upsert the entries from ``files`` into the calendar at ``target`` and return it.

    If the target does not exist, it is initialized from ``initial``. Each entry stores its source
    ``file_id``, so a redelivered older file cannot overwrite entries from a newer one.
    """
    table = VersionedTable(files.sparkSession, target, MERGED_CALENDAR_SCHEMA)
    current = table.read() if table.has_reached(0) else initial
    entries = current.unionByName(
        parse_calendar_entries(files), allowMissingColumns=True
    )
    latest = entries.groupBy("date_key").agg(
        F.max(F.struct("file_id", "event")).alias("newest")
    )
    return table.replace(latest.select("date_key", "newest.*"))
