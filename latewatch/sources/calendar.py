"""Parse calendar files: JSON objects that map dates to holiday or public event names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from latewatch.functions.parsing import parse_json_object
from latewatch.schemas import STRING


def parse_json_entries(files: DataFrame, key: str, value: str) -> DataFrame:
    """Parse the JSON object in each file's ``content`` into key-value rows, deduplicated by key.

    For duplicate keys, keep the last occurrence in the file with the highest ``file_id``. Missing
    files and files that are not a complete JSON object produce no rows.
    """
    entries = F.posexplode(parse_json_object("content", MapType(STRING, STRING)))
    latest_entry = F.max_by(
        F.struct(value, "file_id"), F.struct("file_id", "_position")
    )
    return (
        files.select("file_id", entries.alias("_position", key, value))
        .groupBy(key)
        .agg(latest_entry.alias("_winner"))
        .select(key, "_winner.*")
    )


def parse_calendar_entries(files: DataFrame) -> DataFrame:
    """Return the ``event`` and source ``file_id`` for each ``date_key``."""
    return parse_json_entries(files, "date_key", "event")
