"""Read raw files into DataFrames that match the input table schemas."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.filesystem import FileSystem
from latewatch.operators.lookup import Lookup
from latewatch.schemas import HISTORY_FILES, HOURLY_WEATHER, LONG, STRING, make_schema
from latewatch.sources.calendar import parse_json_entries
from latewatch.sources.tables import empty_table, create_local_df

# Spark reports paths with either one or three slashes after the URI scheme, depending on the API.
_URI_SCHEME_PATTERN = r"^[\w.+-]+:/+"


def read_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read all files under ``path``, adding each row's ``file`` and ``split`` start offset."""
    df = (
        spark.read.format(file_format)
        .options(recursiveFileLookup=True, **options)
        .load(path)
    )
    file_path = F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    return df.withColumns(
        {"file": file_path, "split": F.col("_metadata.file_block_start")}
    )


def build_file_id_lookup(df: DataFrame) -> Lookup:
    """Assign a 1-based ``file_id`` to each input ``file`` of ``df``, including zero-byte files.

    Paths are ordered by natural sort, so part 9 comes before part 10.
    """
    paths = sorted(
        (re.sub(_URI_SCHEME_PATTERN, "", path) for path in df.inputFiles()),
        key=_natural_sort_key,
    )
    files = list(enumerate(paths, 1))
    return Lookup(
        create_local_df(df.sparkSession, files, make_schema(file_id=LONG, file=STRING)),
        "file",
    )


def _natural_sort_key(path: str) -> tuple[list, str]:
    tokens = re.split(r"([0-9]+)", unquote(path))
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], path


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty UTF-8 file as one row. Intended for small files such as JSON lookups."""
    files = read_files(spark, path, "binaryFile")
    return (
        build_file_id_lookup(files)
        .join(files)
        .select(
            "file_id",
            F.substring_index("path", "/", -1).alias("file_name"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        )
    )


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved weather archive JSON responses. Paths that sort later are newer revisions."""
    response = F.from_json("content", make_schema(hourly=HOURLY_WEATHER))
    return read_whole_files(spark, path).select(
        F.col("file_id").alias("response_id"), response["hourly"].alias("hourly")
    )


def read_json_lookup(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read JSON objects into a lookup table with unique keys; empty if ``path`` does not exist."""
    path_exists = FileSystem(spark, path).exists(path)
    files = (
        read_whole_files(spark, path)
        if path_exists
        else empty_table(spark, HISTORY_FILES)
    )
    return parse_json_entries(files, key, value).drop("file_id")
