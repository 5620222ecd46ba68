"""Parse CSV exports of historical delays.

Columns and column order vary between exports, so each file is parsed using its own header.
Spark's CSV source would apply one file's header to every file, so records are split here instead.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import parse_datetime_strict
from latewatch.functions.columns import evaluate_once
from latewatch.functions.numbers import finite_or_null
from latewatch.functions.parsing import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    csv_unquote,
)
from latewatch.operators.ranking import top
from latewatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, make_schema
from latewatch.sources.weather import UNKNOWN_WEATHER
from latewatch.workspace import checkpoint

# Order matters: only the first missing column is reported.
REQUIRED_COLUMNS = ("Date", "Time", "Line", "Station", "Min Delay")

FILE_ORDER = ("file_id", "record_no")
HISTORY_EVENTS = make_schema(
    file_id=LONG,
    record_no=LONG,
    ts=TIMESTAMP_NTZ,
    route=STRING,
    station=STRING,
    delay_min=DOUBLE,
)

# Number of files a bounded replay scans on its first attempt.
_INITIAL_FILE_COUNT = 64

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"^([01]?\d|2[0-3]):[0-5]?\d\z"
_DELAY_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into typed records with a 1-based ``record_no``.

    Invalid records have a rejection ``reason`` and the offending text in ``detail``. Record 0 is a
    file-level record. If the header lacks a required column, record 0 reports it with the reason
    ``missing_column`` and the file produces no other records.

    Each file is a single column value, parsed by the task that reads it. For large exports, use
    ``read_exports``, which reads the files directly in parallel splits.
    """
    lines = F.when(F.col("_missing").isNull(), split_csv_records("content")).otherwise(
        F.array(F.lit(""))
    )
    records = F.posexplode(lines).alias("record_no", "_record")
    files_with_layout = locate_columns(files, "content")
    return parse_records(
        files_with_layout.select("file_id", "_missing", "_places", records)
    )


def locate_columns(files: DataFrame, text_col: str) -> DataFrame:
    """Find the required columns in the CSV header at the start of ``text_col``.

    Adds their indices as ``_places`` and the first missing column name, if any, as ``_missing``.
    """
    missing_names = (
        F.when(~F.array_contains("_header", name), name) for name in REQUIRED_COLUMNS
    )
    return evaluate_once(
        evaluate_once(files, _header=parse_csv_header(text_col)),
        _missing=F.coalesce(*missing_names),
        _places=F.array(
            *(_last_index_of("_header", name) for name in REQUIRED_COLUMNS)
        ),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``_record`` into typed columns using its file's ``locate_columns`` output."""
    date, time, route, station, delay = (
        csv_unquote(F.coalesce(F.get("_fields", F.col("_places")[index]), F.lit("")))
        for index in range(len(REQUIRED_COLUMNS))
    )
    fields_df = evaluate_once(records, _fields=split_csv_fields("_record"))
    raw_df = evaluate_once(
        fields_df, _date=date, _time=time, route=route, station=station, _delay=delay
    )
    return _cast_and_validate(raw_df)


def _last_index_of(header_col: str, name: str) -> Column:
    return (
        F.array_size(header_col) - F.array_position(F.reverse(header_col), name)
    ).cast("int")


def _cast_and_validate(raw_df: DataFrame) -> DataFrame:
    date = F.col("_date")
    time = F.col("_time")
    delay = F.col("_delay")
    hours, minutes = (
        F.substring_index(time, ":", index).try_cast("int") for index in (1, -1)
    )
    parsed_df = evaluate_once(
        raw_df,
        _day=parse_datetime_strict(F.substring(date, 1, 10), _DATE_PATTERN, "date"),
        _clock=F.when(
            time.rlike(_TIME_PATTERN), F.make_dt_interval(hours=hours, mins=minutes)
        ),
        delay_min=F.when(delay.rlike(_DELAY_PATTERN), delay.try_cast("double")),
    )

    def make_error(reason: str, detail: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), detail.alias("detail"))

    validation_error = (
        F.when(
            F.col("_missing").isNotNull(),
            make_error("missing_column", F.col("_missing")),
        )
        .when(F.col("record_no") == 0, None)
        .when(F.col("_day").isNull(), make_error("bad_date", date))
        .when(F.col("_clock").isNull(), make_error("bad_time", time))
        .when(finite_or_null("delay_min").isNull(), make_error("bad_delay", delay))
    )
    return parsed_df.select(
        "file_id",
        F.col("record_no").cast("long"),
        (F.col("_day").cast("timestamp_ntz") + F.col("_clock")).alias("ts"),
        "route",
        "station",
        "delay_min",
        validation_error["reason"].alias("reason"),
        validation_error["detail"].alias("detail"),
    )


def is_valid_record() -> Column:
    return (F.col("record_no") > 0) & F.col("reason").isNull()


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that are valid delay events, including duplicates."""
    return records.filter(is_valid_record()).select(*HISTORY_EVENTS.names)


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records and files that failed validation, with their rejection reasons."""
    return records.filter(F.col("reason").isNotNull()).select(
        *FILE_ORDER, "reason", "detail"
    )


def take_first_valid_records(files: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` valid records in file order, numbered by ``event_no``.

    Parses an exponentially growing prefix of the files until it contains ``n`` valid records or
    covers every file. Later files can't affect the result, so this stays cheap on a long history.
    """
    for file_limit in (
        _INITIAL_FILE_COUNT * 16**attempt for attempt in itertools.count()
    ):
        file_ids = files.select("file_id").orderBy("file_id").limit(file_limit)
        file_count, max_file_id = file_ids.agg(F.count("*"), F.max("file_id")).first()
        records = filter_valid_records(
            parse_exports(files.filter(F.col("file_id") <= max_file_id))
        )
        first_records = checkpoint(top(records, n, FILE_ORDER))
        if file_count < file_limit or first_records.count() == n:
            break
    return first_records.select(
        F.col("rank").cast("long").alias("event_no"), *HISTORY_EVENTS.names
    )


def without_context(records: DataFrame) -> DataFrame:
    """Add defaults for the columns that exports lack: ``weather``, ``event`` and ``injected``."""
    return records.withColumns(
        {
            "weather": F.lit(UNKNOWN_WEATHER),
            "event": F.lit(None).cast("string"),
            "injected": F.lit(False),
        }
    )
