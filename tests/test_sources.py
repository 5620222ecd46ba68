"""Tests for source parsing and validation. All malformed messages and files are synthetic."""

import csv
import io
import json
import math
import random
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from latewatch import schemas
from latewatch.jobs.archiving import load_export
from latewatch.settings import BROADCAST_BYTES
from latewatch.sources.calendar import parse_calendar_entries
from latewatch.sources.csv_files import read_exports
from latewatch.sources.events import is_scorable, rejected_events
from latewatch.sources.files import read_json_lookup, read_weather_responses
from latewatch.sources.history import (
    REQUIRED_COLUMNS,
    take_first_valid_records,
    parse_exports,
    filter_rejected_records,
    filter_valid_records,
)
from latewatch.sources.tables import read_table
from latewatch.sources.weather import explode_hourly_weather, weather_by_hour
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    make_stored_df,
    collect_tuples,
)

HEADER = "Date,Time,Line,Station,Min Delay\n"


def make_history_files_df(spark, *contents):
    rows = (
        {"file_id": file_id, "content": text}
        for file_id, text in enumerate(contents, 1)
    )
    return make_df(spark, schemas.HISTORY_FILES, rows)


def append_json_field(message, field):
    return f"{message[:-1]}, {field}}}"


def test_rejected_records_report_first_validation_failure(spark):
    cases = {
        "01/05/2024,25:00,A,X,4": ("bad_date", "01/05/2024"),
        "2024-02-30 noon,07:03,A,X,4": ("bad_date", "2024-02-30 noon"),
        "2024-1-5 00:00,07:03,A,X,4": ("bad_date", "2024-1-5 00:00"),
        HEADER.strip(): ("bad_date", "Date"),
        " ": ("bad_date", " "),
        '""': ("bad_date", ""),
        "2024-01-05": ("bad_time", ""),
        "2024-01-05,07:03:00,A,X,nan": ("bad_time", "07:03:00"),
        "2024-01-05,24:00,A,X,4": ("bad_time", "24:00"),
        "2024-01-05,7:60,A,X,4": ("bad_time", "7:60"),
        "2024-01-05,07:03,A,X": ("bad_delay", ""),
        "2024-01-05,07:03,A,X,7d": ("bad_delay", "7d"),
        "2024-01-05,07:03,A,X, nan": ("bad_delay", " nan"),
        "2024-01-05,07:03,A,X,1e999": ("bad_delay", "1e999"),
        '2024-01-05,07:03,A,X,"4,""5"""': ("bad_delay", '4,"5"'),
    }
    rejected_df = filter_rejected_records(
        parse_exports(make_history_files_df(spark, HEADER + "\n\n".join(cases)))
    )
    assert_same_rows(
        rejected_df, [(1, n, *error) for n, error in enumerate(cases.values(), 1)]
    )


def test_columns_are_resolved_from_each_file_header(spark):
    files_df = make_history_files_df(
        spark,
        '\ufeff"Min Delay",Line,Station,Time,Date,Line\r\n -2 ,no,,2:5,2024-3-10,B,more',
        HEADER + "2024-01-05T00:00:00,07:03,, X ,.5\n",
        "Date,Time,line,Place,Min Delay\n2024-01-05,07:03,A,X,4",
        HEADER,
        "",
    )
    assert_same_rows(
        filter_valid_records(parse_exports(files_df)),
        [
            (1, 1, datetime(2024, 3, 10, 2, 5), "B", "", -2.0),
            (2, 1, datetime(2024, 1, 5, 7, 3), "", " X ", 0.5),
        ],
    )
    assert_same_rows(
        filter_rejected_records(parse_exports(files_df)),
        [(3, 0, "missing_column", "Line"), (5, 0, "missing_column", "Date")],
    )


@pytest.mark.parametrize("split_bytes", [None, 10**8, 2_000])
def test_quoted_csv_fields_round_trip(spark, configure, tmp_path, split_bytes):
    rng = random.Random(0)
    names = [
        "".join(rng.choices('a ,"\n\r\\\xe9', k=rng.randrange(6))) for _ in range(600)
    ]
    pairs = [*zip(names, names[1:]), ('"' * 50_000, "a,\n" * 50_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(("2024-01-05", "07:03", *pair, 4) for pair in pairs)
    records_df = parse_exports(make_history_files_df(spark, HEADER + buffer.getvalue()))
    if split_bytes:
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        (tmp_path / "export.csv").write_text(HEADER + buffer.getvalue(), newline="")
        records_df = read_exports(spark, str(tmp_path))
    actual = collect_tuples(
        filter_valid_records(records_df).orderBy("record_no"),
        "record_no",
        "route",
        "station",
    )
    assert actual == [(record_no, *pair) for record_no, pair in enumerate(pairs, 1)]


def test_csv_file_source_matches_table_source(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 32)
    contents = [
        '\ufeff"Min Delay",Line,"a\nb",Station,Time,Date,Line\r\n -2 ,no,,,2:5,2024-3-10,B,more',
        "\n\r\n"
        + HEADER
        + '2024-01-05,07:03,"\n\n",X,.5\r\n\r\nnever\n\n2024-01-05,07:03,,,1',
        "Date,Time,line,Place,Min Delay\n2024-01-05,07:03,A,X,4",
        HEADER,
        "",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content, newline="")
    csv_df = read_exports(spark, str(tmp_path))
    table_df = parse_exports(make_history_files_df(spark, *contents))
    assert_same_rows(filter_valid_records(csv_df), filter_valid_records(table_df))
    assert_same_rows(filter_rejected_records(csv_df), filter_rejected_records(table_df))


def test_partition_size_is_bounded_by_split_size(spark, configure, tmp_path):
    line = "2024-01-05,07:03,A,X,4\n"
    configure("spark.sql.files.maxPartitionBytes", 100 * len(line))
    (tmp_path / "export.csv").write_text(HEADER + line * 1_000)
    valid_df = filter_valid_records(read_exports(spark, str(tmp_path)))
    by_partition = valid_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [size for _, size in collect_tuples(by_partition.count())]
    assert sum(sizes) == 1_000 and max(sizes) <= 100


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_records_are_numbered_per_file_within_a_partition(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    names = ["a", "b\n\n\n\nc", "d", "e\nf"]
    text = "".join(f'2024-01-05,07:03,A,"{name}",4\n\n' for name in names)
    for file_id, suffix in enumerate(['"never closed\n\n', "", ""], 1):
        (tmp_path / f"{file_id}.csv").write_text(HEADER + text + suffix)
    valid_df = filter_valid_records(read_exports(spark, str(tmp_path)))
    expected = [
        (file_id, *record) for file_id in (1, 2, 3) for record in enumerate(names, 1)
    ]
    assert_same_rows(valid_df.select("file_id", "record_no", "station"), expected)


def test_exports_table_is_scanned_once(spark, data_dir):
    records_df = parse_exports(read_table(spark, data_dir, "history_files"))
    assert get_executed_plan(records_df).count("FileScan") == 1


@pytest.mark.parametrize(
    ("content", "column"), [("", "Date"), ("Date,Time,Line\n", "Station")]
)
def test_load_export_reports_missing_column(spark, tmp_path, content, column):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(ValueError, match=f"no column '{column}'"):
        load_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/events")


def test_parsed_exports_match_stdlib_csv_reader(spark, data_dir):
    files_df = read_table(spark, data_dir, "history_files")
    expected = []
    for file_id, content in collect_tuples(files_df, "file_id", "content"):
        reader = csv.DictReader(
            io.StringIO(content.removeprefix("\ufeff"), newline=""), restval=""
        )
        for record_no, fields in enumerate(reader, 1):
            with suppress(KeyError, ValueError):
                date, time, route, station, delay = (
                    fields[name] for name in REQUIRED_COLUMNS
                )
                day = datetime.strptime(date[:10], "%Y-%m-%d")
                ts = datetime.combine(day, datetime.strptime(time, "%H:%M").time())
                if math.isfinite(float(delay)):
                    expected.append(
                        (file_id, record_no, ts, route, station, float(delay))
                    )
    assert_same_rows(filter_valid_records(parse_exports(files_df)), expected)


def test_invalid_records_do_not_count_towards_replay_limit(spark):
    valid = "2024-01-05,07:03,A,X,4\n"
    invalid = "never,07:03,A,X,4\n"
    files_df = make_history_files_df(
        spark, HEADER + invalid + valid, *[HEADER + invalid] * 300, HEADER + valid * 3
    )
    limited_df = take_first_valid_records(files_df, 3)
    expected = [(1, 1, 2), (2, 302, 1), (3, 302, 2)]
    assert collect_tuples(limited_df, "event_no", "file_id", "record_no") == expected


def test_weather_categories(spark):
    cases = [
        (0.1, 5.0, 61, "snow"),
        (0.0, 1.0, 85, "snow"),
        (0.0, 0.2, 0, "rain"),
        (0.0, 0.0, 95, "rain"),
        (0.0, 0.0, 66, "clear"),
        (math.nan, math.nan, 0, "clear"),
        (None, None, None, "clear"),
    ]
    *measurements, categories = zip(*cases)
    hourly = dict(zip(schemas.HOURLY_WEATHER.names, [["t"] * 9, *measurements]))
    responses_df = make_df(
        spark, schemas.WEATHER_RESPONSES, [{"response_id": 1, "hourly": hourly}]
    )
    assert collect_tuples(
        explode_hourly_weather(responses_df), "pos", "weather"
    ) == list(enumerate(categories))


def test_calendar_keeps_latest_entry_per_key(spark):
    files_df = make_history_files_df(
        spark, '{"a": "1", "b": "1"}', '{"a": "2", "a": null, "c ": 3}', '{"b": "cut'
    )
    assert_same_rows(
        parse_calendar_entries(files_df),
        [("a", None, 2), ("b", "1", 1), ("c ", "3", 2)],
    )


def test_every_event_is_either_scorable_or_rejected(spark):
    invalid_rows = [
        {"ts": None, "route": None},
        {"station": None},
        {"delay_min": math.nan},
    ]
    events_df = make_stored_df(spark, [{"route": "", "injected": None}, *invalid_rows])
    assert collect_tuples(events_df.filter(is_scorable()), "id") == [(1,)]
    reasons = [(2, "missing_ts"), (3, "missing_station"), (4, "bad_delay")]
    assert collect_tuples(rejected_events(events_df), "id", "reason") == reasons


def test_file_ids_follow_natural_path_order(spark, tmp_path):
    for name in ("b10.csv", "a b+.csv", "b9.csv"):
        (tmp_path / name).write_text(
            f"{HEADER}2024-01-05,07:03,A,{name},4", encoding="utf-8-sig"
        )
    valid_df = filter_valid_records(read_exports(spark, str(tmp_path)))
    expected = [(1, "a b+.csv"), (2, "b9.csv"), (3, "b10.csv")]
    assert collect_tuples(valid_df.orderBy("file_id"), "file_id", "station") == expected


def test_later_weather_file_overrides_overlapping_hours(spark, tmp_path):
    for name, codes in {"1.json": [71, 71, 71], "2.json": [0, 61]}.items():
        times = ["2024-01-01T07:00", "2024-01-01T07:30", "2024-01-01T08:00"]
        hourly = dict(
            time=times, snowfall=[0] * 3, precipitation=[0] * 3, weather_code=codes
        )
        (tmp_path / name).write_text(
            json.dumps({"latitude": 1.5, "hourly": hourly}, indent=1)
        )
    weather_df = weather_by_hour(read_weather_responses(spark, str(tmp_path)))
    assert_same_rows(weather_df, [("2024-01-01T07", "rain"), ("2024-01-01T08", "snow")])


def test_missing_lookup_file_returns_empty_dataframe(spark, tmp_path):
    path = tmp_path / "calendar.json"
    assert collect_tuples(read_json_lookup(spark, str(path), "date_key", "event")) == []
    path.write_text('{"2024-01-01": "Fair"}')
    lookup_df = read_json_lookup(spark, str(path), "date_key", "event")
    assert collect_tuples(lookup_df) == [("2024-01-01", "Fair")]
