"""Explicit schemas for the tables that the jobs read and write. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DELAY_EVENTS = make_schema(
    seq=LONG,
    ts=TIMESTAMP_NTZ,
    route=STRING,
    station=STRING,
    delay_min=DOUBLE,
    injected=BOOLEAN,
)
SCORED_DELAY_EVENTS = StructType(
    [*DELAY_EVENTS, *make_schema(zscore=DOUBLE, is_anomaly=BOOLEAN)]
)
FEED_MESSAGES = make_schema(seq=LONG, payload=STRING, received_at_ms=LONG)
HISTORY_FILES = make_schema(file_id=LONG, file_name=STRING, content=STRING)

SCORED_COLUMNS = {
    "ts": TIMESTAMP_NTZ,
    "route": STRING,
    "station": STRING,
    "delay_min": DOUBLE,
    "weather": STRING,
    "event": STRING,
    "zscore": DOUBLE,
    "is_anomaly": BOOLEAN,
    "injected": BOOLEAN,
    "latency_ms": DOUBLE,
}
STORED_EVENTS = make_schema(id=LONG, **SCORED_COLUMNS)
SCORED_MESSAGES = make_schema(seq=LONG, **SCORED_COLUMNS)
REJECTED_MESSAGES = make_schema(seq=LONG, payload=STRING, reason=STRING)

HOURLY_WEATHER = make_schema(
    time=ArrayType(STRING),
    snowfall=ArrayType(DOUBLE),
    precipitation=ArrayType(DOUBLE),
    weather_code=ArrayType(INT),
)
WEATHER_RESPONSES = make_schema(response_id=LONG, hourly=HOURLY_WEATHER)
WEATHER_LOOKUP = make_schema(hour_key=STRING, weather=STRING)

CALENDAR_DAYS = make_schema(date_key=STRING, event=STRING)
CALENDAR_FILES = make_schema(file_id=LONG, content=STRING)

STATIONS = make_schema(station=STRING, lat=DOUBLE, lon=DOUBLE)
ROUTE_STOPS = make_schema(route=STRING, stop_no=LONG, station=STRING)

INPUT_TABLES = {
    "delay_events": DELAY_EVENTS,
    "feed_messages": FEED_MESSAGES,
    "history_files": HISTORY_FILES,
    "stored_events": STORED_EVENTS,
    "weather_responses": WEATHER_RESPONSES,
    "calendar_days": CALENDAR_DAYS,
    "calendar_files": CALENDAR_FILES,
    "stations": STATIONS,
    "route_stops": ROUTE_STOPS,
}
