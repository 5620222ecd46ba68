"""A small synthetic dataset of the edge cases most likely to break a query."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import make_payload, write_tables

ROUTES = ["A"] * 8 + ["B"] * 4 + ["C", "a", "A ", "", "車庫", "R" * 5_000, None]
STATIONS = ["North", "Mid", "South", "Far"] * 4
STATIONS += ["north ", "\u00c9", "E\u0301", "\U0001f600", "\uffff", "", None]
EDGE_CASE_DELAYS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    1 / 3,
    1e-7,
    123_456.789,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 8),
    datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime(9999, 11, 1),
]

# Dates around two DST transitions, the training cutoff and the forecast week.
DAYS = [
    datetime(2023, 11, 5),
    *(datetime(2024, 2, 25) + timedelta(days=d) for d in (0, 7, 14, 30)),
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        output_dir,
        delay_events=[
            {"seq": seq, **_make_event(rng)} for seq in _make_positions(rng, 1_500)
        ],
        stored_events=_make_stored_events(rng),
        feed_messages=_make_feed_messages(rng),
        history_files=_make_history_files(rng),
        weather_responses=[_make_weather_response(rng, i) for i in range(8)]
        + [{"response_id": 9}],
        calendar_days=[
            {"date_key": "2024-03-10", "event": "Clock day"},
            {"date_key": "2024-3-3", "event": "Unpadded"},
            {"date_key": "2024-02-25 ", "event": "Padded"},
            {"date_key": "2024-02-30", "event": "Impossible"},
            {"date_key": "2023-11-05", "event": ""},
            {"date_key": "2024-03-26", "event": None},
        ],
        calendar_files=[
            {
                "file_id": 3,
                "content": '{"2024-03-10": null, "a": 1, "b": [1,2], "a": true}',
            },
            {"file_id": -1, "content": '{"2024-03-10": "Old", "2024-3-3": "\\u00e9"}'},
            {"file_id": 4, "content": '{"c": "complete"} and more'},
            {"file_id": 5, "content": ""},
            {"file_id": 6},
        ],
        stations=[
            {"station": "North", "lat": 10.0, "lon": 179.999},
            {"station": "Mid", "lat": 10.0, "lon": -179.997},
            {"station": "South", "lat": 10.006, "lon": -179.997},
            {"station": "\u00c9", "lat": math.nan, "lon": 0.0},
            {"station": "\U0001f600", "lat": 90.0, "lon": 0.0},
            {"station": "\uffff", "lat": 89.999, "lon": 120.0},
            {"station": "", "lat": 0.0, "lon": math.inf},
            {"station": "Unused", "lat": 0.0, "lon": 0.0},
        ],
        route_stops=[
            {"route": route, "stop_no": stop_no, "station": station}
            for route, stops in {
                "A": ["North", "Mid", "South", "North"],
                "B": ["Far"],
            }.items()
            for stop_no, station in enumerate(stops, 1)
        ],
    )


def _make_positions(rng: random.Random, count: int) -> list[int]:
    return [*rng.sample(range(-6_000, 9_000), count - 1), 2**52]


def _make_event(rng: random.Random) -> dict:
    is_incident = rng.random() < 0.06
    ts = rng.choice(DAYS) + timedelta(minutes=5 * rng.randrange(110))
    delay = round(rng.uniform(20, 60) if is_incident else rng.gauss(4, 1.5), 1)
    return {
        "ts": rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else ts,
        "route": rng.choice(ROUTES),
        "station": rng.choice(STATIONS),
        "delay_min": rng.choice(EDGE_CASE_DELAYS) if rng.random() < 0.05 else delay,
        "injected": None if rng.random() < 0.05 else is_incident,
    }


def _make_stored_events(rng: random.Random) -> list[dict]:
    weather_values = ["clear", "clear", "rain", "snow", "unknown", "Snow", None]
    events = [
        {**_make_event(rng), "weather": rng.choice(weather_values)} for _ in range(900)
    ]
    events += [events[0]] * 50 + rng.sample(events, 50)
    return [
        {
            "id": event_id,
            **event,
            "event": rng.choice([None, None, "Regular day", "Fair", ""]),
            "zscore": rng.choice(
                [None, math.nan, -math.inf, 1.005, -0.25, 5e3, rng.gauss(0, 3)]
            ),
            "is_anomaly": rng.choice(
                [None, True, False, False, event["station"] in STATIONS[:3]]
            ),
            "latency_ms": rng.choice(
                [None, math.nan, math.inf, -12.5, rng.randrange(4_000) / 8]
            ),
        }
        for event_id, event in zip(_make_positions(rng, len(events)), events)
    ]


def _make_feed_messages(rng: random.Random) -> list[dict]:
    # The malformed payloads are synthetic test data.
    payloads = [
        None,
        "",
        "[]",
        "null",
        '"text"',
        make_payload()[:-9],
        make_payload() + "x",
        f"[{make_payload()}]",
    ]
    payloads += [make_payload(delay_min="4.5"), make_payload(injected=1)]
    payloads += [make_payload(route=17), make_payload(weather=...)]
    for _ in range(600):
        event = _make_event(rng)
        event["ts"] = event["ts"] and event["ts"].isoformat()
        context = dict(
            weather=rng.choice(["unknown", "rain"]), event=rng.choice([None, ..., "F"])
        )
        payloads.append(
            make_payload(
                **event, **context, produced_at_ms=rng.randrange(-(10**7), 10**8) / 4
            )
        )
    payloads += [payloads[-1]] * 30
    return [
        {
            "seq": seq,
            "payload": payload,
            "received_at_ms": rng.randrange(-(10**6), 10**8),
        }
        for seq, payload in zip(_make_positions(rng, len(payloads)), payloads)
    ]


def _make_history_files(rng: random.Random) -> list[dict]:
    contents = ["", "\ufeff", "Date,Time,Line,Station,Min Delay"]
    contents.append("Date,Time,Line\n2024-01-01,1:1,A")
    dates = ["2024-03-10", "2024-3-9", "2024-03-10T00:00", "2023-02-29"]
    for line_ending in ("\n", "\r\n") * 2:
        columns = rng.sample(
            ["Date", "Time", "Line", "Station", "Min Delay", "Note"], 6
        )
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, columns, lineterminator=line_ending)
        writer.writeheader()
        for _ in range(120):
            event = _make_event(rng)
            writer.writerow(
                {
                    "Date": rng.choice(dates),
                    "Time": rng.choice(
                        ["02:30", "7:5", "23:59", "00:00", "24:00", "07:03:00"]
                    ),
                    "Line": event["route"],
                    "Station": event["station"],
                    "Min Delay": event["delay_min"],
                    "Note": rng.choice(["", 'says "wait", twice', "two\r\n\r\nlines"]),
                }
            )
        contents.append(buffer.getvalue())
    contents += [contents[-1], ""]
    return [
        {"file_id": file_id, "file_name": "export.csv", "content": content}
        for file_id, content in zip(_make_positions(rng, len(contents)), contents)
    ]


def _make_weather_response(rng: random.Random, response_id: int) -> dict:
    timestamps = [
        f"{rng.choice(DAYS):%Y-%m-%d}T0{rng.randrange(9)}:00" for _ in range(5)
    ]
    hourly = {
        "time": [None, "soon", "2024-03-10T24:00", *timestamps],
        "snowfall": [rng.choice([None, math.nan, 0.0, 0.0, 0.2]) for _ in range(9)],
        "precipitation": [
            rng.choice([None, math.nan, -1.0, 1.0]) for _ in range(response_id + 3)
        ],
        "weather_code": (
            [rng.choice([None, 0, 66, 95]) for _ in range(8)] if response_id else None
        ),
    }
    return {"response_id": response_id, "hourly": hourly}
