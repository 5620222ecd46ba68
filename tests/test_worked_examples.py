"""Test catalog queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from latewatch.plans.catalog import QUERIES
from tests.support import (
    STEADY_DELAYS,
    assert_same_rows,
    make_timestamp,
    make_delay_rows,
    make_payload,
    make_stored_rows,
    write_tables,
)

HOUR_MS = 3_600_000
RUSH = make_timestamp(8 * 60)
NOON = make_timestamp(12 * 60)
STATIONS = [{"station": name, "lat": 1.0, "lon": 2.0} for name in "XY"]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, stored_events=(), **tables):
        rows = make_stored_rows(stored_events)
        data_dir = write_tables(
            tmp_path, stored_events=rows, stations=STATIONS, **tables
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def make_events_with_anomalies(num_anomalies, num_events, **columns):
    return [
        {"is_anomaly": index < num_anomalies, **columns} for index in range(num_events)
    ]


def feed(*messages):
    """Build feed message rows from (received_at_ms, payload fields) pairs."""
    return [
        {
            "seq": seq,
            "payload": make_payload(**fields),
            "received_at_ms": received_at_ms,
        }
        for seq, (received_at_ms, fields) in enumerate(messages)
    ]


def make_snow_responses(*hours):
    times = [f"2024-01-01T{hour:02}:00" for hour in hours]
    ones = [1] * len(hours)
    hourly = {
        "time": times,
        "snowfall": ones,
        "precipitation": ones,
        "weather_code": ones,
    }
    return [{"response_id": 1, "hourly": hourly}]


def test_detector_benchmark_report(run):
    # After warm-up: two true positives, one false positive and two false negatives (below threshold).
    events = [
        *((delay, False) for delay in STEADY_DELAYS),
        (45, True),
        (45, True),
        (9, False),
    ]
    events += [(4, True)] * 2
    # Message n is produced at n seconds with a latency of 10 * n milliseconds.
    messages = feed(
        *(
            (
                1010 * n,
                {"delay_min": delay, "injected": label, "produced_at_ms": 1000 * n},
            )
            for n, (delay, label) in enumerate(events)
        )
    )
    expected = [(35, 34.34, 35 / 34.34, 170.0, 323.0, 2, 1, 2, 2 / 3, 0.5)]
    assert_same_rows(run("detector_benchmark_report", feed_messages=messages), expected)


def test_detector_agreement(run):
    # On route A, the outlier 45 masks the 7 in the batch detector.
    # On route B, the rolling detector is still warming up.
    events = make_delay_rows(A=[*STEADY_DELAYS, 45, 7], B=[0] * 8 + [9])
    expected = [("A", 32, 1, 1, 0, 30), ("B", 9, 0, 0, 1, 8)]
    assert_same_rows(run("detector_agreement", delay_events=events), expected)


def test_accuracy_by_segment(run):
    rows = [
        *make_events_with_anomalies(1, 2, injected=True),
        *make_events_with_anomalies(1, 3, route="B"),
        {"injected": None},
    ]
    overall = (1, 1, 1, 2, 0.5, 0.5)
    assert_same_rows(
        run("accuracy_by_segment", rows),
        [
            ("route", "A", 1, 0, 1, 0, 1.0, 0.5),
            ("route", "B", 0, 1, 0, 2, 0.0, 0.0),
            ("weather", "clear", *overall),
            ("hour", "0", *overall),
        ],
    )


def test_score_cutoff_curve(run):
    scores = [(4.0, True), (3.1, False), (3.2, True), (-0.1, True)]
    assert_same_rows(
        run(
            "score_cutoff_curve",
            [{"zscore": z, "injected": label} for z, label in scores],
        ),
        [
            (4.0, 1, 0, 2, 1.0, 1 / 3),
            (3.0, 2, 1, 1, 2 / 3, 2 / 3),
            (-0.25, 3, 1, 0, 0.75, 1.0),
        ],
    )


def test_incident_detection_delay(run):
    rows = [
        {"ts": make_timestamp(n), "injected": True, "is_anomaly": n == 15}
        for n in (0, 15, 31)
    ]
    assert_same_rows(
        run(
            "incident_detection_delay",
            [*rows, {"ts": make_timestamp(20), "is_anomaly": True}],
        ),
        [
            (
                "A",
                make_timestamp(0),
                make_timestamp(15),
                2,
                1,
                make_timestamp(15),
                900.0,
            ),
            ("A", make_timestamp(31), make_timestamp(31), 1, 0, None, None),
        ],
    )


def test_feed_throughput_backlog(run):
    hours = [(0, 0), (0, 2), (0, 2), (1, 2)]
    messages = feed(
        *(
            (received * HOUR_MS, {"produced_at_ms": produced * HOUR_MS})
            for produced, received in hours
        )
    )
    assert_same_rows(
        run("feed_throughput_backlog", feed_messages=messages),
        [(0, 3, 1, 1 / 3600, 2), (1, 1, 0, 0.0, 3), (2, 0, 3, 3 / 3600, 0)],
    )


def test_late_arrival_profile(run):
    times = [
        make_timestamp(minute) for minute in (2_000, 1_990, 1_989, 1_900, 0, 2_000)
    ]
    events = [
        {**event, "ts": ts} for event, ts in zip(make_delay_rows(A=[1] * 6), times)
    ]
    expected = [("A", 6, 4, 3, 2, 1, 120_000.0)]
    assert_same_rows(run("late_arrival_profile", delay_events=events), expected)


def test_station_reference_audit(run):
    rows = [
        {},
        {"station": "Y"},
        *make_events_with_anomalies(1, 2, station="x "),
        {"station": "Z"},
    ]
    stops = [{"route": "A", "stop_no": 1, "station": "X"}]
    assert_same_rows(
        run("station_reference_audit", rows, route_stops=stops),
        [
            ("A", "Y", True, False, 1, 0, None),
            ("A", "x ", False, False, 2, 1, "X"),
            ("A", "Z", False, False, 1, 0, None),
        ],
    )


def test_weather_coverage_gaps(run):
    events = [
        {"seq": n, "ts": make_timestamp(minute)}
        for n, minute in enumerate((0, 59, 60, 120, 180, 300))
    ]
    assert_same_rows(
        run(
            "weather_coverage_gaps",
            delay_events=events,
            weather_responses=make_snow_responses(2),
        ),
        [
            (make_timestamp(0), make_timestamp(60), 2, 3),
            (make_timestamp(180), make_timestamp(180), 1, 1),
            (make_timestamp(300), make_timestamp(300), 1, 1),
        ],
    )


def test_weather_label_audit(run):
    rows = [
        *make_events_with_anomalies(1, 2),
        {"ts": make_timestamp(60)},
        {"weather": "snow"},
        {"ts": NOON},
        {"ts": None},
    ]
    assert_same_rows(
        run("weather_label_audit", rows, weather_responses=make_snow_responses(0, 1)),
        [
            ("clear", "snow", 2, 3, 1),
            ("snow", "snow", 1, 1, 0),
            ("clear", None, 1, 1, 0),
        ],
    )


def test_rush_hour_impact(run):
    rows = [
        *make_events_with_anomalies(1, 2, ts=RUSH),
        *make_events_with_anomalies(1, 8, ts=make_timestamp(600)),
        *make_events_with_anomalies(1, 1, ts=RUSH, route="B"),
    ]
    expected = [("A", 2, 1, 8, 1, 4.0), ("B", 1, 1, 0, 0, None)]
    assert_same_rows(run("rush_hour_impact", rows), expected)


def test_context_impact_cube(run):
    cube_df = run(
        "context_impact_cube",
        [
            *make_events_with_anomalies(1, 1, ts=RUSH, event="Fair"),
            *make_events_with_anomalies(0, 2),
        ],
    )
    # Of the 16 grouping sets, the 4 that roll up both rush hour and event day have one row each.
    assert cube_df.count() == 4 + 12 * 2
    assert_same_rows(
        cube_df.filter("rolled_up IN (3, 13, 15)"),
        [
            (3, "A", "clear", None, None, 3, 1, 33.3),
            (13, None, None, True, None, 1, 1, 100.0),
            (13, None, None, False, None, 2, 0, 0.0),
            (15, None, None, None, None, 3, 1, 33.3),
        ],
    )


def test_event_day_lift(run):
    rows = [
        *make_events_with_anomalies(1, 2),
        *make_events_with_anomalies(1, 4, ts=make_timestamp(days=7)),
        *make_events_with_anomalies(0, 2, ts=make_timestamp(days=-28)),
    ]
    rows += [
        *make_events_with_anomalies(5, 5, ts=make_timestamp(days=35)),
        *make_events_with_anomalies(5, 5, ts=make_timestamp(days=1)),
    ]
    assert_same_rows(
        run(
            "event_day_lift",
            rows,
            calendar_days=[{"date_key": "2024-01-01", "event": "Fair"}],
        ),
        [(date(2024, 1, 1), "Fair", 2, 1, 6, 1, 3.0)],
    )


def test_adjusted_station_hotspots(run):
    # The anomaly rate is 50% during rush hour and 0% otherwise.
    rows = [
        *make_events_with_anomalies(3, 4, ts=RUSH),
        *make_events_with_anomalies(1, 4, ts=RUSH, station="Y"),
        *make_events_with_anomalies(0, 9),
    ]
    expected = [("X", 13, 3, 2.0, 1.0), ("Y", 4, 1, 2.0, -1.0)]
    assert_same_rows(run("adjusted_station_hotspots", rows), expected)


def test_weekday_hour_patterns(run):
    rows = [
        *make_events_with_anomalies(2, 3),
        {"ts": make_timestamp(30, days=7)},
        {"ts": make_timestamp(60, days=6)},
    ]
    expected = [("A", 1, 0, 4, 2, 2, 1, 0.5), ("A", 7, 1, 1, 0, 1, 0, 0.0)]
    assert_same_rows(run("weekday_hour_patterns", rows), expected)


def test_route_anomaly_trend(run):
    rows = [
        *make_events_with_anomalies(1, 2),
        *make_events_with_anomalies(0, 2, ts=make_timestamp(days=6)),
        *make_events_with_anomalies(1, 1, ts=make_timestamp(days=7)),
    ]
    assert_same_rows(
        run("route_anomaly_trend", rows),
        [
            ("A", date(2024, 1, 1), 2, 1, 50.0, None),
            ("A", date(2024, 1, 7), 4, 1, 25.0, None),
            ("A", date(2024, 1, 8), 3, 1, 33.3, 50.0),
        ],
    )


def test_top_stations_per_route(run):
    anomaly_counts = {"P": 1, "Q": 5, "R": 2, "S": 2}
    rows = [
        row
        for name, count in anomaly_counts.items()
        for row in make_events_with_anomalies(count, 6, station=name)
    ]
    assert_same_rows(
        run("top_stations_per_route", [*rows, {"route": "B"}]),
        [("A", 1, "Q", 6, 5, 0.5), ("A", 2, "R", 6, 2, 0.2), ("A", 3, "S", 6, 2, 0.2)],
    )


def test_persistent_hotspots(run):
    rows = [{"ts": make_timestamp(days=day), "is_anomaly": True} for day in (0, 13, 21)]
    assert_same_rows(
        run(
            "persistent_hotspots",
            rows
            + make_events_with_anomalies(1, 1, station="Y")
            + make_events_with_anomalies(9, 9, station="Z"),
        ),
        [("X", 3, 2, 1, date(2024, 1, 22)), ("Y", 1, 1, 2, date(2024, 1, 1))],
    )


def test_route_delay_drift(run):
    # With eight events per week, drift is flagged when the KS statistic exceeds 1.63 / 2.
    events = make_delay_rows(A=[1] * 12 + [2] * 4 + [3] * 8)
    events = [
        {**event, "ts": make_timestamp(days=index // 8 * 7)}
        for index, event in enumerate(events)
    ]
    assert_same_rows(
        run("route_delay_drift", delay_events=events),
        [
            ("A", date(2024, 1, 8), 8, 8, 0.5, False),
            ("A", date(2024, 1, 15), 8, 8, 1.0, True),
        ],
    )
