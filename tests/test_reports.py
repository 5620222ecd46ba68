"""Tests for report results on worked examples and for their physical plans."""

import math

import pytest

from latewatch.plans import dashboard, patterns
from latewatch.reports.accuracy import compute_precision_recall
from latewatch.reports.delivery import compute_exact_latency_percentiles
from latewatch.reports.disruptions import cluster_incidents, compute_knock_on_effects
from latewatch.reports.zones import EARTH_RADIUS_M, find_hotspot_zones
from latewatch.schemas import ROUTE_STOPS, STATIONS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    get_executed_plan,
    make_stored_df,
    collect_tuples,
)


def make_stations_df(spark, **coordinates):
    rows = (
        {"station": name, "lat": lat, "lon": lon}
        for name, (lat, lon) in coordinates.items()
    )
    return make_df(spark, STATIONS, rows)


def make_station_events(station, anomaly_count, event_count):
    return [
        {"station": station, "is_anomaly": i < anomaly_count}
        for i in range(event_count)
    ]


def anomalies(spark, *rows):
    columns = ("route", "station", "ts")
    return make_stored_df(
        spark, ({**dict(zip(columns, row)), "is_anomaly": True} for row in rows)
    )


def test_percentiles_interpolate(spark):
    rows = [{"latency_ms": value} for value in (40.0, 10.0, math.nan, 30.0, None, 20.0)]
    assert_same_rows(
        compute_exact_latency_percentiles(make_stored_df(spark, rows)),
        [(4, 25.0, 38.5)],
    )


def test_precision_recall_ignores_null_predictions_and_labels(spark):
    flag_values = (True, False, None)
    rows = [
        {"is_anomaly": prediction, "injected": label}
        for prediction in flag_values
        for label in flag_values
    ]
    assert collect_tuples(compute_precision_recall(make_stored_df(spark, rows))) == [
        (1, 1, 1, 0.5, 0.5)
    ]


def test_knock_on_anomaly_is_strictly_later_and_within_time_limit(spark):
    leading_events = [("A", "X", make_timestamp(minute)) for minute in (0, 0, 100, 200)]
    following_events = [
        ("B", "X", make_timestamp(minute)) for minute in (0, 3, 4, 115, 215.1)
    ]
    effects_df = compute_knock_on_effects(
        anomalies(
            spark, *leading_events, *following_events, ("B", "Y", make_timestamp(201))
        )
    )
    assert collect_tuples(effects_df) == [("X", "A", "B", 4, 3, (180 + 180 + 900) / 3)]


def test_incidents_cluster_transitively_across_adjacent_stops(spark):
    route_stops = [
        {"route": "A", "stop_no": stop, "station": f"S{stop}"} for stop in range(200)
    ]
    chained_events = [
        ("A", f"S{stop}", make_timestamp(10 * stop)) for stop in range(200)
    ]
    edge_case_events = [
        (None, "S2", make_timestamp(0)),
        ("A", "S199", make_timestamp(2000.1)),
    ]
    incidents_df = cluster_incidents(
        anomalies(spark, *chained_events, *edge_case_events),
        make_df(spark, ROUTE_STOPS, route_stops),
    )
    assert_same_rows(
        incidents_df,
        [
            (1, make_timestamp(0), make_timestamp(1990), 201, 200, 1),
            (202, make_timestamp(2000.1), make_timestamp(2000.1), 1, 1, 1),
        ],
    )


def test_zones_connect_across_the_antimeridian(spark):
    def offset_east(metres):
        return 0.0, (179.999 + math.degrees(metres / EARTH_RADIUS_M) + 180) % 360 - 180

    stations_df = make_stations_df(
        spark,
        C=offset_east(0),
        B=offset_east(749),
        A=offset_east(1_498),
        D=offset_east(2_249),
        E=offset_east(1_900),
    )
    rows = [
        row for name in "ABCD" for row in make_station_events(name, 1, 1)
    ] + make_station_events("E", 0, 9)
    zones_df = find_hotspot_zones(make_stored_df(spark, rows), stations_df).select(
        "station", "zone", "zone_stations"
    )
    assert_same_rows(
        zones_df, [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (dashboard.recent_anomalies, "TakeOrderedAndProject"),
        (dashboard.recent_anomalies, "EqualTo(is_anomaly,true)"),
        (
            patterns.weekday_hour_patterns,
            "PushedFilters: [IsNotNull(ts), IsNotNull(route)]",
        ),
        (dashboard.weather_impact, "struct<weather:string,is_anomaly:boolean>"),
        (
            dashboard.station_hotspots,
            "struct<station:string,delay_min:double,is_anomaly:boolean>",
        ),
    ],
)
def test_report_plans_use_top_k_pushdown_and_column_pruning(
    spark, data_dir, query, expected
):
    assert expected in get_executed_plan(query(spark, data_dir))
