"""Tests for model optimality conditions, holdout accuracy and absence of data leakage."""

import math
import random
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from latewatch.models.mixture import fit_delay_regimes
from latewatch.models.odds import odds_ratios
from latewatch.models.station_profiles import anomaly_profiles, cluster_profiles
from latewatch.plans import learning
from latewatch.plans.shared_sql import IS_RUSH, VALID_EVENTS
from latewatch.schemas import INPUT_TABLES, STATIONS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_delays_df,
    make_df,
    make_noisy_delays,
    run_sql,
    make_stored_df,
    make_stored_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def other_future(data_dir, tmp_path_factory):
    """Return a function that copies the input tables, perturbing one column from a cutoff onward."""

    def write_perturbed_tables(table_name, cutoff, column, transform):
        tables = {
            n: pq.read_table(f"{data_dir}/{n}.parquet").to_pylist()
            for n in INPUT_TABLES
        }
        for row in tables[table_name]:
            if row["ts"] and row["ts"] >= cutoff and row[column] is not None:
                row[column] = transform(row[column])
        return write_tables(tmp_path_factory.mktemp("future"), **tables)

    return write_perturbed_tables


@pytest.fixture(scope="module")
def march(data_dir):
    """Return the holdout events with each route's mean non-injected delay before March."""
    statement = f"""
        WITH ordinary AS (FROM {VALID_EVENTS} WHERE ts < '2024-03-01' AND NOT injected)
        SELECT seq, delay_min AS delay, injected::INT AS label,
            coalesce(route_mean, (SELECT avg(delay_min) FROM ordinary)) AS route_mean
        FROM {VALID_EVENTS}
        LEFT JOIN (SELECT route, avg(delay_min) AS route_mean FROM ordinary GROUP BY route)
            USING (route)
        WHERE ts >= '2024-03-01'"""
    return run_sql(data_dir, statement).to_pandas()


def test_odds_ratios_maximise_the_likelihood(spark, data_dir):
    statement = f"""
        SELECT true AS intercept, {IS_RUSH} AS rush, (weather = 'rain') IS TRUE AS rain,
            (weather = 'snow') IS TRUE AS snow, (event <> 'Regular day') IS TRUE AS event_day,
            is_anomaly
        FROM stored_events WHERE ts IS NOT NULL AND is_anomaly IS NOT NULL"""
    features_pdf = run_sql(data_dir, statement).to_pandas().astype(float)
    labels = features_pdf.pop("is_anomaly")
    terms_pdf = (
        learning.anomaly_odds_model(spark, data_dir).toPandas().set_index("term")
    )
    probabilities = 1 / (1 + np.exp(-features_pdf @ np.log(terms_pdf.odds_ratio)))
    assert terms_pdf.events.to_dict() == features_pdf.sum().to_dict()
    assert terms_pdf.anomalies.to_dict() == (labels @ features_pdf).to_dict()
    assert terms_pdf.anomalies.to_dict() == pytest.approx(
        (probabilities @ features_pdf).to_dict(), rel=1e-9
    )


def test_odds_model_handles_all_zero_features(spark):
    rows = [{"is_anomaly": n < 1} for n in range(5)]
    rows += [{"ts": make_timestamp(8 * 60), "is_anomaly": n < 3} for n in range(6)]
    ratios = dict(
        collect_tuples(odds_ratios(make_stored_df(spark, rows)), "term", "odds_ratio")
    )
    assert (ratios["intercept"], ratios["rush"]) == pytest.approx((0.25, 4.0), rel=1e-4)


def test_classifier_beats_fixed_threshold_without_leakage(
    spark, data_dir, march, other_future
):
    def f1_score(predictions):
        return (
            2
            * (predictions * labelled_pdf.label).sum()
            / (predictions.sum() + labelled_pdf.label.sum())
        )

    result_df = learning.incident_classifier(spark, data_dir)
    joined_pdf = march.merge(
        result_df.toPandas(), on="seq", how="outer", validate="1:1"
    )
    labelled_pdf = joined_pdf.dropna(subset="label")
    assert len(joined_pdf) == len(march) and joined_pdf.probability.between(0, 1).all()
    assert f1_score(labelled_pdf.predicted) > max(
        f1_score(labelled_pdf.delay >= 25), 0.9
    )

    perturbed_dir = other_future(
        "delay_events", datetime(2024, 3, 1), "injected", lambda x: not x
    )
    rerun_df = learning.incident_classifier(spark, perturbed_dir)
    assert_same_rows(rerun_df.drop("injected"), result_df.drop("injected"))


def test_delay_model_beats_route_means_without_leakage(
    spark, data_dir, march, other_future
):
    result_df = learning.expected_delay_model(spark, data_dir)
    joined_pdf = march.merge(
        result_df.toPandas(), on="seq", how="outer", validate="1:1"
    )
    normal_pdf = joined_pdf[joined_pdf.label == 0]
    assert (
        len(joined_pdf) == len(march) and np.isfinite(joined_pdf.expected_delay).all()
    )
    baseline_mae = (normal_pdf.delay - normal_pdf.route_mean).abs().mean()
    assert normal_pdf.excess_delay.abs().mean() < 0.9 * baseline_mae

    perturbed_dir = other_future(
        "delay_events", datetime(2024, 3, 1), "delay_min", lambda x: x + 50
    )
    rerun_df = learning.expected_delay_model(spark, perturbed_dir)
    assert_same_rows(
        *(df.select("seq", "expected_delay") for df in (rerun_df, result_df))
    )


def test_forecast_beats_seasonal_naive_without_leakage(spark, data_dir, other_future):
    result_df = learning.route_anomaly_forecast(spark, data_dir)
    pdf = result_df.toPandas()
    statement = """
        SELECT count(*) FILTER (ts >= '2024-03-25'),
            count(*) FILTER (ts >= '2024-03-18' AND ts < '2024-03-25'),
            count(*) FILTER (ts >= '2024-01-29' AND ts < '2024-03-25') / 8,
            (SELECT count(DISTINCT route) FROM route_stops)
        FROM stored_events SEMI JOIN route_stops USING (route) WHERE is_anomaly"""
    [(actual, naive, weekly_mean, route_count)] = collect_tuples(
        run_sql(data_dir, statement)
    )
    assert (len(pdf), pdf.actual.sum(), pdf.naive.sum()) == (
        7 * route_count,
        actual,
        naive,
    )
    assert (
        pdf.forecast.min() >= 0
        and weekly_mean / 2 < pdf.forecast.sum() < weekly_mean * 2
    )
    assert ((pdf.forecast - pdf.actual) ** 2).sum() < (
        (pdf.naive - pdf.actual) ** 2
    ).sum()

    perturbed_dir = other_future(
        "stored_events", datetime(2024, 3, 25), "is_anomaly", lambda _: True
    )
    rerun_df = learning.route_anomaly_forecast(spark, perturbed_dir)
    assert_same_rows(rerun_df.drop("actual"), result_df.drop("actual"))


def test_forecast_does_not_underestimate_with_short_history(spark, tmp_path):
    days = [datetime(2024, 3, day) for day in range(11, 25)]
    input_dir = write_tables(
        tmp_path,
        stored_events=make_stored_rows(
            {"ts": ts, "is_anomaly": True} for ts in days * 3
        ),
        route_stops=[{"route": "A", "stop_no": 1, "station": "X"}],
    )
    forecasts_df = learning.route_anomaly_forecast(spark, input_dir).select("forecast")
    assert_same_rows(forecasts_df, [(3.0,)] * 7)


def compute_weighted_densities(values, components):
    return np.array(
        [
            weight
            * np.exp(-(((values - mean) / std) ** 2) / 2)
            / std
            / math.sqrt(math.tau)
            for mean, std, weight in components
        ]
    )


def log_likelihood_after_m_step(values, responsibilities):
    components = []
    for weights in responsibilities:
        mean = np.average(values, weights=weights)
        std = math.sqrt(np.average((values - mean) ** 2, weights=weights))
        components.append((mean, max(std, 0.1), weights.mean()))
    return np.log(compute_weighted_densities(values, components).sum(axis=0)).mean()


def assert_fits_converged(fits, delays_by_route):
    assert {fit.route: fit.events for fit in fits} == {
        k: len(v) for k, v in delays_by_route.items()
    }
    for fit in fits:
        values = np.array(delays_by_route[fit.route])
        normal = (fit.normal_mean, fit.normal_std, 1 - fit.disrupted_share)
        disrupted = (fit.disrupted_mean, fit.disrupted_std, fit.disrupted_share)
        densities = compute_weighted_densities(values, [normal, disrupted])
        assert fit.normal_mean <= fit.disrupted_mean and 0 < fit.disrupted_share < 1
        assert min(fit.normal_std, fit.disrupted_std) >= 0.1
        assert fit.log_likelihood == pytest.approx(np.log(densities.sum(axis=0)).mean())
        above_mean = values > max(values.mean(), values.min())
        for responsibilities in (
            densities / densities.sum(axis=0),
            [above_mean * 1.0, ~above_mean * 1.0],
        ):
            assert (
                log_likelihood_after_m_step(values, responsibilities)
                < fit.log_likelihood + 0.001
            )


def test_mixture_converges_on_typical_routes(spark, data_dir):
    statement = f"""
        SELECT route, list(delay_min) FROM {VALID_EVENTS}
        GROUP BY route HAVING count(*) >= 100 AND min(delay_min) < max(delay_min)"""
    fits = learning.route_delay_mixture(spark, data_dir).collect()
    assert_fits_converged(fits, dict(collect_tuples(run_sql(data_dir, statement))))


def test_mixture_converges_on_edge_case_routes(spark):
    rng = random.Random(0)
    delays_by_route = {
        "tenths": make_noisy_delays(3_000),
        "fine": [rng.lognormvariate(1, 0.6) for _ in range(3_000)],
        "far": [1e6 + rng.gauss(0, 1) for _ in range(500)],
        "nearly_constant": [2.0] * 150 + [40.0],
        "barely_differing": [0.3] * 150 + [0.1 + 0.2],
    }
    fits = fit_delay_regimes(
        make_delays_df(
            spark, **delays_by_route, constant=[2] * 200, few=make_noisy_delays(99)
        )
    ).collect()
    assert_fits_converged(fits, delays_by_route)


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    clusters_pdf = learning.station_profile_clusters(spark, data_dir).toPandas()
    profiles = np.stack(clusters_pdf.profile)
    centroids = np.stack(
        [
            profiles[clusters_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert clusters_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    hour_by_station = {"P": 1, "Q": 3, "R": 23}
    events = [
        {"station": name, "ts": make_timestamp(60 * h), "is_anomaly": True}
        for name, h in hour_by_station.items()
    ]
    stations_df = make_df(
        spark, STATIONS, ({"station": name} for name in hour_by_station)
    )
    result_df = cluster_profiles(
        anomaly_profiles(make_stored_df(spark, events), stations_df)
    )
    clusters = dict(collect_tuples(result_df, "station", "cluster"))
    assert clusters["P"] == clusters["Q"] != clusters["R"]
