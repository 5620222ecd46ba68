"""Tests that compare approximate aggregations with exact results."""

import numpy as np
from pyspark.sql import functions as F

from latewatch.plans import estimates
from latewatch.plans.shared_sql import VALID_EVENTS
from latewatch.reports import sketches
from tests.support import run_sql, collect_tuples

WEEK_SQL = "date_trunc('week', ts)::DATE::VARCHAR"


def assert_within_rank_error(values, quantiles, probabilities, rank_error):
    values = np.array(values)
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= probability + rank_error
        assert (values <= estimate).mean() >= probability - rank_error


def test_latency_percentiles_are_within_rank_error(spark, data_dir):
    statement = """
        SELECT period, list(latency_ms) FROM (
            SELECT *, unnest([coalesce(ts::DATE::VARCHAR, 'undated'), 'all']) AS period
            FROM stored_events WHERE isfinite(latency_ms)
        ) GROUP BY period"""
    exact = dict(collect_tuples(run_sql(data_dir, statement)))
    for period, sample_count, *quantiles in collect_tuples(
        estimates.approx_latency_percentiles(spark, data_dir)
    ):
        assert sample_count == len(exact[period])
        assert_within_rank_error(exact.pop(period), quantiles, (0.5, 0.95, 0.99), 0.002)
    assert not exact


def test_latency_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    row_count = 2_000_000
    scored_df = spark.range(row_count, numPartitions=64).select(
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("id").cast("double").alias("latency_ms"),
    )
    for _, _, *quantiles in collect_tuples(sketches.estimate_daily_latency(scored_df)):
        assert_within_rank_error(
            np.arange(row_count), quantiles, (0.5, 0.95, 0.99), 0.002
        )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    statement = f"""
        SELECT route, period, list(delay_min)
        FROM (SELECT *, unnest([{WEEK_SQL}, 'all']) AS period FROM {VALID_EVENTS}) GROUP BY ALL"""
    groups = collect_tuples(run_sql(data_dir, statement))
    exact = {(route, period): values for route, period, values in groups}
    estimated = collect_tuples(estimates.approx_delay_quantile_rollup(spark, data_dir))
    for route, period, event_count, *quantiles in estimated:
        assert event_count == len(exact[route, period])
        assert_within_rank_error(
            exact.pop((route, period)), quantiles, (0.5, 0.9), 0.02
        )
    assert not exact


def test_distinct_station_hours_are_within_tolerance(spark, data_dir):
    statement = f"""
        SELECT period, count(*), count(DISTINCT slot), count(DISTINCT slot) FILTER (is_anomaly)
        FROM (
            SELECT *, (station, date_trunc('hour', ts)) AS slot, unnest([{WEEK_SQL}, 'all']) AS period
            FROM stored_events WHERE ts IS NOT NULL AND station IS NOT NULL
        ) GROUP BY period"""
    exact = sorted(collect_tuples(run_sql(data_dir, statement)))
    estimated = sorted(
        collect_tuples(estimates.approx_disrupted_station_hours(spark, data_dir))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    approx_counts, exact_counts = (
        np.array([row[2:] for row in rows]) for rows in (estimated, exact)
    )
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    ).all()
