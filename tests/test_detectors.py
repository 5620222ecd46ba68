"""Tests for the detectors on DataFrames, especially when a route is too large for one task."""

import logging
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latewatch.detectors.clipped import clipped_baselines
from latewatch.detectors.diagnostics import frozen_runs
from latewatch.detectors.handover import pack
from latewatch.detectors.rolling import score_rolling
from latewatch.detectors.rule import RollingRule
from latewatch.detectors.tuning import Backtest
from latewatch.operators.segments import split_large_keys
from latewatch.schemas import DELAY_EVENTS
from latewatch.settings import SEGMENT_ROWS, SORT_ROWS
from tests.support import (
    STEADY_DELAYS,
    assert_same_rows,
    make_delay_rows,
    make_delays_df,
    make_df,
    make_noisy_delays,
    get_executed_plan,
    reference_scores_by_seq,
    collect_tuples,
)

SHORT_WINDOW_RULE = RollingRule(window=40, min_samples=10)


def collect_scores_by_seq(scored_df):
    rows = collect_tuples(scored_df, "seq", "baseline_n", "zscore", "is_anomaly")
    return {seq: tuple(result) for seq, *result in rows}


def compute_confusion_counts(events, rule):
    scores = reference_scores_by_seq(events, rule)
    counts = Counter((scores[event["seq"]][2], event["injected"]) for event in events)
    return counts[True, True], counts[True, False], counts[False, True]


def get_logged_pass_count(caplog):
    return next(record.args[0] for record in caplog.records if "passes" in record.msg)


@pytest.mark.parametrize("arrow_rows", [1, 7, 10_000])
def test_routes_are_scored_independently_for_any_arrow_batch_size(
    spark, configure, arrow_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_rows)
    routes = {
        "A": make_noisy_delays(200),
        "a": make_noisy_delays(90, level=20),
        "B": [45.0],
    }
    scored_df = score_rolling(make_delays_df(spark, **routes), SHORT_WINDOW_RULE)
    assert collect_scores_by_seq(scored_df) == reference_scores_by_seq(
        make_delay_rows(**routes), SHORT_WINDOW_RULE
    )


def test_unsplit_routes_are_shuffled_once(spark):
    assert (
        get_executed_plan(score_rolling(make_delays_df(spark, A=STEADY_DELAYS))).count(
            "Exchange"
        )
        == 1
    )


def test_split_route_scores_match_reference(spark, configure, caplog):
    configure(SEGMENT_ROWS.key, 500)
    caplog.set_level(logging.INFO, "latewatch")
    routes = {
        "busy": make_noisy_delays(20_000),
        "quiet": make_noisy_delays(100, seed=1),
    }
    scored_df = score_rolling(make_delays_df(spark, **routes), SHORT_WINDOW_RULE)
    assert collect_scores_by_seq(scored_df) == reference_scores_by_seq(
        make_delay_rows(**routes), SHORT_WINDOW_RULE
    )
    assert get_logged_pass_count(caplog) <= 3


@pytest.mark.parametrize("still_normal", [0.0, 0.2])
def test_sustained_level_shift_does_not_need_one_pass_per_segment(
    spark, configure, caplog, still_normal
):
    configure(SEGMENT_ROWS.key, 500)
    caplog.set_level(logging.INFO, "latewatch")
    rng = random.Random(0)
    normal_delays = make_noisy_delays(25_000, incidents=0)
    shifted_delays = [
        x if rng.random() < still_normal else round(x + 30, 1) for x in normal_delays
    ]
    routes = {"busy": normal_delays[:2_000] + shifted_delays + normal_delays[:2_000]}
    scored_df = score_rolling(make_delays_df(spark, **routes), SHORT_WINDOW_RULE)
    assert collect_scores_by_seq(scored_df) == reference_scores_by_seq(
        make_delay_rows(**routes), SHORT_WINDOW_RULE
    )
    assert get_logged_pass_count(caplog) <= 8


def test_handles_segments_shorter_than_baseline_window(spark, configure):
    configure(SEGMENT_ROWS.key, 150)
    routes = {
        "A": make_noisy_delays(900),
        "constant": [2.0 if x < 8 else x for x in make_noisy_delays(900, seed=2)],
    }
    scored_df = score_rolling(make_delays_df(spark, **routes))
    assert collect_scores_by_seq(scored_df) == reference_scores_by_seq(
        make_delay_rows(**routes), RollingRule()
    )


@pytest.mark.parametrize("segment_rows", [SEGMENT_ROWS.default, 600])
def test_parameter_sweep_uses_separate_baselines_per_rule(
    spark, configure, segment_rows
):
    configure(SEGMENT_ROWS.key, segment_rows)
    events = make_delay_rows(
        A=make_noisy_delays(3_000), B=make_noisy_delays(200, seed=1)
    )
    for event in events[::9]:
        event["injected"] = None
    rules = [
        RollingRule(2.0, 40, 10),
        RollingRule(3.0, 40, 10),
        RollingRule(3.0, 100, 30),
    ]
    accuracy_df = Backtest(make_df(spark, DELAY_EVENTS, events)).accuracy(rules)
    assert collect_tuples(accuracy_df, "tp", "fp", "fn") == [
        compute_confusion_counts(events, rule) for rule in rules
    ]


def test_threshold_search_bisects_on_precision(spark):
    events = make_delay_rows(A=make_noisy_delays(1_500))
    for event in events:
        event["injected"] = event["delay_min"] > 10
    steps = Backtest(make_df(spark, DELAY_EVENTS, events)).search_threshold().collect()
    low, high = 2.0, 6.0
    for round_no, step in enumerate(steps, 1):
        assert (step.round_no, step.threshold) == (round_no, (low + high) / 2)
        assert (step.tp, step.fp, step.fn) == compute_confusion_counts(
            events, RollingRule(step.threshold)
        )
        assert step.meets_target == (step.tp / (step.tp + step.fp) >= 0.9)
        low, high = (
            (low, step.threshold) if step.meets_target else (step.threshold, high)
        )
    assert {step.meets_target for step in steps} == {True, False}


@pytest.mark.parametrize(("count", "routes"), [(8_000, 1), (16_000, 1), (16_000, 800)])
def test_sort_partition_size_stays_bounded_as_input_grows(
    spark, configure, count, routes
):
    configure(SEGMENT_ROWS.key, 100)
    configure(SORT_ROWS.key, 800)
    events_df = spark.range(count).selectExpr(
        "id AS seq", f"id % {routes} AS route", "1.0 AS delay"
    )
    packed_df = pack(split_large_keys(events_df, ["route"], ["seq"]), "delay").rows
    by_partition = packed_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    partition_sizes = [
        size
        for _, size in collect_tuples(by_partition.agg(F.sum(F.array_size("values"))))
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 2_000


def test_sigma_clipping_is_exact_when_cutoff_falls_inside_bin(spark):
    def sigma_clip(route, values):
        retained, iterations = values, 0
        while True:
            mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [value for value in retained if value <= mean + 3 * stddev]
            if len(retained) < 30 or inliers == retained:
                return (
                    route,
                    len(values),
                    len(retained),
                    iterations,
                    mean,
                    stddev,
                    max(retained),
                )
            retained, iterations = inliers, iterations + 1

    rng = random.Random(0)
    routes = {
        "tenths": make_noisy_delays(2_000),
        "fine": [rng.gauss(0, 0.01) for _ in range(2_000)] + [0.5, -0.04],
        "steep": [1.5**power for power in range(120)],
        "few": [1.0] * 28 + [99.0],
        "tie": [0.0] * 27 + [10.0] * 3,
    }
    expected = [sigma_clip(route, values) for route, values in routes.items()]
    assert_same_rows(clipped_baselines(make_delays_df(spark, **routes)), expected)


def test_frozen_runs_end_only_at_a_normal_delay(spark):
    events_df = make_delays_df(
        spark,
        A=STEADY_DELAYS + [40] * 4 + [3] + [50] * 5 + [3] + [60] * 6,
        B=make_noisy_delays(20),
    )
    runs_df = frozen_runs(events_df).select(
        "events", "avg_delay", "baseline_mean", "is_open"
    )
    assert_same_rows(runs_df, [(5, 50.0, 3.0, False), (6, 60.0, 3.0, True)])
