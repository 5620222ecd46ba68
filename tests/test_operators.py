"""Tests that compare generic operators with single-task Spark or brute-force equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from latewatch.functions.clock import minutes
from latewatch.operators import segments
from latewatch.operators.components import connected_components
from latewatch.operators.lookup import Lookup
from latewatch.operators.quantiles import exact_percentiles
from latewatch.operators.segments import (
    SEGMENT_COL,
    preceding_agg,
    overall_agg,
    cumulative_agg,
    split_large_keys,
)
from latewatch.operators.timeline import with_next_occurrence, with_session_start
from latewatch.schemas import DOUBLE, LONG, STRING, make_schema
from latewatch.settings import BROADCAST_BYTES, SEGMENT_ROWS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    get_executed_plan,
    make_stored_df,
    make_stored_rows,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and positions concentrated near 0."""
    return spark.range(6_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 200)) AS key",
        "id * id * id AS position",
        "nullif(xxhash64(id) % 9, 0) AS value",
    )


def test_only_hot_keys_are_split_and_segment_size_is_bounded(skewed, configure):
    configure(SEGMENT_ROWS.key, 200)
    sizes_df = (
        split_large_keys(skewed, ["key"], ["position"])
        .rows.groupBy("key", SEGMENT_COL)
        .count()
    )
    assert {key for key, segment, _ in collect_tuples(sizes_df) if segment > 0} == {
        "hot"
    }
    assert max(count for *_, count in collect_tuples(sizes_df)) <= 400


def test_segment_boundaries_are_capped_by_broadcast_limit(skewed, configure):
    configure(SEGMENT_ROWS.key, 100)
    configure(BROADCAST_BYTES.key, 5 * segments.BYTES_PER_BOUNDARY)
    segmented_df = split_large_keys(skewed, ["key"], ["position"]).rows
    assert segmented_df.count() == 6_000
    assert 2 < segmented_df.agg(F.max(SEGMENT_COL)).first()[0] <= 6


@pytest.mark.parametrize("segment_rows", [SEGMENT_ROWS.default, 200, 1])
def test_running_aggregates_match_unsegmented_window(skewed, configure, segment_rows):
    configure(SEGMENT_ROWS.key, segment_rows)
    result_df = split_large_keys(skewed, ["key"], ["position"]).accumulate(
        a=preceding_agg(F.sum, "value"),
        b=cumulative_agg(F.max, "value"),
        c=overall_agg(F.min, "value"),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        F.sum("value").over(preceding_window).alias("a"),
        F.max("value").over(key_window.orderBy("position")).alias("b"),
        F.min("value").over(key_window).alias("c"),
    )
    assert_same_rows(result_df.drop(SEGMENT_COL), expected_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, configure, limit, join
):
    configure(BROADCAST_BYTES.key, limit)
    lookup_df = make_df(
        spark, make_schema(key=STRING, note=STRING), [{"key": "hot", "note": "x" * 500}]
    )
    joined_df = Lookup(lookup_df, "key").join(skewed)
    assert join in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("size", [1, 4, 2_001, 30_000])
def test_percentiles_are_exact(spark, configure, size):
    configure(SEGMENT_ROWS.key, 40)
    values = np.random.default_rng(size).lognormal(5, 1, size) - 100
    df = make_df(spark, make_schema(x=DOUBLE), ({"x": value} for value in values))
    probabilities = {"lowest": 0.0, "p50": 0.5, "p95": 0.95, "highest": 1.0}
    expected = (size, *np.quantile(values, list(probabilities.values())).tolist())
    assert_same_rows(exact_percentiles(df, "x", probabilities), [expected])


@pytest.fixture
def crowded():
    """Return events where about a third share the same timestamp."""
    rng = random.Random(0)
    timestamps = [
        make_timestamp(500 if rng.random() < 1 / 3 else 5 * rng.randrange(600))
        for _ in range(600)
    ]
    return [{"ts": ts, "is_anomaly": rng.random() < 0.8} for ts in timestamps]


def test_next_occurrence_is_strictly_later(spark, configure, crowded):
    configure(SEGMENT_ROWS.key, 40)
    normal_timestamps = [row["ts"] for row in crowded if not row["is_anomaly"]]
    expected = [
        (
            row["id"],
            min((ts for ts in normal_timestamps if ts > row["ts"]), default=None),
        )
        for row in make_stored_rows(crowded)
        if row["is_anomaly"]
    ]
    events_df = make_stored_df(spark, crowded)
    result_df = with_next_occurrence(
        events_df, ["route"], ~F.col("is_anomaly"), F.col("id"), "next"
    )
    assert_same_rows(result_df.select("id", "next"), expected)


def test_sessions_continue_across_segments(spark, configure, crowded):
    configure(SEGMENT_ROWS.key, 40)
    expected = []
    for ts in sorted(row["ts"] for row in crowded):
        in_same_session = expected and ts - expected[-1][0] <= make_timestamp(
            15
        ) - make_timestamp(0)
        expected.append((ts, expected[-1][1] if in_same_session else ts))
    intervals_df = make_stored_df(spark, crowded).selectExpr(
        "route", "ts AS started", "ts AS ended"
    )
    result_df = with_session_start(intervals_df, ["route"], minutes(15), "session")
    assert_same_rows(result_df.select("started", "session"), expected)


@pytest.mark.parametrize("slice_edges", [SEGMENT_ROWS.default, 100])
def test_connected_components_of_chains_stars_and_cycles(spark, configure, slice_edges):
    configure(SEGMENT_ROWS.key, slice_edges)
    chain = random.Random(0).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((2_000, leaf) for leaf in range(1_000, 1_400))]
    edges += [(-1, -1), (5_000, 5_001), (5_001, 5_000)]
    expected = [(node, 0) for node in chain] + [
        (n, 1_000) for n in [*range(1_000, 1_400), 2_000]
    ]
    expected += [(-1, -1), (5_000, 5_000), (5_001, 5_000)]
    edges_df = make_df(
        spark, make_schema(a=LONG, b=LONG), ({"a": a, "b": b} for a, b in edges)
    )
    assert_same_rows(connected_components(edges_df), expected)


def test_query_planning_scales_to_many_segments_per_key(spark, configure):
    configure(SEGMENT_ROWS.key, 1)
    df = spark.range(300_000).withColumn("key", F.col("id") % 2)
    segmented_df = split_large_keys(df, ["key"], ["id"]).rows
    assert (
        segmented_df.filter(F.col(SEGMENT_COL) == F.floor(F.col("id") / 2) + 2).count()
        == 300_000
    )
