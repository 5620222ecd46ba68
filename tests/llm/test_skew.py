"""Tests that the data skew helpers match standard window aggregations and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from latewatch.llm.skew import broadcast_join_if_small, salted_join, with_group_totals
from latewatch.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


@pytest.fixture
def skewed(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(6_000).selectExpr("id", "if(id % 2 = 0, -1, id % 999) AS key")


def max_partition_size(df):
    return max(collect_tuples(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


def test_group_totals_spread_hot_key_across_partitions(skewed):
    totals_df = with_group_totals(skewed, ["key"], "id", total=(F.sum, F.col("id")))
    expected_df = skewed.select(
        "key", "id", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df, expected_df)
    assert max_partition_size(totals_df) < 750


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert max_partition_size(joined_df) < 750


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_limit(spark, configure, limit, strategy):
    configure(BROADCAST_BYTES.key, limit)
    joined_df = broadcast_join_if_small(
        spark.range(100), spark.range(40), "id", "left_anti"
    )
    assert strategy in get_executed_plan(joined_df) and joined_df.count() == 60
