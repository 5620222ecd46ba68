"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.operators.lookup import fits_broadcast
from latewatch.workspace import checkpoint

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets used to split a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add aggregates over each group of non-null ``keys`` to the group's rows.

    Unlike a window, this never shuffles a whole group to one partition: rows are salted on the
    ``salt_by`` column, and only one partial aggregate per bucket is merged. ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    merged = {
        name: agg_fn(F.col(name)).over(window)
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partials.withColumns(merged), [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a large lookup table with one row per key.

    Rows of ``lookup_df`` are replicated only to the salt buckets in which their key occurs, which
    avoids needless copies for rare keys. ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on ``key``, broadcasting ``lookup_df`` if it fits to avoid shuffling wide rows."""
    lookup_df = checkpoint(lookup_df)
    return df.join(
        lookup_df.hint("broadcast" if fits_broadcast(lookup_df) else "merge"), key, how
    )


def partition_by_range(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Split ``df`` into range partitions of similar size, numbered in order by ``range_no``."""
    partitioned = df.repartitionByRange(*sort_cols)
    return checkpoint(partitioned.withColumn("range_no", F.spark_partition_id()))


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_buckets = num_salt_buckets(df.sparkSession)
    return df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_buckets)))
