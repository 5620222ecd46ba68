"""Ordered computations over skewed keys that are too large for one task.

A window partitioned by key sends all of a key's rows to one task. Here each large key is first
split into *segments*, contiguous ranges of its sort order. Segments are processed independently,
and only one summary row per segment is combined across the key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.columns import evaluate_once
from latewatch.settings import BROADCAST_BYTES, SEGMENT_ROWS
from latewatch.workspace import checkpoint

SEGMENT_COL = "_segment"

# A segment spans this many sampled rows, which keeps its size within about twice the target.
_SAMPLES_PER_SEGMENT = 32

# Maximum size of one boundary. Segments grow if the boundaries would exceed the broadcast limit.
BYTES_PER_BOUNDARY = 40


class RunningAggregate(NamedTuple):
    """A sum, minimum or maximum over a window frame within a key."""

    reach: Literal["before", "so_far", "overall"]
    function: Callable[[Column | str], Column]
    value: Column | str


def preceding_agg(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the key's preceding rows. The result is null for its first row."""
    return RunningAggregate("before", agg_func, value)


def cumulative_agg(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over the key's rows up to and including the current row and its ties."""
    return RunningAggregate("so_far", agg_func, value)


def overall_agg(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Aggregate over all rows of the key."""
    return RunningAggregate("overall", agg_func, value)


_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class Segmented:
    """Rows whose ``SEGMENT_COL`` ID is non-decreasing within each key when sorted by ``order``.

    ``is_split`` is false when every key is known to be a single segment. Keys must not be null.
    ``row_count`` is an estimate for sizing tasks, or 0 if unknown.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool
    row_count: float = 0

    def with_rows(self, df: DataFrame) -> "Segmented":
        """Reuse this segmentation for ``df``, which must be derived from the current rows."""
        return replace(self, rows=df)

    def accumulate(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates, equivalent to using a window partitioned by the keys alone."""
        window = Window.partitionBy(*self.keys, SEGMENT_COL).orderBy(*self.order)
        frames = {
            "before": window.rowsBetween(Window.unboundedPreceding, -1),
            "so_far": window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
            "overall": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        columns = {
            name: agg_func(value).over(frames[frame])
            for name, (frame, agg_func, value) in aggregates.items()
        }
        if not self.is_split:
            return self.rows.withColumns(columns)

        for name, (frame, agg_func, _) in aggregates.items():
            carry = F.col("_carried")[name]
            columns[name] = (
                carry
                if frame == "overall"
                else _MERGE_FUNCTIONS[agg_func](carry, columns[name])
            )
        joined_df = self.rows.join(self._carried(aggregates), [*self.keys, SEGMENT_COL])
        return joined_df.withColumns(columns).select(*self.rows.columns, *aggregates)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each segment, aggregate its key's preceding segments, or all for ``overall``."""
        window = Window.partitionBy(*self.keys).orderBy(SEGMENT_COL)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partials_df = self.rows.groupBy(*self.keys, SEGMENT_COL).agg(
            *(
                agg_func(value).alias(name)
                for name, (_, agg_func, value) in aggregates.items()
            )
        )
        carry_cols = (
            agg_func(name)
            .over(full_window if frame == "overall" else preceding_window)
            .alias(name)
            for name, (frame, agg_func, _) in aggregates.items()
        )
        return partials_df.select(
            *self.keys, SEGMENT_COL, F.struct(*carry_cols).alias("_carried")
        )


def split_by_range(df: DataFrame, order_col: str, width: int) -> Segmented:
    """Split one series into fixed-width segments by a unique, discrete column such as hour number.

    ``width`` bounds the size of each segment, so no scan of the data is needed.
    """
    segmented_df = df.withColumn(SEGMENT_COL, F.floor(F.col(order_col) / width))
    return Segmented(segmented_df, (), (order_col,), is_split=True)


def split_large_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_count: float = math.inf,
) -> Segmented:
    """Split keys with more than ``SEGMENT_ROWS`` rows into segments of about that size.

    Their segments are numbered from 1; smaller keys stay unsplit as segment 0. Boundaries come
    from a sample, which costs one scan of ``df`` without shuffling it, and is skipped if a known
    ``row_count`` rules out large keys. Sampling affects only the partitioning, never the results.
    ``order_cols`` must be numeric or temporal columns.
    """
    key_hash = F.xxhash64(*keys)
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    boundaries_df = None
    if row_count > SEGMENT_ROWS.get(df.sparkSession):
        boundaries_df, estimated_rows = _choose_boundaries(
            df.select(key_hash.alias("_key"), sort_key.alias("_cut"))
        )
        row_count = estimated_rows if math.isinf(row_count) else row_count
    if boundaries_df is None:
        unsplit_df = df.withColumn(SEGMENT_COL, F.lit(0))
        return Segmented(
            unsplit_df, keys, order_cols, is_split=False, row_count=row_count
        )

    # Unrolled binary search for the number of boundaries at or before the row's sort key.
    max_boundaries = boundaries_df.agg(F.max(F.array_size("_cuts"))).first()[0] or 0
    search_df = df.join(F.broadcast(boundaries_df), key_hash == F.col("_key"), "left")
    search_df = search_df.withColumn("_passed", F.lit(0))
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        should_advance = F.get("_cuts", F.col("_passed") + (step - 1)) <= sort_key
        increment = F.when(should_advance, step).otherwise(0)
        search_df = search_df.withColumn("_passed", F.col("_passed") + increment)
    # If Spark inlined the search into a later filter, the expression would double at every step.
    segment_id = F.col("_passed") + F.col("_cuts").isNotNull().cast("int")
    segmented_df = evaluate_once(search_df, **{SEGMENT_COL: segment_id}).select(
        *df.columns, SEGMENT_COL
    )
    return Segmented(segmented_df, keys, order_cols, is_split=True, row_count=row_count)


def _choose_boundaries(sort_keys_df: DataFrame) -> tuple[DataFrame | None, float]:
    """Return sorted segment boundaries for each large key, or None if no key is large.

    Also returns the row count estimated from the same sample.
    """
    segment_rows = SEGMENT_ROWS.get(sort_keys_df.sparkSession)
    stride = min(_SAMPLES_PER_SEGMENT, segment_rows)
    sample_df = checkpoint(
        sort_keys_df.sample(stride / segment_rows, seed=1).hint("rebalance")
    )
    counts_df = sample_df.groupBy("_key").count()
    sample_size, max_count = (
        n or 0 for n in counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    row_count = sample_size * segment_rows / stride
    if max_count <= stride:
        return None, row_count

    large_keys_df = counts_df.filter(F.col("count") > stride)
    boundary_limit = max(
        BROADCAST_BYTES.get(sort_keys_df.sparkSession) // BYTES_PER_BOUNDARY, 1
    )
    stride = max(stride, math.ceil(sample_size / boundary_limit))
    boundaries_df = checkpoint(
        sample_df.join(large_keys_df, "_key", "left_semi")
        .repartitionByRange("_key", "_cut")
        .sortWithinPartitions("_key", "_cut")
        .withColumn("_row", F.monotonically_increasing_id())
        .filter(F.col("_row") % stride == stride - 1)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    return boundaries_df, row_count
