"""Apply a NumPy function to complete, ordered segments."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.operators.segments import SEGMENT_COL, Segmented
from latewatch.settings import SORT_ROWS

_HASH_COL = "_hash"


def map_segments(
    segments: Segmented,
    func: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` with a table of complete segments and each segment's sorted row indices.

    Nulls sort first within a segment. A task holds one segment in memory at a time, plus at most
    one Arrow batch of small segments.

    This is a cheaper equivalent of ``applyInArrow``: Spark sorts by a single hash column, which
    allows a radix sort, and small segments are batched into one call.
    """
    group_cols = [*segments.keys, SEGMENT_COL]
    order_cols = list(segments.order)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_segment(batches):
            result = func(
                table.drop_columns(_HASH_COL),
                _sorted_row_indices(table, group_cols, order_cols),
            )
            yield from result.to_batches()

    hashed_df = _repartition_segments(segments, group_cols).withColumn(
        _HASH_COL, F.xxhash64(*group_cols)
    )
    return hashed_df.sortWithinPartitions(_HASH_COL).mapInArrow(map_partition, schema)


def _repartition_segments(segments: Segmented, group_cols: list[str]) -> DataFrame:
    """Repartition by segment to about ``SORT_ROWS`` rows per task, or fewer for a small input.

    Spark sizes partitions by compressed bytes, but narrow rows need ten times that space to sort.
    """
    df = segments.rows
    spark = segments.rows.sparkSession
    target_partitions = math.ceil(segments.row_count / SORT_ROWS.get(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if target_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions
    ):
        return df.repartition(*group_cols)
    return df.repartition(target_partitions, *group_cols)


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup hash-sorted batches so that rows with the same hash stay in one table."""
    buffer, buffered_hash = [], None
    for batch in batches:
        hashes = batch[_HASH_COL].to_numpy()
        last_run_start = int(np.searchsorted(hashes, hashes[-1]))
        if hashes[-1] != buffered_hash and (buffer or last_run_start):
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]])
            buffer = []
        buffer.append(batch[last_run_start:])
        buffered_hash = hashes[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sorted_row_indices(
    table: pa.Table, group_cols: list[str], order_cols: list[str]
) -> list[np.ndarray]:
    """Return each segment's sorted row indices, grouping by key because hashes can collide."""
    codes = {
        name: pc.index_in(table[name], table[name].unique()).to_numpy()
        for name in group_cols
    }
    order_arrays = {name: table[name].combine_chunks() for name in order_cols}
    sort_keys = [(name, "ascending") for name in (*group_cols, *order_cols)]
    indices = pc.sort_indices(
        pa.record_batch({**codes, **order_arrays}), sort_keys, null_placement="at_start"
    ).to_numpy()
    is_boundary = np.any([np.diff(code[indices]) for code in codes.values()], axis=0)
    return np.split(indices.astype(np.intp), np.flatnonzero(is_boundary) + 1)
