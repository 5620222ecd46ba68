"""Read CSV files of any size in parallel splits, with support for multiline quoted fields.

Spark's CSV source can't split multiline files and doesn't number records, so files are read as text
lines. With standard quoting, a line starts a record if an even number of quotes precedes it. Each
split counts its records for both possible starting quote parities, and per-split aggregates then
determine which one applies. Lines are counted in the task that reads them, so larger files increase
the number of tasks rather than the task size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.operators.lookup import Lookup
from latewatch.schemas import LONG, make_schema
from latewatch.sources.files import build_file_id_lookup, read_files
from latewatch.sources.history import locate_columns, parse_records
from latewatch.workspace import checkpoint

_SPLIT_KEYS = ("file", "split")
_RUNNING_COUNTS_SCHEMA = make_schema(parity=LONG, starts_0=LONG, starts_1=LONG)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, producing the same output as ``parse_exports``.

    Supports LF and CRLF line endings. ``file_id`` is assigned in path order, starting at 1. A file
    without a header, including a zero-byte file, is reported as missing the first required column.
    """
    lines = read_files(spark, path, "text", lineSep="\n")
    file_lookup = build_file_id_lookup(lines)
    lines = lines.select(*_SPLIT_KEYS, F.make_valid_utf8("value").alias("line"))
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    lines = lines.withColumns(
        {"odd": quote_count % 2, "is_blank": F.col("line").isin("", "\r")}
    )
    splits = checkpoint(file_lookup.join(_compute_split_offsets(lines)))
    records = _assemble_records(lines, splits)

    headers = _assemble_records(lines, splits.filter("earlier <= 1")).filter(
        "record_no = 0"
    )
    headers = file_lookup.table.join(headers, "file_id", "left").fillna({"_record": ""})
    layouts = locate_columns(headers, "_record").select(
        "file_id", "_missing", "_places"
    )
    layouts = Lookup(layouts, "file_id")
    data_records = layouts.join(records.filter("record_no > 0"), "inner").filter(
        "_missing IS NULL"
    )
    file_level_records = layouts.table.withColumns(
        {"record_no": F.lit(0), "_record": F.lit("")}
    )
    return parse_records(data_records.unionByName(file_level_records))


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _add_running_counts(lines: DataFrame) -> DataFrame:
    """Add per-split running counts. ``lines`` must still be in read order.

    ``parity`` is the parity of the quote count before the line. ``starts_0`` and ``starts_1`` count
    the records started so far, assuming the split begins outside or inside quotes, respectively.
    """
    schema = StructType([*lines.schema, *_RUNNING_COUNTS_SCHEMA])

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, odd_count, offsets = None, 0, [0, 0]
        for split, batch in _slice_batches_by_split(batches):
            if split != current_split:
                current_split, odd_count, offsets = split, 0, [0, 0]
            odd, has_text = batch["odd"].to_numpy(), ~batch["is_blank"].to_numpy(
                zero_copy_only=False
            )
            parity = (odd_count + np.cumsum(odd) - odd) % 2
            starts = [
                offsets[state] + np.cumsum(has_text & (parity == state))
                for state in (0, 1)
            ]
            odd_count, offsets = odd_count + odd.sum(), [
                counts[-1] for counts in starts
            ]
            yield pa.record_batch([*batch.columns, parity, *starts], names=schema.names)

    return lines.mapInArrow(add_counts, schema)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Slice Arrow batches at split boundaries, since one task may read several small splits."""
    for batch in batches:
        ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEYS)
        ).tolist()
        for start, end in zip([0, *ends], ends):
            yield [batch[name][start].as_py() for name in _SPLIT_KEYS], batch[start:end]


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the initial quote state and record offset of each split.

    ``opens_inside`` is 1 if the split begins inside quotes and 0 otherwise. ``earlier`` counts the
    records started in the file's preceding splits. ``has_pieces`` is true if the split contains
    any part of a multiline record.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    record_counts = (F.max(f"starts_{state}") for state in (0, 1))
    record_offset = _exclusive_prefix_sum(
        F.col("starts")[F.col("opens_inside")], file_window
    )
    return (
        _add_running_counts(lines.drop("line"))
        .groupBy(*_SPLIT_KEYS)
        .agg(F.sum("odd").alias("odd"), F.array(*record_counts).alias("starts"))
        .withColumn(
            "opens_inside", _exclusive_prefix_sum(F.col("odd"), file_window) % 2
        )
        .withColumn("has_pieces", F.expr("opens_inside = 1 OR odd > 0"))
        .select(
            *_SPLIT_KEYS, "opens_inside", "has_pieces", record_offset.alias("earlier")
        )
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble numbered records from the given splits. Only multiline records are shuffled."""
    is_single_line = F.expr("is_start AND odd = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))
    multiline = (
        _assign_record_numbers(lines, splits.filter("has_pieces"))
        .filter(~is_single_line)
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records = (
        _assign_record_numbers(lines, splits)
        .filter(is_single_line)
        .select(*multiline.columns)
        .union(multiline)
    )
    return records.select(
        "file_id", "record_no", F.rtrim("line", F.lit("\r")).alias("_record")
    )


def _assign_record_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``record_no`` to the lines in ``splits``; ``is_start`` flags each record's first line."""
    min_split, max_split = splits.agg(F.min("split"), F.max("split")).first()
    lines_with_counts = _add_running_counts(
        lines.filter(F.col("split").between(min_split, max_split))
    )
    starts = F.when(F.col("opens_inside") == 0, F.col("starts_0")).otherwise(
        F.col("starts_1")
    )
    return (
        Lookup(splits, *_SPLIT_KEYS)
        .join(
            lines_with_counts.withColumn("line_no", F.monotonically_increasing_id()),
            "inner",
        )
        .withColumn("is_start", F.col("parity") == F.col("opens_inside"))
        .filter("NOT (is_start AND is_blank)")
        .withColumn("record_no", F.col("earlier") + starts - 1)
    )
