"""Read input tables, each stored as a ``<name>.parquet`` file or directory under ``data_dir``."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewatch.filesystem import FileSystem
from latewatch.schemas import INPUT_TABLES
from latewatch.settings import BATCH_ROWS

# Approximate size of one event or message in Parquet.
_STORED_BYTES_PER_ROW = 30

# Below this row count, task startup overhead outweighs the parsing time.
_MIN_ROWS_PER_TASK = 10_000

_REVISION_PATH_PATTERN = r"/revision-\d{10}-\w+/part="


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if FileSystem(spark, data_dir).exists(table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_table(spark, INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, with no row ordering guarantee."""
    return stream_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text with enough partitions to parse it on all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, name))


def ensure_min_parallelism(df: DataFrame, row_count: float = math.inf) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cores that its rows can keep busy."""
    num_tasks = int(
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count / _MIN_ROWS_PER_TASK,
        )
    )
    return (
        df.repartition(num_tasks) if 1 < num_tasks > df.rdd.getNumPartitions() else df
    )


def rows_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size, in rows, that keeps every core busy."""
    return spark.sparkContext.defaultParallelism * BATCH_ROWS.get(spark)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, is_bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files under ``path``, batched by modification time rather than row order.

    Jobs that depend on row order must use ``OrderedFileSource`` instead.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores new files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if is_bounded:
        reader = reader.option(
            "maxBytesPerTrigger", rows_per_batch(spark) * _STORED_BYTES_PER_ROW
        )
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return exclude_revision_files(reader.parquet(path))


def exclude_revision_files(df: DataFrame) -> DataFrame:
    """Filter out rows from revision files, which only duplicate previously appended rows."""
    # Spark evaluates this filter per row, so the cheaper condition comes first.
    path = F.col("_metadata.file_path")
    return df.where(~(path.contains("/revision-") & path.rlike(_REVISION_PATH_PATTERN)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).where(F.lit(False))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
