"""Read tables by path, whether plain Parquet or the output of another job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.filesystem import FileSystem
from latewatch.schemas import LONG, SCORED_COLUMNS, make_schema
from latewatch.sinks.parquet import PartitionedTable, VersionedTable
from latewatch.sources.files import read_json_lookup
from latewatch.sources.tables import empty_table, stream_parquet

# Streaming jobs identify rows by ``seq``, which the reports use as ``id``.
SCORED_ROWS = make_schema(id=LONG, seq=LONG, **SCORED_COLUMNS)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest snapshot if ``path`` has versions or revisions, otherwise all its files."""
    for table in (
        VersionedTable(spark, path, schema),
        PartitionedTable(spark, path, schema),
    ):
        if table.has_reached(0):
            return table.read()
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a key-value table from Parquet or a ``.json`` object; empty if it does not exist."""
    if not path or not FileSystem(spark, path).exists(path):
        return empty_table(spark, schema)
    if path.endswith(".json"):
        return read_json_lookup(spark, path, *schema.names)
    return read_parquet(spark, path, schema)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Read scored events with the schema the reports expect."""
    return _coalesce_id(read_parquet(spark, path, SCORED_ROWS))


def stream_scored(spark: SparkSession, path: str) -> DataFrame:
    """Stream appended scored events with the schema the live reports expect."""
    batch_dirs = FileSystem(spark, path).glob(f"{path}/batch=*")
    if not batch_dirs and PartitionedTable(spark, path, SCORED_ROWS).has_reached(0):
        raise ValueError(
            f"{path} is revised instead of appended to; use refresh-dashboard on it."
        )
    return _coalesce_id(stream_parquet(spark, path, SCORED_ROWS))


def _coalesce_id(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("id", F.coalesce("id", "seq")).drop("seq")
