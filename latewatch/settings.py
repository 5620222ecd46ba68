"""Tuning settings, read from the Spark session and configurable with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per key that a task processes at once. Keys with more rows are split.
SEGMENT_ROWS = IntSetting("spark.latewatch.segmentRows", 250_000)

# Target number of rows per detector sort task, across all keys. Larger inputs use more tasks.
SORT_ROWS = IntSetting("spark.latewatch.sortRows", 500_000)

# Broadcast threshold for lookup tables. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.latewatch.broadcastBytes", 64 * 1024 * 1024)

# Target number of rows per core in a micro-batch or a batch of messages published to a broker.
BATCH_ROWS = IntSetting("spark.latewatch.batchRows", 1_000_000)

# URL of the relational database that receives scored events.
DATABASE_URL = "spark.latewatch.databaseUrl"

# Database password, for jobs that should not pass it on the command line. Spark redacts it in logs.
DATABASE_PASSWORD = "spark.latewatch.databasePassword"
