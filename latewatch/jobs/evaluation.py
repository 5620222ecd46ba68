"""End-to-end evaluation of the rolling detector on a recorded feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from latewatch.detectors.rolling import DEFAULT_RULE, score_rolling, stored_zscore
from latewatch.detectors.rule import RollingRule
from latewatch.reports.accuracy import compute_precision_recall
from latewatch.reports.delivery import (
    compute_exact_latency_percentiles,
    compute_throughput,
)
from latewatch.schemas import SCORED_MESSAGES
from latewatch.session import run_concurrently
from latewatch.sinks.parquet import VersionedTable
from latewatch.sources.messages import decode_messages, valid_messages
from latewatch.sources.tables import create_local_df
from latewatch.workspace import spooled


def evaluate_feed(
    messages: DataFrame, target: str, rule: RollingRule = DEFAULT_RULE
) -> DataFrame:
    """Score the full feed, overwrite ``target``, and return throughput, latency and accuracy."""
    spark = messages.sparkSession
    with spooled(valid_messages(decode_messages(messages))) as events:
        valid_count = events.count()
        scored = score_rolling(events, rule, row_count=valid_count).withColumn(
            "zscore", stored_zscore()
        )
        stored = VersionedTable(spark, target, SCORED_MESSAGES).replace(scored)
        if (stored_count := stored.count()) != valid_count:
            raise RuntimeError(
                f"Stored {stored_count} events for {valid_count} valid messages"
            )

        percentiles = compute_exact_latency_percentiles(stored).drop("measured")
        metric_dfs = [
            compute_throughput(events),
            percentiles,
            compute_precision_recall(stored),
        ]
        throughput, latency, accuracy = run_concurrently(
            spark, *(df.first for df in metric_dfs)
        )
    schema = StructType([field for df in metric_dfs for field in df.schema])
    return create_local_df(spark, [(*throughput, *latency, *accuracy)], schema)
