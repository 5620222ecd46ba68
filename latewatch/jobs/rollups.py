"""Pre-aggregated summary tables that let queries avoid a full scan of the events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.clock import day
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import sums
from latewatch.functions.numbers import (
    MEAN_TERMS_SCHEMA,
    finite_or_null,
    mean,
    mean_term,
    sum_mean_terms,
)
from latewatch.reports.sketches import (
    estimate_delay_quantiles,
    build_weekly_delay_sketches,
)
from latewatch.schemas import BINARY, DATE, DOUBLE, LONG, STRING, make_schema
from latewatch.sinks.parquet import VersionedTable

logger = logging.getLogger(__name__)

_DAILY_SUMS_SCHEMA = make_schema(
    route=STRING,
    day=DATE,
    events=LONG,
    anomalies=LONG,
    delays=MEAN_TERMS_SCHEMA,
    max_delay=DOUBLE,
    last_id=LONG,
)
_WEEKLY_SKETCHES_SCHEMA = make_schema(route=STRING, period=DATE, sketch=BINARY)


class DailyRouteSummary:
    """Incrementally maintained summary of events, anomalies and delays per route and day.

    Rows store sums rather than means, so late-arriving events can be added to their own day. They
    also store the highest processed id as a high-water mark, so reapplying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.table = VersionedTable(spark, target, _DAILY_SUMS_SCHEMA)

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of stored events. Batches must arrive in ascending ``id`` order."""
        partials = batch.filter(all_not_null("ts")).select(
            "route",
            day("ts").alias("day"),
            F.lit(1).alias("events"),
            F.col("is_anomaly").cast("int").alias("anomalies"),
            mean_term("delay_min").alias("delays"),
            finite_or_null("delay_min").alias("max_delay"),
            F.col("id").alias("last_id"),
        )
        if self.table.has_reached(0):
            current = self.table.read()
            max_id = current.agg(F.max("last_id")).first()[0]
            if max_id is not None:
                if skipped_count := partials.filter(F.col("last_id") <= max_id).count():
                    logger.warning(
                        "Skipped %d rows up to id %d, as counted", skipped_count, max_id
                    )
                partials = partials.filter(F.col("last_id") > max_id).unionByName(
                    current
                )
        self.table.replace(
            partials.groupBy("route", "day").agg(
                *sums("events", "anomalies"),
                sum_mean_terms("delays").alias("delays"),
                *(F.max(name).alias(name) for name in ("max_delay", "last_id")),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "route",
            "day",
            "events",
            "anomalies",
            mean("delays").alias("avg_delay"),
            "max_delay",
        )


def roll_up_delay_quantiles(events: DataFrame, target: str) -> DataFrame:
    """Upsert a sketch per route and week in ``events``; return quantiles over all stored weeks.

    Weeks present in ``events`` are overwritten and the rest are unchanged, so pass complete weeks.
    """
    table = VersionedTable(events.sparkSession, target, _WEEKLY_SKETCHES_SCHEMA)
    return estimate_delay_quantiles(
        table.upsert(build_weekly_delay_sketches(events), ["route", "period"])
    )
