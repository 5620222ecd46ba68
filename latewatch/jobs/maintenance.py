"""Idempotent maintenance jobs that correct the stored events table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.detectors.rolling import score_rolling, stored_zscore
from latewatch.detectors.rule import RollingRule
from latewatch.operators.context import Context
from latewatch.schemas import STORED_EVENTS
from latewatch.sinks.parquet import VersionedTable
from latewatch.sources.events import is_scorable
from latewatch.workspace import checkpoint, spooled

logger = logging.getLogger(__name__)

# Columns set by the producer. Duplicates match on these even if their derived columns differ.
EVENT_DEDUP_KEYS = ("ts", "route", "station", "delay_min", "weather", "injected")


def get_or_create_working_copy(stored: DataFrame, target: str) -> VersionedTable:
    """Return the table at ``target``, initializing it from ``stored`` if it does not exist."""
    table = VersionedTable(stored.sparkSession, target, STORED_EVENTS)
    table.replace(stored, version=0)
    return table


def rescore(table: VersionedTable, rule: RollingRule) -> DataFrame:
    """Update the z-score and anomaly flag of every scorable row; return rows whose flag changed.

    Only the columns needed for scoring go through the detector. Results are joined back on id.
    """
    stored = table.read()
    score_cols = {"zscore": "former_zscore", "is_anomaly": "was_anomaly"}
    scorable = stored.filter(is_scorable()).select(
        "id", "route", "delay_min", *score_cols
    )
    flag_unchanged = F.col("is_anomaly").eqNullSafe(F.col("was_anomaly"))
    rescored = (
        score_rolling(scorable.withColumnsRenamed(score_cols), rule, order=["id"])
        .withColumn("zscore", stored_zscore())
        .filter(~(flag_unchanged & F.col("zscore").eqNullSafe(F.col("former_zscore"))))
        .select("id", "route", "delay_min", "was_anomaly", "is_anomaly", "zscore")
    )
    with spooled(rescored) as updates:
        if not updates.isEmpty():
            merged = stored.join(
                updates.select("id", F.struct(*score_cols).alias("new")), "id", "left"
            )
            updated_cols = {
                name: F.coalesce(f"new.{name}", name) for name in score_cols
            }
            table.replace(merged.withColumns(updated_cols))
        return checkpoint(updates.filter(~flag_unchanged))


def fill_context(table: VersionedTable, context: Context) -> DataFrame:
    """Fill missing weather and calendar labels; return each row's labels and a ``changed`` flag.

    Rows are updated within their input partitions, so the table is not shuffled.
    """
    labels = F.struct("weather", "event")
    filled = context.complete(table.read().withColumn("former", labels))
    filled = filled.withColumn("changed", ~labels.eqNullSafe(F.col("former")))
    if not filled.filter("changed").isEmpty():
        table.replace(filled)
    return filled.select("id", "weather", "event", "changed")


def deduplicate_events(stored: DataFrame) -> DataFrame:
    """Return the row with the lowest id for each event, with its occurrence count in ``copies``.

    Uses ``groupBy`` instead of a window so partial aggregation reduces hot keys before the shuffle.
    """
    non_key_cols = [
        name for name in STORED_EVENTS.names if name not in EVENT_DEDUP_KEYS
    ]
    return (
        stored.groupBy(*EVENT_DEDUP_KEYS)
        .agg(
            F.min_by(F.struct(*non_key_cols), "id").alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*EVENT_DEDUP_KEYS, "first.*", "copies")
        .select(*STORED_EVENTS.names, "copies")
    )


def write_deduplicated_events(stored: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with deduplicated events; return them with their ``copies`` counts."""
    deduped = deduplicate_events(stored)
    event_count = (
        VersionedTable(stored.sparkSession, target, STORED_EVENTS)
        .replace(deduped)
        .count()
    )
    logger.info(
        "Removed %d repeated rows and kept %d events",
        stored.count() - event_count,
        event_count,
    )
    return deduped
