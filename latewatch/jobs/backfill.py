"""Score historical events in a full backfill or in scheduled incremental runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.detectors.incremental import SavedBaselines, append_scores
from latewatch.detectors.rolling import DEFAULT_RULE, score_rolling, stored_zscore
from latewatch.detectors.rule import RollingRule
from latewatch.jobs.archiving import quarantine
from latewatch.operators.context import Context
from latewatch.schemas import DELAY_EVENTS, SCORED_DELAY_EVENTS, SCORED_MESSAGES
from latewatch.session import run_concurrently
from latewatch.sinks.parquet import BatchTable, VersionedTable
from latewatch.sources.events import is_scorable, rejected_events
from latewatch.sources.history import (
    FILE_ORDER,
    parse_exports,
    filter_valid_records,
    without_context,
)
from latewatch.workspace import spooled

logger = logging.getLogger(__name__)

# Backfilled events were never published, so they have no latency.
BACKFILLED_EVENTS_SCHEMA = StructType(
    [field for field in SCORED_MESSAGES if field.name != "latency_ms"]
)


def backfill_events(
    events: DataFrame, context: Context, target: str, rule: RollingRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite ``target/scored`` and ``target/quarantine`` from events; return the scored rows.

    Enrichment runs after scoring to keep the context columns out of the shuffle.
    """
    spark = events.sparkSession

    def write_scored_events() -> DataFrame:
        scored = context.add_to(score_rolling(events.filter(is_scorable()), rule))
        table = VersionedTable(spark, f"{target}/scored", BACKFILLED_EVENTS_SCHEMA)
        return table.replace(scored.withColumn("zscore", stored_zscore()))

    written, _ = run_concurrently(
        spark,
        write_scored_events,
        lambda: quarantine(rejected_events(events), f"{target}/quarantine"),
    )
    return written


def backfill_history(
    files: DataFrame, target: str, rule: RollingRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite ``target`` with the valid records from CSV exports, scored in file order."""
    with spooled(filter_valid_records(parse_exports(files))) as records:
        scored = score_rolling(
            records, rule, order=FILE_ORDER, row_count=records.count()
        )
        output = without_context(
            scored.select(*records.columns, stored_zscore(), "is_anomaly")
        )
        return VersionedTable(files.sparkSession, target).replace(output)


class ScheduledScoring:
    """Incrementally scores a growing table of delay events, processing only new rows each run."""

    def __init__(
        self, spark: SparkSession, target: str, rule: RollingRule = DEFAULT_RULE
    ):
        self.scored = BatchTable(spark, f"{target}/scored", SCORED_DELAY_EVENTS)
        self.baselines = SavedBaselines(spark, f"{target}/baselines", rule)

    def run(self, events: DataFrame) -> None:
        """Score and append any valid events past the saved high-water mark."""
        run_no = self.baselines.table.version() + 1
        pending = events.filter(is_scorable())
        if run_no > 0:
            is_new = F.col("seq") > self.baselines.position()
            if (
                late_count := pending.filter(~is_new).count()
                - self.baselines.events_scored()
            ) > 0:
                logger.warning(
                    "%d events came in behind the saved position, unscored", late_count
                )
            pending = pending.filter(is_new)
        if self.scored.has(run_no):
            # A previous run wrote its rows but stopped before saving baselines. Recover it first.
            stored = self.scored.read(run_no).select(*DELAY_EVENTS.names)
            self.baselines.score(stored, run_no, lambda df: self._store(df, run_no))
            self.run(events)
        else:
            count = self.baselines.score(
                pending, run_no, lambda df: self._store(df, run_no)
            )
            logger.info("Scored %d new events", count)

    def _store(self, scored: DataFrame, run_no: int) -> DataFrame:
        return append_scores(self.scored, scored, run_no)
