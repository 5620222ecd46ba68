"""Pipelines that connect the producer to the detector, and the detector to a live report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.detectors.rolling import DEFAULT_RULE
from latewatch.detectors.rule import RollingRule
from latewatch.jobs.publishing import enrich_and_publish
from latewatch.operators.context import Context
from latewatch.sinks.topics import FolderTopic
from latewatch.streaming.base import REFRESH_INTERVAL, Source
from latewatch.streaming.live_reports import LiveHotspots
from latewatch.streaming.scoring import RollingScoring, TopicScoring

_CATCH_UP_INTERVAL = "100 milliseconds"


def publish_and_score(
    events_df: DataFrame,
    context: Context,
    topic_dir: str,
    target: str,
    num_partitions: int,
) -> DataFrame:
    """Publish events to a folder topic, score them, reconcile counts and return the scored table.

    Reruns are incremental: only events after the topic's highest ``seq`` are published, and only
    unscored messages are scored.
    """
    topic = FolderTopic(
        events_df.sparkSession, topic_dir, num_partitions, keeps_seq=True
    )
    last_seq = topic.messages.read().agg(F.max("seq")).first()[0]
    unpublished_df = (
        events_df if last_seq is None else events_df.filter(F.col("seq") > last_seq)
    )
    enrich_and_publish(unpublished_df, context, topic)
    job = TopicScoring(events_df.sparkSession, target)
    job.catch_up(topic.subscribe())
    job.check_against(topic.sizes())
    return job.scored.read()


class HotspotSystem:
    """Run scoring and hotspot reporting as separate streaming queries.

    They share only the scored table, so either can be stopped and resumed independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        stations: DataFrame,
        rule: RollingRule = DEFAULT_RULE,
    ):
        self.scoring = RollingScoring(spark, f"{target}/scoring", rule)
        self.hotspots = LiveHotspots(spark, f"{target}/hotspots", stations)

    def start(
        self, source: Source, interval: str = REFRESH_INTERVAL
    ) -> list[StreamingQuery]:
        return [
            self.hotspots.start(self.scoring.scored.stream(), interval),
            self.scoring.start(source, interval),
        ]

    def catch_up(self, source: Source) -> None:
        """Score all available messages and block until the report includes them."""
        report_query = self.hotspots.start(
            self.scoring.scored.stream(), _CATCH_UP_INTERVAL
        )
        try:
            self.scoring.catch_up(source)
            report_query.processAllAvailable()
        finally:
            report_query.stop()
        # processAllAvailable can return early if a poll began just before the last rows were written.
        self.hotspots.catch_up(self.scoring.scored.stream())
