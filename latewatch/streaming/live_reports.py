"""Reports that are updated incrementally from the stream of scored events.

Each job stores aggregates or a short list instead of the raw events, and publishes ``report``
after every batch. Results are independent of arrival order.
"""

from abc import abstractmethod
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.functions.clock import day, minutes
from latewatch.functions.columns import all_not_null
from latewatch.functions.measures import event_counts, sums
from latewatch.functions.numbers import finite_or_null, is_finite
from latewatch.operators.timeline import with_session_start
from latewatch.reports.dashboard import (
    RECENT_ANOMALIES,
    REPORT_LINES,
    SUMMARY_KEYS,
    Tally,
    as_listed,
    rank_latest,
    report_lines,
)
from latewatch.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from latewatch.sinks.parquet import (
    PartitionedTable,
    VersionedTable,
    null_safe_anti_join,
)
from latewatch.streaming.base import StreamingJob


class LiveReport(StreamingJob):
    """Base class for jobs that atomically replace a single report table after each batch."""

    schema: StructType

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.report = VersionedTable(spark, f"{self.target}/report", self.schema)

    @abstractmethod
    def refreshed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the full report with this batch applied."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.replace(self.refreshed(batch_df, batch_id), batch_id)


class LiveHotspots(LiveReport):
    """Maintain the station hotspot report."""

    output_mode = "complete"
    schema = make_schema(
        station=STRING,
        events=LONG,
        anomalies=LONG,
        rate=DOUBLE,
        avg_delay=DOUBLE,
        lat=DOUBLE,
        lon=DOUBLE,
    )

    def __init__(self, spark: SparkSession, target: str, stations: DataFrame):
        super().__init__(spark, target)
        self._stations = stations

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return Tally.of(stream_df.drop("latency_ms")).by("station").rows

    def refreshed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return Tally(batch_df).hotspots(self._stations)


class LiveSummaries(LiveReport):
    """Maintain the hourly, weather, event-day and headline reports from one small shared state."""

    output_mode = "complete"
    schema = REPORT_LINES

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return Tally.of(stream_df).by(*SUMMARY_KEYS).rows

    def refreshed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return report_lines(Tally(batch_df).summaries()).filter(F.col("events") > 0)


class LiveRecentAnomalies(LiveReport):
    """Track the latest ``n`` anomalies by event time. The report table is the only state."""

    keeps_batch = False
    schema = make_schema(
        rank=INT,
        id=LONG,
        ts=TIMESTAMP_NTZ,
        route=STRING,
        station=STRING,
        delay_min=DOUBLE,
        zscore=DOUBLE,
    )

    def __init__(self, spark: SparkSession, target: str, n: int = RECENT_ANOMALIES):
        super().__init__(spark, target)
        self.n = n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return as_listed(stream_df.filter("is_anomaly"))

    def refreshed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return rank_latest(
            self.report.read().drop("rank").unionByName(batch_df), self.n
        )


class StationStatus(LiveReport):
    """Track each station's latest delay by event time and the timestamp of its last anomaly."""

    output_mode = "update"
    schema = make_schema(
        station=STRING,
        id=LONG,
        ts=TIMESTAMP_NTZ,
        route=STRING,
        delay_min=DOUBLE,
        is_anomaly=BOOLEAN,
        last_anomaly_ts=TIMESTAMP_NTZ,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("ts", "station"))
            .filter(is_finite("delay_min"))
            .groupBy("station")
            .agg(
                F.max(F.struct("ts", "id", "route", "delay_min", "is_anomaly")).alias(
                    "latest"
                ),
                F.max(F.when(F.col("is_anomaly"), F.col("ts"))).alias(
                    "last_anomaly_ts"
                ),
            )
            .select("station", "latest.*", "last_anomaly_ts")
        )

    def refreshed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return null_safe_anti_join(
            self.report.read(), batch_df, ["station"]
        ).unionByName(batch_df)


class RouteSurges(StreamingJob):
    """Detect anomaly surges per route over one-hour sliding windows.

    A surge has at least ``min_anomalies`` anomalies and an anomaly rate of at least ``1 / one_in``.
    Late data can create a surge, or retract one by lowering its rate. The report is partitioned
    by day, and each batch rewrites only the affected partitions.
    """

    output_mode = "update"
    has_growing_state = True
    schema = make_schema(
        route=STRING, window_start=TIMESTAMP_NTZ, events=LONG, anomalies=LONG
    )

    def __init__(
        self, spark: SparkSession, target: str, min_anomalies: int = 3, one_in: int = 5
    ):
        super().__init__(spark, target)
        self.report = PartitionedTable(spark, f"{self.target}/report", self.schema)
        self.min_anomalies = min_anomalies
        self.one_in = one_in

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("ts", "route"))
            .groupBy("route", F.window("ts", "60 minutes", "15 minutes"))
            .agg(*event_counts())
            .select(
                "route",
                F.col("window.start").alias("window_start"),
                "events",
                "anomalies",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        anomalies = F.col("anomalies")
        partition_key = day("window_start").cast("string")
        is_surge = (anomalies >= self.min_anomalies) & (
            anomalies * self.one_in >= F.col("events")
        )
        days = batch_df.agg(F.collect_set(partition_key)).first()[0]
        unchanged_df = null_safe_anti_join(
            self.report.read(days), batch_df, ["route", "window_start"]
        )
        self.report.replace(
            days,
            unchanged_df.unionByName(batch_df.filter(is_surge)),
            partition_key,
            batch_id,
        )


class AnomalyEpisodes(StreamingJob):
    """Sessionize each route's anomalies into episodes with gaps of at most ``gap_minutes``.

    Spark's session windows process a whole route in one task and can't count distinct stations.
    State is therefore stored in a table with one row per episode and station, spanning from the
    episode's start to the station's last anomaly in it. New anomalies are merged into those spans,
    and a late anomaly can merge two episodes.

    The state and report tables are partitioned by each episode's first and last day, so a batch
    can identify the affected partitions by name and rewrite only those.
    """

    schema = make_schema(
        route=STRING,
        started=TIMESTAMP_NTZ,
        ended=TIMESTAMP_NTZ,
        anomalies=LONG,
        stations=LONG,
        max_delay=DOUBLE,
    )
    _SPANS = make_schema(
        route=STRING,
        station=STRING,
        started=TIMESTAMP_NTZ,
        ended=TIMESTAMP_NTZ,
        anomalies=LONG,
        max_delay=DOUBLE,
    )

    def __init__(self, spark: SparkSession, target: str, gap_minutes: int = 15):
        super().__init__(spark, target)
        self.gap_minutes = gap_minutes
        self.report = PartitionedTable(spark, f"{self.target}/report", self.schema)
        self._spans = PartitionedTable(spark, f"{self.target}/spans", self._SPANS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        anomalies_df = stream_df.filter("is_anomaly").filter(
            all_not_null("ts", "route")
        )
        return anomalies_df.select(
            "route",
            "station",
            F.col("ts").alias("started"),
            F.col("ts").alias("ended"),
            F.lit(1).alias("anomalies"),
            finite_or_null("delay_min").alias("max_delay"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        gap = minutes(self.gap_minutes)
        started = F.col("started")
        day_range = F.sequence(_epoch_day(started - gap), _epoch_day(started + gap))
        days = (
            batch_df.select(F.explode(day_range).alias("day"))
            .agg(F.collect_set("day"))
            .first()[0]
        )
        agg_exprs = [
            *(F.max(name).alias(name) for name in ("ended", "max_delay")),
            *sums("anomalies"),
        ]
        episode_end = F.max("ended").over(Window.partitionBy("route", "started"))
        partition_key = F.concat_ws("_", _epoch_day(started), _epoch_day(episode_end))

        new_spans_df = batch_df.groupBy("route", "station", "started").agg(*agg_exprs)
        affected_partitions = _find_partitions_for_days(self._spans, days)
        spans_df = self._spans.read(affected_partitions).unionByName(new_spans_df)
        merged_df = (
            with_session_start(spans_df, ["route"], gap, "episode")
            .groupBy("route", "station", F.col("episode").alias("started"))
            .agg(*agg_exprs)
        )
        self._spans.replace(affected_partitions, merged_df, partition_key, batch_id)

        episodes = self._spans.read(
            _find_partitions_for_days(self._spans, days)
        ).groupBy("route", "started")
        episodes = episodes.agg(*agg_exprs, F.count("station").alias("stations"))
        self.report.replace(
            _find_partitions_for_days(self.report, days),
            episodes,
            partition_key,
            batch_id,
        )


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(day(timestamp))


def _find_partitions_for_days(table: PartitionedTable, days: list[int]) -> list[str]:
    """Return the partitions whose day range includes any of ``days``."""
    days = sorted(days)
    day_ranges = ((name, *map(int, name.split("_"))) for name in table.parts())
    return [
        name
        for name, start, end in day_ranges
        if bisect_left(days, start) < bisect_right(days, end)
    ]
