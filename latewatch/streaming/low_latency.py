"""Low-latency rolling detector for live traffic, built on Spark's keyed state.

Each micro-batch runs as a single Spark job and produces the same scores as ``RollingScoring`` in a
fraction of the time. However, keyed state processes all of a route's rows in a batch in one task,
so use ``RollingScoring`` for backlogs, as it splits high-volume routes across tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from latewatch.detectors.rolling import DEFAULT_RULE, SCORES_SCHEMA, stored_zscore
from latewatch.detectors.rule import RollingRule, apply_rule
from latewatch.schemas import (
    BINARY,
    LONG,
    SCORED_MESSAGES,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from latewatch.sinks.database import DetectorSink
from latewatch.sinks.parquet import BatchTable
from latewatch.sources.messages import decode_messages, scoring_latency, valid_messages
from latewatch.sources.ordered import OrderedFileSource
from latewatch.streaming.base import StreamingJob
from latewatch.streaming.scoring import FeedJob

_STATE_SCHEMA = make_schema(baseline=BINARY, last_seq=LONG)


def score_stream(events_df: DataFrame, rule: RollingRule = DEFAULT_RULE) -> DataFrame:
    """Score a stream of events; the streaming equivalent of ``score_rolling``.

    The query fails if an event's ``seq`` does not exceed the last one processed for its route.
    Baselines never expire and are stored in the checkpoint of the query that consumes the result.
    """

    def score_route(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        pdf = pd.concat(pdf_iter).sort_values("seq")
        baseline, last_seq = state.get if state.exists else (b"", None)
        if state.exists and pdf.seq.iloc[0] <= last_seq:
            raise RuntimeError(f"Events of route {key[0]!r} are out of order.")
        scores, baseline = apply_rule(
            rule, np.frombuffer(baseline), pdf.delay_min.to_numpy(float)
        )
        state.update((baseline.tobytes(), int(pdf.seq.iloc[-1])))
        yield pdf.assign(**scores._asdict())

    # Cast timestamps to strings because pandas only supports the years 1677 to 2262.
    timestamp_cols = [
        field.name for field in events_df.schema if field.dataType == TIMESTAMP_NTZ
    ]
    pandas_safe_df = events_df.withColumns(
        {name: F.col(name).cast(STRING) for name in timestamp_cols}
    )
    output_schema = StructType([*pandas_safe_df.schema, *SCORES_SCHEMA])
    scored_df = pandas_safe_df.groupBy("route").applyInPandasWithState(
        score_route, output_schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return scored_df.withColumns(
        {name: F.col(name).cast(TIMESTAMP_NTZ) for name in timestamp_cols}
    )


class LiveScoring(StreamingJob):
    """Score valid messages and append them to ``scored`` and an optional database sink."""

    keeps_batch = False

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        rule: RollingRule = DEFAULT_RULE,
        database: DetectorSink | None = None,
    ):
        super().__init__(spark, target)
        self.scored = BatchTable(spark, f"{self.target}/scored", SCORED_MESSAGES)
        self.rule = rule
        self.database = database

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = score_stream(valid_messages(decode_messages(stream_df)), self.rule)
        return scored_df.withColumns(
            {"zscore": stored_zscore(), "latency_ms": scoring_latency()}
        )

    def in_order(
        self, source: OrderedFileSource
    ) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
        """Process all available files as one batch; the stateful operator validates ordering."""
        return self.transform(source.rows()), self.process

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.scored.has(batch_id):
            # A replayed batch must still be evaluated, or its state updates won't be committed.
            batch_df.write.format("noop").mode("append").save()
        self.scored.append(batch_df, batch_id)
        if self.database:
            self.database.append(self.scored.read(batch_id))


class QuarantineJob(FeedJob):
    """Populate ``quarantine`` off the critical path, alongside ``LiveScoring`` on the same topic."""

    def process_valid(self, events_df: DataFrame, batch_id: int) -> None:
        """Skip valid events, which ``LiveScoring`` handles."""
