"""Test streaming/batch parity across micro-batch boundaries, late data, restarts and crashes."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from latewatch.jobs.publishing import enrich_and_publish
from latewatch.plans import live
from latewatch.schemas import FEED_MESSAGES, INPUT_TABLES, STATIONS, STORED_EVENTS
from latewatch.sources.ordered import OrderedFileSource
from latewatch.sources.tables import read_table
from latewatch.streaming import intake, live_reports
from tests.awkward import write_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    crash_after,
    run_sql,
    make_stored_rows,
    collect_tuples,
)


class LandingDirectory:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir()

    def deliver(self, rows):
        """Write rows to a new file and return a stream of all files, one per micro-batch."""
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(self.schema, rows), self.folder / "_landing")
        (self.folder / "_landing").rename(self.folder / f"{file_index}.parquet")
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))

    def deliver_in_order(self, rows):
        """Write rows to a new file and return all files as a source ordered by the first column."""
        self.deliver(rows)
        return OrderedFileSource(
            self.spark, str(self.folder), self.schema, self.schema.names[0]
        )


def split_into_three_batches(data_dir, table):
    sort_key = INPUT_TABLES[table].names[0]
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(sort_key).to_pylist()
    return (
        rows[: len(rows) // 4],
        rows[len(rows) // 4 : -len(rows) // 3],
        rows[-len(rows) // 3 :],
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_roughly(spark, tables, tmp_path):
    """Stream a table through a job in three runs; the second crashes before its checkpoint commit."""

    def run_with_restarts(table, job_type, *job_args):
        landing_dir = LandingDirectory(spark, tmp_path, INPUT_TABLES[table])
        write_batch = (
            landing_dir.deliver
            if table == "stored_events"
            else landing_dir.deliver_in_order
        )
        first_batch, second_batch, third_batch = split_into_three_batches(tables, table)
        jobs = [job_type(spark, str(tmp_path / "target"), *job_args) for _ in range(3)]
        jobs[0].catch_up(write_batch(first_batch))
        jobs[1].process = crash_after(jobs[1].process)
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            jobs[1].catch_up(write_batch(second_batch))
        jobs[2].catch_up(write_batch(third_batch))
        return jobs[2]

    return run_with_restarts


def test_deduplicator_uses_rocksdb_without_changing_session_config(spark, tmp_path):
    job = intake.MessageDeduplicator(spark, str(tmp_path / "target"))
    job.catch_up(
        LandingDirectory(spark, tmp_path, FEED_MESSAGES).deliver(
            [{"seq": 1, "payload": "{}"}]
        )
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "target/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            live_reports.LiveSummaries, live.LIVE_SUMMARY_REPORTS_SQL, id="summaries"
        ),
        pytest.param(
            live_reports.LiveRecentAnomalies,
            live.LIVE_RECENT_ANOMALIES_SQL,
            id="recent",
        ),
        pytest.param(
            live_reports.StationStatus, live.STREAM_STATION_STATUS_SQL, id="status"
        ),
        pytest.param(
            live_reports.RouteSurges, live.STREAM_ROUTE_SURGES_SQL, id="surges"
        ),
        pytest.param(
            live_reports.AnomalyEpisodes,
            live.STREAM_ANOMALY_EPISODES_SQL,
            id="episodes",
        ),
    ],
)
def test_live_reports_match_batch_sql_after_recovery(
    run_roughly, tables, job_type, statement
):
    job = run_roughly("stored_events", job_type)
    assert_same_rows(job.report.read(), run_sql(tables, statement))


def test_late_anomaly_merges_two_episodes_in_running_job(spark, tmp_path):
    rows = make_stored_rows(
        {"ts": make_timestamp(minute), "is_anomaly": True} for minute in (0, 30, 15)
    )
    landing_dir = LandingDirectory(spark, tmp_path, STORED_EVENTS)
    job = live_reports.AnomalyEpisodes(spark, str(tmp_path / "target"))
    query = job.start(landing_dir.deliver(rows[:2]), interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert job.report.read().count() == 2
        landing_dir.deliver(rows[2:])
        while not job.report.has_reached(1):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.report.read()) == [
        ("A", make_timestamp(0), make_timestamp(30), 3, 1, 3.0)
    ]


def test_micro_batch_preserves_unaffected_episodes(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, STORED_EVENTS)
    job = live_reports.AnomalyEpisodes(spark, str(tmp_path / "target"))
    for batch in ([(0, "X"), (100, "X"), (110, "Y")], [(125, "X")], [], [(900, "Z")]):
        rows = [
            {"ts": make_timestamp(minute), "station": name, "is_anomaly": True}
            for minute, name in batch
        ]
        job.catch_up(landing_dir.deliver(make_stored_rows([*rows, {}])))
    assert_same_rows(
        job.report.read().drop("route", "max_delay"),
        [
            (make_timestamp(0), make_timestamp(0), 1, 1),
            (make_timestamp(100), make_timestamp(125), 3, 2),
            (make_timestamp(900), make_timestamp(900), 1, 1),
        ],
    )


def test_late_normal_events_retract_surge(spark, tmp_path):
    rows = make_stored_rows(
        [{"is_anomaly": True}] * 3 + [{}] * 12 + [{"ts": make_timestamp(15)}]
    )
    landing_dir = LandingDirectory(spark, tmp_path, STORED_EVENTS)
    job = live_reports.RouteSurges(spark, str(tmp_path / "target"))
    job.catch_up(landing_dir.deliver(rows[:15]))
    assert job.report.read().count() == 4
    job.catch_up(landing_dir.deliver(rows[15:]))
    assert collect_tuples(job.report.read()) == [("A", make_timestamp(-45), 15, 3)]


@pytest.mark.parametrize(
    "job_type", [live_reports.RouteSurges, live_reports.AnomalyEpisodes]
)
def test_micro_batch_rewrites_only_affected_date_partitions(spark, tmp_path, job_type):
    rows = make_stored_rows(
        {"ts": make_timestamp(600, day), "is_anomaly": True}
        for day in [0, 1, 2] * 3 + [1]
    )
    landing_dir = LandingDirectory(spark, tmp_path, STORED_EVENTS)
    job = job_type(spark, f"{tmp_path}/target")
    job.catch_up(landing_dir.deliver(rows[:-1]))
    partitions_before = job.report.parts()
    job.catch_up(landing_dir.deliver(rows[-1:]))
    is_unchanged = [
        job.report.parts()[name] == path
        for name, path in sorted(partitions_before.items())
    ]
    assert is_unchanged == [True, False, True]


def test_episodes_merge_across_midnight(spark, tmp_path):
    rows = make_stored_rows(
        {"ts": make_timestamp(minute), "is_anomaly": True}
        for minute in (-20, 10, -5, -35)
    )
    landing_dir = LandingDirectory(spark, tmp_path, STORED_EVENTS)
    job = live_reports.AnomalyEpisodes(spark, str(tmp_path / "target"))
    landing_dir.deliver(rows[:2])
    landing_dir.deliver(rows[2:3])
    job.catch_up(landing_dir.deliver(rows[3:]))
    assert collect_tuples(job.report.read()) == [
        ("A", make_timestamp(-35), make_timestamp(10), 4, 1, 3.0)
    ]
