"""Tests that streams follow sequence order regardless of file time or size, and reject late files."""

import pytest
from pyspark.errors import StreamingQueryException
from latewatch.detectors.rule import RollingRule
from latewatch.schemas import DELAY_EVENTS, LONG, make_schema
from latewatch.settings import BATCH_ROWS
from latewatch.sources.ordered import OrderedFileSource
from tests.support import (
    BatchRecordingJob,
    crash_after,
    get_executed_plan,
    reference_scores_by_seq,
    write_backdated_files,
)

POSITIONS = make_schema(seq=LONG)


@pytest.fixture
def deliver(spark, tmp_path):
    def add_files(*seqs_per_file):
        rows = ([{"seq": seq} for seq in seqs] for seqs in seqs_per_file)
        return OrderedFileSource(
            spark, write_backdated_files(tmp_path / "in", POSITIONS, *rows), POSITIONS
        )

    return add_files


def expected_scores(events):
    scores = reference_scores_by_seq(events, RollingRule())
    return [(seq, round(score, 6)) for seq, (_, score, _) in scores.items()]


def test_overlapping_files_are_read_in_bounded_ordered_batches(
    spark, tmp_path, configure, deliver
):
    configure(BATCH_ROWS.key, 25)
    job = BatchRecordingJob(spark, f"{tmp_path}/job")
    job.catch_up(deliver(range(0, 400, 2), range(399, 0, -2), [], range(400, 600)))
    job.catch_up(deliver(range(650, 700), range(600, 650)))
    assert [row.seq for batch in job.batches for row in batch] == list(range(700))
    assert max(map(len, job.batches)) <= 101
    assert job.numbers == list(range(7))


def test_batches_use_file_pruning_and_predicate_pushdown(
    spark, tmp_path, configure, deliver
):
    configure(BATCH_ROWS.key, 25)
    job = BatchRecordingJob(spark, f"{tmp_path}/job")
    scans = []
    job.transform = (
        lambda df: scans.append((df.inputFiles(), get_executed_plan(df))) or df
    )
    job.catch_up(deliver(range(100), range(100, 200), range(200, 300)))
    assert [len(files) for files, _ in scans] == [1, 1, 1]
    assert all("GreaterThanOrEqual(seq" in plan for _, plan in scans)


def test_batch_with_many_files_has_multiple_partitions_per_core(
    spark, tmp_path, deliver
):
    job = BatchRecordingJob(spark, f"{tmp_path}/job")
    partition_counts = []
    job.transform = lambda df: partition_counts.append(df.rdd.getNumPartitions()) or df
    job.catch_up(deliver(*(range(start, start + 5) for start in range(0, 120, 5))))
    assert [row.seq for batch in job.batches for row in batch] == list(range(120))
    assert min(partition_counts) >= 3 * spark.sparkContext.defaultParallelism


def test_batch_boundaries_are_preserved_after_crash(
    spark, tmp_path, configure, deliver
):
    configure(BATCH_ROWS.key, 25)
    source = deliver(range(300))
    crashed_job, resumed_job = (
        BatchRecordingJob(spark, f"{tmp_path}/job") for _ in range(2)
    )
    crashed_job.process = crash_after(crashed_job.process)
    with pytest.raises(StreamingQueryException):
        crashed_job.catch_up(source)
    configure(BATCH_ROWS.key, 1_000)
    resumed_job.catch_up(source)
    assert (
        resumed_job.numbers == [0, 1, 2]
        and resumed_job.batches[0] == crashed_job.batches[0]
    )


def test_out_of_order_file_fails_the_job(spark, tmp_path, deliver):
    job = BatchRecordingJob(spark, f"{tmp_path}/job")
    job.catch_up(deliver([1, 5]))
    with pytest.raises(StreamingQueryException, match="out of order"):
        job.catch_up(deliver([4, 9]))
