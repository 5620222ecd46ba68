"""Tests for idempotent and atomic writes to table, topic and database sinks."""

import json
import math
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from latewatch.schemas import LONG, STRING, make_schema
from latewatch.sinks.parquet import BatchTable, PartitionedTable, VersionedTable
from latewatch.workspace import scratch_dir
from tests.support import assert_same_rows, make_df, collect_tuples

NUMBERS = make_schema(id=LONG)


@pytest.fixture
def failing(spark):
    return spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('for the test')) AS id"
    )


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path, failing):
    table = VersionedTable(spark, str(tmp_path), NUMBERS)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(failing)
    assert collect_tuples(table.read()) == [(0,)]
    assert collect_tuples(table.replace(table.read().selectExpr("id + 5 AS id"))) == [
        (5,)
    ]
    assert collect_tuples(table.replace(spark.range(9), version=1)) == [(5,)]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(13):
        table.replace(spark.range(2))
    versions = sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("version-*")
    )
    assert versions == [0, *range(3, 14)]
    assert (tmp_path / "notes.txt").exists()


def test_upsert_matches_null_keys(spark, tmp_path):
    schema = make_schema(key=STRING, value=LONG)
    table = VersionedTable(spark, str(tmp_path), schema)
    table.upsert(
        make_df(spark, schema, [{"value": 1}, {"key": "a", "value": 1}]), ["key"]
    )
    merged_df = table.upsert(
        make_df(spark, schema, [{"value": 2}, {"key": "b", "value": 2}]), ["key"]
    )
    assert_same_rows(merged_df, [(None, 2), ("a", 1), ("b", 2)])


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, failing):
    table = BatchTable(spark, str(tmp_path), NUMBERS)
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.append(failing, 1)
    table.append_unless_empty(spark.range(0), 2)
    assert table.last_number() == 0
    assert_same_rows(table.read(), [(0,), (1,)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0)])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, failing):
    table = PartitionedTable(spark, str(tmp_path), NUMBERS)
    partition_key = F.floor(F.col("id") / 10)
    table.replace([], spark.range(0, 30, 5), partition_key)
    original_path = table.parts()["2"]
    with pytest.raises(PySparkException):
        table.replace(["0"], failing, partition_key)
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(["1"], spark.range(1), partition_key)
    table.replace(["0", "1"], spark.range(1, 2), partition_key, version=7)
    table.replace(["0", "1"], spark.range(9), partition_key, version=7)
    assert_same_rows(table.read(), [(1,), (20,), (25,)])
    assert table.parts()["2"] == original_path


def test_writer_deletes_only_unreferenced_revisions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), NUMBERS)
    table.replace([], spark.range(2), F.col("id"))
    for _ in range(13):
        table.replace(["0"], spark.range(1), F.col("id"))
    revisions = sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("revision-*")
    )
    assert revisions == [0, *range(3, 14)]
    assert_same_rows(table.read(), [(0,), (1,)])


def test_scratch_dir_is_under_configured_checkpoint_dir():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_dir(session, "trial").startswith("hdfs:///shared/trial-")
