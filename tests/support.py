"""Shared test helpers: brute-force reference implementations, data builders and assertions."""

import json
import math
import os
import random
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewatch.detectors.rule import RollingRule
from latewatch.schemas import DELAY_EVENTS, INPUT_TABLES, STORED_EVENTS
from latewatch.streaming.base import StreamingJob

MONDAY = datetime(2024, 1, 1)

# Thirty delays with mean 3 and population standard deviation 1.
STEADY_DELAYS = [2.0, 4.0] * 15


class BatchRecordingJob(StreamingJob):
    """Streaming job that only records the sorted rows and ID of each micro-batch."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.batches, self.numbers = [], []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.batches.append(sorted(batch_df.collect()))
        self.numbers.append(batch_id)


def crash_after(func: Callable) -> Callable:
    def wrapper(*args):
        func(*args)
        raise RuntimeError("crash for the test")

    return wrapper


def write_backdated_files(
    output_dir: Path, schema: StructType, *rows_by_file: Iterable[dict]
) -> str:
    """Add Parquet files to a directory, each with an mtime 30 days before the previous file's."""
    output_dir.mkdir(exist_ok=True)
    for file_index, rows in enumerate(rows_by_file, len(list(output_dir.iterdir()))):
        path = output_dir / f"file {file_index}+.parquet"
        pq.write_table(make_arrow_table(schema, rows), path)
        os.utime(path, (make_timestamp(days=-30 * file_index).timestamp(),) * 2)
    return str(output_dir)


def make_timestamp(minutes: float = 0, days: int = 0) -> datetime:
    return MONDAY + timedelta(days=days, minutes=minutes)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_stored_rows(overrides: Iterable[dict]) -> list[dict]:
    """Build stored events from default values and per-row overrides, with IDs starting at 1."""
    defaults = {
        "ts": MONDAY,
        "route": "A",
        "station": "X",
        "delay_min": 3.0,
        "weather": "clear",
        "zscore": 0.0,
        "is_anomaly": False,
        "injected": False,
        "latency_ms": 300.0,
    }
    return [
        {"id": event_id, **defaults, **row} for event_id, row in enumerate(overrides, 1)
    ]


def make_stored_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return make_df(spark, STORED_EVENTS, make_stored_rows(overrides))


def make_delay_rows(**delays_by_route: Sequence[float]) -> list[dict]:
    """Build delay events that interleave the routes while preserving order within each route."""
    route_order = [route for route, delays in delays_by_route.items() for _ in delays]
    random.Random(0).shuffle(route_order)
    delay_iters = {route: iter(delays) for route, delays in delays_by_route.items()}
    rows = []
    for i, route in enumerate(route_order):
        delay = float(next(delay_iters[route]))
        event = {"seq": 3 * i, "ts": make_timestamp(i), "route": route, "station": "X"}
        rows.append({**event, "delay_min": delay, "injected": delay >= 25})
    return rows


def make_delays_df(
    spark: SparkSession, **delays_by_route: Sequence[float]
) -> DataFrame:
    """Build a DataFrame of delay events, reversed so that nothing can rely on row order."""
    return make_df(spark, DELAY_EVENTS, reversed(make_delay_rows(**delays_by_route)))


def make_noisy_delays(
    count: int, seed: int = 0, level: float = 4.0, incidents: float = 0.05
) -> list[float]:
    """Generate Gaussian delays around ``level``, with outliers at the rate ``incidents``."""
    rng = random.Random(seed)
    return [
        round(
            rng.uniform(8, 60) if rng.random() < incidents else rng.gauss(level, 1.5), 1
        )
        for _ in range(count)
    ]


def make_payload(**overrides: object) -> str:
    """Build a JSON payload from valid defaults and ``overrides``; pass ``...`` to omit a key."""
    message = {
        "ts": "2024-01-01T07:15:30",
        "route": "A",
        "station": "X",
        "delay_min": 3.5,
        "weather": "clear",
        "event": None,
        "injected": False,
        "produced_at_ms": 1000.5,
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in message.items() if value is not ...}
    )


def as_messages(events: Iterable[dict]) -> list[dict]:
    return [
        {
            "seq": event["seq"],
            "payload": make_payload(**{**event, "ts": event["ts"].isoformat()}),
            "received_at_ms": 1300,
        }
        for event in events
    ]


def reference_rolling_scores(values: Iterable[float], rule: RollingRule) -> list[tuple]:
    """Compute (baseline size, z-score, anomaly flag) for each value in turn, in exact fractions."""
    baseline = deque()
    total = 0
    sum_squares = 0
    results = []
    for value in (Fraction(str(value)) for value in values):
        size = len(baseline)
        zscore = 0.0
        is_anomaly = False
        if size >= rule.min_samples and (
            variance := sum_squares / size - (total / size) ** 2
        ):
            deviation = value - total / size
            zscore = math.copysign(math.sqrt(deviation**2 / variance), deviation)
            is_anomaly = (
                deviation > 0
                and deviation**2 > Fraction(rule.threshold) ** 2 * variance
            )
        results.append((size, zscore, is_anomaly))
        if not is_anomaly:
            baseline.append(value)
            evicted = baseline.popleft() if size == rule.window else 0
            total = total + value - evicted
            sum_squares = sum_squares + value**2 - evicted**2
    return results


def reference_scores_by_seq(
    events: Iterable[dict], rule: RollingRule
) -> dict[int, tuple]:
    delays_by_route = defaultdict(dict)
    for event in sorted(events, key=lambda event: event["seq"]):
        delays_by_route[event["route"]][event["seq"]] = event["delay_min"]
    return {
        seq: result
        for delays_by_seq in delays_by_route.values()
        for seq, result in zip(
            delays_by_seq, reference_rolling_scores(delays_by_seq.values(), rule)
        )
    }


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_tuples(expected),
        key=_sort_key,
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_close = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert is_close, f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.4e}" for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written or checkpointed inside the context."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        yield plans
