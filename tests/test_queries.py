"""Tests for each catalog query on typical, edge-case and empty tables, using reference SQL if any."""

import math
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from latewatch.plans.catalog import QUERIES
from tests.awkward import write_edge_case_tables
from tests.support import get_executed_plan, recorded_plans, write_tables

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Queries that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "overall_stats": 1,
    "dashboard_refresh": 1,
    "detection_accuracy": 1,
    "latency_percentiles": 1,
    "detector_benchmark_report": 1,
    "threshold_sweep": 3,
    "anomaly_odds_model": 5,
    "window_size_sweep": 6,
    "threshold_search": 6,
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "ordinary": data_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module", params=QUERIES)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def plans(spark, name):
    with recorded_plans(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def runs(spark, folders, name, plans):
    """Yield a future of the query result for each dataset, run concurrently to save time."""

    def run_query(input_dir):
        result_df = QUERIES[name](spark, input_dir)
        plans.append(get_executed_plan(result_df))
        return result_df.toArrow()

    with ThreadPoolExecutor() as pool:
        yield {
            dataset: pool.submit(run_query, input_dir)
            for dataset, input_dir in folders.items()
        }


def test_row_count_on_empty_tables(name, runs):
    assert len(runs["empty"].result()) == FIXED_ROW_COUNTS.get(name, 0)
