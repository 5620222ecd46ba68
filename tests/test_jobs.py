"""Tests for batch job output and idempotency."""

import json
import logging
import math
import time

import pytest

from latewatch import schemas
from latewatch.detectors.rule import RollingRule
from latewatch.jobs.backfill import ScheduledScoring, backfill_events
from latewatch.jobs.compaction import TieredEvents
from latewatch.jobs.lookups import merge_calendar
from latewatch.jobs.maintenance import (
    fill_context,
    write_deduplicated_events,
    rescore,
    get_or_create_working_copy,
)
from latewatch.jobs.publishing import enrich_and_publish, replay_history
from latewatch.jobs.rollups import DailyRouteSummary, roll_up_delay_quantiles
from latewatch.operators.context import Context
from latewatch.settings import SEGMENT_ROWS
from latewatch.sinks.parquet import BatchTable, VersionedTable
from latewatch.sources.ordered import split_into_ordered_batches
from latewatch.sources.stored import read_scored
from tests.support import (
    MONDAY,
    STEADY_DELAYS,
    assert_same_rows,
    make_timestamp,
    make_delay_rows,
    make_delays_df,
    make_df,
    make_noisy_delays,
    reference_scores_by_seq,
    make_stored_df,
    collect_tuples,
)

RULE = RollingRule(window=40, min_samples=10)


@pytest.fixture
def context(spark):
    weather_rows = [{"hour_key": "2024-01-01T00", "weather": "snow"}]
    weather_df = make_df(spark, schemas.WEATHER_LOOKUP, weather_rows)
    calendar_df = make_df(
        spark, schemas.CALENDAR_DAYS, [{"date_key": "2024-01-01", "event": "Fair"}]
    )
    return Context(weather_df, calendar_df)


def assert_scored_as_one_sequence(job, delays_by_route):
    scores = reference_scores_by_seq(make_delay_rows(**delays_by_route), RULE)
    expected = [
        (seq, round(score, 6), is_anomaly)
        for seq, (_, score, is_anomaly) in scores.items()
    ]
    assert_same_rows(job.scored.read().select("seq", "zscore", "is_anomaly"), expected)


def test_missing_lookup_tables_are_treated_as_empty(spark, tmp_path):
    events_df = Context.load(spark, str(tmp_path)).add_to(make_delays_df(spark, A=[1]))
    assert collect_tuples(events_df, "weather", "event") == [("unknown", None)]


def test_stale_calendar_file_does_not_overwrite_newer_values(spark, tmp_path):
    days_df = make_df(
        spark, schemas.CALENDAR_DAYS, [{"date_key": key, "event": "z"} for key in "ab"]
    )
    old_file = {"file_id": 1, "content": '{"a": "old"}'}
    new_file = {"file_id": 2, "content": '{"a": null}'}
    for files in ([old_file, new_file], [old_file, new_file], [old_file]):
        merged_df = merge_calendar(
            make_df(spark, schemas.CALENDAR_FILES, files), days_df, str(tmp_path)
        )
        assert_same_rows(merged_df, [("a", None, 2), ("b", "z", None)])


def test_backfill_overwrites_previous_output(spark, tmp_path, context):
    events_df = make_delays_df(spark, A=[*STEADY_DELAYS, math.nan, 45])
    for _ in range(2):
        scored_df = backfill_events(events_df, context, str(tmp_path))
        assert scored_df.count() == 31
    anomalies_df = scored_df.filter("is_anomaly")
    assert collect_tuples(anomalies_df, "zscore", "weather", "event") == [
        (42, "snow", "Fair")
    ]
    quarantined_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert collect_tuples(quarantined_df, "reason") == [("bad_delay",)]


def test_scheduled_runs_resume_segmented_routes_from_saved_baselines(
    spark, tmp_path, configure
):
    configure(SEGMENT_ROWS.key, 400)
    delays_by_route = {
        "busy": make_noisy_delays(3_000),
        "quiet": make_noisy_delays(60, seed=1),
        "once": [5.0],
    }
    events_df = make_delays_df(spark, **delays_by_route)
    for last_seq in (20, 4_000, 4_000, 10_000):
        job = ScheduledScoring(spark, str(tmp_path), RULE)
        job.run(events_df.filter(f"seq <= {last_seq}"))
    assert job.scored.last_number() == 2
    assert_scored_as_one_sequence(job, delays_by_route)
    sizes_df = job.baselines.describe().select("route", "events", "baseline_n")
    assert_same_rows(sizes_df, [("busy", 3_000, 40), ("quiet", 60, 40), ("once", 1, 1)])


def test_late_arriving_events_are_logged(spark, tmp_path, caplog):
    events_df = make_delays_df(spark, A=make_noisy_delays(10))
    job = ScheduledScoring(spark, str(tmp_path))
    job.run(events_df.filter("seq > 3"))
    job.run(events_df)
    assert "2 events came in behind" in caplog.text


def test_scoring_recovers_from_crash_before_saving_baselines(
    spark, tmp_path, monkeypatch
):
    delays_by_route = {"A": make_noisy_delays(200)}
    events_df = make_delays_df(spark, **delays_by_route)
    interrupted_job = ScheduledScoring(spark, str(tmp_path), RULE)
    monkeypatch.setattr(interrupted_job.baselines.table, "replace", lambda *_: None)
    interrupted_job.run(events_df.filter("seq < 300"))

    job = ScheduledScoring(spark, str(tmp_path), RULE)
    job.run(events_df)
    assert_scored_as_one_sequence(job, delays_by_route)


def test_rescore_updates_only_score_columns_and_is_idempotent(spark, tmp_path):
    rows = [
        {"delay_min": delay, "zscore": 9.0} for delay in [*STEADY_DELAYS, 5.8, math.nan]
    ]
    rows[0]["is_anomaly"] = None
    original_df = make_stored_df(spark, rows)
    table = get_or_create_working_copy(original_df, str(tmp_path))
    changes_df = rescore(table, RollingRule(2.5)).select(
        "id", "was_anomaly", "is_anomaly", "zscore"
    )
    assert_same_rows(changes_df, [(1, None, False, 0.0), (31, False, True, 2.8)])
    assert_same_rows(
        *(df.drop("zscore", "is_anomaly") for df in (table.read(), original_df))
    )
    positive_scores_df = table.read().filter("zscore > 0").select("id", "zscore")
    assert_same_rows(positive_scores_df, [(31, 2.8), (32, 9.0)])

    assert rescore(
        get_or_create_working_copy(original_df, str(tmp_path)), RollingRule(2.5)
    ).isEmpty()
    assert table.version() == 1


def test_fill_context_updates_only_missing_values(spark, tmp_path, context):
    rows = [
        {"weather": "unknown"},
        {"weather": "rain", "event": ""},
        {"weather": None, "ts": None},
    ]
    table = get_or_create_working_copy(make_stored_df(spark, rows), str(tmp_path))
    assert collect_tuples(fill_context(table, context).filter("changed"), "id") == [
        (1,)
    ]
    assert_same_rows(
        table.read(),
        make_stored_df(spark, [{"weather": "snow", "event": "Fair"}, *rows[1:]]),
    )
    assert fill_context(table, context).filter("changed").isEmpty()
    assert table.version() == 1


def test_deduplication_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "latewatch")
    duplicates = [
        {"delay_min": math.nan, "route": None, "zscore": float(n)} for n in range(5)
    ]
    deduplicated_df = write_deduplicated_events(
        make_stored_df(spark, [{}, *duplicates]), str(tmp_path)
    )
    assert_same_rows(deduplicated_df.select("id", "copies"), [(1, 1), (2, 5)])
    written_df = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(written_df, make_stored_df(spark, [{}, duplicates[0]]))
    write_deduplicated_events(written_df, str(tmp_path))
    assert [record.args[0] for record in caplog.records if "Removed" in record.msg] == [
        4,
        0,
    ]


def test_daily_summary_merges_late_rows_and_ignores_replayed_batches(spark, tmp_path):
    rows = [
        {"delay_min": 2.0},
        {"ts": make_timestamp(days=1), "delay_min": None},
        {"is_anomaly": True},
    ]
    batches = split_into_ordered_batches(make_stored_df(spark, rows), "id", 3)
    assert [batch_df.count() for batch_df in batches] == [1, 1, 1]
    for batch_df in (batches[0], batches[1], batches[0], batches[2], batches[2]):
        DailyRouteSummary(spark, str(tmp_path)).apply(batch_df)
    assert_same_rows(
        DailyRouteSummary(spark, str(tmp_path)).read(),
        [
            ("A", MONDAY.date(), 2, 1, 2.5, 3.0),
            ("A", make_timestamp(days=1).date(), 1, 0, None, None),
        ],
    )


def test_overall_quantiles_include_previously_saved_weeks(spark, tmp_path):
    roll_up_delay_quantiles(
        make_stored_df(spark, [{"delay_min": 1.0}] * 6), str(tmp_path)
    )
    next_week_df = make_stored_df(
        spark, [{"ts": make_timestamp(days=7), "delay_min": 9.0}] * 4
    )
    quantiles_df = roll_up_delay_quantiles(next_week_df, str(tmp_path))
    assert collect_tuples(quantiles_df.filter("period = 'all'")) == [
        ("A", "all", 10, 1.0, 9.0)
    ]


@pytest.fixture
def tiers(spark, tmp_path):
    return TieredEvents(spark, f"{tmp_path}/live", f"{tmp_path}/archive")


def test_archiving_rewrites_only_partitions_with_new_rows(spark, tiers):
    timestamps = [
        make_timestamp(),
        make_timestamp(days=1),
        make_timestamp(-1, days=2),
        make_timestamp(days=2),
        None,
        make_timestamp(5),
    ]
    events_df = make_stored_df(
        spark, [{"ts": ts, "zscore": math.nan} for ts in timestamps]
    )
    live_table = BatchTable(spark, tiers.live.path, schemas.STORED_EVENTS)
    cutoff = make_timestamp(days=2).date()
    live_table.append(events_df.filter("id < 6"), 0)
    assert tiers.archive_before(cutoff).rows_moved == 3
    initial_partitions = tiers.archive.parts()

    live_table.append(events_df.filter("id = 6").coalesce(1), 1)
    assert tiers.archive_before(cutoff) == (1, 4, 3)
    assert tiers.archive_before(cutoff) == (0, 3, 3)
    assert [
        day
        for day, path in tiers.archive.parts().items()
        if path != initial_partitions[day]
    ] == ["2024-01-01"]
    assert_same_rows(tiers.read().select(*events_df.columns), events_df)
    assert_same_rows(
        read_scored(spark, live_table.path), events_df.filter("id IN (4, 5)")
    )


def test_archiving_rejects_source_without_batch_partitions(spark, tmp_path):
    make_stored_df(spark, [{}]).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="batch=N"):
        TieredEvents(spark, f"{tmp_path}/plain", f"{tmp_path}/archive")


def test_live_rows_are_deleted_only_after_being_archived(spark, tiers, monkeypatch):
    events_df = make_stored_df(spark, [{}] * 3)
    cutoff = make_timestamp(days=1).date()
    BatchTable(spark, tiers.live.path, schemas.STORED_EVENTS).append(events_df, 0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lacks rows"
    ):
        patch.setattr(tiers.archive, "replace", lambda *_: None)
        tiers.archive_before(cutoff)
    with monkeypatch.context() as patch:
        patch.setattr(tiers.live, "replace", lambda *_: None)
        tiers.archive_before(cutoff)
    tiers.archive_before(cutoff)
    assert_same_rows(
        tiers.read().select("id", "tier"), [(n, "archive") for n in (1, 2, 3)]
    )
    assert tiers.archive.version() == 0
