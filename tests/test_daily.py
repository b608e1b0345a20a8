from dataclasses import replace

import pytest
from feedwright.operators.reports import ReportOptions
from feedwright.plans import daily, retention
from feedwright.sources.origin import RecordedOrigin
from feedwright.sources.tables import read_table
from tests.builders import (
    make_api_body,
    at,
    feed,
    index_url,
    write_tables,
    make_index_page,
    collect_sorted_rows,
)

CURRENT_DATA_FILE = "x.data.0.Current"
NULL_METRICS = (None,) * 5


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write four feeds: 1 is valid, 2 has no listing, 3 fails its first API call, and 4 serves HTML instead of data."""
    data = b"series_id\tyear\tperiod\tvalue\nS\t2015\tQ01\t1\nT\t2016\tQ02\t2\textra\n"
    responses = [
        (feed_id, feed_id, at(minutes=1), 200, make_api_body({2015: 10}))
        for feed_id in (1, 2, 3, 4)
    ]
    return write_tables(
        tmp_path / "data",
        feeds=[feed(feed_id) for feed_id in (1, 2, 3, 4)],
        index_pages=[
            make_index_page(index_url(1), [f"z{CURRENT_DATA_FILE}", CURRENT_DATA_FILE]),
            make_index_page(index_url(3), []),
            make_index_page(index_url(4), [CURRENT_DATA_FILE]),
        ],
        origin_files=[
            (index_url(1) + CURRENT_DATA_FILE, 200, data),
            (f"{index_url(1)}z{CURRENT_DATA_FILE}", 200, b""),
            (index_url(4) + CURRENT_DATA_FILE, 200, b"<html>"),
        ],
        api_responses=[*responses, (5, 3, at(), 503, None)],
    )


@pytest.fixture
def config(spark, store, data_dir) -> daily.DailyConfig:
    feeds_df = read_table(spark, data_dir, "feeds")
    origin = RecordedOrigin(spark, data_dir)
    return daily.DailyConfig(
        feeds_df, origin, store, ReportOptions("S"), store.completion_events
    )


class NoFileRequestsOrigin(RecordedOrigin):
    def files(self, requests):
        assert requests.isEmpty()
        return super().files(requests)


def test_feed_failures_are_isolated_and_rerun_is_idempotent(
    spark, store, data_dir, config
):
    for origin in (config.origin, NoFileRequestsOrigin(spark, data_dir)):
        assert collect_sorted_rows(
            daily.daily_run(replace(config, origin=origin), at())
        ) == [
            (1, "ok", 2, 10.0, None, 2, 1, 1),
            (2, "mirror_failed", None, *NULL_METRICS),
            (3, "snapshot_failed", 0, *NULL_METRICS),
            (4, "report_failed", 1, *NULL_METRICS),
        ]
    errors = collect_sorted_rows(store.ingest_statuses.read(), "feed_id", "error")
    assert errors == [(1, None), (2, "no_listing"), (3, "http_error"), (4, None)]
    assert collect_sorted_rows(
        store.completion_events.read(), "feed_id", "bls_files"
    ) == [(1, 2), (4, 1)]
    messages = collect_sorted_rows(
        store.message_log.read().filter("state != 'waiting'"),
        "feed_id",
        "state",
        "attempts",
    )
    assert messages == [(1, "processed", 1), (4, "quarantined", 3)]
    assert len(store.reports.folder.commits()) == 1
    assert store.objects.table.read().count() == 3 + 2 * 2


def test_incremental_run_resumes_after_failure_and_reports_on_unchanged_files(
    store, config, monkeypatch
):
    config = replace(
        config, feeds=config.feeds.filter("feed_id IN (1, 3)"), incremental=True
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily, "ingest_responses", None)
        daily.daily_run(config, at())
    failed_row = (3, "mirror_failed", 0, 0, 0, None, *NULL_METRICS, None)
    metrics = (10.0, None, 2, 1, 1, "S:2015,T:2016")
    assert collect_sorted_rows(daily.daily_run(config, at())) == [
        (1, "ok", 2, 0, 0, "added", *metrics),
        failed_row,
    ]
    retention.compact_store(store)
    assert collect_sorted_rows(daily.daily_run(config, at(days=1))) == [
        (1, "ok", 0, 0, 0, "unchanged", *metrics),
        failed_row,
    ]
    assert store.objects.table.read().count() == 2 + 2
    assert collect_sorted_rows(store.completion_events.read(), "bls_files") == [
        (0,),
        (2,),
    ]
