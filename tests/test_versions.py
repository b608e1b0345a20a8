from datetime import date

from feedwright import schemas
from feedwright.operators import snapshot_history, versions
from feedwright.plans import retention
from tests.builders import at, feed, make_df, collect_sorted_rows

VERSION_LOG = [
    (9, 1, "a", at(days=-60), False, 1, "x"),
    (2, 1, "a", at(days=-30), False, 10, "x"),
    (3, 1, "a", at(days=-30, microseconds=1), True),
    (4, 1, "a", at(days=-30, microseconds=1), False, 100, "x"),
    (5, 1, "b", at(days=-400), False, 1000, None),
    (6, 2, "a", at(days=5), False, 7, "y"),
]


def test_retention_starts_when_superseded_and_is_idempotent(spark, store):
    states_df = retention.expire_versions(
        make_df(spark, VERSION_LOG, schemas.OBJECT_VERSIONS), store, at()
    )
    expected = {
        9: "expired",
        2: "kept",
        3: "kept",
        4: "current",
        5: "current",
        6: "current",
    }
    assert dict(collect_sorted_rows(states_df, "version_id", "state")) == expected
    assert collect_sorted_rows(
        retention.read_expired_versions(store), "version_id"
    ) == [(9,)]

    rerun_df = retention.expire_versions(
        retention.read_surviving_versions(store), store, at()
    )
    assert rerun_df.count() == 5 and retention.read_expired_versions(store).isEmpty()


def test_daily_bytes_include_interval_start_and_exclude_end(spark):
    result_df = versions.compute_daily_bytes(
        make_df(spark, VERSION_LOG, schemas.OBJECT_VERSIONS),
        date(2024, 2, 29),
        date(2024, 3, 2),
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (2, 1100, 11),
        (2, 1100, 10),
        (2, 1100, 0),
        *[(0, 0, 0)] * 3,
    ]


def test_upload_after_delete_marker_is_not_redundant(spark):
    result_df = versions.count_redundant_uploads(
        make_df(spark, VERSION_LOG, schemas.OBJECT_VERSIONS)
    )
    assert collect_sorted_rows(result_df) == [(1, 4, 1, 1, 10), (2, 1, 0, 0, 0)]


def test_restore_keeps_objects_with_same_version_or_content(spark):
    version_log_df = make_df(
        spark,
        [
            *VERSION_LOG,
            (7, 1, "c", at(days=-50), False, 1, "z"),
            (8, 1, "c", at(), True),
        ],
        schemas.OBJECT_VERSIONS,
    )
    assert collect_sorted_rows(
        versions.plan_restore(version_log_df, at(days=-50)).drop("etag")
    ) == [
        (1, "a", 9, "keep"),
        (1, "b", 5, "keep"),
        (1, "c", 7, "restore"),
        (2, "a", None, "remove"),
    ]


def test_missed_days_are_clipped_to_date_range(spark):
    writes = [(1, 1), (1, 1.5), (1, 4), (1, 30), (2, 30), (9, 1)]
    docs = make_df(
        spark,
        [(0, feed_id, "k", at(days=day)) for feed_id, day in writes],
        schemas.SNAPSHOT_DOCS,
    )
    feeds = make_df(spark, [feed(1), feed(2), feed(3)], schemas.FEEDS)
    assert collect_sorted_rows(
        snapshot_history.find_missed_days(
            feeds, docs, date(2024, 3, 1), date(2024, 3, 10)
        )
    ) == [
        (1, date(2024, 3, 3), date(2024, 3, 4), 2, False),
        (1, date(2024, 3, 6), date(2024, 3, 10), 5, True),
        (3, date(2024, 3, 1), date(2024, 3, 10), 10, True),
    ]
