"""Tests for comparing releases with stored rows, covering edge cases and shuffle volume."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators import joins, partitions, releases
from tests.builders import at, make_df, make_quarterly_observations, collect_sorted_rows

OBSERVATION_SCHEMA = "series_id string, year int, period string, value double"
STORED = f"row_id bigint, {OBSERVATION_SCHEMA}"
PRINTS = f"update_id bigint, published_at timestamp, {OBSERVATION_SCHEMA}"
SERIES_IDS = [f"S{i:03d}" for i in range(100)]


def count_shuffle_read_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records read."""

    def sum_records_read(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_records_read(node.plan())
        records_read = (
            node.metrics().apply("recordsRead").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_read + sum(
            sum_records_read(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_records_read(df._jdf.queryExecution().executedPlan().executedPlan())


def test_history_shuffles_each_row_once_without_skew(spark):
    stored_df = make_quarterly_observations(
        spark, dict.fromkeys(SERIES_IDS, [1.0] * 20)
    )
    releases_df = make_df(
        spark,
        [
            (n, at(days=n), series_id, 2004, "Q04", n / 2)
            for series_id in SERIES_IDS
            for n in range(4)
        ],
        PRINTS,
    )
    assert (
        count_shuffle_read_rows(releases.build_revision_history(stored_df, releases_df))
        == stored_df.count() + releases_df.count()
    )


@pytest.mark.parametrize(
    ("task_rows", "crowded"), [(1_000_000, ""), (200, "A"), (20, "ABCDE")]
)
def test_history_handles_edge_cases_regardless_of_skew_threshold(
    spark, monkeypatch, task_rows, crowded
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", task_rows)
    stored_rows = [
        (1, "A", 9.0),
        (2, "A", 0.0),
        (2, "A", 0.0),
        (3, "B", None),
        (None, "C", 4.0),
        (4, "D", 7.0),
    ]
    release_rows = [
        (1, at(days=1), "A", -0.0),
        (2, at(days=2), "A", 8.0),
        (3, at(days=2), "A", None),
        (3, at(days=2), "A", None),
        (0, at(days=3), "A", 0.0),
        (4, at(days=1), "B", None),
        (5, at(days=2), "B", 1.0),
        (6, None, "D", 6.0),
        (None, at(days=1), "E", 5.0),
    ]
    null_key_rows = [
        (None, 2000, "Q01", 1.0),
        ("A", None, "Q01", 1.0),
        ("A", 2000, None, 1.0),
    ]
    stored_rows = [(*row, 2000, "Q01", value) for *row, value in stored_rows] + [
        (9, *fields) for fields in null_key_rows
    ]
    release_rows = [(*row, 2000, "Q01", value) for *row, value in release_rows] + [
        (9, at(), *fields) for fields in null_key_rows
    ]
    stored_df = make_df(spark, stored_rows, STORED)
    releases_df = make_df(spark, release_rows, PRINTS)

    assert collect_sorted_rows(
        joins.crowded_keys("series_id", stored_df, releases_df).dropna()
    ) == [(series_id,) for series_id in crowded]
    assert collect_sorted_rows(
        releases.build_revision_history(stored_df, releases_df).drop("year", "period")
    ) == [
        ("A", 1, 0.0, None, at(days=2)),
        ("A", 2, None, at(days=2), at(days=3)),
        ("A", 3, 0.0, at(days=3), None),
        ("B", 1, None, None, at(days=2)),
        ("B", 2, 1.0, at(days=2), None),
        ("C", 1, None, None, None),
        ("D", 1, 6.0, None, None),
        ("D", 2, 7.0, None, None),
        ("E", 1, None, at(days=1), None),
    ]


def test_history_handles_empty_inputs(spark):
    sample_rows = [(1, "A", 2000, "Q01", 1.0)]
    sample_releases = [(1, at(), "A", 2000, "Q01", 2.0)]
    for stored_rows, release_rows, expected in [
        (sample_rows, [], [(1, 1.0, None)]),
        ([], sample_releases, [(1, 2.0, at())]),
        ([], [], []),
    ]:
        history_df = releases.build_revision_history(
            make_df(spark, stored_rows, STORED), make_df(spark, release_rows, PRINTS)
        )
        assert (
            collect_sorted_rows(history_df, "version", "value", "valid_from")
            == expected
        )


def test_history_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    stored_df = make_quarterly_observations(session, dict.fromkeys(SERIES_IDS, [-1.0]))
    releases_df = make_df(
        session,
        [(n, at(minutes=n), SERIES_IDS[0], 2000, "Q01", float(n)) for n in range(3000)],
        PRINTS,
    )
    result = collect_sorted_rows(
        releases.build_revision_history(stored_df, releases_df).select(
            "version", F.spark_partition_id()
        )
    )
    versions, partition_ids = map(list, zip(*result))
    assert versions == [1] * len(SERIES_IDS) + list(range(2, 3002))
    assert max(map(partition_ids.count, set(partition_ids))) < 1500


@pytest.fixture
def unstaged(monkeypatch):
    """Disable staging so that the full query plan can be inspected."""
    monkeypatch.setattr(partitions, "stage", lambda df, purpose: df, raising=False)


def test_best_years_shuffle_one_row_per_year_instead_of_per_period(spark, unstaged):
    stored_df = make_quarterly_observations(
        spark, dict.fromkeys(SERIES_IDS, [1.0] * 20)
    )
    releases_df = make_df(
        spark,
        [
            (n, at(days=n), series_id, 2004, "Q04", n / 2)
            for series_id in SERIES_IDS
            for n in range(4)
        ],
        PRINTS,
    )
    changes_df = releases.compare_best_years(stored_df, releases_df)
    assert 0 < count_shuffle_read_rows(changes_df) < 0.7 * stored_df.count()
    assert collect_sorted_rows(changes_df) == [
        (series_id, 2000, 4.0, 2004, 4.5, True) for series_id in SERIES_IDS
    ]


@pytest.mark.parametrize("period", ["Q01", "Q1"])
def test_best_years_aggregate_hot_key_before_shuffle(spark, unstaged, period):
    stored_df = spark.range(10_000, numPartitions=4).selectExpr(
        "id AS row_id",
        "'A' AS series_id",
        "int(2000 + id % 2) AS year",
        f"'{period}' AS period",
        "double(id) AS value",
    )
    releases_df = stored_df.withColumns(
        {"update_id": -F.col("row_id"), "published_at": F.lit(at())}
    ).drop("row_id")
    changes_df = releases.compare_best_years(stored_df, releases_df)
    assert 0 < count_shuffle_read_rows(changes_df) < 100
    assert collect_sorted_rows(changes_df) == [("A", 2001, 9999.0, 2001, 1.0, False)]


@pytest.mark.parametrize(
    ("prefix", "old", "new"), [("Q", 3, 1), ("M", 12, 12), ("A", 48, 96), ("", 63, 109)]
)
def test_best_years_sum_all_periods_matching_prefix_regardless_of_format(
    spark, prefix, old, new
):
    period_codes = ["Q05", "Q1", "M01", "M13", "A01", "A02"]
    stored_df = make_df(
        spark,
        [(n, "A", 2000, code, 2.0**n) for n, code in enumerate(period_codes)],
        STORED,
    )
    releases_df = make_df(
        spark,
        [(1, at(), "A", 2000, "Q1", None), (2, at(), "A", 2000, "A01", 64.0)],
        PRINTS,
    )
    assert collect_sorted_rows(
        releases.compare_best_years(stored_df, releases_df, prefix)
    ) == [("A", 2000, old, 2000, new, False)]


def test_best_years_handle_nulls_duplicates_and_missing_rows(spark):
    null_key_rows = [
        (None, 2000, "Q01", 99.0),
        ("A", None, "Q01", 99.0),
        ("A", 2000, None, 99.0),
    ]
    stored_rows = [
        (1, "A", 2000, "Q01", 9.0),
        (2, "A", 2000, "Q01", 0.3),
        (2, "A", 2000, "Q01", 0.3),
        (3, "A", 2001, "Q1", 0.1),
        (4, "A", 2001, "Q05", 0.2),
        (5, "A", 2002, "M01", 50.0),
        (None, "B", 2000, "Q01", 4.0),
        *((9, *fields) for fields in null_key_rows),
    ]
    release_rows = [
        (1, at(days=2), "A", 2000, "Q01", 7.0),
        (2, at(days=2), "A", 2000, "Q01", None),
        (3, at(days=1), "A", 2000, "Q01", 8.0),
        (4, None, "C", 2003, "Q02", -1.0),
        (4, None, "C", 2003, "Q02", -1.0),
        *((9, at(), *fields) for fields in null_key_rows),
    ]

    def collect_changes(
        stored_rows: list[tuple], release_rows: list[tuple]
    ) -> list[tuple]:
        return collect_sorted_rows(
            releases.compare_best_years(
                make_df(spark, stored_rows, STORED),
                make_df(spark, release_rows, PRINTS),
            )
        )

    null_value_row = ("B", 2000, None, 2000, None, False)
    new_series_row = ("C", None, None, 2003, -1.0, True)
    assert collect_changes(stored_rows, release_rows) == [
        ("A", 2000, 0.3, 2001, 0.3, True),
        null_value_row,
        new_series_row,
    ]
    assert collect_changes(stored_rows, []) == [
        ("A", 2000, 0.3, 2000, 0.3, False),
        null_value_row,
    ]
    assert collect_changes([], release_rows) == [
        ("A", None, None, 2000, None, True),
        new_series_row,
    ]
    assert collect_changes([], []) == []
