import json
from pathlib import Path

import pytest

from feedwright import schemas
from feedwright.operators import population, reports
from feedwright.plans.file_reports import build_reports_from_files
from feedwright.sources.snapshots import latest_snapshots
from tests.builders import (
    make_api_body,
    documents,
    feed,
    make_df,
    observations,
    make_quarterly_observations,
    collect_sorted_rows,
)

TWO_SERIES = [
    ("PRS30006011", "1995", "Q01", "1"),
    ("PRS30006011", "1995", "Q02", "2"),
    ("PRS30006011", "1996", "Q01", "3"),
    ("PRS30006011", "1996", "Q02", "4"),
    ("PRS30006012", "2000", "Q01", "0"),
    ("PRS30006012", "2000", "Q02", "8"),
    ("PRS30006012", "2001", "Q01", "2"),
    ("PRS30006012", "2001", "Q02", "3"),
]


def test_best_year_has_the_largest_sum(spark):
    best_years_df = reports.get_best_years(observations(spark, TWO_SERIES))
    assert collect_sorted_rows(best_years_df) == [
        ("PRS30006011", 1996, 7.0),
        ("PRS30006012", 2000, 8.0),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_best_year_handles_ties_and_invalid_values(spark, partitions):
    series = {
        "TIE": [("2001", "Q01", "5"), ("2000", "Q01", "5")],
        "NEG": [("2000", "Q01", "-3"), ("2001", "Q01", "-")],
        "VOID": [("2001", "Q01", "x"), ("2000", "Q01", " "), (None, "Q01", None)],
        "NOYEAR": [(" ", "Q01", "9"), ("2000", "Q01", "1")],
        "FIFTH": [
            ("2000", "Q01", "2"),
            ("2000", " Q05\xa0", "2"),
            ("2001", "Q01", "3"),
        ],
        "OTHER": [("2000", "M01", "9"), ("2000", "q01", "9"), ("2000", None, "9")],
        "FLOAT": [
            ("2000", "Q01", "0.3"),
            ("2001", "Q01", "0.1"),
            ("2001", "Q02", "0.2"),
        ],
        "NOTNUM": [("2000", "Q01", "NaN"), ("2001", "Q01", "1")],
        " ": [("2000", "Q01", "4")],
    }
    raw_rows = [(series_id, *row) for series_id, rows in series.items() for row in rows]
    assert collect_sorted_rows(
        reports.get_best_years(observations(spark, raw_rows).repartition(partitions))
    ) == [
        (None, 2000, 4.0),
        ("FIFTH", 2000, 4.0),
        ("FLOAT", 2000, 0.3),
        ("NEG", 2000, -3.0),
        ("NOTNUM", 2001, 1.0),
        ("NOYEAR", None, 9.0),
        ("TIE", 2000, 5.0),
        ("VOID", 2000, None),
    ]


@pytest.mark.parametrize(
    ("years", "expected"),
    [
        ((2013, 2018), (3, 2000.0, 1000.0, [2013, 2014, 2015, 2018])),
        ((2013, 2013), (1, 1000.0, None, [2013])),
        ((1990, 1991), (0, None, None, [])),
    ],
)
def test_population_statistics(spark, years, expected):
    body = make_api_body(
        {2012: 1, 2018: 3000, 2013: 1000, 2014: None, 2015: 2000, 2019: 9000}
    )
    assert collect_sorted_rows(
        reports.population_stats(latest_snapshots(documents(spark, [body])), *years)
    ) == [expected]


def test_malformed_latest_snapshot_does_not_fall_back_to_older_snapshot(spark):
    snapshots = latest_snapshots(documents(spark, [make_api_body({2015: 1}), "{"]))
    assert collect_sorted_rows(
        reports.population_stats(snapshots, 2013, 2018, "feed_id")
    ) == [(1, 0, None, None, [])]


def test_bundles_are_stored_as_nested_json_with_full_sample_rows(spark, store):
    rows = [
        ("S", "2012", "Q01", "0.5"),
        ("S", "2018", "Q01", "1.9"),
        ("S", "", "Q01", "1"),
        ("", "2018", "Q02", "1"),
    ]
    records = [
        {"Year": 2018, "Population": 7},
        {"Year": 2018, "Population": 5},
        {"Population": 3},
    ]
    feeds = make_df(spark, [feed(1), feed(2)], schemas.FEEDS)
    snapshots = latest_snapshots(documents(spark, [json.dumps(records)]))
    bundles = reports.build_bundles(
        feeds, observations(spark, rows), snapshots, reports.ReportOptions("S")
    )

    assert collect_sorted_rows(
        reports.flatten_bundles(store.reports.write(bundles)).drop("std")
    ) == [
        (1, 6.0, "2018", 2, 4, 2, ":2018,S:2018", ":,2012:,2018:5,2018:7"),
        (2, None, "", 0, 0, 0, "", ""),
    ]
    files = Path(store.path("analytics-results")).rglob("*.json")
    stored = {
        bundle["feed_id"]: bundle
        for path in files
        for bundle in map(json.loads, path.read_text().splitlines())
    }
    expected_row = {
        "series_id": "S",
        "year": 2018,
        "period": "Q01",
        "value": 1.9,
        "population": 7,
    }
    assert stored[1]["combined_report"]["sample"][-1] == expected_row


def test_bundle_counts_and_samples_duplicate_rows_for_non_quarterly_period(spark):
    rows = [("S", "2001", "M01", "1")] * 4 + [("S", "2000", "M01", "2")] * 2
    feeds = make_df(spark, [feed(1)], schemas.FEEDS)
    snapshots = latest_snapshots(documents(spark, [make_api_body({2001: 9})]))
    bundles = reports.build_bundles(
        feeds, observations(spark, rows), snapshots, reports.ReportOptions("S", "M01")
    )
    columns = (
        "has_series",
        "total_series",
        "total_records",
        "records_with_population",
        "combined_sample",
    )
    assert collect_sorted_rows(
        reports.flatten_bundles(bundles, "has_series"), *columns
    ) == [(True, 0, 6, 4, "2000:,2000:,2001:9,2001:9,2001:9")]


def test_builds_reports_from_plain_files(spark, tmp_path):
    lines = [
        "series_id   \tyear\tperiod\t  value",
        "PRS30006032 \t2018\tQ01\t   1.9",
        "",
        "PRS30006032\t2012\tQ01\t0.5",
    ]
    (tmp_path / "data.txt").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "population.json").write_text(make_api_body({2018: 327167439}))
    paths = str(tmp_path / "data.txt"), str(tmp_path / "population.json")
    report_dfs = build_reports_from_files(
        spark, *paths, reports.ReportOptions("PRS30006032")
    )
    assert collect_sorted_rows(report_dfs["best_years"]) == [("PRS30006032", 2018, 1.9)]
    assert collect_sorted_rows(
        report_dfs["coverage"], "total_records", "records_with_population"
    ) == [(2, 1)]
    assert collect_sorted_rows(report_dfs["population_stats"], "mean") == [
        (327167439.0,)
    ]
    assert collect_sorted_rows(
        report_dfs["combined_report"], "year", "value", "population"
    ) == [(2012, 0.5, None), (2018, 1.9, 327167439)]


def test_population_is_interpolated_between_and_projected_beyond_known_years(spark):
    snapshots = latest_snapshots(
        documents(
            spark, [make_api_body({2000: 100, 2001: 200, 2003: 800}, nation=None)]
        )
    )
    expected = [
        (2000, 100.0, False),
        (2001, 200.0, False),
        (2002, 500.0, True),
        (2003, 800.0, False),
    ]
    assert (
        collect_sorted_rows(
            population.interpolate_missing_years(snapshots),
            "year",
            "population",
            "filled",
        )
        == expected
    )
    projected = dict(
        collect_sorted_rows(
            population.compute_projections(snapshots), "year", "population"
        )
    )
    assert projected == pytest.approx({2004: 1600, 2005: 3200, 2006: 6400})


def test_correlation_is_null_for_constant_yearly_totals(spark):
    snapshots = latest_snapshots(
        documents(
            spark, [make_api_body({2000 + offset: 10 - offset for offset in range(5)})]
        )
    )
    series = make_quarterly_observations(
        spark,
        {
            "FLAT": [0.1, 0.2, 0.3, 0.0] * 4 + [0.6, 0, 0, 0],
            "RISING": range(20),
            "SHORT": range(19),
        },
    )
    correlations = dict(
        collect_sorted_rows(
            population.compute_correlations(series, snapshots),
            "series_id",
            "correlation",
        )
    )
    assert correlations == {"FLAT": None, "RISING": pytest.approx(-1)}
