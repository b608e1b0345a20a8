import pytest

from feedwright.models import trends
from feedwright.operators import series_quality, series_tables
from feedwright.operators.observations import get_quarterly_points
from tests.builders import (
    observations,
    make_quarterly_observations,
    collect_sorted_rows,
)


def test_quarterly_points_keep_last_non_null_value(spark):
    rows = [("A", "2000", "Q02", value) for value in ("1", "2", "-")]
    rows += [
        ("A", "2000", "Q05", "9"),
        (None, "2000", "Q01", "9"),
        ("A", None, "Q01", "9"),
        ("B", "2000", "Q01", ""),
    ]
    assert collect_sorted_rows(get_quarterly_points(observations(spark, rows))) == [
        ("A", 2000, "Q02", 2.0, 8001)
    ]


def test_numerically_equal_duplicates_do_not_conflict(spark):
    series = {
        "COPY": ["0.0", "-0.00", "-"],
        "CLASH": ["1", "2"],
        "ONCE": ["1"],
        "VOID": ["", ""],
        " ": ["1", "2"],
    }
    rows = [
        (series_id, "2000", "Q01", value)
        for series_id, values in series.items()
        for value in values
    ]
    duplicates_df = series_quality.find_duplicate_keys(observations(spark, rows))
    expected = [("CLASH", 2, 2, True), ("COPY", 3, 1, False), ("VOID", 2, 0, False)]
    assert (
        collect_sorted_rows(
            duplicates_df, "series_id", "row_count", "distinct_values", "conflict"
        )
        == expected
    )


def test_gaps_span_year_boundaries_and_quarterly_growth_is_null_after_gap(spark):
    points = get_quarterly_points(
        make_quarterly_observations(
            spark, {"A": [0.1, -2, -1, None, None, 0, 0.1, 0.2, 0.3]}
        )
    )
    assert collect_sorted_rows(series_quality.find_gaps(points)) == [
        ("A", 2000, 4, 2001, 1, 2)
    ]
    assert [
        row[4:]
        for row in collect_sorted_rows(series_tables.compute_growth_rates(points))
    ][2:] == [
        (50.0, None, None),
        (None, 100.0, None),
        (None, pytest.approx(110), None),
        (100.0, None, None),
        (pytest.approx(50), None, 0.6),
    ]


def test_annual_average_at_tolerance_boundary_is_not_a_mismatch(spark):
    years = {
        "2000": ("0.1", "0.2", "0.65"),
        "2001": ("0.1", "0.2", "0.650001"),
        "2002": ("0.1", "-", "9"),
    }
    rows = [
        ("A", year, f"S0{n}", value)
        for year, values in years.items()
        for n, value in enumerate(values, 1)
    ]
    mismatches_df = series_quality.find_annual_average_mismatches(
        observations(spark, rows)
    )
    assert collect_sorted_rows(mismatches_df) == [("A", 2001, "S03", 0.650001, 0.15)]


def test_quarterly_resampling_averages_available_months(spark):
    months = {
        "M01": "0.1",
        "M02": "0.2",
        "M03": "-",
        "M12": "5",
        "M13": "9",
        "Q02": "9",
    }
    result_df = series_tables.resample_to_quarterly(
        observations(spark, [("A", "2000", *month) for month in months.items()])
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 2000, "Q01", 2, 0.15, 0.2),
        ("A", 2000, "Q04", 1, 5.0, 5.0),
    ]


def test_outlier_detection_and_trends_handle_constant_and_short_series(spark):
    series = {
        "FLAT": [0.1] * 8,
        "STILL": [1] * 7 + [99],
        "SHORT": [1, 2, 99],
        "SLIP": [1, 2, 3, 4, 50, 6, 7, 8],
    }
    points = get_quarterly_points(make_quarterly_observations(spark, series))
    assert collect_sorted_rows(
        series_quality.find_outliers(points), "series_id", "value", "median", "mad"
    ) == [("SLIP", 50, 5, 2.5)]
    fits = collect_sorted_rows(trends.linear_trends(points))
    assert len(fits) == 3 and fits[0] == ("FLAT", 8, 0.0, 0.1, None)
