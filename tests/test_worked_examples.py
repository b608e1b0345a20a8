"""End-to-end query tests on small inputs with hand-calculated expected results."""

import json
from hashlib import md5

import pytest

from feedwright.queries import (
    loading,
    modelling,
    report_steps,
    reports,
    series,
    storage,
)
from tests.builders import (
    make_api_body,
    at,
    feed,
    index_url,
    write_tables,
    make_raw_rows,
    collect_sorted_rows,
)

# Series A has duplicate rows for 2000 Q01, and the latest value is 2. B is not in the catalog, and C has no rows.
CELLS = [
    ("A", "2000", "Q01", "9"),
    ("A", "2000", "Q01", "2"),
    ("A", "2000", "Q02", "4"),
    ("A", "2001", "Q01", "12"),
    ("A", "2001", "Q05", "3"),
    ("A", "2002", "Q01", "-"),
    ("B", "2001", "Q03", "5"),
]
CATALOG = [("A", 1, "s1", "1x", "S", None, "Output"), ("C", 1, None, "2x")]
RELEASES = [
    (1, 1, at(days=-30), at(), "A", "2000", "Q02", "10"),
    (2, 1, at(days=-5), at(), "A", "2000", "Q02", "14"),
    (3, 1, at(days=-30), at(), "A", "2001", "Q01", "12"),
    (4, 1, at(days=-5), at(), "A", "2001", "Q01", "10"),
    (5, 1, at(days=-5), at(), "N", "2003", "Q01", "1"),
]
FRESH_FILE = b"series_id\tyear\tperiod\tvalue\nA\t2001\tQ01\t12.0\nA\t2001\tQ05\t4\nA\t2002\tQ01\t\nA\t2002\tQ02\t7\n"

EXPECTED = {
    series.sector_year_rollup: [
        ("measure", "1x", None, None, 1, 3, 6.0, 2.0, 12.0),
        ("measure", "unknown", None, None, 1, 1, 5.0, 5.0, 5.0),
        ("sector", "1x", "s1", None, 1, 3, 6.0, 2.0, 12.0),
        ("sector", "unknown", "unknown", None, 1, 1, 5.0, 5.0, 5.0),
        ("year", "1x", "s1", 2000, 1, 2, 3.0, 2.0, 4.0),
        ("year", "1x", "s1", 2001, 1, 1, 12.0, 12.0, 12.0),
        ("year", "unknown", "unknown", 2001, 1, 1, 5.0, 5.0, 5.0),
    ],
    series.series_profile: [
        (
            "A",
            True,
            6,
            5,
            3,
            2000,
            2002,
            6.0,
            pytest.approx(((9 + 16 + 4 + 36 + 9) / 4) ** 0.5),
        ),
        ("B", False, 1, 1, 1, 2001, 2001, 5.0, None),
        ("C", True, 0, 0, 0, None, None, None, None),
    ],
    series.yearly_quarter_table: [
        ("A", 2000, "s1", "Output", 2.0, 4.0, None, None, 2, 6.0),
        ("A", 2001, "s1", "Output", 12.0, None, None, None, 1, 12.0),
        ("B", 2001, None, None, None, None, 5.0, None, 1, 5.0),
    ],
    reports.series_per_capita: [
        (1, "A", 2000, 15.0, 3_000_000, 5.0),
        (1, "A", 2001, 15.0, 0, None),
        (1, "A", 2002, None, None, None),
        (1, "B", 2001, 5.0, 0, None),
    ],
    reports.top_years_per_series: [
        ("A", 1, 2000, 15.0, 3),
        ("A", 2, 2001, 15.0, 2),
        ("A", 3, 2002, None, 0),
        ("B", 1, 2001, 5.0, 1),
    ],
    report_steps.best_year_by_aggregate: [("A", 2000, 15.0), ("B", 2001, 5.0)],
    loading.fresh_file_row_diff: [
        (1, "A", 2001, "Q05", "revised", 3.0, 4.0),
        (1, "A", 2002, "Q02", "added", None, 7.0),
        (1, "B", 2001, "Q03", "removed", 5.0, None),
    ],
    loading.best_year_after_updates: [
        ("A", 2001, 15.0, 2000, 16.0, True),
        ("B", 2001, 5.0, 2001, 5.0, False),
        ("N", None, None, 2003, 1.0, True),
    ],
    loading.series_values_as_of: [
        ("A", 2000, "Q01", 2.0, None),
        ("A", 2000, "Q02", 10.0, at(days=-30)),
        ("A", 2001, "Q01", 12.0, at(days=-30)),
        ("A", 2001, "Q05", 3.0, None),
        ("A", 2002, "Q01", None, None),
        ("B", 2001, "Q03", 5.0, None),
    ],
    loading.series_revision_sizes: [("A", 2, 2, (4 - 2) / 2, (4 + 2) / 2)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        feeds=[feed(1)],
        series_rows=make_raw_rows(CELLS),
        series_catalog=CATALOG,
        series_updates=RELEASES,
        snapshot_docs=[(1, 1, "k", at(), make_api_body({2000: 3_000_000, 2001: 0}))],
        origin_files=[(f"{index_url(1)}x.data.0.Current", 200, FRESH_FILE)],
    )


@pytest.mark.parametrize("run", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, run):
    assert collect_sorted_rows(run(spark, data_dir)) == EXPECTED[run]


def test_seasonal_adjustment_recovers_linear_trend(spark, tmp_path):
    seasonal_offsets = [3, -1, -4, 2]
    rows = [
        (
            "A",
            str(2000 + n // 4),
            f"Q0{n % 4 + 1}",
            str(10 + n + seasonal_offsets[n % 4]),
        )
        for n in range(8)
    ]
    result_df = modelling.seasonal_adjustment(
        spark,
        write_tables(tmp_path, series_rows=make_raw_rows([*rows, ("B", *rows[0][1:])])),
    )
    expected = [
        (10 + n, 10 + n if 2 <= n < 6 else None, seasonal_offsets[n % 4])
        for n in range(8)
    ]
    assert collect_sorted_rows(result_df, "adjusted", "trend", "seasonal") == expected


def test_monthly_to_quarterly_preserves_precision_of_extreme_values(spark, tmp_path):
    rows = [
        ("A", "2000", "M01", "4e-16"),
        *(("B", "2000", f"M0{month}", "999999999999999") for month in (1, 2, 3)),
    ]
    result_df = series.monthly_to_quarterly(
        spark, write_tables(tmp_path, series_rows=make_raw_rows(rows))
    )
    assert collect_sorted_rows(result_df, "value") == [(4e-16,), (999999999999999.0,)]


def test_integrity_audit_uses_latest_object_versions(spark, tmp_path):
    hashes = {"/sound": "1", "stale": "1", "removed": "1", "unhashed": None}
    manifest = json.dumps(
        {"files": {href: {"file_hash": value} for href, value in hashes.items()}}
    )
    history = [
        ("sound", "0"),
        ("sound", "1"),
        ("stale", "1"),
        ("stale", "2"),
        ("removed", "1"),
        ("removed", None),
    ]
    history += [("unhashed", "1"), ("stray", "1"), ("sync_metadata.json", "1")]
    versions = [
        (n, 1, f"bls-data/{name}", at(), etag is None, 1, etag)
        for n, (name, etag) in enumerate(history)
    ]
    # Feed 2's manifest is deliberately truncated, so its object is excluded from the audit.
    versions.append((99, 2, "bls-data/stray", at(), False, 1, "1"))
    data_dir = write_tables(
        tmp_path, manifest_docs=[(1, manifest), (2, "{")], object_versions=versions
    )
    assert collect_sorted_rows(storage.mirror_integrity_audit(spark, data_dir)) == [
        (1, "bls-data/removed", "removed", "missing", "1", None),
        (1, "bls-data/stale", "stale", "hash_mismatch", "1", "2"),
        (1, "bls-data/stray", None, "orphan", None, "1"),
        (1, "bls-data/unhashed", "unhashed", "hash_mismatch", None, "1"),
    ]
