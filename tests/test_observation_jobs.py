import csv
from pathlib import Path

from feedwright import schemas
from feedwright.operators.observations import clean_cells
from feedwright.plans import observations as jobs
from feedwright.plans.labelling import build_labelled_values
from feedwright.sources.data_files import (
    LINES_PER_BLOCK,
    profile_columns,
    parse_observations,
)
from feedwright.sources.plain_files import (
    CORRUPT_RECORD_COLUMN,
    scan_delimited,
    scan_delimited_inferred,
)
from feedwright.sources.tables import read_table
from tests.builders import at, make_df, observations, make_raw_rows, collect_sorted_rows

# Synthetic data files, deliberately malformed.
MESSY_TSV = "﻿ value \tyear\tseries_id\tperiod\tvalue\r\n1.5\t2000\tA\tQ01\t9\r\n\t \r\nNA\t2001\r\n-\t2002\tB\tQ02\t\tx"
FILES = [
    ("h/a.data.1", 200, MESSY_TSV.encode()),
    ("h/b.data.1", 200, b"series_id\tyear\tperiod\tvalue\nA\t2000\tQ01\t\xff"),
    ("h/c.data.1", 200, b"series_id\tYear\tperiod\tvalue\n"),
    ("h/d.data.1", 200, b""),
    ("h/e.data.1", 200, b"series_id\tyear\tperiod\tvalue\n"),
    ("h/f.data.1", 500, MESSY_TSV.encode()),
    ("h/notes.txt", 200, MESSY_TSV.encode()),
]


def test_load_uses_per_file_headers_and_rejects_invalid_files(spark, store):
    for _ in range(2):
        jobs.load_data_files(make_df(spark, FILES, schemas.ORIGIN_FILES), store)
    assert collect_sorted_rows(
        store.file_lines.read().drop("url", "footnote_codes")
    ) == [
        (2, "A", 2000, "Q01", 1.5, False, None),
        (4, None, 2001, None, None, True, "NA\t2001"),
        (5, "B", 2002, "Q02", None, True, "-\t2002\tB\tQ02\t\tx"),
    ]
    expected_rejections = [
        ("h/b.data.1", "invalid_utf8"),
        ("h/c.data.1", "missing_columns"),
        ("h/d.data.1", "missing_columns"),
    ]
    assert (
        collect_sorted_rows(store.rejected_files.read(), "url", "reason")
        == expected_rejections
    )


def test_line_numbers_are_preserved_across_file_blocks(spark):
    line_numbers = range(2, 3 * LINES_PER_BLOCK + 2)
    lines = [
        "series_id\tyear\tperiod\tvalue",
        *(f"A\t2000\tQ01\t{n}" if n % 7 else "" for n in line_numbers),
    ]
    parsed_df = parse_observations(
        make_df(spark, [("u", 200, "\n".join(lines).encode())], schemas.ORIGIN_FILES),
        "url",
    )
    assert collect_sorted_rows(parsed_df, "line_no", "value") == [
        (n, n) for n in line_numbers if n % 7
    ]


def test_column_types_are_inferred_per_file(spark):
    profiles_df = profile_columns(
        make_df(spark, [FILES[0], FILES[4]], schemas.ORIGIN_FILES)
    )
    assert [row[2:] for row in collect_sorted_rows(profiles_df)] == [
        ("value", "string", 3, 1),
        ("year", "integer", 3, 0),
        ("series_id", "string", 3, 1),
        ("period", "string", 3, 1),
        ("value", "integer", 3, 2),
        *((name, "empty", 0, 0) for name in ("series_id", "year", "period", "value")),
    ]


def test_scans_flag_corrupt_records_and_infer_types(spark, tmp_path):
    path = tmp_path / "rows.txt"
    path.write_text("name \t n\tx\n a \t 1\t1.5\nb\tNA\nc\t3\t2\textra\n")
    assert collect_sorted_rows(
        scan_delimited(spark, str(path)), "name ", CORRUPT_RECORD_COLUMN
    ) == [
        (" a ", None),
        ("b", "b\tNA"),
        ("c", "c\t3\t2\textra"),
    ]
    typed_df = scan_delimited_inferred(spark, str(path))
    assert typed_df.dtypes == [("name", "string"), ("n", "bigint"), ("x", "double")]
    assert collect_sorted_rows(typed_df) == [
        ("a", 1, 1.5),
        ("b", None, None),
        ("c", 3, 2.0),
    ]


def test_reloading_a_feed_replaces_only_its_rows(spark, store):
    initial_rows = make_raw_rows([("A",), ("B",)]) + make_raw_rows(
        [("NA",)], feed_id=2, first_id=3
    )
    jobs.load_rows(make_df(spark, initial_rows, schemas.SERIES_ROWS), store)
    jobs.load_rows(
        make_df(spark, make_raw_rows([(" NA ",)], first_id=9), schemas.SERIES_ROWS),
        store,
        missing_tokens=["NA"],
    )
    assert collect_sorted_rows(
        store.observations.read(), "row_id", "feed_id", "series_id"
    ) == [(3, 2, "NA"), (9, 1, None)]


def test_strict_load_rejects_entire_feed_with_invalid_rows(spark, store):
    rows = make_raw_rows([("A", "2000", "Q01", "1"), ("A", "2019p", "Q01", " - ")])
    rows += make_raw_rows([("B", " ", "Q01", None)], feed_id=2, first_id=3)
    validation_df = jobs.load_rows_strictly(
        make_df(spark, rows, schemas.SERIES_ROWS), store
    )
    assert collect_sorted_rows(validation_df) == [
        (1, 2, 1, 1, 2, False),
        (2, 1, 0, 0, None, True),
    ]
    assert collect_sorted_rows(store.observations.read(), "row_id") == [(3,)]
    assert collect_sorted_rows(
        store.rejected_rows.read(), "year", "value", "bad_columns"
    ) == [("2019p", " - ", ["year", "value"])]


STORED = make_raw_rows(
    [
        ("A", "2000", "Q01", "9"),
        ("A", "2000", "Q01", "1"),
        ("B", "2000", "Q01", "2"),
        ("C", "", "Q01", "3"),
    ]
)
RELEASES = [
    (1, 1, at(days=3), at(days=3), "A", "2000", "Q01", "-"),
    (2, 1, at(days=1), at(days=9), "A", "2000", "Q01", "1.00"),
    (3, 1, at(days=2), at(days=9), "A", "2000", "Q01", "7"),
    (4, 1, at(days=2), at(days=9), "A", "2000", "Q01", "5"),
    (5, 1, at(days=1), at(days=9), "N", "2000", "Q01", None),
    (6, 1, at(days=1), at(days=9), None, "2000", "Q01", "1"),
]


def test_merge_is_idempotent_and_ignores_stale_releases(spark, store):
    jobs.seed_current_values(make_df(spark, STORED, schemas.SERIES_ROWS), store)
    for releases in (RELEASES, RELEASES[1:]):
        merged_df = jobs.merge_releases(
            make_df(spark, releases, schemas.SERIES_UPDATES), store
        )
        expected = [
            ("A", None, "updated"),
            ("B", 2.0, "unchanged"),
            ("N", None, "inserted"),
        ]
        assert (
            collect_sorted_rows(merged_df, "series_id", "value", "change") == expected
        )
    assert collect_sorted_rows(store.keyless_rows.read(), "row_id") == [(4,)]
    assert collect_sorted_rows(store.keyless_updates.read(), "update_id") == [(6,)]


def test_change_type_is_relative_to_seeded_row_across_merges(spark, store):
    jobs.seed_current_values(make_df(spark, STORED, schemas.SERIES_ROWS), store)
    for day, values in enumerate(
        [{"A": "2", "B": "3", "N": "1"}, {"A": "2", "B": "2", "N": "1"}]
    ):
        releases = [
            (day, 1, at(days=day), at(), series_id, "2000", "Q01", value)
            for series_id, value in values.items()
        ]
        merged_df = jobs.merge_releases(
            make_df(spark, releases, schemas.SERIES_UPDATES), store
        )
    assert collect_sorted_rows(merged_df, "series_id", "change") == [
        ("A", "updated"),
        ("B", "unchanged"),
        ("N", "inserted"),
    ]


def test_labelling_merges_overlapping_files_and_overwrites_only_rebuilt_feeds(
    spark, store
):
    header = "series_id\tyear\tperiod\tvalue\tfootnote_codes\n"
    contents_by_url = {
        "1/a.data.1": f"{header}A\t2000\tQ01\t1\t\nB\t2000\tQ01\t2\t\nB\t2000\tQ01\t3\t , \n\t2000\tQ01\t4\t",
        "1/b.data.1": f"{header}B\t2000\tQ01\t5\t",
        "1/z.data.0.Current": f"{header}A\t2000\tQ01\t-\tR, P,,p",
        "1/c.data.1": "<html>",
        "1/sub/d.data.1": f"{header}D\t2000\tQ01\t6\t",
        "1/a.series": "series_id\tunit\nA\tlacks a column",
        "1/b.series": "\ufeffunit\tseasonal\tseries_id\r\nold\tU\tA\r\n index \tS\tA \r\n",
        "1/a.footnote": "code\ttext\nP\tfirst print\nR\t",
        "2/a.data.1": f"{header}A\t2000\tQ01\t7\tP",
    }
    files_df = make_df(
        spark,
        [(url, 200, text.encode()) for url, text in contents_by_url.items()],
        schemas.ORIGIN_FILES,
    )
    feeds_df = make_df(spark, [(1, "1/"), (2, "2/")], schemas.FEEDS)
    assert collect_sorted_rows(
        build_labelled_values(feeds_df, files_df, store).drop("year", "period")
    ) == [
        (1, "A", None, "1/z.data.0.Current", "S", "index", "R; first print; p"),
        (1, "B", 3.0, "1/a.data.1", None, None, None),
        (2, "A", 7.0, "2/a.data.1", None, None, "P"),
    ]
    assert collect_sorted_rows(store.keyless_lines.read(), "value") == [(4.0,)]
    assert collect_sorted_rows(store.rejected_files.read(), "url") == [("1/c.data.1",)]
    build_labelled_values(feeds_df.filter("feed_id = 1"), files_df.limit(0), store)
    assert collect_sorted_rows(store.labelled_values.read(), "feed_id") == [(2,)]


def test_history_skips_unchanged_releases_and_treats_null_as_a_value(spark, store):
    stored_df = make_df(spark, STORED, schemas.SERIES_ROWS)
    releases_df = make_df(spark, RELEASES, schemas.SERIES_UPDATES)
    assert collect_sorted_rows(
        jobs.rebuild_value_history(stored_df, releases_df, store).drop("year", "period")
    ) == [
        ("A", 1, 1.0, None, at(days=2)),
        ("A", 2, 5.0, at(days=2), at(days=3)),
        ("A", 3, None, at(days=3), None),
        ("B", 1, 2.0, None, None),
        ("N", 1, None, at(days=1), None),
    ]


def test_export_contains_all_rows_sorted_when_read_in_filename_order(
    spark, store, sample_dir
):
    export_dir = store.path("export")
    jobs.export_sorted(observations(spark, [("superseded",)]), export_dir)
    edge_cases_df = observations(
        spark, [('a\t"b"\nc', "2000", None, "1e-7"), ("#é", "", "\\", None)]
    )
    sorted_df = jobs.export_sorted(
        clean_cells(read_table(spark, sample_dir, "series_rows")).union(edge_cases_df),
        export_dir,
    )

    paths = sorted(Path(export_dir).glob("*.tsv"))
    column_types = {
        "row_id": int,
        "series_id": str,
        "year": int,
        "period": str,
        "value": float,
    }
    exported_rows = []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as file:
            for record in csv.DictReader(file, delimiter="\t"):
                exported_rows.append(
                    [
                        cast(record[name]) if record[name] else None
                        for name, cast in column_types.items()
                    ]
                )
    assert len(paths) > 1
    assert [
        (position, *row) for position, row in enumerate(exported_rows, 1)
    ] == collect_sorted_rows(sorted_df, "position", *column_types)

    jobs.export_sorted(observations(spark, [("only",)]), export_dir)
    assert collect_sorted_rows(
        spark.read.csv(export_dir, sep="\t", header=True), "series_id"
    ) == [("only",)]
    assert [path for path in Path(export_dir).iterdir() if path.is_dir()] == []
