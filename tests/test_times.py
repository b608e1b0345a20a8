from datetime import UTC, date, datetime

from feedwright.functions import times
from tests.builders import at, evaluate


def test_timestamp_formats_and_day_boundaries_use_utc(spark):
    timestamps = [
        at(hours=2, seconds=5),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 0, 0, 6, tzinfo=UTC),
        at(),
    ]
    assert evaluate(spark, times.iso_text("x"), timestamps, "timestamp") == [
        "2024-03-01T02:00:05.000000",
        "2024-02-29T23:59:59.999999",
        "1969-12-31T23:00:00.000006",
        "2024-03-01T00:00:00.000000",
    ]
    assert evaluate(spark, times.name_stamp("x"), timestamps[:2], "timestamp") == [
        "20240301_020005",
        "20240229_235959",
    ]
    expected_dates = [
        date(2024, 3, 2),
        date(2024, 3, 1),
        date(1970, 1, 1),
        date(2024, 3, 1),
    ]
    assert (
        evaluate(spark, times.next_midnight("x"), timestamps, "timestamp")
        == expected_dates
    )


def test_parse_iso_defaults_to_utc_without_explicit_offset(spark):
    cases = {
        "2024-03-01T02:00:00.5": at(hours=2, milliseconds=500),
        "2024-03-01T02:00:00Z": at(hours=2),
        "2024-03-01T02:00:00+01:30": at(minutes=30),
        "2024-03-01T02:00-0100": at(hours=3),
        "20240301T020000Z": at(hours=2),
        "2024-03-01": at(),
        "2024-02-30T00:00:00": None,
        "2024": None,
        "now": None,
        "": None,
    }
    assert evaluate(spark, times.parse_iso("x"), list(cases)) == list(cases.values())
