import random
import re

import pytest
from pyspark.errors import PySparkException

from feedwright.functions import cells
from feedwright.operators import cleaning
from tests.builders import evaluate, make_df, collect_sorted_rows

# Synthetic cell values, including deliberately malformed ones.
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\t\r",
        "\xa0x　",
        "~",
        "~x",
        " é ",
        "a b",
        "\x1cx\x1c",
        "\x00",
        "​",
    ),
    *(
        "2019",
        " 2019 ",
        "0999",
        "2019p",
        "+201",
        "20 1",
        "201",
        "20190",
        "٢٠١٩",
        "2019\n",
        "\x002019",
    ),
    *(
        "+3.5",
        ".5",
        "5.",
        ".",
        "-",
        "-0",
        "1.2e+02",
        "1e15",
        "999999999999999",
        "-1E+15",
        "1e999",
        "1e-999",
    ),
    *("NA", "NaN", "Infinity", "1,200.5", "3.1*", "−3", "0x10", "1d", "1f"),
]


@pytest.fixture(scope="module")
def samples() -> list:
    rng = random.Random(1)
    alphabet = "00112299  ..+-eE\t\xa0 x"
    return EDGE_CASE_CELLS + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(5000)
    ]


def text_of(cell):
    return (cell or "").strip(cells.WHITE_SPACE) or None


def year_of(cell):
    return int(text_of(cell)) if re.fullmatch("[0-9]{4}", text_of(cell) or "") else None


def number_of(cell):
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text_of(cell) or "", re.ASCII
    )
    return (
        float(text_of(cell)) if is_number and abs(float(text_of(cell))) < 1e15 else None
    )


@pytest.mark.parametrize(
    ("function", "rule"),
    [(cells.to_text, text_of), (cells.to_year, year_of), (cells.to_number, number_of)],
)
def test_fast_and_general_paths_match_reference(spark, samples, function, rule):
    assert evaluate(spark, function("x"), samples) == [rule(cell) for cell in samples]


def test_parses_whole_numbers(spark):
    cases = {
        "7": 7,
        " 3000.0\xa0": 3000,
        "-2e3": -2000,
        "7.5": None,
        "7x": None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808.0": -(2**63),
        "1e-30": None,
        "2015.00000000000000000001": None,
        "2015.00000000000000000000": 2015,
        "0e50": 0,
        "-.0E-99999999999": 0,
        "+0.00120e4": 12,
        "1" + "0" * 50 + "e-49": 10,
        "1e99999999999": None,
        "1e400": None,
    }
    assert evaluate(spark, cells.to_whole_number("x"), list(cases)) == list(
        cases.values()
    )


def test_thousands_formatting_rounds_half_to_even(spark):
    numbers = [0.5, 1.5, 2.5, 12345.5, -1234567.0, None]
    assert evaluate(spark, cells.with_thousands("x"), numbers, "double") == [
        "0",
        "2",
        "2",
        "12,346",
        "-1,234,567",
        None,
    ]


def test_cleaning_preserves_non_string_columns(spark):
    raw_df = make_df(
        spark, [(1, " a ", "NA"), (2, "\t", " 5 ")], "n int, a string, b string"
    ).toDF(" n", "a.x\r", "b")
    cleaned_df = cleaning.empty_to_null(
        cleaning.trim_strings(cleaning.trim_headers(raw_df)), ["NA"]
    )
    assert cleaned_df.columns == ["n", "a.x", "b"]
    assert collect_sorted_rows(cleaned_df) == [(1, "a", None), (2, None, "5")]


def test_invalid_value_is_null_in_lenient_cast_and_raises_in_strict_cast(spark):
    raw_df = make_df(spark, [("1.5",), (" ",), ("NaN",)], "value string")
    assert collect_sorted_rows(cleaning.cast_lenient(raw_df, {"value": "double"})) == [
        (None,),
        (None,),
        (1.5,),
    ]
    with pytest.raises(PySparkException, match="no double: NaN"):
        cleaning.cast_strict(raw_df, {"value": "double"}).collect()
