"""Period codes and quarter index helpers.

A quarter index counts quarters since year 0, which reduces calendar arithmetic to integer addition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import reusable

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
MONTHS = tuple(f"M{month:02d}" for month in range(1, 13))
HALF_YEARS = ("S01", "S02")

# Maps each annual-average code to the periods it averages.
ANNUAL_AVERAGES = {"Q05": QUARTERS, "M13": MONTHS, "S03": HALF_YEARS}

STANDARD_CODES = (*QUARTERS, *MONTHS, *HALF_YEARS, *ANNUAL_AVERAGES)


def quarter_code(quarter_of_year: Column) -> Column:
    """Format a quarter of the year as a period code, e.g. 3 as ``Q03``."""
    return F.concat(F.lit("Q0"), quarter_of_year.cast("string"))


@reusable
def year_of(quarter: Column) -> Column:
    """Return the year for a quarter index."""
    return F.shiftright(quarter, 2)


@reusable
def season_of(quarter: Column) -> Column:
    """Return the quarter of the year (1 to 4) for a quarter index."""
    return quarter % 4 + 1


def year_and_period(quarter: Column) -> list[Column]:
    """Split a quarter index into ``year`` and ``period`` columns."""
    return [
        year_of(quarter).alias("year"),
        quarter_code(season_of(quarter)).alias("period"),
    ]
