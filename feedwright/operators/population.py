"""Population interpolation, projection and joins to series data. Inputs are parsed snapshots, one per feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import cells
from feedwright.operators.observations import (
    exact_array_sum,
    collect_quarterly_values,
    value_count,
)
from feedwright.operators.reports import has_period_prefix
from feedwright.sources.snapshots import population_records


def get_yearly_population(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum ``population`` per feed, ``keys`` and year, so joins on those columns do not fan out."""
    records = population_records(snapshots, "feed_id").dropna(
        subset=["year", "population"]
    )
    return records.groupBy("feed_id", *keys, "year").agg(
        F.max("population").alias("population")
    )


def interpolate_missing_years(snapshots: DataFrame) -> DataFrame:
    """Return every year from each nation's first to last figure, linearly interpolating missing populations."""
    nation_window = Window.partitionBy("feed_id", "nation").orderBy("year")
    year = F.col("year")
    population = F.col("population").cast("double")
    step = F.col("step")
    intervals = get_yearly_population(snapshots, "nation").withColumns(
        {
            "span": F.coalesce(F.lead(year).over(nation_window) - year, F.lit(1)),
            "rise": F.zeroifnull(F.lead(population).over(nation_window) - population),
        }
    )
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "feed_id",
        "nation",
        (year + step).alias("year"),
        (population + F.col("rise") * step / F.col("span")).alias("population"),
        (step > 0).alias("filled"),
    )


def compute_projections(
    snapshots: DataFrame, horizon: int = 3, min_years: int = 3
) -> DataFrame:
    """Project each nation's population for ``horizon`` years after its last figure, using a log-linear fit."""
    log_population = F.log("population")
    grouped = (
        get_yearly_population(snapshots, "nation")
        .filter(F.col("population") > 0)
        .groupBy("feed_id", "nation")
    )
    fits = grouped.agg(
        F.count("*").cast("int").alias("years_used"),
        F.max("year").alias("last_year"),
        F.avg("year").alias("mean_year"),
        F.avg(log_population).alias("mean_level"),
        F.regr_slope(log_population, "year").alias("growth"),
    )
    future_year = F.explode(
        F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)
    )
    projected = F.exp(
        F.col("mean_level") + F.col("growth") * (F.col("year") - F.col("mean_year"))
    )
    future_rows = fits.filter(F.col("years_used") >= min_years).withColumn(
        "year", future_year
    )
    return future_rows.select(
        "feed_id", "nation", "year", projected.alias("population"), "years_used"
    )


def compute_per_capita(
    observations: DataFrame, snapshots: DataFrame, period_prefix: str = "Q"
) -> DataFrame:
    """Compute yearly totals per feed and series, plus the rate per million people where the population is known."""
    filtered = observations.filter(has_period_prefix(period_prefix)).dropna(
        subset=["series_id", "year"]
    )
    totals = filtered.groupBy("feed_id", "series_id", "year").agg(
        F.sum(cells.exact(F.col("value"))).cast("double").alias("total")
    )
    population = F.col("population")
    return totals.join(
        get_yearly_population(snapshots), ["feed_id", "year"], "left"
    ).select(
        *totals.columns,
        population,
        F.when(population > 0, F.col("total") * 1e6 / population).alias("per_million")
    )


def compute_correlations(
    observations: DataFrame, snapshots: DataFrame, min_years: int = 5
) -> DataFrame:
    """Compute the Pearson correlation between each series' yearly totals and its feed's population.

    Only years with all four quarters are used. The correlation is null if either variable is constant.
    """
    complete_years = collect_quarterly_values(observations, "feed_id").filter(
        value_count(F.col("values")) == 4
    )
    joined = complete_years.join(get_yearly_population(snapshots), ["feed_id", "year"])
    pairs = joined.withColumn(
        "total", exact_array_sum(F.col("values"), 4).cast("double")
    )
    both_vary = (F.min("total") < F.max("total")) & (
        F.min("population") < F.max("population")
    )
    correlation = F.try_divide(
        F.covar_pop("total", "population"),
        F.stddev_pop("total") * F.stddev_pop("population"),
    )
    summary = pairs.groupBy("feed_id", "series_id").agg(
        F.count("*").cast("int").alias("years"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    return summary.filter(F.col("years") >= min_years)
