"""The three standard reports and the per-feed bundle that summarises them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import cells
from feedwright.functions.reuse import bind_once
from feedwright.operators.ordering import top_n_per_key
from feedwright.scratch import stage_with_metrics
from feedwright.sources.snapshots import population_records

SUM_PLACES = 6

# Series are ranked within hash buckets so that a very large feed is spread across many tasks.
_SERIES_BUCKETS = 1024


@dataclass(frozen=True)
class ReportOptions:
    """Report settings, including the series and period to join to population and the year range for its statistics."""

    series_id: str
    period: str = "Q01"
    first_year: int = 2013
    last_year: int = 2018
    period_prefix: str = "Q"
    sample_size: int = 5


class CombinedReport(NamedTuple):
    """A series joined to population data: ``rows`` sorted by feed and year, plus record counts."""

    rows: DataFrame
    total_records: int
    records_with_population: int


def population_stats(
    snapshots: DataFrame, first_year: int, last_year: int, *keys: str
) -> DataFrame:
    """Return ``keys`` and ``value_count, mean, std, years_analyzed`` over a year range for each parsed snapshot.

    ``std`` is the sample standard deviation. A snapshot with no records in the range still produces a row.
    """
    stats = _population_summary(F.col("records"), first_year, last_year)
    return snapshots.select(*keys, F.inline(F.array(stats)))


def has_period_prefix(prefix: str) -> Column:
    """Match periods by prefix for the yearly sums. ``Q`` also matches the annual average ``Q05``."""
    return F.col("period").startswith(prefix)


def is_series_period(series_id: str, period: str) -> Column:
    """Match observations with exactly this series and period."""
    return (F.col("series_id") == series_id) & (F.col("period") == period)


def sum_for_ranking(value: Column) -> Column:
    """Sum values exactly to six decimal places, so 0.1 + 0.2 ties with 0.3 when ranking years."""
    return F.sum(cells.exact(value, SUM_PLACES))


def compute_yearly_sums(
    observations: DataFrame, period_prefix: str = "Q", *group_cols: str
) -> DataFrame:
    """Compute ``total`` and ``value_count`` per series and year, over periods that start with the prefix."""
    filtered = observations.filter(has_period_prefix(period_prefix))
    return filtered.groupBy(*group_cols, "series_id", "year").agg(
        sum_for_ranking(F.col("value")).alias("total"),
        F.count("value").alias("value_count"),
    )


def get_top_years(sums: DataFrame, n: int, *group_cols: str) -> DataFrame:
    """Return the ``n`` largest yearly sums per series. Null sums rank last, and ties go to the earlier year."""
    ranked = top_n_per_key(
        sums,
        [*group_cols, "series_id"],
        [F.desc_nulls_last("total"), F.asc_nulls_last("year")],
        n,
    )
    return ranked.select(
        *group_cols,
        "series_id",
        "place",
        "year",
        F.col("total").cast("double").alias("value"),
        "value_count",
    )


def get_best_years(
    observations: DataFrame, period_prefix: str = "Q", *group_cols: str
) -> DataFrame:
    """Return the ``year`` with the largest sum for each series, with that sum as ``value``."""
    return get_top_years(
        compute_yearly_sums(observations, period_prefix, *group_cols), 1, *group_cols
    ).drop("place", "value_count")


def best_year_agg(total: Column, condition: Column) -> Column:
    """Aggregate rows matching ``condition`` to the best ``year, value``, ranked as in ``get_best_years``."""
    year = F.col("year")
    return F.max_by(
        F.struct(year, total.cast("double").alias("value")),
        F.when(condition, F.struct(total, -year)),
    )


def join_population(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join observations to snapshot records on feed and year. Multiple matches produce multiple rows."""
    return observations.join(
        population_records(snapshots, "feed_id"), ["feed_id", "year"], "left"
    )


def series_with_population(
    observations: DataFrame, snapshots: DataFrame, series_id: str, period: str
) -> DataFrame:
    """Return the observations for one series and period, with each year's population where available."""
    joined = join_population(
        observations.filter(is_series_period(series_id, period)), snapshots
    )
    return joined.select(
        "feed_id", "series_id", "year", "period", "value", "population"
    )


def coverage_conditions() -> dict[str, Column]:
    """Map each coverage count's name to its predicate on the rows of ``series_with_population``."""
    return {
        "total_records": F.lit(True),
        "records_with_population": F.col("population").isNotNull(),
    }


def coverage_counts() -> list[Column]:
    """Return a count aggregate for each coverage condition."""
    return [
        F.count_if(condition).alias(name)
        for name, condition in coverage_conditions().items()
    ]


def combined_report(
    observations: DataFrame, snapshots: DataFrame, series_id: str, period: str
) -> CombinedReport:
    """Count and sort ``series_with_population``. Rows are staged so that the sort does not rescan the inputs."""
    joined = series_with_population(observations, snapshots, series_id, period)
    count_exprs = {
        name: F.count_if(condition) for name, condition in coverage_conditions().items()
    }
    staged, metrics = stage_with_metrics(joined, "combined-report", **count_exprs)
    return CombinedReport(
        staged.orderBy("feed_id", "year", "population", "value"), **metrics
    )


def build_bundles(
    feeds: DataFrame,
    observations: DataFrame,
    snapshots: DataFrame,
    options: ReportOptions,
) -> DataFrame:
    """Build a nested summary for each feed in ``feeds`` from its observations and its single parsed snapshot.

    ``has_series`` is true if the feed has any observations. ``broken`` comes from the snapshot, and is null if there
    is none. Each input is read once and aggregated into one small row per feed.
    """
    part = F.col("part")
    sample_size = options.sample_size

    def collect_sorted(condition: Column, *fields: str | Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    snapshot = F.struct("records", "snapshot_time", "broken").alias("snapshot")
    unioned = (
        _preaggregate_observations(observations, options)
        .unionByName(snapshots.select("feed_id", snapshot), allowMissingColumns=True)
        .unionByName(
            feeds.select("feed_id", F.lit("feed").alias("part")),
            allowMissingColumns=True,
        )
    )
    is_sample_candidate = (part == "sum") & (F.col("place") <= sample_size)
    per_feed = unioned.groupBy("feed_id").agg(
        F.bool_or(part == "feed").alias("wanted"),
        F.bool_or(part.isin("sum", "rest")).alias("has_series"),
        F.count_if(part == "sum").alias("total_series"),
        collect_sorted(
            is_sample_candidate,
            "series_id",
            "year",
            F.col("total").cast("double").alias("value"),
        ).alias("best"),
        collect_sorted(part == "year", "year", "repeats").alias("years"),
        collect_sorted(part == "print", "year", "value", "repeats").alias("prints"),
        F.first("snapshot", ignorenulls=True).alias("snapshot"),
    )
    records = F.coalesce("snapshot.records", F.array())
    return per_feed.filter("wanted").select(
        "feed_id",
        _population_summary(records, options.first_year, options.last_year).alias(
            "population_stats"
        ),
        F.struct("total_series", F.slice("best", 1, sample_size).alias("sample")).alias(
            "best_years"
        ),
        _combined_summary(F.col("years"), F.col("prints"), records, options).alias(
            "combined_report"
        ),
        "snapshot.snapshot_time",
        "snapshot.broken",
        "has_series",
    )


def select_bundle_metrics(bundles: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``feed_id``, ``extra_cols`` and each bundle's five numeric metrics as top-level columns."""
    return flatten_bundles(bundles, *extra_cols).drop(
        "years_analyzed", "best_sample", "combined_sample"
    )


def flatten_bundles(bundles: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each bundle into a row of scalar columns, with arrays summarised as strings."""

    def format_pairs(sample_col: str, key_field: str, value_field: str) -> Column:
        def format_pair(row: Column) -> Column:
            return F.array_join(
                F.array(row[key_field].cast("string"), row[value_field].cast("string")),
                ":",
                "",
            )

        return join_with_commas(F.transform(sample_col, format_pair))

    return bundles.select(
        "feed_id",
        *extra_cols,
        "population_stats.mean",
        "population_stats.std",
        join_with_commas(F.col("population_stats.years_analyzed")).alias(
            "years_analyzed"
        ),
        "best_years.total_series",
        "combined_report.total_records",
        "combined_report.records_with_population",
        format_pairs("best_years.sample", "series_id", "year").alias("best_sample"),
        format_pairs("combined_report.sample", "year", "population").alias(
            "combined_sample"
        ),
    )


def join_with_commas(values: Column) -> Column:
    """Format an array as a comma-separated string without spaces."""
    return F.array_join(values.cast("array<string>"), ",")


def _preaggregate_observations(
    observations: DataFrame, options: ReportOptions
) -> DataFrame:
    """Reduce observations to what a bundle needs, aggregating before the first shuffle. ``part`` is the row type:

    - ``sum``: a series' best year and its ``total``, with the series' rank within its hash bucket in ``place``;
    - ``year``: a year of the reported series and period, with its row count in ``repeats``;
    - ``print``: one of the first (year, value) pairs of that series and period, with its row count in ``repeats``;
    - ``rest``: a marker that the feed has observations in periods excluded from the sums.
    """
    part, rank = F.col("part"), F.col("place")
    base_part = F.when(has_period_prefix(options.period_prefix), "sum").otherwise(
        "rest"
    )
    is_reported = is_series_period(options.series_id, options.period)
    parts = F.when(
        is_reported, F.array(base_part, F.lit("year"), F.lit("print"))
    ).otherwise(F.array(base_part))
    grouped = observations.select("*", F.explode_outer(parts).alias("part")).groupBy(
        "feed_id",
        "part",
        F.when(part == "sum", F.col("series_id")).alias("series_id"),
        F.when(part != "rest", F.col("year")).alias("year"),
        F.when(part == "print", F.col("value")).alias("value"),
    )
    sums = grouped.agg(
        sum_for_ranking(F.when(part == "sum", F.col("value"))).alias("total"),
        F.count("*").alias("repeats"),
    )
    partition_keys = [
        "feed_id",
        "part",
        "series_id",
        F.when(part == "year", F.col("year")),
    ]
    order_by = [
        F.desc_nulls_last("total"),
        F.when(part == "sum", F.col("year")).asc_nulls_last(),
        "year",
        "value",
    ]
    top_rows = top_n_per_key(
        sums, partition_keys, order_by, max(options.sample_size, 1)
    ).filter((part != "sum") | (rank == 1))
    bucket_window = Window.partitionBy(
        "feed_id", "part", F.pmod(F.hash("series_id"), F.lit(_SERIES_BUCKETS))
    )
    return top_rows.withColumn(
        "place", F.row_number().over(bucket_window.orderBy("series_id"))
    )


def _population_summary(records: Column, first_year: int, last_year: int) -> Column:
    def compute_stats(in_range: Column) -> Column:
        values = F.array_compact(in_range["population"])
        count = F.size(values)
        years = F.sort_array(F.array_distinct(in_range["year"]))

        def build_stats_struct(mean: Column) -> Column:
            std = F.when(
                count > 1,
                F.sqrt(
                    _array_sum(values, lambda value: (value - mean) ** 2) / (count - 1)
                ),
            )
            stats = {
                "value_count": count.cast("bigint"),
                "mean": mean,
                "std": std,
                "years_analyzed": years,
            }
            return F.struct(*(stat.alias(name) for name, stat in stats.items()))

        return bind_once(
            F.try_divide(_array_sum(values, lambda value: value), count),
            build_stats_struct,
        )

    return bind_once(
        F.filter(records, lambda record: record["year"].between(first_year, last_year)),
        compute_stats,
    )


def _combined_summary(
    year_counts: Column, sample_values: Column, records: Column, options: ReportOptions
) -> Column:
    """Compute the coverage counts and first rows that ``series_with_population`` would produce for one feed."""

    def lookup_populations(row: Column) -> Column:
        return F.filter(records, lambda record: record["year"] == row["year"])[
            "population"
        ]

    def build_sample_pairs(row: Column) -> Column:
        def repeat_pair(population: Column) -> Column:
            pair = F.struct(
                row["year"].alias("year"),
                population.alias("population"),
                row["value"].alias("value"),
            )
            return F.array_repeat(
                pair, F.least(row["repeats"], F.lit(options.sample_size)).cast("int")
            )

        smallest_populations = F.slice(
            F.sort_array(lookup_populations(row)), 1, options.sample_size
        )
        # Zip with a one-element array so an unmatched row gets one null population, as in a left join.
        return F.flatten(
            F.zip_with(
                smallest_populations,
                F.array(F.lit(0)),
                lambda population, _: repeat_pair(population),
            )
        )

    def to_report_row(pair: Column) -> Column:
        constants = {
            "series_id": F.lit(options.series_id),
            "period": F.lit(options.period),
        }
        field_names = ("series_id", "year", "period", "value", "population")
        return F.struct(
            *(constants.get(name, pair[name]).alias(name) for name in field_names)
        )

    total_records = _array_sum(
        year_counts,
        lambda year: year["repeats"]
        * F.greatest(F.size(lookup_populations(year)), F.lit(1)),
        "bigint",
    )
    records_with_population = _array_sum(
        year_counts,
        lambda year: year["repeats"]
        * F.size(F.array_compact(lookup_populations(year))),
        "bigint",
    )
    pairs = F.slice(
        F.sort_array(F.flatten(F.transform(sample_values, build_sample_pairs))),
        1,
        options.sample_size,
    )
    sample = F.transform(pairs, to_report_row)
    return F.struct(
        total_records.alias("total_records"),
        records_with_population.alias("records_with_population"),
        sample.alias("sample"),
    )


def _array_sum(
    items: Column, value_fn: Callable[[Column], Column], data_type: str = "double"
) -> Column:
    return F.aggregate(
        items, F.lit(0).cast(data_type), lambda acc, item: acc + value_fn(item)
    )
