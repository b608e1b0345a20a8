"""Reconcile new releases with stored observations. Precedence follows publication time, never arrival order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import cells, periods, times, urls
from feedwright.layout import CURRENT_FILE_SUFFIX
from feedwright.operators.joins import crowded_keys
from feedwright.operators.observations import OBSERVATION_KEY, has_whole_key
from feedwright.operators.ordering import first_row_per_key
from feedwright.operators.partitions import (
    stage_with_shuffle_partitions,
    estimate_tasks_for_tables,
)
from feedwright.operators.reports import (
    best_year_agg,
    has_period_prefix,
    sum_for_ranking,
)
from feedwright.operators.timelines import Timeline
from feedwright.scratch import stage
from feedwright.sources.data_files import parse_observations, filter_data_files

# A stored value has a null valid_from, so it sorts before every release.
_VALUE_TIMELINE = Timeline(OBSERVATION_KEY, "valid_from", "value")

# A task that builds full histories holds its rows in two hash tables and a sort, so it gets a third of the usual rows.
_HISTORY_COPIES = 3


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the last row by ``row_id`` for each complete key, even if its value is null."""
    return first_row_per_key(
        observations.filter(has_whole_key()), OBSERVATION_KEY, [F.desc("row_id")]
    )


def get_latest_releases(updates: DataFrame) -> DataFrame:
    """Return the most recently published row for each complete key, even if its value is null."""
    return first_row_per_key(
        updates.filter(has_whole_key()),
        OBSERVATION_KEY,
        [F.desc("published_at"), F.desc("update_id")],
    )


def classify_upserts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that supersede ``current``, classified as ``inserted``, ``updated`` or ``unchanged``.

    Each update is compared with the key's ``stored`` row, so its label does not depend on how merges were batched.
    """
    precedence = F.struct("published_at", "update_id")
    existing = current.select(*OBSERVATION_KEY, "stored", precedence.alias("held"))
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("value").eqNullSafe(F.col("stored.value")), "unchanged")
        .otherwise("updated")
    )
    joined = get_latest_releases(updates).join(existing, list(OBSERVATION_KEY), "left")
    return joined.filter(
        F.col("held").isNull() | (precedence > F.col("held"))
    ).withColumn("change", change_type)


def build_revision_history(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's values, with ``version``, ``valid_from`` and ``valid_to``.

    A non-skewed series is shuffled once and processed in a single task. A skewed series is aggregated first and
    then ordered in blocks, which takes several shuffles but distributes even one key's releases across many tasks.
    """
    tables = observations, updates
    skewed_keys = crowded_keys("series_id", *tables)
    num_tasks = _HISTORY_COPIES * estimate_tasks_for_tables(*tables)
    non_skewed = (df.join(skewed_keys, "series_id", "left_anti") for df in tables)
    skewed = (df.join(skewed_keys, "series_id", "left_semi") for df in tables)
    return _build_history_by_series(*non_skewed, num_tasks).unionByName(
        _build_history_in_blocks(*skewed)
    )


def _build_history_by_series(
    observations: DataFrame, updates: DataFrame, num_tasks: int
) -> DataFrame:
    """Build the history for series that each fit in one task. The aggregation and windows share one shuffle."""
    key_cols = list(OBSERVATION_KEY)
    stored = observations.withColumnRenamed("row_id", "id").withColumn(
        "is_new", F.lit(False)
    )
    releases = updates.withColumnsRenamed(
        {"update_id": "id", "published_at": "valid_from"}
    )
    combined = stored.unionByName(
        releases.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    partitioned = combined.select(
        "id", *key_cols, "value", "is_new", "valid_from"
    ).repartition(num_tasks, "series_id")
    states = _last_value_per_key(partitioned, "id", "is_new", "valid_from")

    window = Window.partitionBy(*_VALUE_TIMELINE.keys).orderBy(
        _VALUE_TIMELINE.time, _VALUE_TIMELINE.tie
    )
    changes = _drop_unchanged_values(
        states.withColumn("before", F.lag(F.struct("value")).over(window))
    )
    version = F.row_number().over(window)
    valid_to = F.lead("valid_from").over(window)
    return changes.select(
        *key_cols,
        version.alias("version"),
        "value",
        "valid_from",
        valid_to.alias("valid_to"),
    )


def _build_history_in_blocks(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the history for keys with any number of releases. Keys with no releases skip the ordering steps."""
    key_cols = list(OBSERVATION_KEY)
    null_timestamp = F.lit(None).cast("timestamp")
    releases = updates.withColumnRenamed("published_at", "valid_from")
    grouped = releases.filter(has_whole_key()).groupBy(*key_cols, "valid_from")
    release_values = grouped.agg(F.max_by("value", "update_id").alias("value"))
    updated_keys = release_values.select(
        *key_cols, F.lit(True).alias("touched")
    ).distinct()
    stored = (
        _last_value_per_key(observations, "row_id")
        .join(updated_keys, key_cols, "left")
        .withColumn("valid_from", null_timestamp)
    )

    states = stored.filter(F.col("touched")).drop("touched").unionByName(release_values)
    changes = _drop_unchanged_values(
        _VALUE_TIMELINE.with_previous(
            _VALUE_TIMELINE.cut(states), "before", F.struct("value")
        )
    )
    versioned = _VALUE_TIMELINE.with_running_count(changes, "version", F.lit(True))
    revised = _VALUE_TIMELINE.with_next(versioned, "valid_to", F.col("valid_from"))

    unrevised = stored.filter(F.col("touched").isNull()).withColumns(
        {"version": F.lit(1), "valid_to": null_timestamp}
    )
    columns = [
        *key_cols,
        F.col("version").cast("int"),
        "value",
        "valid_from",
        "valid_to",
    ]
    return revised.select(columns).unionByName(unrevised.select(columns))


def _drop_unchanged_values(states: DataFrame) -> DataFrame:
    """Drop rows whose value equals the previous value, given in the ``before`` struct."""
    is_unchanged = F.col("before").isNotNull() & F.col("value").eqNullSafe(
        F.col("before.value")
    )
    return states.filter(~is_unchanged).drop("before")


def get_values_as_of(
    observations: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each key's value at time ``as_of``, with the publication time of its source release, if any."""
    latest_releases = get_latest_releases(
        updates.filter(F.col("published_at") <= times.timestamp_literal(as_of))
    )
    stored = _last_value_per_key(observations, "row_id").withColumnRenamed(
        "value", "stored_value"
    )
    value = F.when(F.col("published_at").isNull(), F.col("stored_value")).otherwise(
        F.col("value")
    )
    joined = stored.join(latest_releases, list(OBSERVATION_KEY), "full")
    return joined.select(*OBSERVATION_KEY, value.alias("value"), "published_at")


def compute_revision_stats(updates: DataFrame) -> DataFrame:
    """Compute per-series revision statistics between each observation's first and latest non-null release.

    A ``mean_revision`` far from 0, relative to ``mean_absolute_revision``, shows that early figures are biased.
    """
    non_null_release = F.when(
        F.col("value").isNotNull(), F.struct("published_at", "update_id", "value")
    )
    grouped = updates.filter(has_whole_key()).groupBy(*OBSERVATION_KEY)
    first_and_latest = grouped.agg(
        F.min(non_null_release).alias("first"), F.max(non_null_release).alias("latest")
    )
    republished = first_and_latest.filter(
        F.col("first.published_at") < F.col("latest.published_at")
    )
    revision = cells.exact(F.col("latest.value")) - cells.exact(F.col("first.value"))
    return republished.groupBy("series_id").agg(
        F.count("*").alias("reprinted"),
        F.count_if(revision != 0).alias("revised"),
        (F.sum(revision).cast("double") / F.count("*")).alias("mean_revision"),
        (F.sum(F.abs(revision)).cast("double") / F.count("*")).alias(
            "mean_absolute_revision"
        ),
    )


def compare_best_years(
    observations: DataFrame, updates: DataFrame, period_prefix: str = "Q"
) -> DataFrame:
    """Return each series' best year and its total, before and after applying the releases.

    Nearly every key is unique, so aggregating by key would save little. Instead, each year's periods are combined
    into one row before the shuffle, which also reduces skew from large series.
    """
    row_filter = has_period_prefix(period_prefix) & has_whole_key()
    num_tasks = estimate_tasks_for_tables(observations, updates)
    stored = observations.filter(row_filter).select(
        *OBSERVATION_KEY, "value", "row_id", F.lit(False).alias("is_new")
    )
    releases = get_latest_releases(updates.filter(row_filter)).select(
        *OBSERVATION_KEY, "value", F.lit(True).alias("is_new")
    )
    subtotals = _compute_year_subtotals(
        stored.unionByName(releases, allowMissingColumns=True), period_prefix
    )
    by_year = subtotals.repartition(num_tasks, "series_id").groupBy("series_id", "year")
    yearly_totals = by_year.agg(
        F.bool_or("was_stored").alias("was_stored"),
        F.sum("old").alias("old_total"),
        F.sum("new").alias("new_total"),
    )
    best_years = yearly_totals.groupBy("series_id").agg(
        best_year_agg(F.col("old_total"), F.col("was_stored")).alias("old"),
        best_year_agg(F.col("new_total"), F.lit(True)).alias("new"),
    )
    return stage_with_shuffle_partitions(best_years, "best-years", num_tasks).select(
        "series_id",
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("year", "value")
        ),
        (~F.col("old.year").eqNullSafe(F.col("new.year"))).alias("year_changed"),
    )


def _compute_year_subtotals(df: DataFrame, period_prefix: str) -> DataFrame:
    """Compute yearly ``old`` and ``new`` subtotals from stored rows and at most one ``is_new`` release per key.

    A year's standard periods are aggregated into one row. Each nonstandard period code gets its own row.
    """
    period, is_new = F.col("period"), F.col("is_new")
    period_codes = [
        code for code in periods.STANDARD_CODES if code.startswith(period_prefix)
    ]
    is_nonstandard = ~period.isin(period_codes)
    period_conditions = [*(period == code for code in period_codes), is_nonstandard]

    def get_old_value(in_period: Column) -> Column:
        return F.max_by("value", F.when(in_period, F.col("row_id")))

    def get_new_value(in_period: Column) -> Column:
        return F.when(
            F.bool_or(in_period & is_new),
            F.max(F.when(in_period & is_new, F.col("value"))),
        ).otherwise(get_old_value(in_period))

    group_cols = ["series_id", "year", "odd_period"]
    grouped = df.withColumn("odd_period", F.when(is_nonstandard, period)).groupBy(
        *group_cols
    )
    period_arrays = grouped.agg(
        F.bool_or(~is_new).alias("was_stored"),
        F.array(*map(get_old_value, period_conditions)).alias("old"),
        F.array(*map(get_new_value, period_conditions)).alias("new"),
    )
    exploded = period_arrays.select(
        *group_cols, "was_stored", F.inline(F.arrays_zip("old", "new"))
    )
    return exploded.groupBy(*group_cols).agg(
        F.bool_or("was_stored").alias("was_stored"),
        *(sum_for_ranking(F.col(side)).alias(side) for side in ("old", "new")),
    )


def parse_fresh_observations(feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Parse observations from the first current file, by name, in each feed's directory.

    There is no fallback if that file failed to download or is rejected.
    """
    is_current = F.col("url").endswith(CURRENT_FILE_SUFFIX)
    first_files = (
        files.filter(is_current)
        .groupBy(urls.directory("url").alias("index_url"))
        .agg(F.min("url").alias("url"))
    )
    feed_files = feeds.join(first_files, "index_url").select("feed_id", "url")
    return parse_observations(
        filter_data_files(files).filter(is_current).join(feed_files, "url"), "feed_id"
    )


def diff_observations(fresh: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``revised`` in each feed's fresh data, from its first year onward."""
    new = stage(_last_value_per_key(fresh, "line_no", "feed_id"), "fresh-values")
    # Staging gives Spark the table's size, so it can broadcast it if small, or otherwise split a skewed feed.
    first_years = stage(
        new.groupBy("feed_id").agg(F.min("year").alias("first_year")), "first-years"
    )
    recent = observations.join(first_years, "feed_id").filter(
        F.col("year") >= F.col("first_year")
    )
    old = _last_value_per_key(recent, "row_id", "feed_id")

    key_cols = ["feed_id", *OBSERVATION_KEY]
    joined = old.select(*key_cols, _wrap_value_in_struct("old")).join(
        new.select(*key_cols, _wrap_value_in_struct("new")), key_cols, "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "revised")
    )
    differences = joined.select(
        *key_cols,
        change_type.alias("change"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )
    return differences.filter(F.col("change").isNotNull())


def _last_value_per_key(df: DataFrame, order_col: str, *group_cols: str) -> DataFrame:
    return (
        df.filter(has_whole_key())
        .groupBy(*group_cols, *OBSERVATION_KEY)
        .agg(F.max_by("value", order_col).alias("value"))
    )


def _wrap_value_in_struct(name: str) -> Column:
    """Wrap ``value`` in a struct to distinguish a null value from a missing row after an outer join."""
    return F.struct("value").alias(name)
