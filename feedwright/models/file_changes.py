"""Estimate the probability that each mirrored file changes within a given horizon."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.operators.joins import join_summary
from feedwright.operators.versions import (
    OBJECT_KEY_COLUMNS,
    VERSION_TIMELINE,
    is_mirrored_file,
    is_upload,
)
from feedwright.scratch import stage_with_metrics

# Pseudo-count of average files added to each file kind, to stabilise the estimates for rare kinds.
_PRIOR_FILES = 10
# Lower bound on the variance of change rates within a kind, relative to their squared mean.
_MIN_VARIATION = 0.1


def change_probabilities(
    versions: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return each file live at ``cutoff``, with its ``etag`` and the ``probability`` it changes within ``horizon``.

    Each file's content is modelled as changing at a constant rate. Rates within a file kind (``data.0``,
    ``series``, ``txt``) follow a gamma prior fitted by the method of moments. The prior therefore dominates
    for new files, and the file's own history for older ones. Only versions before ``cutoff`` are read.
    """
    changes, days = F.col("changes"), F.col("days")
    moments = {
        "changes": changes,
        "days": days,
        "change_pairs": changes * (changes - 1),
        "days_squared": days * days,
    }
    file_stats, global_means = stage_with_metrics(
        _file_change_stats(versions, cutoff),
        "file-records",
        **{name: F.avg(expr) for name, expr in moments.items()}
    )
    totals = {
        name: F.sum(expr) + _PRIOR_FILES * (global_means[name] or 0.0)
        for name, expr in moments.items()
    }
    mean = totals["changes"] / totals["days"]
    variance = F.greatest(
        totals["change_pairs"] / totals["days_squared"] - mean * mean,
        _MIN_VARIATION * mean * mean,
    )
    priors = file_stats.groupBy("kind").agg(
        mean.alias("usual_rate"),
        F.zeroifnull(F.try_divide(mean, variance)).alias("prior_days"),
    )

    posterior_rate = days + F.col("prior_days")
    posterior_shape = changes + F.col("usual_rate") * F.col("prior_days")
    probability = 1 - F.pow(
        posterior_rate / (posterior_rate + horizon / times.DAY), posterior_shape
    )
    return join_summary(file_stats, priors, "kind").select(
        *OBJECT_KEY_COLUMNS, "etag", probability.alias("probability")
    )


def backtest(versions: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Return the probabilities as of ``cutoff``, with whether each file actually ``changed`` within ``horizon``."""
    start = times.timestamp_literal(cutoff)
    in_horizon = (F.col("written_at") >= start) & (
        F.col("written_at") < times.shift(start, horizon)
    )
    grouped = versions.filter(is_mirrored_file() & is_upload() & in_horizon).groupBy(
        *OBJECT_KEY_COLUMNS
    )
    # Some later etag differs from the current one if and only if the minimum or the maximum does.
    etag_bounds = grouped.agg(
        F.min("etag").alias("lowest"), F.max("etag").alias("highest")
    )
    changed = F.coalesce(
        (F.col("etag") != F.col("lowest")) | (F.col("etag") != F.col("highest")),
        F.lit(False),
    )
    joined = change_probabilities(versions, cutoff, horizon).join(
        etag_bounds, list(OBJECT_KEY_COLUMNS), "left"
    )
    return joined.select(*OBJECT_KEY_COLUMNS, changed.alias("changed"), "probability")


def _file_change_stats(versions: DataFrame, cutoff: datetime) -> DataFrame:
    history = versions.filter(
        is_mirrored_file() & (F.col("written_at") < times.timestamp_literal(cutoff))
    )
    age_micros = F.unix_micros(times.timestamp_literal(cutoff)) - F.unix_micros(
        F.min("written_at")
    )
    grouped = VERSION_TIMELINE.with_previous(
        VERSION_TIMELINE.cut(history), "previous_etag", F.col("etag")
    ).groupBy(*OBJECT_KEY_COLUMNS)
    file_stats = grouped.agg(
        F.count_if(is_upload() & (F.col("etag") != F.col("previous_etag")))
        .cast("double")
        .alias("changes"),
        (age_micros / times.to_micros(times.DAY)).alias("days"),
        F.max(F.struct("written_at", "version_id", "is_delete_marker", "etag")).alias(
            "last"
        ),
    )
    file_name = F.lower(F.substring_index("object_key", "/", -1))
    kind = F.regexp_extract(file_name, r".\.([a-z]+(?:\.[0-9]+)?)", 1)
    return file_stats.filter(~F.col("last.is_delete_marker")).select(
        *OBJECT_KEY_COLUMNS, "last.etag", kind.alias("kind"), "changes", "days"
    )
