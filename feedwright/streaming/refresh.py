"""Compute reports for a set of feeds in one scan, bisecting on failure to isolate the failing feeds."""

from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import json_values
from feedwright.operators.reports import ReportOptions, build_bundles
from feedwright.scratch import stage, stage_with_metrics
from feedwright.sources.snapshots import parse_snapshots
from feedwright.streaming.report_inputs import FeedData, ReportInputs

REFRESH_FAILED = "refresh_failed"

_BUCKET_EXPR = f"pmod(xxhash64(feed_id), {2**15})"
_NO_BUCKET = "-1"
_MAX_ERROR_CHARS = 2000


@dataclass(frozen=True)
class FeedSet:
    """The feeds referenced by ``rows``, with a bounded-size summary of their ID range and hash buckets."""

    rows: DataFrame
    first: int | None
    last: int | None
    buckets: str

    @staticmethod
    def summary(condition: Column) -> dict[str, Column]:
        """Return aggregate expressions for the feed ID range and hash buckets of rows matching ``condition``."""
        feed_id = F.when(condition, F.col("feed_id"))
        bucket = F.when(condition, F.expr(_BUCKET_EXPR).cast("string"))
        return {
            "first": F.min(feed_id),
            "last": F.max(feed_id),
            "buckets": F.concat_ws(",", F.collect_set(bucket)),
        }

    def covers(self) -> Column:
        """Return a scan predicate for these feeds. It allows a few false positives, but is exact for a single feed."""
        return F.expr(
            f"feed_id BETWEEN {self.first} AND {self.last} AND {_BUCKET_EXPR} IN ({self.buckets})"
        )

    def halves(self) -> list["FeedSet"]:
        """Split the set in two at the midpoint of its ID range. Requires at least two feeds."""
        grouped = self.rows.groupBy(
            (is_low := F.col("feed_id") <= (self.first + self.last) // 2).alias(
                "is_low"
            )
        )
        summaries = grouped.agg(*self.summary(F.lit(True)).values()).collect()
        return [
            FeedSet(self.rows.filter(is_low == side), *summary)
            for side, *summary in summaries
        ]


def compute_refresh_outcomes(
    feeds: DataFrame, data: FeedData, options: ReportOptions | None
) -> DataFrame:
    """Return each feed's failure ``reason`` (null on success), plus its report bundle if ``options`` is given."""
    if options is None:
        series_flags = data.observations.select(
            "feed_id", F.lit(True).alias("has_series")
        ).distinct()
        documents = data.documents.select(
            "feed_id", (~json_values.is_valid("doc")).alias("broken")
        )
        outcomes = (
            feeds.select("feed_id")
            .distinct()
            .join(series_flags, "feed_id", "left")
            .join(documents, "feed_id", "left")
        )
    else:
        outcomes = build_bundles(
            feeds, data.observations, parse_snapshots(data.documents), options
        )
    reason = (
        F.when(~F.col("has_series").eqNullSafe(True), "no_series")
        .when(F.col("broken").isNull(), "no_snapshot")
        .when(F.col("broken"), "bad_snapshot")
    )
    return outcomes.withColumn("reason", reason).drop("has_series", "broken")


def refresh(
    feeds: FeedSet,
    inputs: ReportInputs,
    options: ReportOptions | None,
    max_faulty_feeds: int,
) -> tuple[DataFrame, int]:
    """Return the staged result of ``compute_refresh_outcomes`` and the number of feeds that have a report.

    If the job fails, the set is repeatedly bisected and retried. A feed that fails in isolation gets the reason
    ``refresh_failed`` and the ``error``. The error is re-raised instead if it looks like a storage or cluster
    failure: the same scans fail even with every feed filtered out, or more than ``max_faulty_feeds`` feeds fail.
    """

    def build_plan(subset: FeedSet) -> DataFrame:
        return compute_refresh_outcomes(
            subset.rows, inputs.load(subset.covers()), options
        )

    pending = [feeds] if feeds.buckets else []
    outcomes = []
    failures = []
    report_count = 0
    while pending:
        plan = build_plan(subset := pending.pop())
        try:
            staged, metrics = stage_with_metrics(
                plan, "refresh", reported=F.count_if(F.col("reason").isNull())
            )
        except (PySparkException, Py4JJavaError) as error:
            if subset is feeds:
                stage(build_plan(replace(feeds, buckets=_NO_BUCKET)), "refresh")
            if subset.first < subset.last:
                pending += subset.halves()
            elif len(failures) < max_faulty_feeds:
                failures.append(
                    (subset.first, REFRESH_FAILED, str(error)[:_MAX_ERROR_CHARS])
                )
            else:
                raise
        else:
            outcomes.append(staged)
            report_count += metrics["reported"]
    schema = "feed_id bigint, reason string, error string"
    # The limit gives the optimizer a row count bound and lets it prune this relation when it is empty.
    failures_df = feeds.rows.sparkSession.createDataFrame(failures, schema).limit(
        len(failures)
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            outcomes,
            failures_df,
        ),
        report_count,
    )
