"""Merge each feed's data files into one observations table, labelled from the code lists in the same directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.concurrency import run_concurrently
from feedwright.functions import cells, urls
from feedwright.layout import (
    CURRENT_FILE_SUFFIX,
    DATA_FILE_MARKER,
    FOOTNOTE_LIST_SUFFIX,
    SERIES_LIST_SUFFIX,
)
from feedwright.operators.joins import join_summary, stage_for_join
from feedwright.operators.observations import OBSERVATION_KEY, has_whole_key
from feedwright.operators.ordering import first_row_per_key
from feedwright.scratch import stage
from feedwright.sinks.store import Store
from feedwright.sources.data_files import parse_code_list, parse_observations, rejection
from feedwright.sources.origin import delivered


def build_labelled_values(
    feeds: DataFrame, origin_files: DataFrame, store: Store
) -> DataFrame:
    """Rebuild and return the labelled observations of the given feeds from the files in their directories.

    Deduplication prefers a current file, then the first file by URL, then the last line. Rejected files and lines
    with an incomplete key are quarantined. Unreadable code lists are ignored.
    """
    directories, _ = stage_for_join(feeds.select("feed_id", "index_url"), "directories")
    files = (
        delivered(origin_files)
        .withColumn("index_url", urls.directory("url"))
        .join(directories, "index_url")
    )
    data_files = files.filter(F.col("url").contains(DATA_FILE_MARKER))
    lines = stage(parse_observations(data_files, "feed_id", "url"), "lines")
    precedence = [
        F.col("url").endswith(CURRENT_FILE_SUFFIX).desc(),
        F.asc("url"),
        F.desc("line_no"),
    ]
    deduplicated = first_row_per_key(
        lines.filter(has_whole_key()), ["feed_id", *OBSERVATION_KEY], precedence
    )

    series = _parse_code_lists(
        files, SERIES_LIST_SUFFIX, ["series_id", "seasonal", "unit"]
    )
    footnotes = _resolve_footnotes(
        lines, _parse_code_lists(files, FOOTNOTE_LIST_SUFFIX, ["code", "text"])
    )
    labelled = join_summary(
        deduplicated.withColumnRenamed("url", "source_url"),
        series,
        ["feed_id", "series_id"],
        "left",
    )
    labelled = join_summary(labelled, footnotes, ["feed_id", "footnote_codes"], "left")
    rejected = (
        data_files.withColumn("reason", rejection())
        .dropna(subset="reason")
        .dropDuplicates(["url"])
    )
    stored, *_ = run_concurrently(
        store.spark,
        lambda: store.labelled_values.write(labelled, clearing=feeds),
        lambda: store.keyless_lines.write(
            lines.filter(~has_whole_key()), clearing=feeds
        ),
        lambda: store.rejected_files.write(rejected, clearing=data_files),
    )
    return stored


def _parse_code_lists(
    files: DataFrame, suffix: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the code lists matching ``suffix`` and deduplicate them by feed and first column."""
    lines = parse_code_list(
        files.filter(F.col("url").endswith(suffix)), columns, "feed_id", "url"
    ).dropna(subset=columns[0])
    return first_row_per_key(
        lines, ["feed_id", columns[0]], [F.asc("url"), F.desc("line_no")]
    ).select("feed_id", *columns)


def _resolve_footnotes(lines: DataFrame, footnote_lookup: DataFrame) -> DataFrame:
    """Look up ``footnotes`` for each feed's distinct ``footnote_codes``, falling back to the code if it has no text."""
    key = ["feed_id", "footnote_codes"]
    explode_expr = F.posexplode(F.split("footnote_codes", ",")).alias("place", "code")
    exploded = lines.select(key).distinct().select(*key, explode_expr)
    codes = exploded.withColumn("code", cells.to_text("code")).dropna(subset="code")
    sorted_footnotes = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("text", "code").alias("text")))
    )
    grouped = join_summary(codes, footnote_lookup, ["feed_id", "code"], "left").groupBy(
        key
    )
    return grouped.agg(F.array_join(sorted_footnotes["text"], "; ").alias("footnotes"))
