"""Detect duplicate content across URLs and group the feeds that share it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import urls
from feedwright.operators.graphs import connected_components
from feedwright.operators.joins import join_summary
from feedwright.scratch import stage
from feedwright.sources.data_files import filter_data_files
from feedwright.sources.origin import delivered


def find_duplicate_content(files: DataFrame) -> DataFrame:
    """Return one row per content hash served by multiple URLs, with the bytes that deduplication would save."""
    grouped = delivered(files).groupBy("file_hash")
    hash_stats = grouped.agg(
        F.count("*").alias("copies"),
        F.min("url").alias("first_url"),
        F.min_by("size_bytes", "url").alias("size_bytes"),
    )
    return hash_stats.filter(F.col("copies") > 1).withColumn(
        "spare_bytes", F.col("size_bytes") * (F.col("copies") - 1)
    )


def group_feeds_by_shared_files(
    feeds: DataFrame, files: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Group feeds connected by shared data files, returning each feed with its group's minimum feed id and size.

    Files smaller than ``min_bytes``, such as header-only files, are ignored. Feeds that share a content hash
    are linked to their minimum feed id rather than pairwise, so a widely duplicated file adds one edge per copy.
    """
    eligible_files = filter_data_files(files).filter(
        F.octet_length("content") >= min_bytes
    )
    digests = eligible_files.select(
        urls.directory("url").alias("index_url"), F.sha2("content", 256).alias("digest")
    )
    feed_digests = stage(
        digests.join(feeds, "index_url").select(
            "digest", F.col("feed_id").alias("node")
        ),
        "holders",
    )
    edges = join_summary(
        feed_digests,
        feed_digests.groupBy("digest").agg(F.min("node").alias("other")),
        "digest",
    )
    components = connected_components(edges).withColumnRenamed("node", "feed_id")
    group_counts = components.groupBy(F.col("component").alias("group_feed_id")).agg(
        F.count("*").alias("others")
    )
    members = feeds.join(components, "feed_id", "left").withColumn(
        "group_feed_id", F.coalesce("component", "feed_id")
    )
    return join_summary(members, group_counts, "group_feed_id", "left").select(
        "feed_id", "group_feed_id", (F.zeroifnull("others") + 1).alias("group_size")
    )
