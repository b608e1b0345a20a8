"""Parse HTML directory listings into DataFrames of links and files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import markup, urls
from feedwright.sources.origin import HTTP_OK


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per anchor tag in each page: ``page_url, position, href, is_file``."""
    anchors_df = pages_df.select(
        "url", F.posexplode(markup.hrefs("html")).alias("index", "href")
    )
    return anchors_df.select(
        F.col("url").alias("page_url"),
        (F.col("index") + 1).alias("position"),
        "href",
        markup.is_file_link("href").alias("is_file"),
    )


def build_feed_listings(feeds_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return ``feed_id, index_url, file_links`` per feed. ``file_links`` is null if the index page is unreadable."""
    page_links_df = pages_df.filter(F.col("status") == HTTP_OK).select(
        F.col("url").alias("index_url"),
        F.filter(markup.hrefs("html"), markup.is_file_link).alias("file_links"),
    )
    return feeds_df.select("feed_id", "index_url").join(
        page_links_df, "index_url", "left"
    )


def explode_file_links(
    listings_df: DataFrame, keep_empty_feeds: bool = False
) -> DataFrame:
    """Return one row per feed and distinct file link, with its absolute ``url``, ``object_key`` and ``short_key``.

    ``position`` is the link's last occurrence. With ``keep_empty_feeds``, a feed with no file links
    produces one row with a null ``href``, where ``readable`` distinguishes an empty page from a missing one.
    """
    explode_fn = F.posexplode_outer if keep_empty_feeds else F.posexplode
    feed_columns = ["feed_id", "index_url", "readable"]
    flagged_df = listings_df.withColumn("readable", F.col("file_links").isNotNull())
    links_df = flagged_df.select(
        *feed_columns, explode_fn("file_links").alias("position", "href")
    )
    deduplicated_df = links_df.groupBy(*feed_columns, "href").agg(
        F.max("position").alias("position")
    )
    return deduplicated_df.withColumns(
        {
            "url": urls.resolve("index_url", "href"),
            "object_key": urls.object_key("href"),
            "short_key": urls.short_key("href", "index_url"),
        }
    )
