"""Breadth-first traversal of each feed's subdirectories."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedwright.functions import markup, urls
from feedwright.scratch import new_scratch_path, stage
from feedwright.sources.origin import HTTP_OK


def directory_tree(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every reachable directory under a feed's ``index_url``, with its ``depth`` and file count if readable.

    Runs a breadth-first search over all feeds at once and stops when a level has no unvisited directories,
    so link cycles are safe. Pages are parsed once; each level is appended to one table of visited directories.
    """
    spark = feeds.sparkSession
    directories = stage(_parse_directory_pages(pages), "directories")
    links = directories.select("url", F.explode("subdirectories").alias("target"))
    visited_path = new_scratch_path(spark, "visited")
    frontier = feeds.select("feed_id", "index_url", F.col("index_url").alias("url"))
    for depth in count():
        level = frontier.withColumn("depth", F.lit(depth))
        observation = Observation()
        level.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        ).parquet(visited_path)
        visited = spark.read.schema(level.schema).parquet(visited_path)
        if observation.get["rows"] == 0:
            break
        outgoing_links = visited.filter(F.col("depth") == depth).join(links, "url")
        in_scope_links = outgoing_links.filter(
            F.col("target").startswith(F.col("index_url"))
        )
        discovered = in_scope_links.select(
            "feed_id", "index_url", F.col("target").alias("url")
        ).distinct()
        frontier = discovered.join(visited, ["feed_id", "url"], "left_anti")
    return visited.join(directories, "url", "left").select(
        "feed_id",
        "url",
        "depth",
        F.col("file_count").isNotNull().alias("readable"),
        "file_count",
    )


def _parse_directory_pages(pages: DataFrame) -> DataFrame:
    readable_pages = pages.filter(F.col("status") == HTTP_OK).withColumn(
        "hrefs", F.array_distinct(markup.hrefs("html"))
    )
    directory_links = F.filter("hrefs", markup.is_directory_link)
    return readable_pages.select(
        "url",
        F.size(F.filter("hrefs", markup.is_file_link))
        .cast("bigint")
        .alias("file_count"),
        F.transform(
            directory_links, lambda href: urls.resolve(F.col("url"), href)
        ).alias("subdirectories"),
    )
