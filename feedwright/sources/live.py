"""Download from publisher hosts in parallel, with a per-host concurrency limit."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.functions import urls
from feedwright.scratch import stage
from feedwright.session import get_shuffle_partitions
from feedwright.sources.api import call_url
from feedwright.sources.downloader import DOWNLOADS, Downloader, page_text
from feedwright.sources.listings import build_feed_listings, explode_file_links


@dataclass(frozen=True)
class LiveOrigin:
    """An origin that runs HTTP downloads on the executors.

    Each host's URLs are hashed into ``connections_per_host`` buckets, and each bucket is processed by one task.
    This caps concurrent requests per host, provided speculative execution is disabled.
    """

    downloader: Downloader
    connections_per_host: int = 4

    def fetch(self, requests_df: DataFrame, kind: str = "file") -> DataFrame:
        """Download each distinct ``url`` into a ``DOWNLOADS`` row, once per ``caller`` if that column is present.

        Failures are returned as rows. The result is staged, so reusing it does not repeat the downloads.
        """
        default_columns = {
            name: F.lit("")
            for name in ("caller", "referer")
            if name not in requests_df.columns
        }
        grouped = requests_df.withColumns(default_columns).groupBy(
            F.lit(kind).alias("kind"), "url", "caller"
        )
        bucket = F.pmod(F.xxhash64("url", "caller"), F.lit(self.connections_per_host))
        # Set the partition count explicitly so that AQE does not coalesce these small partitions.
        num_partitions = get_shuffle_partitions(requests_df.sparkSession)
        repartitioned_df = grouped.agg(F.min("referer").alias("referer")).repartition(
            num_partitions, urls.host("url"), bucket
        )
        return stage(
            repartitioned_df.mapInArrow(
                self.downloader.download_batches, from_arrow_schema(DOWNLOADS)
            ),
            "downloads",
        )

    def download_feeds(self, feeds_df: DataFrame) -> DataFrame:
        """Fetch each feed's index page, listed files and API response, returning one row for each."""
        indexes_df = feeds_df.select(
            "feed_id",
            F.col("index_url").alias("url"),
            F.col("index_url").alias("referer"),
        )
        pages_df = self.fetch(indexes_df, "index")
        listed_files_df = explode_file_links(
            build_feed_listings(feeds_df, _decode_pages(pages_df))
        )
        links_df = stage(
            listed_files_df.select(
                "feed_id", "url", F.col("index_url").alias("referer")
            ).distinct(),
            "links",
        )
        responses_df = indexes_df.join(
            _add_download_metadata(pages_df), "url"
        ).unionByName(
            links_df.join(_add_download_metadata(self.fetch(links_df)), "url")
        )
        responses_df = responses_df.unionByName(
            _add_download_metadata(self._call(feeds_df)), allowMissingColumns=True
        )
        result_columns = [
            "fetched",
            "attempts",
            "status",
            "size_bytes",
            "file_hash",
            "content",
            "error",
        ]
        return responses_df.select("feed_id", "kind", "url", *result_columns)

    def pages(self, requests_df: DataFrame) -> DataFrame:
        return _decode_pages(
            self.fetch(requests_df.withColumn("referer", F.col("url")), "index")
        )

    def files(self, requests_df: DataFrame) -> DataFrame:
        return self.fetch(requests_df).select("url", "status", "content")

    def responses(self, feeds_df: DataFrame) -> DataFrame:
        body = F.make_valid_utf8(F.col("content").cast("string")).alias("body")
        response_id = F.xxhash64("feed_id", "fetched_at").alias("response_id")
        return self._call(feeds_df).select(
            response_id, "feed_id", "fetched_at", "status", body
        )

    def _call(self, feeds_df: DataFrame) -> DataFrame:
        requests_df = feeds_df.select(
            F.col("feed_id").cast("string").alias("caller"), call_url().alias("url")
        )
        return self.fetch(requests_df, "api").withColumn(
            "feed_id", F.col("caller").cast("bigint")
        )


def _decode_pages(pages_df: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def decode_bodies(bodies: pa.Array, content_types: pa.Array) -> pa.Array:
        return pa.array(
            map(page_text, bodies.to_pylist(), content_types.to_pylist()), pa.string()
        )

    return pages_df.select(
        "url", "status", decode_bodies("content", "content_type").alias("html")
    )


def _add_download_metadata(downloads_df: DataFrame) -> DataFrame:
    body = F.when(F.col("error").isNull(), F.col("content"))
    size_bytes = F.octet_length(body).cast("bigint")
    return downloads_df.withColumns(
        {
            "fetched": F.col("error").isNull(),
            "size_bytes": size_bytes,
            "file_hash": F.md5(body),
        }
    )
