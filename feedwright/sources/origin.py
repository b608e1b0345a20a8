"""Upstream sources of index pages, files and API responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.sources.tables import read_table

HTTP_OK = 200


class Origin(Protocol):
    """Interface for fetching data from feed publishers.

    Each method returns a DataFrame of responses that is stable across re-evaluation. It may include
    unrequested rows and omit requests that got no response, so callers join it to their requests.
    """

    def pages(self, requests: DataFrame) -> DataFrame:
        """Return ``url, status, html`` for requests with a ``url``."""

    def files(self, requests: DataFrame) -> DataFrame:
        """Return ``url, status, content`` for requests with a ``url`` and the ``referer`` that links to it."""

    def responses(self, feeds: DataFrame) -> DataFrame:
        """Return ``response_id, feed_id, fetched_at, status, body`` for the API calls of ``feeds``."""


@dataclass(frozen=True)
class RecordedOrigin:
    """An origin that replays recorded responses from tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def pages(self, requests: DataFrame) -> DataFrame:
        return read_table(self.spark, self.data_dir, "index_pages")

    def files(self, requests: DataFrame) -> DataFrame:
        return read_table(self.spark, self.data_dir, "origin_files")

    def responses(self, feeds: DataFrame) -> DataFrame:
        return read_table(self.spark, self.data_dir, "api_responses")


def delivered(files: DataFrame) -> DataFrame:
    """Return successful downloads, including empty bodies, as ``url, content, size_bytes, file_hash``.

    The hash is computed at scan time, so plans that need only the size and hash avoid shuffling file contents.
    """
    return files.filter(
        (F.col("status") == HTTP_OK) & F.col("content").isNotNull()
    ).select(
        "url",
        "content",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("file_hash"),
    )
