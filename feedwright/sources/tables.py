"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedwright import schemas
from feedwright.session import configure

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "index_pages": schemas.INDEX_PAGES,
    "origin_files": schemas.ORIGIN_FILES,
    "manifest_docs": schemas.MANIFEST_DOCS,
    "object_versions": schemas.OBJECT_VERSIONS,
    "api_responses": schemas.API_RESPONSES,
    "snapshot_docs": schemas.SNAPSHOT_DOCS,
    "queue_messages": schemas.QUEUE_MESSAGES,
    "series_rows": schemas.SERIES_ROWS,
    "series_updates": schemas.SERIES_UPDATES,
    "series_catalog": schemas.SERIES_CATALOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table. ``<name>.parquet`` may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of a table using its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )
