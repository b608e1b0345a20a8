"""Read delimited and JSON files from a file system."""

import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedwright.functions import cells
from feedwright.operators.cleaning import (
    empty_to_null,
    infer_types,
    trim_headers,
    trim_strings,
)
from feedwright.session import configure
from feedwright.sinks.paths import qualify_path
from feedwright.sinks.plain_files import read_object_files
from feedwright.sources.folders import list_files_recursive, is_listable_directory

CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Characters that Spark percent-encodes in file paths.
_URI_UNSAFE_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def scan_delimited(
    spark: SparkSession, path: str, sep: str = "\t", multi_line: bool = False
) -> DataFrame:
    """Read delimited UTF-8 files that share a header, with every column as an untrimmed string.

    Rows with too few or too many fields are padded or truncated, and their raw text is kept in ``_corrupt_record``.
    Large files are split across tasks, unless ``multi_line`` is set to allow line breaks in quoted fields.
    """
    options = {"sep": sep, "header": True, "escape": '"', "multiLine": multi_line}
    schema = configure(spark).read.options(**options).csv(path).schema
    # Disable column pruning so that malformed row detection does not depend on which columns are selected.
    reader = spark.read.options(
        **options,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        enforceSchema=False,
        columnPruning=False,
    )
    return reader.schema(schema.add(CORRUPT_RECORD_COLUMN, StringType())).csv(path)


def scan_delimited_inferred(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    multi_line: bool = False,
    missing_tokens: Sequence[str] = cells.MISSING_TOKENS,
) -> DataFrame:
    """Read delimited files, trim headers and values, convert missing values to null, and infer numeric types.

    Type inference takes an extra pass over the files. With ``multi_line``, each file is read by a single task, so
    file sizes should be bounded, as they are in ``write_delimited`` output.
    """
    raw = scan_delimited(spark, path, sep, multi_line).drop(CORRUPT_RECORD_COLUMN)
    return infer_types(empty_to_null(trim_strings(trim_headers(raw)), missing_tokens))


def scan_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each JSON file under ``path`` into one ``path, doc`` row, including multi-line files.

    Directories are listed and read on the executors. Single files, glob patterns and file systems that Arrow cannot
    open fall back to Spark's reader, which keeps the file listing on the driver.
    """
    root = qualify_path(configure(spark), path)
    if not is_listable_directory(root):
        files = spark.read.text(
            path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        return files.select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("doc")
        )

    @F.arrow_udf("string")
    def as_uri(paths: pa.Array) -> pa.Array:
        prefix = root.replace(":///", ":/", 1).rstrip("/")
        escaped = (
            _URI_UNSAFE_CHARS.sub(lambda match: quote(match[0]), rel_path)
            for rel_path in paths.to_pylist()
        )
        return pa.array([f"{prefix}/{rel_path}" for rel_path in escaped], pa.string())

    files = read_object_files(
        list_files_recursive(spark, root, ".json").withColumn("uri", as_uri("path")),
        root,
    )
    return files.select(
        F.col("uri").alias("path"), F.col("content").cast("string").alias("doc")
    )
