"""File operations using the Hadoop FileSystem API, to support any storage the cluster can access."""

import re

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every cluster node."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def names_in(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names in ``folder`` that match a regex, or an empty list if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.findall(f"/({pattern})[,}}]", listing))


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a completed file to ``target``, overwriting any existing file. Atomic if the storage supports it."""
    filesystem, target_path = get_filesystem_and_path(spark, target)
    file_context = _get_jvm_class(
        spark, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(filesystem.getUri(), filesystem.getConf())
    rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context.rename(get_filesystem_and_path(spark, source)[1], target_path, options)


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)
