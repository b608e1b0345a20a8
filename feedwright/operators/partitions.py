"""Size shuffle partitions by row count so that per-task memory stays bounded as tables grow.

Spark sizes tasks by compressed bytes. An observation takes about five bytes compressed, but over a hundred in each
sort or hash table that it passes through.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from feedwright.scratch import stage

ROWS_PER_TASK = 1_000_000


def estimate_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def estimate_tasks_for_tables(*tables: DataFrame) -> int:
    """Return the number of tasks needed for ``tables``. Each is counted, so it should come directly from a scan."""
    return estimate_tasks_for_rows(
        tables[0].sparkSession, sum(table.count() for table in tables)
    )


def stage_with_shuffle_partitions(
    rows: DataFrame, purpose: str, num_partitions: int
) -> DataFrame:
    """Stage ``rows`` using ``num_partitions`` partitions for each implicit shuffle.

    ``repartition`` would shuffle rows before partial aggregation. The shuffle after partial aggregation can be
    sized only through the session config, so the settings are overridden during staging and then restored.
    """
    conf = rows.sparkSession.conf
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_settings = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return stage(rows, purpose)
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
