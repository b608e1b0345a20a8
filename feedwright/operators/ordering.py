"""Ranking and ordering operations that tolerate key skew.

A window partitioned by a key sends all of that key's rows to one task. These helpers avoid that bottleneck.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.scratch import checkpoint

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def count_and_sample_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sample_size: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each key, count the rows matching each condition and collect the first ``sample_size`` rows as ``sample``.

    Rows are sorted ascending, nulls first. Each task shuffles only its counts and ``sample_size`` rows per key.
    ``df`` is read twice, so pass it through ``enable_shuffle_reuse`` first.
    """
    ranked_record = F.struct(
        "place", F.struct(*(name for name in df.columns if name != key)).alias("record")
    )
    top_rows = top_n_per_key(df, [key], order_by, sample_size).select(
        key, ranked_record.alias("head")
    )
    totals = df.groupBy(key).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    grouped = totals.unionByName(top_rows, allowMissingColumns=True).groupBy(key)
    sample = F.sort_array(F.collect_list("head"))["record"]
    return grouped.agg(
        *(F.max(name).alias(name) for name in conditions), sample.alias("sample")
    )


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows globally and add a consecutive, 1-based ``position`` column.

    The sort is checkpointed to pin its sampled partition boundaries. Only one count per partition
    is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        "position", offset + F.col("_id") % 2**_ROW_BITS
    ).drop("_id")
