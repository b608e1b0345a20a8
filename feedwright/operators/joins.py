"""Join helpers that handle key skew and avoid shuffling wide rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators import partitions
from feedwright.scratch import stage_with_metrics

BROADCAST_BYTES = 32 << 20

# Salt buckets are smaller than a task's row budget because several buckets may hash to the same task.
_LANES_PER_TASK = 8

# A key counts as skewed unless at least this many keys of its size fit in one task.
_WHOLE_KEYS_PER_TASK = 32


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``summary`` aggregated by the join key, allowing Spark to split skewed keys.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join come directly
    from a shuffle. The join would otherwise reuse the aggregate's partitioning and send all of that key's rows
    to one task. Rebalancing the summary, which is the smaller side, prevents this.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def stage_for_join(
    df: DataFrame, purpose: str, /, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Stage the narrow side of a join and return it with its metrics.

    Adds a broadcast hint if its JSON size is within ``BROADCAST_BYTES``. Without the hint, Spark would detect
    that this side is small only after shuffling the wide side.
    """
    json_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    staged, metrics = stage_with_metrics(
        df, purpose, **metric_exprs, text_bytes=json_bytes
    )
    return (
        F.broadcast(staged)
        if (metrics["text_bytes"] or 0) <= BROADCAST_BYTES
        else staged
    ), metrics


def crowded_keys(key: str, *tables: DataFrame) -> DataFrame:
    """Return the skewed values of ``key``, based on row counts across ``tables``, staged for a join."""
    key_counts = (
        reduce(DataFrame.union, (table.select(key) for table in tables))
        .groupBy(key)
        .count()
    )
    skewed_keys = key_counts.filter(
        F.col("count") * _WHOLE_KEYS_PER_TASK > partitions.ROWS_PER_TASK
    )
    return stage_for_join(skewed_keys.select(key), "crowded-keys")[0]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a narrow ``lookup`` table without sorting all rows of a skewed key in one task.

    A small lookup is broadcast. Otherwise, skewed keys are salted by row hash and their lookup entries are replicated
    to every salt bucket. AQE alone would not split a key whose many rows compress to few bytes.
    """
    lookup, lookup_metrics = stage_for_join(lookup, "lookup")
    if (lookup_metrics["text_bytes"] or 0) <= BROADCAST_BYTES:
        return rows.join(lookup, key, "left")
    key_counts, totals = stage_with_metrics(
        rows.groupBy(key).count(), "key-sizes", rows=F.sum("count")
    )
    required_salts = F.ceil(F.col("count") * _LANES_PER_TASK / partitions.ROWS_PER_TASK)
    skewed_keys = key_counts.select(
        F.col(key).alias("_key"), required_salts.alias("_lanes")
    ).filter(F.col("_lanes") > 1)
    num_salts = F.coalesce("_lanes", F.lit(1))
    num_tasks = partitions.estimate_tasks_for_rows(
        rows.sparkSession, totals["rows"] or 0
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(skewed_keys), F.col(key).eqNullSafe(F.col("_key")), "left"
        )
        return joined.select(*df.columns, salt.alias("_lane")).repartition(
            num_tasks, key, "_lane"
        )

    salted_lookup = salt_and_repartition(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salt_and_repartition(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
        .join(salted_lookup, [key, "_lane"], "left")
        .drop("_lane")
    )
