"""Helpers for adding result columns to a DataFrame without temporary columns colliding with existing ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.reuse import with_pushdown_barrier
from feedwright.session import set_defaults

# Keep text batches small. A Python worker needs tens of times the batch size in memory, and it can stall if its
# output for a batch overflows the socket buffer while its input is backed up.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def sanitize_text(col_name: str) -> Column:
    """Make a text column safe for Python UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size in bytes, unless already configured, and return ``df`` unchanged."""
    set_defaults(df.sparkSession, BATCH_SETTINGS)
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting columns with the same names."""
    struct_col = unique_column_name(df, "record")
    return _flatten_struct(
        limit_arrow_batch_size(df).withColumn(
            struct_col, with_pushdown_barrier(struct_expr)
        ),
        struct_col,
    )


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Left join ``value_cols`` onto ``df`` from ``lookup_df``, which must have at most one row per key.

    ``join_keys`` maps each lookup key column to an expression on ``df``; the join is null-safe. Value columns
    overwrite columns with the same names. Pass a staged lookup table so that AQE can split skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "record")
    keyed_lookup_df = lookup_df.select(
        F.struct(*join_keys).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    return _flatten_struct(
        keyed_df.join(keyed_lookup_df, key_col, "left").drop(key_col), struct_col
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
