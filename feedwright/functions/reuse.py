"""Helpers to avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reusable[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Decorate a column function to accept column names and memoise its result when all arguments are names.

    Each operator in an expression requires a JVM call, so large expressions are slow to build. Results are
    cached per SparkContext.
    """
    build_cached = cache(lambda context, *names: build(*map(F.col, names)))

    @wraps(build)
    def wrapper(*columns: Column | str) -> Built:
        if all(isinstance(column, str) for column in columns):
            return build_cached(SparkContext.getOrCreate(), *columns)
        return build(
            *(
                F.col(column) if isinstance(column, str) else column
                for column in columns
            )
        )

    return wrapper


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that downstream filters do not recompute it.

    Spark pushes a predicate through a projection by inlining the projected expression at every reference.
    A generator blocks that pushdown, and this one emits exactly one row per input row.
    """
    return F.explode(F.array(value))


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add a pushdown barrier to a shuffled DataFrame so that multiple branches of a query reuse its exchange.

    Spark reuses an exchange only if it is identical in all branches, so branch-specific filters and column
    pruning must not be pushed below it.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
