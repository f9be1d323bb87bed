"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown on an expensive column in a `select` or `withColumn`.

    Spark pushes filters below projections, which would recompute the expression for every reference to the
    column. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once regardless of how often `func` references it."""
    return transform(array(expr), func)[0]
