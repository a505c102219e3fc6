"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a column's expression into every filter on that column. Filters are
    not pushed below a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return F.explode(F.array(expression))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. For lambdas, which cannot add columns."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prebuilt(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext.

    Each operator in an expression requires a JVM call, which a streaming query would otherwise
    repeat for every micro-batch.
    """
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
