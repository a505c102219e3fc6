"""Partition pruning and semi-join helpers that limit a large table to rows relevant to a batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.operators.joins import BROADCAST_NUMBERS, lookup
from squallmark.session import materialize


def collect_distinct_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Collect a column's distinct values to the driver.

    Use only for low-cardinality columns such as dates, runs or buckets, never clients or locations.
    """
    return [value for (value,) in rows.select(partition_col).distinct().collect()]


def matching(rows: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi-join ``rows`` to ``batch`` using the join keys in ``on``."""
    return lookup(rows, batch.select(*on).distinct(), on, "left_semi")


def semi_join_on_id(rows: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Left semi-join on one integer column, broadcasting small ID sets to avoid shuffling ``rows``.

    The IDs are counted explicitly because Spark estimates that a large batch has as many distinct
    IDs as rows.
    """
    ids = materialize(batch.select(on).distinct())
    if ids.count() > BROADCAST_NUMBERS:
        return lookup(rows, ids, [on], "left_semi")
    return rows.join(F.broadcast(ids), on, "left_semi")
