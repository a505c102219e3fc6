"""Top-N selection and deduplication by key for groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_scan_tasks(
    df: DataFrame, bucket_key: Column, num_buckets: int = 4
) -> DataFrame:
    """Distribute each input split's rows across ``num_buckets`` tasks by an integer ``bucket_key``.

    ``get_top_n_per_key`` sorts everything a task reads, and a highly compressed split can expand to
    gigabytes. Rescanning it is cheaper than shuffling it unreduced, and hot keys are still reduced
    map-side. ``bucket_key`` should be derived from the grouping key, and ``df`` should be read from
    files.
    """
    bucket = F.pmod(F.coalesce(bucket_key, F.lit(0)), F.lit(num_buckets))
    return reduce(
        DataFrame.union,
        [df.filter(bucket == bucket_id) for bucket_id in range(num_buckets)],
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies a row-number limit inside every input task before the shuffle, so a hot key
    contributes at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all its columns."""
    return get_top_n_per_key(df, keys, order_by, 1).drop("place")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with all its columns."""
    return get_earliest_per_key(df, keys, [F.desc(name) for name in order_by])
