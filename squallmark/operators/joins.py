"""Join helpers that handle key skew and underestimated table sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a DataFrame with a single integer column.
BROADCAST_NUMBERS = 2_000_000

_KEY_HASH = "_key_hash"
_BROADCAST_ROWS = 200_000


def large(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when both sides grow with the history.

    Spark estimates sizes from compressed files. Logs and snapshots compress so well that millions
    of rows can fall below the broadcast threshold.
    """
    return side.hint("merge")


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast or sort-merge hint to a narrow DataFrame, based on its maximum row count."""
    return F.broadcast(df) if max_rows <= _BROADCAST_ROWS else large(df)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with one row per key.

    Spark broadcasts the table if it is small, and otherwise AQE splits skewed partitions across
    tasks. AQE cannot split them if the join shares its shuffle with an adjacent aggregation or
    window, which is the usual case here, so a key hash is added to the join keys to force a
    dedicated shuffle on both sides.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched_keys := [name for name in on if row_types[name] != table_types[name]]:
        raise TypeError(
            f"Join keys must have the same type on both sides: {mismatched_keys}"
        )
    key_hash = F.xxhash64(*on)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        table.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *on], how
    )
    return joined.drop(_KEY_HASH)
