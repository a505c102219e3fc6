"""Running totals, lead values and ranks over groups that may be too large for one task.

A standard window sends an entire group to one task. These operators range-partition the rows into
slices of roughly equal size, apply windows within each slice, and use per-slice summaries to carry
state across slice boundaries. Only the group that spans a boundary needs a summary, so there is at
most one per slice and the summaries are safe to broadcast.

Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.operators.joins import lookup
from squallmark.operators.versions import get_top_n_per_key
from squallmark.session import materialize

SLICE_COLUMN = "_slice"


def with_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, and add the partition ID as the slice ID.

    Ties are broken by input partition ID, so even heavily duplicated rows are distributed. Range
    boundaries are sampled, so the result is materialized to keep them consistent across downstream
    readers and task retries.
    """
    partitioned_df = df.withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*keys, *order_by, SLICE_COLUMN)
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    *,
    backwards: bool = False,
) -> DataFrame:
    """Add a running total per group for each named, non-null expression in ``amounts``.

    With ``backwards``, sum from the current row to the end of the group. ``sliced_df`` must come
    from ``with_slice_id`` with the same keys and ordering.
    """
    direction = F.desc if backwards else F.asc
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            {name: F.sum(name).over(preceding_slices_window) for name in amounts}
        )
        .dropna(subset=list(amounts))
    )
    return sliced_df.join(
        F.broadcast(slice_offsets), [*keys, SLICE_COLUMN], "left"
    ).withColumns(
        {
            name: F.coalesce(name, F.lit(0)) + F.sum(amount).over(slice_window)
            for name, amount in amounts.items()
        }
    )


def sort_with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    n: int,
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, and add the next ``n`` values of ``value_col`` as ``next``.

    Offsets past the end of a group are null. Rows that tie on ``order_by`` must have the same
    ``value_col``, as duplicates do. Each slice is sent to the partition matching its ID, so the
    window's sort also serves as the final sort.
    """
    sliced_df = with_slice_id(df, keys, order_by)
    offsets = range(1, n + 1)

    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN, "place")
    boundary_leads = (
        get_top_n_per_key(sliced_df, [*keys, SLICE_COLUMN], order_by, n)
        .withColumn(
            "_beyond",
            F.array(
                *[F.lead(value_col, offset).over(key_window) for offset in offsets]
            ),
        )
        .withColumn("_next_slice", F.lead(SLICE_COLUMN).over(key_window))
        .filter(F.col("_next_slice") > F.col(SLICE_COLUMN))
        .select(*keys, SLICE_COLUMN, "_beyond")
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    remaining_rows = sum(
        F.lead(F.lit(1), offset, 0).over(slice_window) for offset in offsets
    )
    lead_values = [
        F.when(
            remaining_rows >= offset, F.lead(value_col, offset).over(slice_window)
        ).otherwise(F.get("_beyond", offset - 1 - remaining_rows))
        for offset in offsets
    ]
    return (
        sliced_df.join(F.broadcast(boundary_leads), [*keys, SLICE_COLUMN], "left")
        .repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), SLICE_COLUMN)
        .withColumn("next", F.array(*lead_values))
        .sortWithinPartitions(*keys, SLICE_COLUMN, *order_by)
        .drop("_beyond", SLICE_COLUMN)
    )


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count the rows equal to (``tied``) and less than (``below``) each distinct value per key."""
    counts = df.groupBy(*keys, *order_by).agg(F.count("*").alias("tied"))
    sliced_df = with_slice_id(counts, keys, order_by)
    totals = with_running_totals(sliced_df, keys, order_by, {"upto": F.col("tied")})
    return totals.select(
        *keys, *order_by, "tied", (F.col("upto") - F.col("tied")).alias("below")
    )


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Rank all rows, ascending by non-null ``order_by`` values. Ties share a rank and leave gaps."""
    sort_keys = {f"_order_{position}": value for position, value in enumerate(order_by)}
    keyed_df = materialize(df.withColumns(sort_keys))
    ranks = compute_rank_counts(keyed_df, [], list(sort_keys)).select(
        *sort_keys, (F.col("below") + 1).alias(output_col)
    )
    return lookup(keyed_df, ranks, list(sort_keys)).drop(*sort_keys)
