"""Point-in-time queries, run diffs and reconciliation over the append-only snapshot history."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import AMOUNT_TYPE, relative_change
from squallmark.operators.digest.changes import get_latest_snapshots
from squallmark.operators.digest.fields import (
    POINT_KEY,
    RUN_ORDER,
    SERIES_KEY,
    SNAPSHOT_ORDER,
)
from squallmark.operators.joins import large
from squallmark.operators.pruning import collect_distinct_values
from squallmark.operators.versions import get_latest_per_key


def get_snapshots_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest snapshot of each series' latest period among those fetched by ``as_of``."""
    history = snapshots.filter(F.col("fetched_at") <= as_of)
    return get_latest_per_key(history, SERIES_KEY, ["period_end", *SNAPSHOT_ORDER])


def point_in_time(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each value reported at ``as_of`` with its current value and flag restatements."""
    later_snapshots = get_latest_snapshots(
        snapshots.filter(F.col("fetched_at") > as_of)
    ).select(*POINT_KEY, F.struct("value").alias("later"))
    as_of_value = F.col("value")
    current_value = F.when(F.isnull("later"), as_of_value).otherwise(
        F.col("later.value")
    )
    return (
        get_snapshots_as_of(snapshots, as_of)
        .join(large(later_snapshots), list(POINT_KEY), "left")
        .select(
            *POINT_KEY,
            "run_id",
            "fetched_at",
            "is_stale",
            as_of_value.alias("value_then"),
            current_value.alias("value_now"),
            (~as_of_value.eqNullSafe(current_value)).alias("restated"),
        )
    )


def find_reruns(runs: DataFrame) -> DataFrame:
    """Pair each rerun with the previous run for the same period."""
    previous_run_id = F.lag("run_id").over(
        Window.partitionBy("period_end").orderBy(*RUN_ORDER)
    )
    return runs.select(
        "period_end",
        previous_run_id.alias("old_run_id"),
        F.col("run_id").alias("new_run_id"),
    ).filter(F.isnotnull("old_run_id"))


def run_diff(run_pairs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the series added, removed or restated between ``old_run_id`` and ``new_run_id``."""
    exploded_pairs = run_pairs.withColumn(
        "run_id", F.explode(F.array("old_run_id", "new_run_id"))
    )
    is_old, is_new = (
        F.col("run_id") == F.col(name) for name in ("old_run_id", "new_run_id")
    )
    comparison = (
        snapshots.filter(
            F.col("run_id").isin(collect_distinct_values(exploded_pairs, "run_id"))
        )
        .select("run_id", *SERIES_KEY, "value")
        .join(exploded_pairs, "run_id")
        .groupBy(*run_pairs.columns, *SERIES_KEY)
        .agg(
            F.bool_or(is_old).alias("in_old"),
            F.bool_or(is_new).alias("in_new"),
            F.max(F.when(is_old, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~old_value.eqNullSafe(new_value), "restated")
    )
    return comparison.filter(change_type.isNotNull()).select(
        *run_pairs.columns,
        *SERIES_KEY,
        change_type.alias("change_type"),
        old_value,
        new_value,
        (new_value - old_value).cast(AMOUNT_TYPE).alias("difference"),
    )


def reconcile(
    snapshots: DataFrame, reference: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile stored values against reference values for the same periods, per series.

    ``reference`` has one ``value`` per series and period, from the feeds or from a manual report.
    Values match if both are null or differ by at most ``tolerance`` relative to the stored value.
    """

    def wrap_value(points: DataFrame, alias: str) -> DataFrame:
        return points.select(*POINT_KEY, F.struct("value").alias(alias))

    stored = F.col("stored.value")
    expected = F.col("recount.value")
    in_both = F.isnotnull("stored") & F.isnotnull("recount")
    is_match = stored.eqNullSafe(expected) | (
        F.abs(expected - stored) <= F.abs(stored) * tolerance
    )
    is_discrepancy = in_both & ~is_match.eqNullSafe(True)
    return (
        wrap_value(get_latest_snapshots(snapshots), "stored")
        .join(wrap_value(reference, "recount"), list(POINT_KEY), "full")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(in_both).alias("compared_periods"),
            F.count_if(is_discrepancy).alias("discrepancies"),
            F.count_if(F.isnull("recount")).alias("only_stored"),
            F.count_if(F.isnull("stored")).alias("only_recounted"),
            F.max(F.abs(relative_change(expected, stored))).alias("largest_gap"),
            F.max(F.when(is_discrepancy, F.col("period_end"))).alias(
                "last_discrepancy"
            ),
        )
    )
