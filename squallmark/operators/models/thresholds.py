"""Calibrate and backtest anomaly thresholds based on each metric's historical variability."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.evaluation import let
from squallmark.operators.joins import large
from squallmark.session import materialize

_POOL_KEY = ["client_id", "metric"]


def calibrate_thresholds(
    deltas: DataFrame, min_observations: int = 28, num_stddevs: float = 3.0
) -> DataFrame:
    """Propose a threshold per client and metric by iterative sigma clipping of relative changes.

    A group has one value per channel and day, so its size is bounded by the date range. Each group
    is therefore collected into an array and clipped within its row, which takes one pass over the
    data regardless of how many iterations are needed to converge.
    """
    grouped_df = (
        deltas.filter(~F.col("is_stale") & F.isnotnull("rel_change"))
        .groupBy(*_POOL_KEY)
        .agg(F.sort_array(F.collect_list("rel_change")).alias("changes"))
        .filter(F.size("changes") >= min_observations)
    )

    def remove_outliers(stats: Column, _: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            return F.abs(value - stats["mean"]) <= stats["stddev"] * num_stddevs

        values = stats["values"]
        has_converged = is_inlier(values[0]) & is_inlier(F.element_at(values, -1))
        clipped_stats = _summarize_sorted_values(
            F.filter(values, is_inlier), stats["rounds"] + 1
        )
        return F.when(has_converged, stats).otherwise(clipped_stats)

    # Each iteration drops at least one value until convergence, so one iteration per value suffices.
    inlier_stats = F.aggregate(
        "changes", _summarize_sorted_values(F.col("changes"), F.lit(0)), remove_outliers
    )
    return grouped_df.withColumn("normal", inlier_stats).select(
        *_POOL_KEY,
        F.size("changes").cast("bigint").alias("observations"),
        F.size("normal.values").cast("bigint").alias("kept"),
        "normal.rounds",
        F.col("normal.mean").alias("normal_mean"),
        F.col("normal.stddev").alias("normal_stddev"),
        (F.col("normal.stddev") * num_stddevs).alias("proposed_threshold"),
    )


def _summarize_sorted_values(sorted_values: Column, iterations: Column) -> Column:
    """Return a struct of the values, their mean and sample stddev, and the iteration count.

    Both statistics are exact when all values are equal.
    """

    def compute_stats(values: Column) -> Column:
        count = F.size(values)
        is_constant = values[0] == F.element_at(values, -1)
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

        def build_summary(mean: Column) -> Column:
            sum_of_squares = F.aggregate(
                values,
                F.lit(0.0),
                lambda acc, value: acc + (value - mean) * (value - mean),
            )
            return F.struct(
                values.alias("values"),
                mean.alias("mean"),
                F.when(is_constant, 0.0)
                .otherwise(F.sqrt(sum_of_squares / (count - 1)))
                .alias("stddev"),
                iterations.alias("rounds"),
            )

        return let(
            F.when(is_constant, values[0]).otherwise(total / count), build_summary
        )

    return let(sorted_values, compute_stats)


def backtest_thresholds(flags: DataFrame, train_through: date) -> DataFrame:
    """Calibrate thresholds on periods through ``train_through`` and evaluate them on later ones.

    Compares alert counts under the proposed and current thresholds per client and metric, so that
    a proposal can be reviewed before it is adopted.
    """
    valid_df = flags.filter(~F.col("is_stale") & F.isnotnull("rel_change"))
    changes = materialize(
        valid_df.select(
            *_POOL_KEY,
            "period_end",
            "is_stale",
            "rel_change",
            "threshold",
            "is_anomaly",
        )
    )
    is_training = F.col("period_end") <= train_through
    would_flag = F.abs("rel_change") >= F.col("proposed_threshold")
    return (
        changes.filter(~is_training)
        .join(large(calibrate_thresholds(changes.filter(is_training))), _POOL_KEY)
        .groupBy(*_POOL_KEY, "threshold", "proposed_threshold")
        .agg(
            F.count("*").alias("compared"),
            F.count_if("is_anomaly").alias("flagged"),
            F.count_if(would_flag).alias("flagged_as_proposed"),
        )
    )
