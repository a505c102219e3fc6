"""An anomaly detector that learns each metric's expected range instead of using a flat threshold.

Consecutive periods overlap by six of their seven days, so the previous value is used as the
forecast. The error scale is the series' mean absolute change, adjusted upward for a longer gap and
a higher level. The multipliers that turn this scale into a prediction interval are learned per
channel and metric from the training errors (split conformal prediction with normalised errors).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import safe_divide
from squallmark.operators.digest.changes import value_unless_stale
from squallmark.operators.digest.fields import PERIOD_DAYS, POINT_KEY, SERIES_KEY
from squallmark.operators.joins import lookup
from squallmark.session import materialize

_METRIC_KEY = ("channel", "metric")
_BOUND_COLUMNS = ("lower_bound", "upper_bound")

# Priors for a series or metric with no history, each with its weight in pseudo-observations.
# Their influence decreases as real observations accumulate.
_ASSUMED_STEP, _STEPS_ASSUMED = 0.10, 1
_ASSUMED_REACH, _ERRORS_ASSUMED = 2.2, 10

# Normalised errors are binned on an asinh scale: bins are 0.01 wide near zero and one percent wide
# far from it. This avoids clipping errors and limits a histogram to a few thousand bins.
_BINS_PER_UNIT = 100


def compute_expected_ranges(
    deltas: DataFrame, train_through: date, coverage: float = 0.90
) -> DataFrame:
    """Return bounds and an anomaly flag for valid values after ``train_through``.

    Rows whose ``prior_value`` is zero or null are excluded from the result.
    """
    valid_df = deltas.filter(value_unless_stale().isNotNull()).select(
        *POINT_KEY, "value", "prior_value"
    )
    estimates = materialize(_with_estimates(valid_df, first_guess=F.col("prior_value")))
    is_training = F.col("period_end") <= train_through
    scoring_df = estimates.filter(~is_training & (F.col("prior_value") != 0))
    bounded_df = _with_bounds(scoring_df, estimates.filter(is_training), coverage)
    return bounded_df.select(
        *valid_df.columns, *_BOUND_COLUMNS, _is_out_of_bounds().alias("is_anomaly")
    )


def flag_outside_ranges(
    df: DataFrame, history: DataFrame, coverage: float = 0.90
) -> DataFrame:
    """Flag anomalies in one period's rows using ranges fitted only on the earlier ``history``.

    Adds ``lower_bound`` and ``upper_bound``, and replaces ``is_anomaly``. A series without history
    gets null bounds and keeps its existing flag.
    """
    observed_df = history.filter(F.isnotnull("value")).select(*POINT_KEY, "value")
    points = observed_df.unionByName(df.select(*POINT_KEY), allowMissingColumns=True)
    estimates = materialize(_with_estimates(points, first_guess=F.lit(None)))
    is_observed = F.isnotnull("value")
    ranges = _with_bounds(
        estimates.filter(~is_observed), estimates.filter(is_observed), coverage
    )
    is_anomaly = F.when(F.isnull("lower_bound"), F.col("is_anomaly")).otherwise(
        _is_out_of_bounds()
    )
    bounded_df = df.join(
        ranges.select(*SERIES_KEY, *_BOUND_COLUMNS), list(SERIES_KEY), "left"
    )
    return bounded_df.select(*df.columns, *_BOUND_COLUMNS).withColumn(
        "is_anomaly", is_anomaly
    )


def _is_out_of_bounds() -> Column:
    return (
        F.col("value")
        .cast("double")
        .between(*map(F.col, _BOUND_COLUMNS))
        .eqNullSafe(False)
    )


def _with_estimates(points: DataFrame, first_guess: Column) -> DataFrame:
    """Add a forecast (``guess``) and its error scale (``spread``) using only earlier periods."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_end")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("value").cast("double")
    forecast = F.col("guess")
    gap_days = F.datediff("period_end", F.lag("period_end").over(series_window))
    forecast_df = points.withColumns(
        {
            "guess": F.coalesce(
                F.lag(level).over(series_window), first_guess.cast("double")
            ),
            "drift": F.sqrt(F.coalesce(gap_days, F.lit(PERIOD_DAYS))),
        }
    )
    change = F.abs(level - forecast) / F.col("drift")
    mean_change = F.avg(change).over(history_window)
    mean_level = F.avg(F.abs(level)).over(history_window)
    level_ratio = F.coalesce(
        safe_divide(F.abs(forecast) + mean_change, mean_level + mean_change), F.lit(1.0)
    )
    change_count = F.count(change).over(history_window)
    prior_scale = F.abs(forecast) * _ASSUMED_STEP
    daily_scale = _shrink_to_prior(
        mean_change * F.sqrt(level_ratio), change_count, prior_scale, _STEPS_ASSUMED
    )
    return forecast_df.withColumn("spread", daily_scale * F.col("drift")).drop("drift")


def _with_bounds(
    estimates: DataFrame, training_df: DataFrame, coverage: float
) -> DataFrame:
    error_count = F.coalesce("errors", F.lit(0))
    quantiles = (
        _shrink_to_prior(
            F.col("down"), error_count, F.lit(-_ASSUMED_REACH), _ERRORS_ASSUMED
        ),
        _shrink_to_prior(
            F.col("up"), error_count, F.lit(_ASSUMED_REACH), _ERRORS_ASSUMED
        ),
    )
    return lookup(
        estimates, _fit_error_quantiles(training_df, coverage), _METRIC_KEY, "left"
    ).withColumns(
        {
            name: F.col("guess") + F.col("spread") * quantile
            for name, quantile in zip(_BOUND_COLUMNS, quantiles)
        }
    )


def _shrink_to_prior(
    observed: Column, count: Column, prior: Column, prior_weight: int
) -> Column:
    return (F.coalesce(observed * count, F.lit(0.0)) + prior * prior_weight) / (
        count + prior_weight
    )


def _fit_error_quantiles(training_df: DataFrame, coverage: float) -> DataFrame:
    """Estimate normalised error quantiles per channel and metric.

    ``down`` and ``up`` bound the central ``coverage`` fraction, and ``errors`` is the sample size.
    The quantiles come from a histogram, which is small and independent of partitioning.
    """
    error = (F.col("value").cast("double") - F.col("guess")) / F.col("spread")
    error_bin = F.sinh(F.rint(F.asinh(error) * _BINS_PER_UNIT) / _BINS_PER_UNIT)
    histogram = (
        training_df.filter(F.col("spread") > 0)
        .groupBy(*_METRIC_KEY, error_bin.alias("error"))
        .count()
    )
    metric_window = Window.partitionBy(*_METRIC_KEY)
    cdf = F.sum("count").over(metric_window.orderBy("error")) / F.sum("count").over(
        metric_window
    )
    tail_probability = (1 - coverage) / 2
    return (
        histogram.withColumn("share", cdf)
        .groupBy(*_METRIC_KEY)
        .agg(
            F.min(F.when(F.col("share") >= tail_probability, F.col("error"))).alias(
                "down"
            ),
            F.min(F.when(F.col("share") >= 1 - tail_probability, F.col("error"))).alias(
                "up"
            ),
            F.sum("count").alias("errors"),
        )
    )
