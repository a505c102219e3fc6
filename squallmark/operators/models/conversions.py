"""Regression models for the response of clicks and conversions to spend and weather.

The conversion model is log-linear with a fixed effect per campaign. The coefficients for spend,
temperature swing, rain and wind are pooled by client category and estimated from within-campaign
variation only.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import safe_divide, has_variation
from squallmark.functions.risk import DEFAULT_RISK_MODEL, risk_inputs
from squallmark.operators.campaigns.weather_impact import with_category, with_weather
from squallmark.operators.digest.fields import CAMPAIGN_KEY
from squallmark.operators.joins import lookup, with_join_hint
from squallmark.operators.models.linear import solve_linear_system
from squallmark.session import materialize

# Prior coefficients: diminishing returns on spend and no weather effect.
_PRIOR_EFFECTS = {"log_spend": 0.7, "swing": 0.0, "rain": 0.0, "wind": 0.0}
_PRIOR_STRENGTH = 5.0
FEATURES = tuple(_PRIOR_EFFECTS)

# Sample weights grow with a campaign's mean daily conversions and saturate at about this value.
_FULL_WEIGHT_THRESHOLD = 50.0


def fit_spend_response_curves(
    campaign_days: DataFrame, min_days: int = 28
) -> DataFrame:
    """Fit a least-squares regression of log clicks on log spend for each campaign."""
    log_spend = F.ln("spend")
    log_clicks = F.ln("click_count")
    slope = F.when(
        has_variation("click_count"), F.regr_slope(log_clicks, log_spend)
    ).otherwise(0.0)
    r_squared = safe_divide(slope * slope * F.var_pop(log_spend), F.var_pop(log_clicks))
    return (
        campaign_days.filter((F.col("spend") > 0) & (F.col("click_count") > 0))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("day_count"),
            (F.avg(log_clicks) - slope * F.avg(log_spend)).alias("intercept"),
            slope.alias("elasticity"),
            F.when(has_variation("click_count"), r_squared).alias("r_squared"),
            has_variation("spend").alias("spend_varies"),
        )
        .filter((F.col("day_count") >= min_days) & F.col("spend_varies"))
        .drop("spend_varies")
    )


def with_features(campaign_days: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``FEATURES`` and the risk index to campaign days with a location and positive spend."""
    components = DEFAULT_RISK_MODEL.components(*risk_inputs())
    # Stored readings are not range-checked; null out invalid ones so they cannot distort forecasts.
    valid_components = [
        F.when(component.between(0, 1), component) for component in components
    ]
    return (
        with_weather(campaign_days, observations, "left")
        .withColumns(
            dict(zip(FEATURES, (F.ln("spend"), *valid_components), strict=True))
        )
        .select(*campaign_days.columns, "campaign_risk_index", *FEATURES)
    )


def build_model_dataset(
    campaign_days: DataFrame, observations: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Return the campaign days usable for training or evaluation, with their features."""
    valid_days = campaign_days.filter(
        (F.col("spend") > 0) & (F.col("conversions") >= 0)
    )
    dataset = with_features(with_category(valid_days, workspaces, "left"), observations)
    return dataset.select(
        *CAMPAIGN_KEY, "report_date", "category", "conversions", *FEATURES
    )


def fit_conversions(dataset: DataFrame) -> DataFrame:
    """Fit the conversion model on the output of ``build_model_dataset``.

    Returns one row per campaign, to be passed to ``predict_conversions``.
    """
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    mean_conversions = F.avg("conversions").over(campaign_window)
    log_conversions = F.ln(F.col("conversions") + 0.5)
    training_cols = {
        "category": F.coalesce(F.max("category").over(campaign_window), F.lit("")),
        "averages": F.struct(
            *[F.avg(name).over(campaign_window).alias(name) for name in FEATURES]
        ),
        "outcome": log_conversions - F.avg(log_conversions).over(campaign_window),
        "weight": mean_conversions / (1 + mean_conversions / _FULL_WEIGHT_THRESHOLD),
    }
    dataset = materialize(dataset.withColumns(training_cols))
    # Without a join hint, Spark's size estimates would lead it to sort each category in one task.
    effects = materialize(_fit_category_effects(dataset))
    return (
        lookup(dataset, with_join_hint(effects, effects.count()), ["category"])
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("training_days"),
            F.avg("conversions").alias("baseline_conversions"),
            F.first("averages").alias("averages"),
            F.first("effects").alias("effects"),
            (F.sum("conversions") / F.sum(_multiplier())).alias("level"),
        )
    )


def _center_features() -> list[Column]:
    """Subtract the campaign mean from each feature, imputing missing weather with the mean."""
    return [
        F.coalesce(F.col(name) - F.col("averages")[name], F.lit(0.0))
        for name in FEATURES
    ]


def _multiplier() -> Column:
    return F.exp(
        sum(
            F.col("effects")[i] * feature
            for i, feature in enumerate(_center_features())
        )
    )


def _fit_category_effects(dataset: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression per category, shrinking coefficients towards the priors."""
    centered_features = _center_features()
    indices = range(len(FEATURES))
    cross_products = [
        F.array(
            *[
                F.sum(F.col("weight") * (left * right))
                for right in (*centered_features, F.col("outcome"))
            ]
        )
        for left in centered_features
    ]
    moments = dataset.groupBy("category").agg(F.array(*cross_products).alias("sums"))
    sums = F.col("sums")
    matrix = [
        [sums[i][j] + _PRIOR_STRENGTH * (i == j) for j in indices] for i in indices
    ]
    rhs = [
        sums[i][len(FEATURES)] + _PRIOR_STRENGTH * prior
        for i, prior in enumerate(_PRIOR_EFFECTS.values())
    ]
    return solve_linear_system(moments, matrix, rhs, "effects").select(
        "category", "effects"
    )


def predict_conversions(
    dataset: DataFrame, model: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the model's columns and ``predicted_conversions`` to a dataset with ``FEATURES``."""
    prediction = F.round(F.col("level") * _multiplier(), 6)
    return lookup(dataset, model, CAMPAIGN_KEY, how).withColumn(
        "predicted_conversions", prediction
    )


def spend_elasticity() -> Column:
    """Return a prediction row's spend elasticity of conversions, or the prior if it has no model."""
    fitted = F.col("effects")[FEATURES.index("log_spend")]
    return F.coalesce(fitted, F.lit(_PRIOR_EFFECTS["log_spend"]))


def backtest(
    dataset: DataFrame, train_through: date, min_training_days: int = 14
) -> DataFrame:
    """Train on ``build_model_dataset`` rows through ``train_through`` and predict the later days.

    The result includes actual conversions and each campaign's training mean as a baseline.
    """
    dataset = materialize(dataset)
    is_training = F.col("report_date") <= train_through
    model = fit_conversions(dataset.filter(is_training))
    eligible_models = model.filter(F.col("training_days") >= min_training_days)
    return predict_conversions(dataset.filter(~is_training), eligible_models).select(
        *CAMPAIGN_KEY,
        "report_date",
        F.col("conversions").alias("actual_conversions"),
        "baseline_conversions",
        "predicted_conversions",
    )
