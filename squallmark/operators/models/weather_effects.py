"""Estimate the effect of weather on conversion rates per client category."""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from squallmark.errors import ConvergenceError
from squallmark.functions.numbers import sum_or_zero
from squallmark.functions.risk import (
    BANDS,
    DEFAULT_RISK_MODEL,
    HIGH,
    LOW,
    MEDIUM,
    RiskModel,
    risk_inputs,
)
from squallmark.operators.campaigns.weather_impact import (
    has_conversion_rate,
    get_target_locations,
)
from squallmark.operators.digest.fields import CAMPAIGN_KEY, PERIOD_DAYS
from squallmark.operators.joins import lookup
from squallmark.operators.models.linear import solve_linear_system
from squallmark.operators.weather.fields import DAY_KEY
from squallmark.session import materialize

_WEIGHT_COLUMNS = ("temp_weight", "rain_weight", "wind_weight")

# Coefficients below this are rounding noise around zero.
_EPSILON = 1e-9


def calibrate_weights(
    rates: DataFrame, model: RiskModel = DEFAULT_RISK_MODEL, min_days: int = 30
) -> DataFrame:
    """Fit the three risk index weights to each category's shortfall in ``relative_rate``.

    Uses non-negative least squares weighted by clicks, with the covariances computed in one
    aggregation. The optimum is the unconstrained fit on some subset of the components, so all
    subsets are solved and the best fit with no negative coefficient is selected. A category with
    too few days or no effect falls back to the weights of ``model``.
    """
    components = model.components(*risk_inputs())
    shortfall = 1 - F.col("relative_rate")
    indices = range(len(components))
    moments = (
        rates.filter(F.isnotnull("campaign_risk_index"))
        .groupBy("category")
        .agg(
            F.count("*").alias("campaign_days"),
            F.array(
                *[_weighted_covariances(components, other) for other in components]
            ).alias("among"),
            _weighted_covariances(components, shortfall).alias("with_shortfall"),
        )
    )

    subsets = [
        list(subset) for subset in product((True, False), repeat=len(components))
    ]
    is_active = F.col("used")
    cov_matrix = F.col("among")
    shortfall_cov = F.col("with_shortfall")
    # Constrain an inactive component's coefficient to zero with the equation 1 * x = 0.
    candidates = solve_linear_system(
        moments.withColumn("used", F.explode(F.lit(subsets))),
        [
            [
                F.when(is_active[i] & is_active[j], cov_matrix[i][j]).otherwise(
                    float(i == j)
                )
                for j in indices
            ]
            for i in indices
        ],
        [F.when(is_active[i], shortfall_cov[i]).otherwise(0.0) for i in indices],
        "fit",
    )
    coefs = F.col("fit")
    explained_variance = sum(coefs[i] * shortfall_cov[i] for i in indices)
    best_fits = candidates.groupBy("category", "campaign_days").agg(
        F.max_by(
            coefs, F.when(F.forall(coefs, lambda value: value >= 0), explained_variance)
        ).alias("fit")
    )

    coef_sum = sum(coefs[i] for i in indices)
    is_fitted = (F.col("campaign_days") >= min_days) & (coef_sum > _EPSILON)
    weights = [
        F.when(is_fitted, coefs[i] / coef_sum).otherwise(model.weights[i]).alias(name)
        for i, name in enumerate(_WEIGHT_COLUMNS)
    ]
    return best_fits.select(
        "category", "campaign_days", *weights, is_fitted.alias("is_fitted")
    )


def _weighted_covariances(values: tuple[Column, ...], other: Column) -> Column:
    """Build an aggregate for the click-weighted covariance of each of ``values`` with ``other``."""
    clicks = F.col("click_count").cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(clicks * value) / F.sum(clicks)

    other_mean = weighted_mean(other)
    return F.array(
        *[
            weighted_mean(value * other) - weighted_mean(value) * other_mean
            for value in values
        ]
    )


def forecast_client_risk(
    workspaces: DataFrame,
    observations: DataFrame,
    weights: DataFrame,
    as_of: date,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> DataFrame:
    """Score each client's target locations for the week from ``as_of`` using its category's weights.

    ``weights`` comes from ``calibrate_weights``; missing categories use the weights of ``model``.
    Days without a forecast are included with null scores.
    """
    end_date = as_of + timedelta(PERIOD_DAYS - 1)
    clients = lookup(workspaces, weights, ["category"], "left").fillna(
        {**dict(zip(_WEIGHT_COLUMNS, model.weights, strict=True)), "is_fitted": False}
    )
    location_days = get_target_locations(clients).withColumn(
        "fetch_date", F.explode(F.sequence(F.lit(as_of), F.lit(end_date)))
    )
    forecasts = observations.filter(F.col("fetch_date").between(as_of, end_date))
    return (
        lookup(location_days, forecasts, DAY_KEY, "left")
        .withColumn(
            "client_risk_index",
            model.index(*risk_inputs(), [*map(F.col, _WEIGHT_COLUMNS)]),
        )
        .select(
            "client_id",
            *DAY_KEY,
            "campaign_risk_index",
            "risk_category",
            "client_risk_index",
            model.band(F.col("client_risk_index")).alias("client_risk_category"),
            "is_fitted",
        )
    )


def estimate_risk_band_lift(
    campaign_days: DataFrame, tolerance: float = 1e-6, max_steps: int = 100
) -> DataFrame:
    """Estimate each risk band's conversion rate multiplier, controlling for campaign mix.

    ``campaign_days`` must include ``category`` and ``risk_category``. The model is Poisson:
    conversions = clicks * campaign rate * band lift, with a lift of 1 on LOW days. Given the lifts,
    each rate has a closed form, which leaves two unknowns per category. Newton's method converges
    in a few iterations, each a single aggregation over a table with one row per campaign. The error
    after a step of size ``tolerance`` is roughly ``tolerance`` squared.
    """
    risk_category = F.col("risk_category")
    measures = {
        "days": F.lit(1),
        "clicks": F.col("click_count"),
        "won": F.col("conversions"),
    }
    band_aggregates = {
        f"{measure}_{band}": sum_or_zero(F.when(risk_category == band, value))
        for measure, value in measures.items()
        for band in BANDS
    }
    campaigns = materialize(
        campaign_days.filter(has_conversion_rate())
        .groupBy("category", *CAMPAIGN_KEY)
        .agg(*[value.alias(name) for name, value in band_aggregates.items()])
        .filter(F.col(f"won_{LOW}") > 0)
    )
    totals = [F.sum(name).alias(name) for name in band_aggregates]

    lifts = _estimate_initial_lifts(campaigns)
    for _ in range(max_steps):
        step_metrics = Observation()
        updated_lifts = _newton_step(lookup(campaigns, lifts, ["category"]), totals)
        categories = materialize(
            updated_lifts.observe(step_metrics, F.max("step").alias("largest"))
        )
        if (step_metrics.get["largest"] or 0) <= tolerance:
            return _unpivot_bands(categories)
        lifts = categories.select("category", MEDIUM, HIGH)
    raise ConvergenceError(f"The band lifts were still moving after {max_steps} steps.")


def _estimate_initial_lifts(campaigns: DataFrame) -> DataFrame:
    """Approximate the lifts with Mantel-Haenszel rate ratios (0 for a band without conversions)."""

    def rate_ratio_vs_low(band: str) -> Column:
        clicks = F.col(f"clicks_{band}")
        low_clicks = F.col(f"clicks_{LOW}")
        click_share = clicks / (clicks + low_clicks)
        observed = F.sum(F.col(f"won_{band}") * (1 - click_share))
        expected = F.sum(F.col(f"won_{LOW}") * click_share)
        return F.coalesce(F.try_divide(observed, expected), F.lit(0.0)).alias(band)

    return campaigns.groupBy("category").agg(
        rate_ratio_vs_low(MEDIUM), rate_ratio_vs_low(HIGH)
    )


def _newton_step(campaigns: DataFrame, totals: list[Column]) -> DataFrame:
    """Apply one damped Newton step in log space to the lift columns, which are named by band."""
    exposure = {band: F.col(f"clicks_{band}") * F.col(band) for band in (MEDIUM, HIGH)}
    total_exposure = F.col(f"clicks_{LOW}") + exposure[MEDIUM] + exposure[HIGH]
    medium_share = exposure[MEDIUM] / total_exposure
    high_share = exposure[HIGH] / total_exposure
    conversions = sum(F.col(f"won_{band}") for band in BANDS)

    def gradient(band: str, share: Column) -> Column:
        return F.sum(F.col(f"won_{band}") - conversions * share)

    def curvature(band: str, share: Column) -> Column:
        return F.when(
            F.col(band) > 0, F.sum(conversions * share * (1 - share))
        ).otherwise(1.0)

    off_diagonal = -F.sum(conversions * medium_share * high_share)
    derivatives = campaigns.groupBy("category", MEDIUM, HIGH).agg(
        F.array(
            curvature(MEDIUM, medium_share), off_diagonal, curvature(HIGH, high_share)
        ).alias("bend"),
        F.array(gradient(MEDIUM, medium_share), gradient(HIGH, high_share)).alias(
            "surplus"
        ),
        *totals,
    )
    fisher, step = F.col("bend"), F.col("move")
    rhs = [F.col("surplus")[0], F.col("surplus")[1]]
    solved_df = solve_linear_system(
        derivatives, [[fisher[0], fisher[1]], [fisher[1], fisher[2]]], rhs, "move"
    )
    # Damping a step of span s to log(1 + s) guarantees that the likelihood increases.
    span = F.greatest(step[0], step[1], F.lit(0.0)) - F.least(
        step[0], step[1], F.lit(0.0)
    )
    damping = F.coalesce(F.try_divide(F.log1p(span), span), F.lit(1.0))
    return solved_df.withColumns(
        {
            MEDIUM: F.col(MEDIUM) * F.exp(step[0] * damping),
            HIGH: F.col(HIGH) * F.exp(step[1] * damping),
            "step": span,
        }
    )


def _unpivot_bands(categories: DataFrame) -> DataFrame:
    band_structs = [
        F.struct(
            F.lit(band).alias("risk_category"),
            F.col(f"days_{band}").alias("campaign_days"),
            F.col(f"clicks_{band}").alias("click_count"),
            F.col(f"won_{band}").alias("conversions"),
            (F.lit(1.0) if band == LOW else F.col(band)).alias("lift"),
        )
        for band in BANDS
    ]
    unpivoted_df = categories.select("category", F.inline(F.array(*band_structs)))
    return unpivoted_df.filter(F.col("campaign_days") > 0)
