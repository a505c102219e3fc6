"""Allocation of next week's budget across a client's cells (channel and location pairs).

Conversions are assumed to scale as spend raised to the client's elasticity. The optimal allocation
equalises marginal returns, but it can lie far outside the observed range, so only a share of the
budget is reallocated and the rest keeps last week's mix.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.numbers import AMOUNT_TYPE, safe_divide
from squallmark.operators.campaigns.weather_impact import (
    RISK_INDEX_COLUMN,
    WEATHER_COLUMNS,
    get_target_locations,
)
from squallmark.operators.digest.fields import PAID_SEARCH, PAID_SOCIAL, PERIOD_DAYS
from squallmark.operators.joins import lookup
from squallmark.operators.models import conversions
from squallmark.session import materialize

_CELL_KEY = ("client_id", "channel", "location")


def suggest_budgets(
    campaign_days: DataFrame,
    observations: DataFrame,
    workspaces: DataFrame,
    as_of: date,
    reallocation_share: float = 0.25,
    trial_share: float = 0.05,
    elasticity_bounds: tuple[float, float] = (0.1, 0.9),
) -> DataFrame:
    """Suggest spend for each current client's eligible cells in the week starting on ``as_of``.

    Eligible cells are those used last week, plus each connected paid channel at each target
    location. The weekly budget is prorated from the monthly budget, even if that is zero, and falls
    back to last week's spend only if none is set; ``budget_source`` records which was used.

    Unused cells (``is_trial``) have no forecast. They split ``trial_share`` of the budget, or all
    of it if no cell was used, weighted towards lower weather risk. Both conversion columns exclude
    the trial budget. The fitted elasticity is clamped to ``elasticity_bounds``: without diminishing
    returns, the optimum would allocate the entire budget to one cell.
    """
    if not 0 < elasticity_bounds[0] <= elasticity_bounds[1] < 1:
        raise ValueError("elasticity_bounds must be in order, above 0 and below 1")
    observations = materialize(observations.select(*WEATHER_COLUMNS))
    history = campaign_days.filter(F.col("report_date") < as_of)
    model = conversions.fit_conversions(
        conversions.build_model_dataset(history, observations, workspaces)
    )
    active_cells = materialize(
        _forecast_cell_conversions(history, observations, model, as_of)
    )
    trial_cells = _get_eligible_cells(workspaces, observations, as_of).join(
        active_cells, list(_CELL_KEY), "left_anti"
    )
    cells = _with_allocation_weight(active_cells, elasticity_bounds).unionByName(
        trial_cells, allowMissingColumns=True
    )
    cells = materialize(cells)

    budget = F.col("budget")
    is_trial = F.isnull("spend")
    trial_budget = budget * (
        F.when(F.isnull("all_spend"), 1.0)
        .when(F.isnull("all_calm"), 0.0)
        .otherwise(trial_share)
    )
    baseline_spend = (budget - trial_budget) * safe_divide("spend", "all_spend")
    optimal_spend = F.coalesce(
        (budget - trial_budget) * safe_divide("merit", "all_merit"), baseline_spend
    )
    suggested_spend = F.when(
        is_trial, trial_budget * safe_divide("calm", "all_calm")
    ).otherwise(baseline_spend + (optimal_spend - baseline_spend) * reallocation_share)
    return lookup(
        cells, _aggregate_client_totals(cells, workspaces, as_of), ["client_id"]
    ).select(
        *_CELL_KEY,
        "expected_risk",
        F.coalesce("spend", F.lit(0)).cast(AMOUNT_TYPE).alias("last_week_spend"),
        budget.cast(AMOUNT_TYPE).alias("week_budget"),
        "budget_source",
        suggested_spend.cast(AMOUNT_TYPE).alias("suggested_spend"),
        is_trial.alias("is_trial"),
        _predict_conversions_at_spend(baseline_spend).alias("conversions_at_same_mix"),
        _predict_conversions_at_spend(suggested_spend).alias(
            "conversions_as_suggested"
        ),
    )


def _get_eligible_cells(
    workspaces: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Return each connected paid channel per target location, weighted towards lower risk."""
    in_forecast_week = F.col("fetch_date").between(
        as_of, as_of + timedelta(PERIOD_DAYS - 1)
    )
    location_risks = (
        observations.filter(in_forecast_week)
        .groupBy("location")
        .agg(F.avg(RISK_INDEX_COLUMN).alias("expected_risk"))
    )
    paid_channel = F.explode(
        F.array_intersect("channels", F.lit([PAID_SEARCH, PAID_SOCIAL]))
    )
    # Default to medium risk for locations without a valid forecast.
    risk = F.when(
        F.col("expected_risk").between(0, 1), F.col("expected_risk")
    ).otherwise(0.5)
    cells = get_target_locations(workspaces).select(
        "client_id", "location", paid_channel.alias("channel")
    )
    return lookup(cells, location_risks, ["location"], "left").withColumn(
        "calm", F.exp(-2 * risk)
    )


def _forecast_cell_conversions(
    history: DataFrame, observations: DataFrame, model: DataFrame, as_of: date
) -> DataFrame:
    """Forecast conversions per cell using last week's spend and next week's weather."""
    last_week = history.filter(
        (F.col("report_date") >= as_of - timedelta(PERIOD_DAYS)) & (F.col("spend") > 0)
    )
    next_week = last_week.withColumn(
        "report_date", F.date_add("report_date", PERIOD_DAYS)
    )
    features = conversions.with_features(next_week, observations)
    return (
        conversions.predict_conversions(features, model, "left")
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("spend").alias("spend"),
            F.coalesce(F.sum("predicted_conversions"), F.lit(0.0)).alias("outlook"),
            F.avg("campaign_risk_index").alias("expected_risk"),
            F.avg(conversions.spend_elasticity()).alias("spend_effect"),
        )
    )


def _with_allocation_weight(cells: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    """Add the client's ``elasticity`` and a ``merit`` weight proportional to the optimal spend."""
    lower_bound, upper_bound = map(F.lit, bounds)
    clamped_elasticity = F.least(
        F.greatest(F.avg("spend_effect"), lower_bound), upper_bound
    )
    elasticities = cells.groupBy("client_id").agg(
        clamped_elasticity.alias("elasticity")
    )
    weight = F.col("spend") * F.pow(
        safe_divide("outlook", "spend"), 1 / (1 - F.col("elasticity"))
    )
    return lookup(cells, elasticities, ["client_id"]).withColumn("merit", weight)


def _aggregate_client_totals(
    cells: DataFrame, workspaces: DataFrame, as_of: date
) -> DataFrame:
    monthly_budget = F.col("monthly_budget")
    month_fraction = PERIOD_DAYS / calendar.monthrange(as_of.year, as_of.month)[1]
    prorated_budget = F.when(monthly_budget < 0, 0).otherwise(
        monthly_budget * month_fraction
    )
    budget_source = (
        F.when(monthly_budget.isNotNull(), "monthly_budget")
        .when(F.isnotnull("all_spend"), "last_week_spend")
        .otherwise("none")
    )
    return (
        cells.groupBy("client_id")
        .agg(*[F.sum(name).alias(f"all_{name}") for name in ("spend", "merit", "calm")])
        .join(workspaces.select("client_id", monthly_budget), "client_id")
        .withColumns(
            {
                "budget": F.coalesce(prorated_budget, "all_spend", F.lit(0)),
                "budget_source": budget_source,
            }
        )
    )


def _predict_conversions_at_spend(spend: Column) -> Column:
    return F.col("outlook") * F.pow(safe_divide(spend, "spend"), F.col("elasticity"))
