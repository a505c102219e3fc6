"""Risk scoring for daily weather records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.evaluation import evaluate_once, prebuilt
from squallmark.functions.numbers import finite_or_null
from squallmark.functions.risk import (
    DEFAULT_RISK_MODEL,
    RiskModel,
    risk_inputs,
    temperature_midpoint,
    temperature_range,
)
from squallmark.operators.weather.fields import FACT_COLUMNS, MEASURES


def with_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, the only missing value handled downstream."""
    return df.withColumns({name: finite_or_null(name) for name in MEASURES.values()})


def score(df: DataFrame, model: RiskModel = DEFAULT_RISK_MODEL) -> DataFrame:
    """Add the temperature range and midpoint, the risk index and its band, without a shuffle."""
    scored = with_finite_measures(df)
    for name, expression in _build_score_columns(model).items():
        scored = scored.withColumn(name, expression)
    return scored


@prebuilt
def _build_score_columns(model: RiskModel) -> dict[str, Column]:
    """Build the score expressions in dependency order; each may reference earlier columns."""
    max_temp = F.col("max_temp_c")
    min_temp = F.col("min_temp_c")
    return {
        "temp_variance_c": temperature_range(max_temp, min_temp),
        "avg_temp_c": temperature_midpoint(max_temp, min_temp),
        "campaign_risk_index": evaluate_once(model.index(*risk_inputs())),
        "risk_category": model.band(F.col("campaign_risk_index")),
    }


def as_facts(readings: DataFrame, model: RiskModel = DEFAULT_RISK_MODEL) -> DataFrame:
    """Score stored readings and project them to the fact table schema."""
    return score(readings, model).select(*FACT_COLUMNS)
