"""Campaign risk index, which scores the daily weather risk to an outdoor campaign."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallmark.functions.numbers import round_binary

LOW, MEDIUM, HIGH = BANDS = ("LOW", "MEDIUM", "HIGH")


def risk_inputs() -> tuple[Column, Column, Column]:
    """Return the daily weather columns used to compute the risk index."""
    return F.col("temp_variance_c"), F.col("precipitation_prob"), F.col("windspeed_kmh")


def temperature_range(max_temp: Column, min_temp: Column) -> Column:
    """Return the daily temperature range to two decimal places; negative if min exceeds max."""
    return round_binary(max_temp - min_temp, 2)


def temperature_midpoint(max_temp: Column, min_temp: Column) -> Column:
    """Return the mean of the daily maximum and minimum temperatures to two decimal places."""
    return round_binary((max_temp + min_temp) / 2, 2)


def _normalize_by_cap(value: Column, cap: float) -> Column:
    # Avoid ``least``: it skips nulls, which would give a missing measurement full weight.
    return F.when(value >= cap, 1.0).otherwise(value / cap)


@dataclass(frozen=True)
class RiskModel:
    """Weights, caps and band thresholds for the risk index."""

    temp_weight: float = 0.30
    rain_weight: float = 0.50
    wind_weight: float = 0.20
    range_cap_c: float = 15.0
    wind_cap_kmh: float = 60.0
    high_from: float = 0.70
    medium_from: float = 0.40

    @property
    def weights(self) -> tuple[float, float, float]:
        """The weights, in the same order as ``components``."""
        return self.temp_weight, self.rain_weight, self.wind_weight

    def components(
        self, range_c: Column, rain_percent: Column, wind_kmh: Column
    ) -> tuple[Column, Column, Column]:
        """Normalize temperature range, rain probability and wind speed so that 1 is highest risk.

        Rain is not capped and no component has a lower bound, so invalid input propagates to the
        index and is caught by row validation instead of being masked.
        """
        return (
            _normalize_by_cap(range_c, self.range_cap_c),
            rain_percent / 100.0,
            _normalize_by_cap(wind_kmh, self.wind_cap_kmh),
        )

    def index(
        self,
        range_c: Column,
        rain_percent: Column,
        wind_kmh: Column,
        weights: Sequence[Column] | None = None,
    ) -> Column:
        """Return the weighted sum of the components to three decimal places; null if any is null.

        Pass ``weights`` to override the model's weights per row.
        """
        temp, rain, wind = self.components(range_c, rain_percent, wind_kmh)
        temp_weight, rain_weight, wind_weight = weights or self.weights
        return round_binary(
            temp * temp_weight + rain * rain_weight + wind * wind_weight, 3
        )

    def band(self, index: Column) -> Column:
        """Classify the index as HIGH, MEDIUM or LOW; null if the index is null."""
        return (
            F.when(index >= self.high_from, HIGH)
            .when(index >= self.medium_from, MEDIUM)
            .when(index.isNotNull(), LOW)
        )


DEFAULT_RISK_MODEL = RiskModel()
