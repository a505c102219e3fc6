"""Field names and keys for the weather API and the fact table."""

# Maps the API's daily variables, in request order, to their column names.
MEASURES = {
    "temperature_2m_max": "max_temp_c",
    "temperature_2m_min": "min_temp_c",
    "precipitation_sum": "precipitation_mm",
    "precipitation_probability_max": "precipitation_prob",
    "windspeed_10m_max": "windspeed_kmh",
    "weathercode": "weathercode",
}
REQUIRED_FIELDS = ("time", *MEASURES)

# Alternative names for required fields that have been observed in API responses.
FIELD_ALIASES = {
    "windspeed_10m_max": "wind_speed_10m_max",
    "weathercode": "weather_code",
}

REQUEST_KEY = ("pipeline_run_id", "location")
RESPONSE_KEY = (*REQUEST_KEY, "attempt")
DAY_KEY = ("location", "fetch_date")

# For each location and day, the row with the greatest values in these columns is the latest version.
VERSION_ORDER = ("ingested_at", "pipeline_run_id")

SCORE_COLUMNS = (
    "temp_variance_c",
    "avg_temp_c",
    "campaign_risk_index",
    "risk_category",
)

FACT_COLUMNS = (
    "fetch_date",
    "location",
    "country",
    "latitude",
    "longitude",
    "avg_temp_c",
    "max_temp_c",
    "min_temp_c",
    "temp_variance_c",
    "precipitation_mm",
    "precipitation_prob",
    "windspeed_kmh",
    "weathercode",
    "campaign_risk_index",
    "risk_category",
    "pipeline_run_id",
    "ingested_at",
)
