"""Key columns and constants shared by the digest operators."""

PERIOD_DAYS = 7

PAID_SEARCH = "paid_search"
PAID_SOCIAL = "paid_social"
WEB = "web"
CRM = "crm"

# The metrics on each channel's card, in display order.
HEADLINE_METRICS = {
    PAID_SEARCH: ("spend", "cpa", "conversions"),
    PAID_SOCIAL: ("spend", "cpa", "conversions"),
    WEB: ("sessions", "bounce_rate", "goal_completions"),
    CRM: ("new_leads", "mql_rate", "pipeline_value"),
}

# Keys include client_id to isolate each client's data.
CHANNEL_KEY = ("client_id", "channel")
SERIES_KEY = (*CHANNEL_KEY, "metric")
POINT_KEY = (*SERIES_KEY, "period_end")
DIGEST_KEY = ("run_id", "client_id")
FETCH_KEY = ("run_id", *CHANNEL_KEY)
SNAPSHOT_KEY = ("run_id", *SERIES_KEY)
CAMPAIGN_KEY = ("channel", "campaign_id")

# Ordering columns; higher values are more recent.
SNAPSHOT_ORDER = ("fetched_at", "run_id")
RUN_ORDER = ("started_at", "run_id")
FETCH_ORDER = ("scheduled_at", "run_id")

SNAPSHOT_COLUMNS = (
    *SNAPSHOT_KEY,
    "value",
    "period_start",
    "period_end",
    "fetched_at",
    "is_stale",
)
