"""Specs for the warehouse tables written by batch jobs and streams."""

from dataclasses import replace

from squallmark.sources.http import ATTEMPT_COLUMNS
from squallmark.sources.inputs import SCHEMAS
from squallmark.sources.warehouse import TableSpec

# Weather

WEATHER_RESPONSES = TableSpec(
    name="weather_responses",
    description="Every attempt to fetch a forecast, with the raw reply.",
    columns=SCHEMAS["weather_responses"],
    keys=("pipeline_run_id", "location", "attempt"),
    required=("received_at",),
    partition_by="pipeline_run_id",
)

DAILY_WEATHER = TableSpec(
    name="daily_weather",
    description="Scored weather, one row per run, location and day. Runs only ever add rows.",
    columns="""
        fetch_date date, location string, country string, latitude double, longitude double,
        avg_temp_c double, max_temp_c double, min_temp_c double, temp_variance_c double,
        precipitation_mm double, precipitation_prob double, windspeed_kmh double,
        weathercode double, campaign_risk_index double, risk_category string,
        pipeline_run_id string, ingested_at timestamp""",
    keys=("pipeline_run_id", "location", "fetch_date"),
    required=("country", "ingested_at"),
    partition_by="fetch_date",
)

CURRENT_WEATHER = TableSpec(
    name="current_weather",
    description="The newest scored weather of each location and day, and how it was merged in.",
    columns=f"{DAILY_WEATHER.columns}, merge_action string",
    keys=("location", "fetch_date"),
    required=("country", "pipeline_run_id", "ingested_at"),
    partition_by="fetch_date",
)

LOAD_PROBLEMS = TableSpec(
    name="load_problems",
    description="Each location that a weather run skipped or refused, and how the run ended.",
    columns="pipeline_run_id string, location string, error string, run_status string",
    keys=("pipeline_run_id", "location"),
)

QUARANTINE = TableSpec(
    name="quarantine",
    description="Replies that could not be loaded, unchanged, with the reason.",
    columns="""
        pipeline_run_id string, location string, attempt int, received_at timestamp,
        stage string, rule string, body string, received_on date""",
    keys=("pipeline_run_id", "location", "attempt"),
    partition_by="received_on",
)

RECOVERED_DEAD_LETTERS = TableSpec(
    name="recovered_letters",
    description="Quarantined replies that a replay has loaded since.",
    columns="pipeline_run_id string, location string, attempt int",
    keys=QUARANTINE.keys,
)

CURRENT_RISK = TableSpec(
    name="current_risk",
    description="The newest risk of each location and day, and when it was first rated high.",
    columns="""
        location string, fetch_date date, pipeline_run_id string, ingested_at timestamp,
        campaign_risk_index double, risk_category string, first_high_at timestamp""",
    keys=("location", "fetch_date"),
    partition_by="fetch_date",
)

WEEKLY_RISK = TableSpec(
    name="weekly_risk",
    description="Risk and rain per location and week, by the newest version of each day.",
    columns="""
        location string, week_start date, day_count bigint, high_days bigint, medium_days bigint,
        low_days bigint, unscored_days bigint, avg_risk_score double, total_rainfall_mm double""",
    keys=("location", "week_start"),
    partition_by="week_start",
)

# Digest

DIGEST_RUNS = TableSpec(
    name="digest_runs",
    description="The run calendar. The run log, where it has an entry, says how a run has ended.",
    columns=SCHEMAS["digest_runs"],
    keys=("run_id",),
    required=("period_end", "started_at"),
)

METRIC_SNAPSHOTS = TableSpec(
    name="metric_snapshots",
    description="What each digest run measured, one row per run, client, channel and metric.",
    columns=SCHEMAS["metric_snapshots"],
    keys=("run_id", "client_id", "channel", "metric"),
    required=("period_start", "period_end", "fetched_at", "is_stale"),
    partition_by="period_end",
)

ANOMALY_EVENTS = TableSpec(
    name="anomaly_events",
    description="The metrics that each digest run flagged, and how far they moved.",
    columns="""
        run_id string, client_id bigint, channel string, metric string, period_end date,
        fetched_at timestamp, value decimal(24,6), prior_value decimal(24,6),
        abs_change decimal(24,6), rel_change double, threshold decimal(6,4)""",
    keys=METRIC_SNAPSHOTS.keys,
    partition_by="period_end",
)

CLIENT_DIGESTS = TableSpec(
    name="client_digests",
    description="The digest of each run and client, as a JSON document.",
    columns="run_id string, client_id bigint, document string",
    keys=("run_id", "client_id"),
    partition_by="run_id",
    sort_by=("client_id",),
)

OUTBOX = TableSpec(
    name="outbox",
    description="The chat messages of each run or missed day, each once, ready to be posted.",
    columns="run_id string, client_id bigint, kind string, text string",
    keys=("run_id", "client_id", "kind"),
    partition_by="run_id",
)

RUN_LOG = TableSpec(
    name="run_log",
    description="One entry per digest run: timing, channels, counts, errors and status.",
    columns="""
        run_id string, started_at timestamp, completed_at timestamp, channels_ok array<string>,
        channels_failed array<string>, fetches_ok bigint, fetches_failed bigint,
        rows_written bigint, anomalies_flagged bigint, status string, errors array<string>""",
    keys=("run_id",),
)

CATCH_UP_LOG = TableSpec(
    name="catch_up_log",
    description="The missed periods whose snapshots have been filled in from the feeds.",
    columns=SCHEMAS["digest_runs"],
    keys=("period_end",),
)

CLIENT_SNAPSHOTS = TableSpec(
    name="client_snapshots",
    description="The snapshot history of current clients, laid out for reading one client.",
    columns=f"{METRIC_SNAPSHOTS.columns}, client_bucket int",
    keys=METRIC_SNAPSHOTS.keys,
    partition_by="client_bucket",
    sort_by=("client_id", "period_end"),
)

PUBLISHED_CLIENTS = TableSpec(
    name="published_clients",
    description="The clients that were current at the last publishing; only they can be read.",
    columns="client_id bigint",
    keys=("client_id",),
    sort_by=("client_id",),
)

STREAMED_SNAPSHOTS = replace(
    METRIC_SNAPSHOTS,
    name="streamed_snapshots",
    description="Each snapshot that the alert stream has seen, once.",
)

OPEN_ANOMALIES = TableSpec(
    name="open_anomalies",
    description="The flagged metrics as things stand; a late prior can change or withdraw one.",
    columns=ANOMALY_EVENTS.columns,
    keys=(*ANOMALY_EVENTS.keys, "period_end"),
    partition_by="run_id",
)

ANOMALY_ALERTS = TableSpec(
    name="anomaly_alerts",
    description="One alert per run and client with flagged metrics, naming what moved most.",
    columns="""
        run_id string, client_id bigint, anomaly_count bigint, rises bigint, falls bigint,
        top_channel string, top_metric string, top_change double""",
    keys=("run_id", "client_id"),
    partition_by="run_id",
)

# Channels

CHANNEL_PAGES = TableSpec(
    name="channel_pages",
    description="Every attempt to fetch a page of a client's feed, with the raw reply.",
    columns=f"run_id string, client_id bigint, channel string, page int, {ATTEMPT_COLUMNS}",
    keys=("run_id", "client_id", "channel", "page", "attempt"),
    required=("received_at",),
    partition_by="run_id",
    sort_by=("channel", "page"),
)

CHANNEL_FETCHES = TableSpec(
    name="channel_fetches",
    description="Every attempt to fetch a client's channel.",
    columns=SCHEMAS["channel_fetches"],
    keys=("run_id", "client_id", "channel", "attempt"),
    required=("scheduled_at", "fetched_at", "outcome"),
    partition_by="run_id",
)

STREAMED_FETCHES = replace(
    CHANNEL_FETCHES,
    name="streamed_fetches",
    description="Each attempt that the status stream has seen, once, and its board at the time.",
    columns="""
        run_id string, client_id bigint, channel string, attempt int, scheduled_at timestamp,
        fetched_at timestamp, outcome string, error string, board_revision bigint""",
)

CHANNEL_STATUS = TableSpec(
    name="channel_status",
    description="The latest state and last success of every client's channel.",
    columns="""
        client_id bigint, channel string, run_id string, scheduled_at timestamp, state string,
        error string, last_success_at timestamp, fetch_count bigint, failed_count bigint""",
    keys=("client_id", "channel"),
    bucket_by="client_id",
)

ORGANIC_SESSIONS = TableSpec(
    name="organic_sessions",
    description="Each organic web session once, under its business day.",
    columns="""
        session_id bigint, client_id bigint, day date, bounced boolean, goal_completions int""",
    keys=("session_id",),
    partition_by="day",
)

WEB_DAYS = TableSpec(
    name="web_days",
    description="Organic sessions, bounces and goals per client and day.",
    columns="""
        client_id bigint, day date, session_count bigint, bounces bigint,
        goal_completions bigint""",
    keys=("client_id", "day"),
    partition_by="day",
)

WEB_PERIODS = TableSpec(
    name="web_periods",
    description="Organic web metrics per client and sliding seven-day period.",
    columns="""
        client_id bigint, period_end date, session_count bigint, bounces bigint,
        goal_completions bigint, bounce_rate double""",
    keys=("client_id", "period_end"),
    partition_by="period_end",
)

CURRENT_LEADS = TableSpec(
    name="current_leads",
    description="The newest version of every lead that has not been deleted.",
    columns="""
        lead_id bigint, client_id bigint, created_at timestamp, updated_at timestamp,
        stage string, deal_value decimal(14,2)""",
    keys=("lead_id",),
    sort_by=("lead_id",),
    bucket_by="lead_id",
)

# Tables with one current row per key (see ``KeyedTable``). All other tables are append-only.
KEYED_TABLES = (
    CURRENT_WEATHER,
    CURRENT_RISK,
    WEEKLY_RISK,
    CLIENT_DIGESTS,
    RUN_LOG,
    PUBLISHED_CLIENTS,
    OPEN_ANOMALIES,
    ANOMALY_ALERTS,
    CHANNEL_STATUS,
    WEB_DAYS,
    WEB_PERIODS,
    CURRENT_LEADS,
)
