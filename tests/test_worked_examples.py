"""Tests against hand-calculated results on synthetic data, mostly covering boundary conditions."""

from decimal import Decimal

import pytest

from squallmark.plans.catalogue import PLANS
from tests.building import (
    ABSENT,
    make_timestamp,
    digest_run,
    fetch,
    june,
    make_lead,
    make_payload,
    reading,
    make_response,
    make_paid_search_row,
    session,
    snapshot,
)

SEARCH = "paid_search"
SPEND_KEY = (1, SEARCH, "spend")


@pytest.fixture
def rows(run):
    """Return a helper that collects a plan's result as sorted tuples, rounding doubles to nine places."""

    def round_float(value):
        return round(value, 9) if isinstance(value, float) else value

    def collect_rows(name, **tables):
        result = [
            tuple(map(round_float, row.values())) for row in run(PLANS[name], **tables)
        ]
        return sorted(result, key=lambda row: [(value is None, value) for value in row])

    return collect_rows


def clients(*client_ids, **fields):
    return [{"client_id": client_id, **fields} for client_id in client_ids]


def test_schema_drift_counts_missing_renamed_and_null_fields(rows):
    renamed = make_response("Elm", make_payload(weathercode=ABSENT, Code=[1, 2]))
    responses = [
        make_response(),
        renamed,
        renamed,
        make_response("Fir", make_payload(weathercode=None)),
    ]
    responses += [make_response("Oak", status=500), make_response("Yew", "[]")]
    result = rows("payload_schema_drift", weather_responses=responses)
    assert len(result) == 8
    assert [result[0], result[-3], result[-2]] == [
        (june(22), "Code", False, 3, 1, 0),
        (june(22), "time", True, 3, 3, 0),
        (june(22), "weathercode", True, 3, 2, 1),
    ]


def test_load_audit_distinguishes_duplicates_reloads_and_refreshes(rows):
    readings = [
        reading(),
        reading(),
        reading(run="w1", ingested_at=make_timestamp(20, 23.9)),
    ]
    readings += [
        reading(run="w2", ingested_at=make_timestamp(21, 0)),
        reading(location="ash"),
    ]
    assert rows("duplicate_load_audit", weather_readings=readings) == [
        (june(24), 5, 2, 1, 1, 1, 3)
    ]


def test_forecast_drift_uses_business_dates_for_lead_time_and_requires_final_value(
    rows,
):
    readings = [
        reading(24, 0.3, run="a", ingested_at=make_timestamp(22, 18.4)),
        reading(24, 0.9, run="b", ingested_at=make_timestamp(21, 18.5)),
        reading(24, 0.7, run="c", ingested_at=make_timestamp(24, 18.4)),
        reading(24, 0.7, run="final", ingested_at=make_timestamp(24, 18.5)),
        reading(25, 0.1, run="final", ingested_at=make_timestamp(24, 18.5)),
    ]
    assert rows("forecast_drift", weather_readings=readings) == [
        ("Ash", 0, 1, 0.0, 0.0, 1, 0, 0),
        ("Ash", 2, 2, -0.1, 0.3, 1, 1, 0),
    ]


def test_high_risk_streak_ends_at_gap_null_or_lower_band(rows):
    risk_by_day = {1: 0.7, 2: 0.9, 3: 0.9, 5: 0.8, 6: None, 7: 0.7, 8: 0.699}
    readings = [reading(*day_risk) for day_risk in risk_by_day.items()]
    assert rows("high_risk_spells", weather_readings=readings) == [
        ("Ash", june(1), june(3), 3, 0.9, june(2), None),
        ("Ash", june(5), june(5), 1, 0.8, june(5), 2),
        ("Ash", june(7), june(7), 1, 0.7, june(7), 2),
    ]


def test_platform_incident_requires_at_least_half_of_clients_to_fail(rows):
    attempts = [fetch(1, "failed", error="timeout"), fetch(1, client=2)]
    attempts += [fetch(2, "failed"), fetch(2, client=2), fetch(2, "partial", client=3)]
    assert rows("platform_incidents", channel_fetches=attempts) == [
        ("r1", SEARCH, make_timestamp(2), 2, 1, "timeout")
    ]


def test_alert_fatigue_boundaries_are_inclusive(rows):
    spend_by_day = {8: 130, 9: 50, 10: 120, 11: 200, 13: 200}
    snapshots = [
        *[snapshot(day - 7, 100) for day in spend_by_day],
        *map(snapshot, spend_by_day, spend_by_day.values()),
    ]
    assert rows("alert_fatigue", metric_snapshots=snapshots) == [
        (*SPEND_KEY, 5, 4, 0.8, 3, 2, 5, 4, 3)
    ]


def test_point_in_time_includes_cutoff_and_detects_restatement_to_null(rows):
    snapshots = [snapshot(15, 1), snapshot(16, 2), snapshot(17, 3)]
    snapshots.append(
        snapshot(16, None, run_id="again", fetched_at=make_timestamp(17, 3.6))
    )
    assert rows("point_in_time", metric_snapshots=snapshots) == [
        (*SPEND_KEY, june(16), "r16", make_timestamp(17, 3.5), False, 2, None, True)
    ]


def test_run_diff_uses_null_safe_comparison(rows):
    old = {"a": None, "b": None, "c": 5, "d": None, "e": 1}
    new = {"a": None, "b": 2, "c": 3, "e": 1, "f": 4}
    snapshots = [snapshot(1, old[metric], metric) for metric in old]
    snapshots += [snapshot(1, new[metric], metric, run_id="again") for metric in new]
    runs = [
        digest_run(1),
        digest_run(1, "again", started_at=make_timestamp(3)),
        digest_run(2),
    ]
    run_pair_key = (june(1), "r1", "again", 1, SEARCH)
    assert rows("run_diff", digest_runs=runs, metric_snapshots=snapshots) == [
        (*run_pair_key, "b", "restated", None, 2, None),
        (*run_pair_key, "c", "restated", 5, 3, -2),
        (*run_pair_key, "d", "removed", None, None, None),
        (*run_pair_key, "f", "added", None, 4, None),
    ]


def test_feed_reconciliation_matches_within_one_percent_tolerance(rows):
    result = rows(
        "feed_reconciliation",
        digest_runs=[digest_run(day) for day in (1, 2, 3, 4)],
        paid_search_feed=[make_paid_search_row(1, 101)],
        metric_snapshots=[
            snapshot(1, 101),
            snapshot(2, 100),
            snapshot(3, 50.5),
            snapshot(9, 1),
        ],
    )
    assert result[-1] == (*SPEND_KEY, 3, 1, 1, 1, 1.0, june(3))


def test_peer_median_averages_middle_values_for_even_peer_count(rows):
    cpa_by_client = {1: 1, 2: 1, 3: 4, 4: 9, 5: 7, 6: 2}
    snapshots = [
        snapshot(1, cpa_by_client[client], "cpa", client, is_stale=client == 6)
        for client in cpa_by_client
    ]
    workspaces = clients(1, 2, 3, 4, 6, category="retail") + clients(
        5, category="Retail"
    )
    result = rows("peer_benchmarks", workspaces=workspaces, metric_snapshots=snapshots)
    assert [(row[0], *row[-3:]) for row in result] == [
        (1, 4, 2.5, 0.0),
        (2, 4, 2.5, 0.0),
        (3, 4, 2.5, 0.666666667),
        (4, 4, 2.5, 1.0),
        (5, 1, 7.0, None),
    ]


def test_recent_runs_panel_shows_last_three_runs_even_if_client_was_skipped(rows):
    assert rows(
        "recent_runs_panel",
        workspaces=clients(1, channels=["web", SEARCH, None]),
        digest_runs=[
            digest_run(1),
            digest_run(7),
            digest_run(8),
            digest_run(9, completed=False),
        ],
        channel_fetches=[
            fetch(8, "failed"),
            fetch(8, "partial", 2),
            fetch(9, "OK", channel="web"),
        ],
        metric_snapshots=[snapshot(1, 10), snapshot(8, 13), snapshot(8, 13)],
    ) == [
        (1, "r7", 3, True, [], [], [SEARCH, "web"], 0, 0),
        (1, "r8", 2, True, [SEARCH], [], ["web"], 1, 1),
        (1, "r9", 1, False, [], ["web"], [SEARCH], 0, 0),
    ]


def test_alignment_audit_detects_each_issue_type(rows):
    assert rows(
        "run_alignment_audit",
        digest_runs=[digest_run(1), digest_run(2, completed=False)],
        channel_fetches=[fetch(1, "failed"), fetch(2), fetch(4), fetch(5, "failed")],
        metric_snapshots=[
            snapshot(1, None),
            snapshot(1, None),
            snapshot(3, 1),
            snapshot(4, 1),
        ],
    ) == [
        ("r1", 1, SEARCH, "stored_after_failure", "failed", 1, "complete"),
        ("r2", 1, SEARCH, "not_stored", "fresh", 0, "incomplete"),
        ("r3", 1, SEARCH, "not_logged", None, 1, "unlisted"),
    ]


def test_digest_is_missed_when_run_is_missing_incomplete_or_empty(rows):
    runs = [digest_run(1), digest_run(3, completed=False), digest_run(4), digest_run(5)]
    snapshots = [snapshot(1, 1), snapshot(3, 1), snapshot(5, None, is_stale=True)]
    tables = {
        "workspaces": clients(1, 2),
        "digest_runs": runs,
        "metric_snapshots": snapshots,
    }
    assert rows("missed_digests", **tables) == [
        (1, june(2), "no_run", june(1)),
        (1, june(3), "run_incomplete", june(1)),
        (1, june(4), "no_data", june(1)),
    ]


def test_portfolio_health_ranks_ties_equally_with_gaps(rows):
    assert rows(
        "portfolio_health",
        workspaces=clients(1, 2, 3, 4),
        digest_runs=[digest_run(1), digest_run(8), digest_run(9, completed=False)],
        channel_fetches=[
            fetch(8),
            fetch(8, "failed", client=2),
            fetch(8, "failed", client=3),
        ],
        metric_snapshots=[snapshot(1, 10), snapshot(8, 20), snapshot(1, 5, client=2)],
    ) == [
        (1, None, 20, 1.0, None, 1, 1, 1, 1),
        (2, None, 5, None, None, 1, 1, 0, 2),
        (3, None, None, None, None, 1, 1, 0, 2),
        (4, None, None, None, None, 0, 0, 0, 4),
    ]


def test_campaign_day_is_counted_once_in_latest_risk_band(rows):
    feed = [
        make_paid_search_row(1, 30, 3),
        make_paid_search_row(2, 10, 0),
        make_paid_search_row(1, 5, 0, 2, location=None),
    ]
    readings = [reading(1, 0.1), reading(1, 0.7, run="w1")]
    assert rows(
        "performance_by_risk_band", paid_search_feed=feed, weather_readings=readings
    ) == [
        (1, SEARCH, "HIGH", 1, 30, 100, 3, 10.0, 0.03),
        (1, SEARCH, "UNKNOWN", 2, 15, 200, 0, None, 0.0),
    ]


def test_correlation_is_null_for_constant_factor(rows):
    assert rows(
        "weather_performance_correlation",
        workspaces=clients(1, category="retail"),
        paid_search_feed=[
            make_paid_search_row(day, 10, conversions)
            for day, conversions in {1: 3, 2: 1, 3: 2}.items()
        ],
        weather_readings=[reading(day, day / 10) for day in (1, 2, 3)],
    ) == [
        ("retail", "campaign_risk_index", 3, -0.5),
        ("retail", "max_temp_c", 3, None),
        ("retail", "precipitation_mm", 3, None),
        ("retail", "precipitation_prob", 3, -0.5),
        ("retail", "temp_variance_c", 3, None),
        ("retail", "windspeed_kmh", 3, None),
    ]


def test_extreme_risk_days_break_ties_by_earliest_date_and_require_six_days(rows):
    risk_by_day = {1: 0.5, 2: 0.5, 3: 0.9, 4: 0.5, 5: 0.1, 6: 0.5}
    feed = [
        make_paid_search_row(day, 10, day, campaign)
        for campaign in (1, 2)
        for day in range(campaign, 7)
    ]
    readings = [reading(*day_risk) for day_risk in risk_by_day.items()]
    worst_days, best_days = (
        [june(day) for day in days] for days in ((3, 1, 2), (5, 1, 2))
    )
    assert rows(
        "extreme_day_performance", paid_search_feed=feed, weather_readings=readings
    ) == [(SEARCH, 1, 6, worst_days, best_days, 0.02, 0.026666667, True)]


def test_spend_at_risk_uses_seven_day_lookback_and_forecast_windows(rows):
    assert rows(
        "spend_at_risk",
        workspaces=clients(1, target_locations=["Ash", "Ash", None, "Elm"]),
        paid_search_feed=[make_paid_search_row(day, 35) for day in (17, 18, 24, 25)],
        weather_readings=[
            *[reading(day, 0.7) for day in (24, 25, 31, 32)],
            reading(26, 0.1),
        ],
    ) == [(1, "Ash", 3, 2, june(25), 70, 20.0), (1, "Elm", 0, 0, None, 0, 0.0)]


def test_anomaly_weather_risk_is_weighted_by_spend(rows):
    assert rows(
        "anomaly_weather_context",
        metric_snapshots=[
            snapshot(day, day, metric) for day in (7, 14) for metric in ("cpa", "spend")
        ],
        paid_search_feed=[
            make_paid_search_row(7, 0),
            make_paid_search_row(8, 30),
            make_paid_search_row(14, 10),
            make_paid_search_row(15),
        ],
        weather_readings=[reading(7), reading(8, 0.2), reading(14, 0.6), reading(15)],
    ) == [(1, SEARCH, "cpa", june(14), 1.0, 2, 0.3, 0, None)]


def test_budget_pacing_flags_deviation_of_exactly_thirty_percent(rows):
    result = rows(
        "budget_pacing",
        workspaces=clients(1, monthly_budget=Decimal(300))
        + clients(2, monthly_budget=Decimal(0)),
        paid_search_feed=[
            make_paid_search_row(day, spend)
            for day, spend in enumerate([99, 13, 9, -1])
        ],
    )
    assert len(result) == 31 + 24
    assert result[31:34] == [
        (1, june(1), 13, 13, 1.3, "over"),
        (1, june(2), 9, 22, 1.1, "on_track"),
        (1, june(3), -1, 21, 0.7, "under"),
    ]


def test_monthly_report_joins_paid_media_web_sessions_and_leads(rows):
    assert rows(
        "client_monthly_report",
        workspaces=clients(1, monthly_budget=Decimal(200)),
        paid_search_feed=[
            make_paid_search_row(0, 20, 2),
            make_paid_search_row(1, 40, 1),
            make_paid_search_row(2, 20, 3, 2),
        ],
        weather_readings=[reading(1, 0.7)],
        web_sessions=[
            session(1, goals=2),
            session(1, goals=2),
            session(2, medium="cpc"),
        ],
        crm_lead_changes=[make_lead(1, 20), make_lead(1, 21, deal_value=Decimal(9))],
    ) == [
        (1, june(-30), 20, 0, 0, 2, 0, 0, 0, 0.1, 10.0, None, SEARCH, 1),
        (1, june(1), 60, 40, 9, 4, 1, 2, 1, 0.3, 15.0, 0.5, SEARCH, 2),
    ]


def test_campaign_movers_report_share_of_absolute_change_when_net_change_is_zero(rows):
    daily_conversions = [(18, 4, 1), (17, 4, 2), (24, 1, 3), (11, 1, 4), (10, 50, 5)]
    feed = [
        make_paid_search_row(day, 10, conversions, campaign)
        for day, conversions, campaign in daily_conversions
    ]
    assert rows("campaign_movers", paid_search_feed=feed) == [
        (1, SEARCH, 1, 4, 10, 1, 0, 0.4),
        (1, SEARCH, 2, -4, -10, 2, 0, 0.4),
        (1, SEARCH, 3, 1, 10, 3, 0, 0.1),
    ]


def test_export_convergence_compares_earlier_exports_to_latest(rows):
    feed = [
        make_paid_search_row(1, 8, 1),
        make_paid_search_row(1, 8, 1),
        make_paid_search_row(1, 10, 2, exported_at=make_timestamp(4)),
    ]
    assert rows(
        "export_settling", paid_search_feed=[*feed, make_paid_search_row(2, 10, 2)]
    ) == [
        (SEARCH, 1, 2, 1, 0.1, 0.25),
        (SEARCH, 3, 1, 0, 0.0, 0.0),
    ]
