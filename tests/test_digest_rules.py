"""Tests for the digest business rules, using cases small enough to verify by hand."""

import re
from decimal import Decimal

import pytest

from squallmark.operators.digest.adapters import Feeds
from squallmark.plans import campaigns, channels, digests, metrics
from tests.building import (
    make_timestamp,
    digest_run,
    fetch,
    june,
    make_lead,
    select_values,
    collect_rows,
    make_paid_search_row,
    session,
    snapshot,
)


def test_period_spans_seven_days_and_rates_are_ratios_of_sums(run):
    feed = [
        make_paid_search_row(13, 999),
        make_paid_search_row(14, 10, 1),
        make_paid_search_row(20, 999),
        make_paid_search_row(21, 999),
    ]
    feed.append(make_paid_search_row(20, 10, 2, exported_at=make_timestamp(23)))
    digest_runs = [digest_run(20), digest_run(20, "rerun")]
    result = run(
        channels.paid_period_metrics, paid_search_feed=feed, digest_runs=digest_runs
    )
    assert sorted(select_values(result, "metric", "value")) == [
        ("clicks", 200),
        ("conversions", 3),
        ("cpa", Decimal("6.666667")),
        ("impressions", 2000),
        ("spend", 20),
    ]


def test_sessions_and_leads_are_grouped_by_business_date(run):
    end_of_day = make_timestamp(20, 18.49)
    next_day = make_timestamp(20, 18.5)
    sessions = [
        session(1, started_at=end_of_day, bounced=True),
        session(2, started_at=next_day),
    ]
    leads = [make_lead(1, 20), make_lead(1, 24, "won"), make_lead(2, 20)]
    tables = {
        "web_sessions": sessions * 2,
        "crm_lead_changes": [
            *leads,
            make_lead(3, 20),
            make_lead(3, 21, is_deleted=True),
        ],
        "digest_runs": [digest_run(20)],
    }
    web_metrics = dict(
        select_values(run(channels.web_period_metrics, **tables), "metric", "value")
    )
    crm_metrics = dict(
        select_values(run(channels.crm_period_metrics, **tables), "metric", "value")
    )
    assert web_metrics == {"sessions": 1, "bounce_rate": 1, "goal_completions": 0}
    assert crm_metrics == {
        "new_leads": 2,
        "mql_rate": Decimal("0.5"),
        "pipeline_value": 0,
    }


def test_single_week_filter_retains_later_lead_updates(given):
    moved_out = [make_lead(1, 20), make_lead(1, 30, created_at=make_timestamp(2))]
    moved_in = [make_lead(2, 2, created_at=make_timestamp(2)), make_lead(2, 25, "won")]
    inputs = given(crm_lead_changes=moved_out + moved_in, digest_runs=[digest_run(20)])
    week_feeds = Feeds.read(inputs).for_periods_ending(june(20), june(20))
    assert week_feeds.lead_changes.count() == 3
    values = dict(
        select_values(
            collect_rows(week_feeds.metric_rows(inputs["digest_runs"])),
            "metric",
            "value",
        )
    )
    assert (values["new_leads"], values["mql_rate"]) == (1, 1)


def test_anomaly_threshold_is_inclusive(run):
    cases = [
        (7, 9.1, True),
        (100, 70, True),
        (100, 129.99, False),
        (0, 5, False),
        (None, 5, False),
    ]
    snapshots = [
        snapshot(day, value, client=client_id)
        for client_id, case in enumerate(cases)
        for day, value in zip((1, 8), case)
    ]
    result = run(metrics.anomaly_flags, metric_snapshots=snapshots)
    flags = select_values(result, "period_end", "client_id", "is_anomaly")
    assert [flag for day, _, flag in sorted(flags) if day == june(8)] == [
        case[2] for case in cases
    ]


def test_client_threshold_overrides_metric_threshold(run):
    overrides = [
        {
            "metric": "spend",
            "client_id": client_id,
            "threshold": threshold and Decimal(threshold),
        }
        for client_id, threshold in [(None, "0.1"), (1, "0.9"), (1, "0.5"), (2, None)]
    ]
    snapshots = [
        snapshot(1, 1),
        snapshot(1, 1, client=2),
        snapshot(1, 1, "cpa", client=3),
    ]
    result = run(
        metrics.anomaly_flags, metric_snapshots=snapshots, anomaly_thresholds=overrides
    )
    assert sorted(
        select_values(result, "client_id", "threshold", "threshold_source")
    ) == [
        (1, Decimal("0.5"), "client"),
        (2, Decimal("0.1"), "metric"),
        (3, Decimal("0.3"), "default"),
    ]


def test_restatement_changes_current_delta_but_not_event_history(run):
    restated = snapshot(1, 200, run_id="rerun", fetched_at=make_timestamp(15))
    tables = {"metric_snapshots": [snapshot(1, 100), snapshot(8, 200), restated]}
    assert select_values(
        run(digests.anomaly_events, **tables), "run_id", "prior_value"
    ) == [("r8", 100)]
    assert (
        dict(select_values(run(metrics.wow_deltas, **tables), "run_id", "rel_change"))[
            "r8"
        ]
        == 0
    )


def test_failed_channel_falls_back_to_last_good_value(run):
    result = run(
        digests.last_good_snapshot,
        digest_runs=[digest_run(day) for day in range(1, 6)],
        channel_fetches=[
            fetch(1, "failed"),
            fetch(2),
            fetch(3, "failed"),
            fetch(4),
            fetch(5),
        ],
        metric_snapshots=[
            snapshot(2, 20),
            snapshot(4, 40, is_stale=True),
            snapshot(5, None),
        ],
    )
    assert sorted(
        select_values(result, "run_id", "value", "period_end", "is_stale")
    ) == [
        ("r2", 20, june(2), False),
        ("r3", 20, june(2), True),
        ("r4", 20, june(2), True),
        ("r5", None, june(5), False),
    ]


def test_outage_lasts_until_fetch_succeeds(run):
    fetch_log = [
        fetch(1, "failed", 4, error="timeout"),
        fetch(3, "failed", 4, error="denied"),
        fetch(4, "failed", 1, error="timeout"),
        fetch(4, "partial", 2),
        fetch(5, "failed"),
    ]
    result = run(channels.channel_outages, channel_fetches=fetch_log)
    assert sorted(
        select_values(
            result, "first_run_id", "total_attempts", "main_error", "recovered_at"
        )
    ) == [
        ("r1", 8, "denied", make_timestamp(5, 3.5)),
        ("r5", 1, None, None),
    ]


def test_constant_series_has_exactly_zero_stddev_and_slope(run):
    tables = {"metric_snapshots": [snapshot(day, 0.1) for day in range(-7, 22)]}
    assert set(
        select_values(run(metrics.rolling_baseline, **tables), "baseline_stddev")
    ) == {None, 0.0}
    assert select_values(
        run(metrics.metric_trends, **tables), "week_count", "slope_per_week"
    ) == [(5, 0.0)]


def test_all_attribution_models_allocate_same_goal_total(run):
    touchpoints = [("cpc", 0), ("social", 2), ("Organic ", 3)]
    sessions = [
        session(i, i, medium, 9, goals) for i, (medium, goals) in enumerate(touchpoints)
    ]
    sessions.append(session(9, medium=None, goals=1))
    result = run(campaigns.goal_attribution, web_sessions=sessions)
    attribution_columns = ("first_touch_goals", "last_touch_goals", "even_split_goals")
    assert sorted(select_values(result, "medium", *attribution_columns)) == [
        ("cpc", 5, 0, 2.0),
        ("organic", 0, 3, 1.0),
        ("social", 0, 2, 2.0),
        ("unknown", 1, 1, 1.0),
    ]


def test_custom_range_rejects_end_before_start(spark, empty_folder):
    with pytest.raises(ValueError, match="after its end"):
        campaigns.custom_range_metrics(spark, empty_folder, june(2), june(1))


def test_narrative_has_three_sentences(run):
    conversions = [snapshot(day, 10, "conversions") for day in (1, 8)]
    tables = {
        "digest_runs": [digest_run(8)],
        "channel_fetches": [fetch(8)],
        "metric_snapshots": [snapshot(1, 1000), snapshot(8, 1500), *conversions],
    }
    assert select_values(run(digests.digest_narrative, **tables), "narrative") == [
        "This week spend was 1,500.00 (up 50.0%), conversions were 10 (level), blended CPA was "
        "150.00 (up 50.0%). The only flagged move is spend on paid search, up 50.0%. "
        "Figures for paid search are stale, so read them with care."
    ]


def test_narratives_cite_only_values_from_their_own_digest(spark, sample_folder):
    narratives = collect_rows(digests.digest_narrative(spark, sample_folder))
    narrative_by_key = {
        (row["run_id"], row["client_id"]): row["narrative"] for row in narratives
    }
    records = collect_rows(digests.client_digest(spark, sample_folder))
    assert len(records) == len(narratives) > 0
    for record in records:
        narrative = narrative_by_key[record["run_id"], record["client_id"]]
        values = [
            *(record["summary"] or {}).values(),
            *select_values(record["anomalies"], "rel_change"),
        ]
        allowed_values = [
            abs(float(value)) for value in values if isinstance(value, float | Decimal)
        ]
        assert len(re.findall(r"\.(?: |$)", narrative)) == 3
        for digits, percent in re.findall(r"(\d[\d,]*(?:\.\d+)?)(%?)", narrative):
            cited = float(digits.replace(",", "")) / (100 if percent else 1)
            assert min(abs(cited - value) for value in allowed_values) <= (
                0.00051 if percent else 0.0051
            )
