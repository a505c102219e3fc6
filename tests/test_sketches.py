"""Check that approximate aggregations stay within their stated error bounds."""

import random

from squallmark.plans import campaigns, channels, weather_reports
from tests.building import (
    make_timestamp,
    digest_run,
    fetch,
    june,
    select_values,
    reading,
    session,
)


def assert_near_quantile(estimate, values, quantile, rank_error):
    count = len(values)
    tolerance = rank_error * len(values) + 1
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    assert any(abs(rank - quantile * count) <= tolerance for rank in ranks)


def test_risk_quantiles(run):
    rng = random.Random(5)
    scores = {
        "Ash": [round(rng.betavariate(2, 5), 3) for _ in range(60_000)],
        "Elm": [0.4],
    }
    readings = [
        reading(index=index, location=name) for name in scores for index in scores[name]
    ]
    unscored = [reading(index=None), reading(index=None, location="Yew")]
    result = run(
        weather_reports.risk_quantiles_approx, weather_readings=readings + unscored
    )
    assert sorted(select_values(result, "location")) == ["Ash", "Elm"]
    for row in result:
        values = scores[row["location"]]
        assert (row["scored_rows"], row["peak_risk_index"]) == (
            len(values),
            max(values),
        )
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}"], values, percentile / 100, 0.01)


def test_delay_quantiles(run):
    rng = random.Random(6)
    fetches = [
        fetch(2, client=client, fetched_at=make_timestamp(3, 2.9 + rng.expovariate(2)))
        for client in range(30_000)
    ]
    delays = [
        (row["fetched_at"] - row["scheduled_at"]).total_seconds() for row in fetches
    ]
    failed_on_retry = [fetch(2, client=-1), fetch(2, "failed", 2, client=-1)]
    (row,) = run(
        channels.fetch_delay_quantiles_approx,
        channel_fetches=fetches + fetches[:99] + failed_on_retry,
    )
    assert (row["week_start"], row["fetch_count"]) == (june(1), len(delays))
    assert row["over_one_hour"] == sum(delay > 3600 for delay in delays)
    for percentile in (50, 95, 99):
        assert_near_quantile(
            row[f"p{percentile}_seconds"], delays, percentile / 100, 0.002
        )


def test_distinct_visitors_per_period_ignore_row_order_and_duplicates(run):
    rng = random.Random(7)
    bulk_sessions = [
        session(session_id, rng.randint(1, 7), visitor=rng.randrange(40_000))
        for session_id in range(80_000)
    ]
    repeat_visits = [
        session(-day, day, "cpc", visitor=1, client=2) for day in (1, 2, 8)
    ]
    anonymous_sessions = [session(-9, 3, client=2), session(-10, 3, client=3)]
    sessions = bulk_sessions + repeat_visits + anonymous_sessions
    digest_runs = [digest_run(7), digest_run(7, "rerun")]

    def estimate_visitors(rows):
        result = run(
            campaigns.period_visitors_approx, web_sessions=rows, digest_runs=digest_runs
        )
        return sorted(select_values(result, "client_id", "active_days", "visitors"))

    large_client, small_client = estimate_visitors(sessions)
    assert small_client == (2, 2, 1)
    assert (
        large_client[1] == 7
        and abs(
            large_client[2] / len(set(select_values(bulk_sessions, "visitor_id"))) - 1
        )
        < 0.05
    )
    assert estimate_visitors(sessions[::-1] + bulk_sessions[:5000]) == [
        large_client,
        small_client,
    ]
