"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values are sampled from short lists, so ties, nulls, duplicates, boundary values and orphaned keys
are common.
"""

import random
from decimal import Decimal
from itertools import product

from squallmark.operators.digest.fields import HEADLINE_METRICS
from squallmark.operators.weather.fields import MEASURES
from tests.building import ABSENT, make_timestamp, june, make_payload

LOCATIONS = ["Ash", "ash", "Ash ", "Élan, East", "O'Dell", "ｚ", "𝔸", ""]
CHANNELS = {
    **HEADLINE_METRICS,
    "paid_social": ("spend", "cpa", "ctr"),
    "radio": ("spend",),
}
CLIENT_IDS = [-3, 0, 1, 2, 2**40]
NAN, INFINITY = float("nan"), float("inf")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        **_generate_weather_tables(rng),
        **_generate_feed_tables(rng),
        **_generate_digest_tables(rng),
    }
    for name, rows in tables.items():
        if name not in ("locations", "workspaces", "digest_runs"):
            rows += rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 40
        rng.shuffle(rows)
    return tables


def _random_amount(rng, *options):
    amount = rng.choice(options)
    return None if amount is None else Decimal(str(amount))


def _random_body(rng):
    choice = rng.choice
    start_date = june(rng.randint(18, 30))
    field = choice(list(MEASURES))
    values = [
        1,
        2.675,
        " 2.5 ",
        "1e1",
        "",
        "n/a",
        "1d",
        "NaN",
        "1e999",
        None,
        True,
        [3],
        {"a": 1},
    ]
    dates = [
        "2025-06-20",
        "2025-06-21",
        "2025-06-22",
        "2025-06-31",
        "2025-6-2",
        None,
        20250620,
    ]
    edge_case_factories = [
        lambda: choice(
            [
                None,
                "",
                "<html>",
                "[]",
                "7",
                "null",
                "{}",
                '{"daily":null}',
                '{"daily":"{}"}',
            ]
        ),
        lambda: choice(
            ['{"daily":{}}', '{"Daily":{}}', '{"daily":[]}', "{'daily':{}}"]
        ),
        lambda: choice(
            [
                make_payload()[:-9],
                make_payload() + " x",
                make_payload() + make_payload(),
                f"[{make_payload()}]",
            ]
        ),
        lambda: make_payload(
            3,
            start_date,
            **{field: choice([ABSENT, None, [], [1], "[1,2,3]", {"a": 1}])},
        ),
        lambda: make_payload(
            3, start_date, time=choice([ABSENT, None, [], "2025-06-20"])
        ),
        lambda: make_payload(3, start_date, time=rng.choices(dates, k=3)),
        lambda: make_payload(
            3, start_date, precipitation_probability_max=[250, 120, -300]
        ),
        lambda: make_payload(
            3, start_date, weathercode=ABSENT, weather_code=[1, 2, 3], Time=None
        ),
    ]
    if rng.random() < 0.3:
        return choice(edge_case_factories)()
    return make_payload(4, start_date, **{field: rng.choices(values, k=4)})


def _generate_weather_tables(rng):
    choice = rng.choice
    responses = [
        {
            "pipeline_run_id": f"w{run}",
            "location": location,
            "attempt": attempt,
            "received_at": make_timestamp(
                choice([20, 22, 23]), choice([0, 18.5, 23.99])
            ),
            "status": choice([200] * 9 + [304, 400, 404, 429, 503, None]),
            "body": _random_body(rng),
        }
        for run in range(8, 60)
        for location in rng.sample(LOCATIONS, choice([1, 2, 4]))
        for attempt in choice([[1], [1], [1, 2], [2, 3], [1, 2, 3], [0, 3, 4], [4]])
    ]
    readings = [
        {
            "fetch_date": june(day),
            "location": location,
            "country": choice(["India", "Nepal"]),
            "latitude": choice([9.5, None]),
            "max_temp_c": choice(
                [35.0, 34.99, 40.0, 2.675, -0.25, 31.45, 28.125, None, NAN, INFINITY]
            ),
            "min_temp_c": choice([2.675, 0.0, 24.46, 19.95, 36.0, 21.0, 25.0, None]),
            "precipitation_mm": choice([0.05, 0.1, 0.2, 0.0499, 1011.45, None, NAN]),
            "precipitation_prob": (
                None if location == "ｚ" else choice([0.0, 35.0, 79.0, 100.0, 120.0])
            ),
            "windspeed_kmh": choice(
                [0.0, 0.15, 30.0, 59.85, 60.0, 164.2, 45.0, -INFINITY]
            ),
            "weathercode": choice([1.0, NAN]),
            "pipeline_run_id": f"w{run}",
            "ingested_at": make_timestamp(
                choice([2, 12, 20, 22, 26]), choice([0, 18.5, 18.49])
            ),
        }
        for run, location, day in product(range(14), LOCATIONS[1:], range(-8, 33))
        if rng.random() < (0.2 if run % 3 else 0.01)
    ]
    locations = [
        {
            "location": location,
            "latitude": choice([8.25, None]),
            "longitude": choice([77.5, None]),
        }
        for location in LOCATIONS[:-2]
    ]
    return {
        "locations": locations,
        "weather_responses": responses,
        "weather_readings": readings,
    }


def _generate_feed_tables(rng):
    choice = rng.choice

    def generate_exports():
        for campaign, day, export in product(range(9), range(-42, 27), range(2)):
            if rng.random() < (0.75 if campaign % 4 else 0.08):
                yield june(day), {
                    "campaign_id": campaign,
                    "client_id": (
                        CLIENT_IDS[campaign % 5]
                        if rng.random() < 0.95
                        else choice(CLIENT_IDS)
                    ),
                    "location": (
                        LOCATIONS[campaign % 8]
                        if rng.random() < 0.8
                        else choice([*LOCATIONS, None])
                    ),
                    "impressions": choice([0, 3, 640, None]),
                    "exported_at": make_timestamp(day + 1 + export),
                }

    def generate_actions():
        action_types = [
            "link_click",
            "link_click",
            "conversion",
            "conversion",
            "Conversion",
            None,
        ]
        counts = [1, 8, 30, None]
        actions = [
            {"action_type": choice(action_types), "action_count": choice(counts)}
            for _ in range(6)
        ]
        return choice([actions, actions, actions, actions, [*actions, None], [], None])

    search_rows = [
        {
            **row,
            "report_date": day,
            "cost_micros": choice(
                [1, 2_500_000, 7_000_001, 9_100_000, 13_000_000, 0, -500_000, None]
            ),
            "click_count": choice([1, 3, 7, 40, 64, 90, 0, None]),
            "conversions": choice([0, 1, 2, 3, 16, -1, None]),
        }
        for day, row in generate_exports()
    ]
    spend_values = ["1.5", " 12 ", "7", "9.100000", "30", "-0.000001"]
    spend_values += ["1.1234567", "1e3", "4\n", "", None]
    social_rows = [
        {
            **row,
            "date_start": day,
            "spend": choice(spend_values),
            "reach_7d": choice([5, None]),
            "actions": generate_actions(),
        }
        for day, row in generate_exports()
    ]
    medium_values = [
        "organic",
        " Organic ",
        "ORGANIC",
        "organic\t",
        "organİc",
        "cpc",
        "É",
        "  ",
        "",
        None,
    ]
    sessions = [
        {
            "session_id": session_id,
            "client_id": choice(CLIENT_IDS),
            "visitor_id": choice([1, 1, 2, 3, session_id, None]),
            "started_at": make_timestamp(rng.randint(1, 24), choice([0, 18.49, 18.5])),
            "received_at": make_timestamp(25),
            "medium": choice(medium_values),
            "bounced": choice([True, False, None]),
            "goal_completions": choice([0, 0, 1, 3, -1, None]),
        }
        for session_id in range(400)
    ]
    leads = [
        {
            "lead_id": lead_id,
            "client_id": choice(CLIENT_IDS),
            "created_at": make_timestamp(rng.randint(1, 24), choice([0, 18.49, 18.5])),
            "updated_at": make_timestamp(25, version),
            "stage": choice(["new", "mql", "MQL", "opportunity", "won", "lost", None]),
            "deal_value": _random_amount(rng, 0.01, 999_999_999_999.99, -5, None),
            "is_deleted": choice([False, False, True, None]),
        }
        for lead_id in range(150)
        for version in range(choice([1, 2, 4]))
    ]
    return {
        "paid_search_feed": search_rows,
        "paid_social_feed": social_rows,
        "web_sessions": sessions,
        "crm_lead_changes": leads,
    }


def _generate_digest_tables(rng):
    choice = rng.choice
    runs = [
        {
            "run_id": f"{choice('aZé')}{day}-{rerun}",
            "period_end": june(day),
            "started_at": make_timestamp(day + choice([1, 1, 1, 2, 9])),
            "completed_at": choice([make_timestamp(40)] * 4 + [None]),
        }
        for day in range(-24, 25)
        for rerun in range(choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    fetches, snapshots = [], []
    for run, client_id, channel in product(runs, CLIENT_IDS, CHANNELS):
        key = {"run_id": run["run_id"], "client_id": client_id, "channel": channel}
        day = (run["period_end"] - june(0)).days
        for attempt in choice([[], [1], [1], [1, 2], [2, 4]]):
            fetches.append(
                {
                    **key,
                    "attempt": attempt,
                    "scheduled_at": make_timestamp(day + choice([1, 1, 1, 2])),
                    "fetched_at": make_timestamp(
                        day + 1, choice([2.5, 3.25, 4, 4.000001])
                    ),
                    "outcome": choice(
                        ["ok", "ok", "ok", "partial", "failed", "failed", "OK"]
                    ),
                    "error": choice([None, None, "timeout", "Timeout", "é"]),
                }
            )
        for metric in CHANNELS[channel]:
            if rng.random() < 0.85:
                end_day = day - choice([0] * 19 + [1])
                snapshots.append(
                    {
                        **key,
                        "metric": metric,
                        "value": _random_amount(
                            rng, 7, 7, 9.1, 70, 100, 129.99, -7, 0.000001, 0, None
                        ),
                        "period_start": june(end_day - 6),
                        "period_end": june(end_day),
                        "fetched_at": make_timestamp(
                            day + choice([1, 1, 1, 8, 9]), 3.5 + choice([0, 1e-6])
                        ),
                        "is_stale": rng.random() < 0.2,
                    }
                )
    workspaces = [
        {
            "client_id": client_id,
            "client_name": choice([' "A/B" ', None]),
            "category": category,
            "monthly_budget": _random_amount(rng, 300, 310, 700, 0, None),
            "channels": choice([["web", None, "web", "tv"], list(CHANNELS), [], None]),
            "target_locations": choice(
                [["ash", None, "ash", "Nowhere"], LOCATIONS, LOCATIONS, None]
            ),
        }
        for client_id, category in zip(
            [*CLIENT_IDS[1:], 99], ["toys", "toys", "Toys", None, "toys"]
        )
    ]
    overrides = [
        {
            "metric": choice(["spend", "cpa", "sessions", "Spend"]),
            "client_id": choice([1, 2, None]),
            "threshold": _random_amount(rng, 0, 0.1, 0.3, 13, None),
        }
        for _ in range(12)
    ]
    return {
        "digest_runs": [run for run in runs if rng.random() < 0.95],
        "channel_fetches": fetches,
        "metric_snapshots": snapshots,
        "workspaces": workspaces,
        "anomaly_thresholds": overrides,
    }
