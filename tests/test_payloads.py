"""Tests for fetch outcomes, payload validation, flattening and row validation.

The malformed response bodies are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from squallmark.errors import InvalidRowsError
from squallmark.operators.weather import quality
from squallmark.operators.weather.scoring import as_facts
from squallmark.plans import weather_loads as plans
from tests.building import (
    ABSENT,
    make_timestamp,
    june,
    make_payload,
    select_values,
    reading,
    make_response,
    collect_rows,
)


def test_first_terminal_attempt_determines_fetch_outcome(run):
    scenarios = {
        "at once": ([200], ("ok", 1, 0)),
        "third time": ([503, None, 200], ("ok", 3, 6)),
        "throttled": ([429, 200], ("ok", 2, 2)),
        "refused": ([404, 200], ("rejected", 1, 0)),
        "too late": ([503, 503, 503, 200], ("exhausted", 3, 6)),
        "cut short": ([None], ("exhausted", 1, 0)),
    }
    responses = [
        make_response(name, attempt=attempt, status=status)
        for name, (statuses, _) in scenarios.items()
        for attempt, status in enumerate(statuses, start=1)
    ]
    result = run(plans.fetch_outcomes, weather_responses=responses * 2)
    assert sorted(
        select_values(result, "location", "outcome", "attempts", "wait_seconds")
    ) == sorted((name, *expected) for name, (_, expected) in scenarios.items())


def test_payload_validation_reports_first_violated_rule(run):
    cases = [
        (make_payload(), "ok", None),
        (f" {make_payload(extra=1)}\n", "ok", None),
        (None, "unreadable", ("not_object", None, None, None)),
        ("[]", "unreadable", ("not_object", None, None, None)),
        (make_payload()[:-1], "unreadable", ("not_object", None, None, None)),
        (make_payload() + "]", "unreadable", ("not_object", None, None, None)),
        (make_payload() + ",1", "unreadable", ("not_object", None, None, None)),
        ('{"hourly": {"daily": {}}}', "ok", ("missing_daily", None, None, None)),
        ('{"daily": null}', "unreadable", ("missing_daily", None, None, None)),
        (
            make_payload(weathercode=ABSENT, time=ABSENT),
            "ok",
            ("missing_fields", "time,weathercode", None, None),
        ),
        (make_payload(0), "ok", ("empty_series", None, None, None)),
        (make_payload(time=None), "unreadable", ("empty_series", None, None, None)),
        (
            make_payload(weathercode=[1, 2, 3]),
            "ok",
            ("length_mismatch", "weathercode", 2, 3),
        ),
        (
            make_payload(precipitation_sum="[1, 2]", weathercode=[]),
            "ok",
            ("length_mismatch", "precipitation_sum", 2, None),
        ),
    ]
    responses = [make_response(str(index), case[0]) for index, case in enumerate(cases)]
    requests = run(plans.fetch_outcomes, weather_responses=responses)
    outcomes = dict(select_values(requests, "location", "outcome"))
    violations = run(plans.payload_violations, weather_responses=responses)
    details = select_values(
        violations, "rule", "field_names", "expected_length", "actual_length"
    )
    violations_by_location = dict(zip(select_values(violations, "location"), details))
    for index, (body, outcome, violation) in enumerate(cases):
        assert (outcomes[str(index)], violations_by_location.get(str(index))) == (
            outcome,
            violation,
        ), body


def test_only_invalid_array_elements_are_coerced_to_null(run):
    precipitation = [1, "x", None, " 2.5 ", True, [4], "", 0.1]
    tables = {
        "weather_responses": [
            make_response(body=make_payload(8, precipitation_sum=precipitation))
        ]
    }
    daily_rows = sorted(
        run(plans.flatten_daily, **tables), key=lambda row: row["day_index"]
    )
    assert select_values(daily_rows, "precipitation_mm") == [
        1.0,
        None,
        None,
        2.5,
        None,
        None,
        None,
        0.1,
    ]
    assert select_values(daily_rows, "fetch_date", "max_temp_c")[7] == (june(27), 41.0)
    assert set(select_values(daily_rows, "ingested_at")) == {make_timestamp(22)}
    assert select_values(
        run(plans.batch_profile, **tables), "row_count", "coerced_values"
    ) == [(8, 4)]


def test_double_overflow_counts_as_coerced_value(run):
    body = make_payload(2, precipitation_sum=[777, None]).replace("777", "1e999")
    profile = run(plans.batch_profile, weather_responses=[make_response(body=body)])
    assert select_values(profile, "coerced_values") == [1]


def test_large_payload_is_fully_validated_and_not_truncated(run):
    num_days = 200_000
    body = make_payload(
        num_days, precipitation_probability_max=[10] * (num_days - 1) + [300]
    )
    dead_letters = run(plans.dead_letters, weather_responses=[make_response(body=body)])
    assert (
        select_values(dead_letters, "rule") == ["score_out_of_range"]
        and dead_letters[0]["body"] == body
    )


def test_row_violations_count_invalid_rows_per_rule(run):
    times = ["2025-06-20", "soon", "2025-06-20", "2025-06-20", None]
    invalid_payload = make_payload(
        5, time=times, precipitation_probability_max=[300, 0, -200, 0, None]
    )
    accepted_payload = make_payload(
        1, precipitation_probability_max=[120], temperature_2m_min=[35]
    )
    responses = [
        make_response("Ash", invalid_payload),
        make_response("Elm", accepted_payload),
    ]
    result = run(plans.row_violations, weather_responses=responses)
    assert select_values(
        result, "location", "rule", "bad_rows", "bad_values", "is_first"
    ) == [
        ("Ash", "null_date", 2, None, True),
        ("Ash", "score_out_of_range", 2, [1.74, -0.753], False),
        ("Ash", "duplicate_date", 2, None, False),
    ]


@pytest.fixture
def facts(given):
    return as_facts(
        given(weather_readings=[reading(1), reading(2)])["weather_readings"]
    )


def test_validation_accepts_valid_rows(facts):
    quality.require_valid_rows(facts, expected=facts)


@pytest.mark.parametrize("column", [*quality.NOT_NULL_RULES, "campaign_risk_index"])
def test_validation_rejects_missing_column(facts, column):
    with pytest.raises(InvalidRowsError, match=column):
        quality.require_valid_rows(facts.drop(column))


@pytest.mark.parametrize(("column", "rule"), quality.NOT_NULL_RULES.items())
def test_validation_rejects_nulls(facts, column, rule):
    with pytest.raises(InvalidRowsError, match=rf"{rule} \(2\)"):
        quality.require_valid_rows(facts.withColumn(column, F.nullif(column, column)))


def test_payload_without_rows_is_reported_as_violation(facts):
    expected_df = facts.withColumn("location", F.lit("Elm"))
    violations = collect_rows(quality.row_violations(facts, expected_df))
    assert select_values(violations, "location", "rule") == [("Elm", "no_rows")]
