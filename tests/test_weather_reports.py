from datetime import date

import pytest

from squallmark.operators.weather import history, reports, verdicts
from squallmark.operators.weather.scoring import score
from squallmark.plans import weather_reports as plans
from squallmark.session import materialize
from squallmark.sources.inputs import Inputs
from tests.building import (
    make_timestamp,
    june,
    make_payload,
    select_values,
    reading,
    make_response,
    collect_rows,
    write_input_tables,
)

AS_OF = date(2026, 5, 26)


def may(day):
    return date(2026, 5, day)


@pytest.fixture(scope="module")
def eight_days(spark, tmp_path_factory):
    """Return eight daily fact rows for one location, starting Wednesday 20 May 2026.

    Risk scores rise from 0.240 to 0.613.
    """
    responses = [make_response(body=make_payload(8, may(20)))]
    folder = write_input_tables(
        tmp_path_factory.mktemp("may"), weather_responses=responses
    )
    inputs = Inputs(spark, folder)
    validated_df = verdicts.validate_requests(inputs["weather_responses"])
    return materialize(verdicts.fact_rows(validated_df, inputs["locations"]))


def test_weekly_risk_summary(eight_days):
    assert reports.weekly_risk_summary(eight_days, AS_OF).collect() == [
        ("Ash", may(24), 0.533, 34.5, 55.0, 26.4, 0, 4, 0),
        ("Ash", may(17), 0.320, 30.5, 15.0, 7.2, 0, 1, 2),
    ]


def test_risk_ranking(eight_days):
    ranking = reports.risk_ranking(eight_days, AS_OF).collect()
    assert ranking == [("Ash", 0.533, 34.5, 55.0, 26.4, 17.5, "MEDIUM", 1)]


def test_risk_trend(eight_days):
    trend = reports.risk_trend(eight_days, AS_OF).collect()
    expected_scores = [0.613, 0.560, 0.507, 0.453, 0.400, 0.347, 0.293, 0.240]
    assert [row.campaign_risk_index for row in trend] == expected_scores
    assert (trend[0][-2:], trend[-1][-2:]) == ((0.560, 0.053), (0.240, None))


def test_extreme_days(eight_days):
    ((_, worst_days, best_days),) = reports.extreme_days(eight_days, AS_OF).collect()
    assert [row.fetch_date.day for row in worst_days + best_days] == [
        27,
        26,
        25,
        20,
        21,
        22,
    ]


def test_heat_stress(eight_days):
    assert reports.heat_stress(eight_days, AS_OF).collect() == [
        ("Ash", 8, 7, 2, 87.5, 41.0, 37.5, "HIGH — consider digital-first mix")
    ]


def test_audit_runs(eight_days):
    assert reports.run_audit(eight_days).collect() == [
        (
            "w1",
            june(22),
            1,
            "WARNING — only 1/5 locations",
            8,
            0.0,
            0.0,
            may(20),
            may(27),
            8,
        )
    ]


def test_report_parameters(eight_days):
    short_trend_df = reports.risk_trend(eight_days, AS_OF, days=1, window=2)
    assert short_trend_df.first().risk_2day_rolling_avg == 0.587
    assert (
        len(reports.extreme_days(eight_days, AS_OF, count=5).first().top_5_best_days)
        == 5
    )
    assert (
        reports.heat_stress(eight_days, AS_OF, hot_from_c=41).first().heat_stress_days
        == 1
    )
    assert (
        reports.run_audit(eight_days, expected_locations=1).first().location_coverage
        == "OK"
    )


def test_weekly_counts_exclude_scores_between_risk_buckets(run):
    readings = [
        reading(index=index)
        for index in (0.299, 0.3, 0.399, 0.4, 0.69, 0.695, 0.7, None)
    ]
    result = run(plans.weekly_risk_summary, weather_readings=readings)
    assert select_values(
        result, "low_risk_days", "medium_risk_days", "high_risk_days"
    ) == [(1, 2, 1)]


def test_weekly_summary_sorts_by_week_and_score_descending(run):
    readings = [reading(24, None, "Elm"), reading(24, 0.1), reading(24, 0.2, "Yew")]
    readings.append(reading(2, 0.9))
    result = run(plans.weekly_risk_summary, weather_readings=[*readings, reading(-6)])
    assert select_values(result, "avg_risk_score") == [0.2, 0.1, None, 0.9]


def test_ranking_ties_on_exact_means_and_sorts_nulls_last(run):
    scores = {
        "a": [0.1, 0.1, 0.7],
        "b": [0.3],
        "c": [0.3, 0.3, 0.299],
        "d": [None],
        "e": [None],
    }
    readings = [
        reading(index=index, location=name) for name in scores for index in scores[name]
    ]
    result = run(plans.risk_ranking, weather_readings=readings)
    columns = ("location", "avg_risk_this_week", "dominant_risk_category", "risk_rank")
    assert select_values(result, *columns) == [
        ("a", 0.3, "HIGH", 1),
        ("b", 0.3, "LOW", 1),
        ("c", 0.3, "LOW", 3),
        ("d", None, None, 4),
        ("e", None, None, 4),
    ]


def test_trend_uses_row_based_window_within_lookback_period(run):
    readings = [
        reading(10, 0.9),
        reading(11, 0.1),
        reading(15, 0.201),
        reading(16, None),
    ]
    result = run(plans.risk_trend, weather_readings=readings)
    assert select_values(
        result, "risk_3day_rolling_avg", "risk_delta_vs_yesterday"
    ) == [
        (0.151, None),
        (0.151, 0.101),
        (0.1, None),
    ]


def test_heat_stress_pct_denominator_includes_missing_temperatures(run):
    readings = [
        reading(max_temp_c=max_temp) for max_temp in (35.0, 34.9, None, float("nan"))
    ]
    (row,) = run(plans.heat_stress, weather_readings=readings)
    assert (row["heat_stress_pct"], row["avg_max_temp_c"]) == (25.0, 35.0)
    assert row["campaign_mix_signal"].startswith("MODERATE")


def test_audit_breaks_ties_between_runs_by_id(run):
    result = run(
        plans.run_audit,
        weather_readings=[reading(run=run_id) for run_id in "kjihgfedcba"],
    )
    assert "".join(select_values(result, "pipeline_run_id")) == "abcdefghij"


def test_weekly_summary_counts_each_day_once_after_deduplication(given):
    readings = [
        reading(index=0.1),
        reading(index=0.8, run="w1", ingested_at=make_timestamp(21)),
    ]
    facts_df = score(given(weather_readings=readings)["weather_readings"])
    summary = collect_rows(
        reports.weekly_risk_summary(
            history.get_latest_daily_records(facts_df), june(25)
        )
    )
    assert select_values(
        summary, "avg_risk_score", "high_risk_days", "low_risk_days"
    ) == [(0.8, 1, 0)]
