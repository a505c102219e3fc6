"""Check model fits against naive reference implementations and forecasts against holdout data."""

import statistics
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from squallmark.errors import ConvergenceError
from squallmark.operators.digest.fields import POINT_KEY
from squallmark.operators.models import conversions, thresholds, weather_effects
from squallmark.operators.models.expected_ranges import compute_expected_ranges
from squallmark.plans import channels, digests, metrics, models, sql, weather_reports
from squallmark.sources.inputs import Inputs
from tests.building import (
    june,
    select_values,
    reading,
    collect_rows,
    make_paid_search_row,
    snapshot,
)
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, query_name, predicate):
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT * FROM ({sql.load_statement(query_name)}) WHERE {predicate}"
        ).df()


def reference_trimmed_stats(changes):
    remaining, iterations = list(changes), 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [change for change in remaining if abs(change - mean) <= 3 * stddev]
        if inliers == remaining:
            return {
                "observations": len(changes),
                "kept": len(remaining),
                "rounds": iterations,
                "normal_mean": mean,
                "normal_stddev": stddev,
                "proposed_threshold": 3 * stddev,
            }
        remaining, iterations = inliers, iterations + 1


def test_threshold_calibration(spark, folder):
    deltas = table(folder, "wow_deltas", "NOT is_stale AND rel_change IS NOT NULL")
    expected = [
        {
            "client_id": int(client_id),
            "metric": metric,
            **reference_trimmed_stats(group.rel_change.tolist()),
        }
        for (client_id, metric), group in deltas.groupby(["client_id", "metric"])
        if len(group) >= 28
    ]
    assert max(select_values(expected, "rounds")) > 1
    assert_same_rows(
        collect_rows(models.threshold_calibration(spark, folder)), expected
    )


def test_outlier_trimming_iterates_until_only_equal_values_remain(spark):
    changes = [0.1] * 30 + [10.0**power for power in range(1, 41)]
    rows = [(1, "spend", False, change) for change in changes]
    schema = "client_id int, metric string, is_stale boolean, rel_change double"
    result_df = thresholds.calibrate_thresholds(spark.createDataFrame(rows, schema))
    assert result_df.collect() == [(1, "spend", 70, 30, 40, 0.1, 0, 0)]


def test_backtest_counts_holdout_alerts_using_training_thresholds(spark, folder):
    expected = {}
    deltas = table(folder, "wow_deltas", "NOT is_stale AND rel_change IS NOT NULL")
    flags = table(folder, "anomaly_flags", "true")[[*POINT_KEY, "is_anomaly"]]
    for key, group in deltas.merge(flags).groupby(["client_id", "metric"]):
        is_training = group.period_end.astype(str) <= "2025-06-18"
        train = group[is_training]
        holdout = group[~is_training]
        if len(train) >= 28 and len(holdout) > 0:
            proposed_threshold = reference_trimmed_stats(train.rel_change.tolist())[
                "proposed_threshold"
            ]
            would_flag = holdout.rel_change.abs() >= proposed_threshold
            expected[key] = (len(holdout), holdout.is_anomaly.sum(), would_flag.sum())
    result = models.threshold_backtest(spark, folder, june(18)).collect()
    assert expected and {row[:2]: row[-3:] for row in result} == expected


def test_band_lifts_match_iterative_proportional_fitting(spark, folder):
    valid_filter = (
        "click_count > 0 AND conversions >= 0 AND category || risk_category IS NOT NULL"
    )
    expected = {}
    for category, campaign_days in table(
        folder, "campaign_weather", valid_filter
    ).groupby("category"):
        grouped = campaign_days.groupby(["channel", "campaign_id", "risk_category"])
        clicks = grouped.click_count.sum().unstack().fillna(0)
        conversion_counts = grouped.conversions.sum().unstack().fillna(0)
        clicks = clicks[conversion_counts.LOW > 0]
        conversion_counts = conversion_counts[conversion_counts.LOW > 0]
        bands = list(clicks.columns[clicks.sum() > 0])
        clicks = clicks[bands].to_numpy(float)
        conversion_counts = conversion_counts[bands].to_numpy(float)
        lifts = np.ones(len(bands))
        for _ in range(3000):
            lifts = conversion_counts.sum(axis=0) / (
                conversion_counts.sum(axis=1) / (clicks @ lifts) @ clicks
            )
        lifts /= lifts[bands.index("LOW")]
        expected |= {(category, band): lift for band, lift in zip(bands, lifts)}
    result = models.risk_band_lift(spark, folder).collect()
    assert expected and {row[:2]: row.lift for row in result} == pytest.approx(
        expected, rel=1e-9
    )


BAND_DAYS_SCHEMA = """category string, channel string, campaign_id int, risk_category string,
    click_count bigint, conversions bigint"""


def test_band_lifts_control_for_campaign_mix(spark):
    rows = [
        ("mix", "c", 1, "LOW", 1000, 10),
        ("mix", "c", 1, "HIGH", 200, 1),
        ("mix", "c", 2, "LOW", 10, 4),
        ("mix", "c", 2, "HIGH", 1000, 200),
        ("mix", "c", 2, "MEDIUM", 50, 0),
        ("mix", "c", 3, "HIGH", 50, 50),
        ("calm", "c", 4, "LOW", 5, 1),
    ]
    result = weather_effects.estimate_risk_band_lift(
        spark.createDataFrame(rows, BAND_DAYS_SCHEMA)
    ).collect()
    assert {row[:2]: row.lift for row in result} == pytest.approx(
        {
            ("mix", "LOW"): 1,
            ("mix", "MEDIUM"): 0,
            ("mix", "HIGH"): 0.5,
            ("calm", "LOW"): 1,
        }
    )


def test_unconverged_fit_raises_convergence_error(spark):
    band_counts = [
        (1, "LOW", 9, 1),
        (1, "HIGH", 1, 9),
        (2, "LOW", 1, 9),
        (2, "HIGH", 500, 1),
    ]
    campaign_days_df = spark.createDataFrame(
        [("a", "c", *row) for row in band_counts], BAND_DAYS_SCHEMA
    )
    with pytest.raises(ConvergenceError):
        weather_effects.estimate_risk_band_lift(campaign_days_df, max_steps=1)


def test_risk_weights_match_coordinate_descent(spark, folder):
    rates = table(folder, "relative_rates", "campaign_risk_index IS NOT NULL")
    result = {
        row.category: row
        for row in models.risk_weight_calibration(spark, folder).collect()
    }
    assert result.keys() == set(rates.category)
    for category, campaign_days in rates.groupby("category"):
        temp_score = (campaign_days.temp_variance_c / 15).clip(upper=1)
        wind_score = (campaign_days.windspeed_kmh / 60).clip(upper=1)
        columns = [
            temp_score,
            campaign_days.precipitation_prob / 100,
            wind_score,
            1 - campaign_days.relative_rate,
        ]
        covariance = np.cov(columns, aweights=campaign_days.click_count.to_numpy(float))
        coefs = np.zeros(3)
        for i in [0, 1, 2] * 500:
            negative_gradient = covariance[i, 3] - covariance[i, :3] @ coefs
            coefs[i] = max(0, coefs[i] + negative_gradient / covariance[i, i])
        is_fitted = len(campaign_days) >= 30 and coefs.any()
        row = result[category]
        assert (row.campaign_days, row.is_fitted) == (len(campaign_days), is_fitted)
        assert row[2:5] == pytest.approx(
            coefs / coefs.sum() if is_fitted else (0.3, 0.5, 0.2)
        )


def test_risk_weights_use_defaults_without_enough_days_or_adverse_effect(run):
    conversion_fns = {
        "rain hurts": lambda day: 50 - day,
        "rain helps": lambda day: day,
        "steady": lambda day: 7,
    }
    feed = [
        make_paid_search_row(
            day, conversions=conversion_fn(day), campaign=client_id, client=client_id
        )
        for client_id, conversion_fn in enumerate(conversion_fns.values())
        for day in range(30)
    ]
    feed += [
        make_paid_search_row(day, conversions=50 - day, campaign=3, client=3)
        for day in range(29)
    ]
    result = run(
        models.risk_weight_calibration,
        paid_search_feed=feed,
        weather_readings=[
            reading(day, day / 100, windspeed_kmh=7.0) for day in range(30)
        ],
        workspaces=[
            {"client_id": client_id, "category": category}
            for client_id, category in enumerate([*conversion_fns, "young"])
        ],
    )
    assert sorted(select_values(result, "category", "rain_weight", "is_fitted")) == [
        ("rain helps", 0.5, False),
        ("rain hurts", 1.0, True),
        ("steady", 0.5, False),
        ("young", 0.5, False),
    ]


def test_outlook_scores_each_target_location_and_day_with_category_weights(
    spark, folder
):
    calibration = models.risk_weight_calibration(spark, folder).collect()
    weights_by_category = {row.category: row[2:5] for row in calibration}
    observations = collect_rows(weather_reports.latest_observations(spark, folder))
    weather_by_key = {(row["location"], row["fetch_date"]): row for row in observations}

    def compute_risk_index(observation, weights):
        if observation is None or observation["campaign_risk_index"] is None:
            return None
        temp_score = min(observation["temp_variance_c"] / 15, 1)
        wind_score = min(observation["windspeed_kmh"] / 60, 1)
        rain_score = observation["precipitation_prob"] / 100
        return round(
            temp_score * weights[0] + rain_score * weights[1] + wind_score * weights[2],
            3,
        )

    expected = {}
    for client in Inputs(spark, folder)["workspaces"].collect():
        weights = weights_by_category.get(client.category, (0.3, 0.5, 0.2))
        for key in product(
            set(client.target_locations or []) - {None}, map(june, range(25, 32))
        ):
            expected[client.client_id, *key] = compute_risk_index(
                weather_by_key.get(key), weights
            )
    result = models.client_risk_outlook(spark, folder).collect()
    assert len(result) == len(expected) > 0
    assert {row[:3]: row.client_risk_index for row in result} == expected


def test_response_curves_handle_exact_fits_and_degenerate_campaigns(run):
    feed = [
        make_paid_search_row(day, day**2, click_count=3 * day) for day in range(1, 29)
    ]
    feed += [make_paid_search_row(day, day, campaign=2) for day in range(1, 29)]
    feed += [
        make_paid_search_row(day, campaign=3, click_count=day) for day in range(1, 29)
    ]
    result = run(models.spend_response_curves, paid_search_feed=feed)
    exact_fit, constant_fit = sorted(
        select_values(result, "campaign_id", "intercept", "elasticity", "r_squared")
    )
    assert exact_fit == pytest.approx((1, np.log(3), 0.5, 1))
    assert constant_fit == (2, pytest.approx(np.log(100)), 0, None)


def test_forecast_beats_campaign_mean_baseline_on_holdout(spark, larger_folder):
    result = models.conversion_forecast(spark, larger_folder).toArrow().to_pandas()
    forecast_mae = (
        (result.predicted_conversions - result.actual_conversions).abs().mean()
    )
    baseline_mae = (
        (result.baseline_conversions - result.actual_conversions).abs().mean()
    )
    assert len(result) > 200 and forecast_mae < 0.6 * baseline_mae


def test_forecast_handles_edge_cases_without_holdout_leakage(spark, awkward_folder):
    campaign_days_df = channels.paid_campaign_days(spark, awkward_folder)
    weather_df = weather_reports.latest_observations(spark, awkward_folder)

    def run_forecast(df):
        workspaces_df = Inputs(spark, awkward_folder)["workspaces"]
        dataset_df = conversions.build_model_dataset(df, weather_df, workspaces_df)
        return collect_rows(
            conversions.backtest(dataset_df, june(10)).drop("actual_conversions")
        )

    predictions = run_forecast(campaign_days_df)
    factor = F.when(F.col("report_date") > june(10), 9).otherwise(1)
    outcome_columns = ("conversions", "click_count")
    perturbed_df = campaign_days_df.withColumns(
        {name: F.col(name) * factor for name in outcome_columns}
    )
    assert_same_rows(run_forecast(perturbed_df), predictions)
    assert all(
        0 <= value < 1000
        for value in select_values(predictions, "predicted_conversions")
    )

    valid_days = table(
        awkward_folder, "paid_campaign_days", "spend > 0 AND conversions >= 0"
    )
    is_training = valid_days.report_date.astype(str) <= "2025-06-10"
    has_enough_history = (
        is_training.groupby([valid_days.channel, valid_days.campaign_id]).transform(
            "sum"
        )
        >= 14
    )
    assert len(predictions) == (has_enough_history & ~is_training).sum() > 0


def assert_calibrated_and_tighter_than_the_flat_rule(result):
    value = result.value.astype(float)
    prior = result.prior_value.astype(float)

    def compute_interval_score(lower, upper):
        exceedance = (lower - value).clip(lower=0) + (value - upper).clip(lower=0)
        return ((upper - lower + 20 * exceedance) / (value.abs() + prior.abs())).sum()

    baseline_score = compute_interval_score(
        prior - 0.3 * prior.abs(), prior + 0.3 * prior.abs()
    )
    assert (
        compute_interval_score(result.lower_bound, result.upper_bound)
        < 0.3 * baseline_score
    )
    assert 0.06 < result.is_anomaly.mean() < 0.14


def test_learned_ranges_are_calibrated_on_holdout(spark, larger_folder):
    result = models.learned_anomaly_detector(spark, larger_folder).toArrow().to_pandas()
    assert_calibrated_and_tighter_than_the_flat_rule(result)


def test_learned_ranges_in_digest_are_calibrated_and_determine_stored_anomalies(
    spark, larger_folder
):
    result = digests.digest_detector_swap(spark, larger_folder).toArrow().to_pandas()
    assert result.is_anomaly.equals(result.in_events) and result.is_anomaly.equals(
        result.in_digest
    )
    assert_calibrated_and_tighter_than_the_flat_rule(
        result[result.prior_value != 0].dropna()
    )


def test_learned_ranges_capture_extreme_heavy_tails(run):
    """Every series increases from 100 to 1,000, a change of over 30 times its assumed spread."""
    series_starts = [(client_id, -6 if client_id else 1) for client_id in range(300)]
    rows = [
        snapshot(day + 7 * week, 100 * 10**week, client=client_id)
        for client_id, day in series_starts
        for week in (0, 1)
    ]
    (row,) = run(models.learned_anomaly_detector, metric_snapshots=rows)
    assert 950 < row["upper_bound"] < 1000


def test_learned_ranges_handle_edge_cases_without_lookahead(spark, awkward_folder):
    deltas_df = metrics.wow_deltas(spark, awkward_folder)
    result = collect_rows(compute_expected_ranges(deltas_df, june(2)))
    eligible_filter = "NOT is_stale AND value IS NOT NULL AND prior_value <> 0 AND period_end > '2025-06-02'"
    assert len(result) == len(table(awkward_folder, "wow_deltas", eligible_filter))
    scored_rows = select_values(
        result, "value", "lower_bound", "upper_bound", "is_anomaly"
    )
    for value, lower, upper, is_anomaly in scored_rows:
        assert -np.inf < lower <= upper < np.inf and is_anomaly == (
            not lower <= float(value) <= upper
        )

    def get_bounds_through_cutoff(rows):
        rows_through_cutoff = [row for row in rows if row["period_end"] <= june(12)]
        return sorted(
            select_values(
                rows_through_cutoff,
                "client_id",
                "channel",
                "metric",
                "lower_bound",
                "upper_bound",
            )
        )

    factor = F.when(F.col("period_end") >= june(12), 50).otherwise(1)
    perturbed_ranges_df = compute_expected_ranges(
        deltas_df.withColumn("value", F.col("value") * factor), june(2)
    )
    assert get_bounds_through_cutoff(
        collect_rows(perturbed_ranges_df)
    ) == get_bounds_through_cutoff(result)


def test_series_with_only_stale_history_gets_expected_range(run):
    snapshots = [snapshot(1, 100, is_stale=True), snapshot(8, 500)]
    (row,) = run(models.learned_anomaly_detector, metric_snapshots=snapshots)
    assert row["lower_bound"] < 100 < row["upper_bound"] and row["is_anomaly"]


def test_suggestions_allocate_full_budget_without_reducing_conversions(spark, folder):
    result = models.budget_suggestions(spark, folder).toArrow().to_pandas()
    assert len(result) > 0 and (result.suggested_spend >= 0).all()
    for _, allocations in result.groupby("client_id"):
        assert float(allocations.suggested_spend.sum()) == pytest.approx(
            float(allocations.week_budget.max())
        )
        assert (
            allocations.conversions_as_suggested.sum()
            >= allocations.conversions_at_same_mix.sum() - 1e-9
        )


def test_suggestions_shift_budget_away_from_forecast_storm(run):
    feed, readings = [], []
    for campaign_id, (location, forecast_risk) in enumerate(
        {"Calm": 0.0, "Storm": 0.5}.items()
    ):
        for day in range(1, 25):
            readings.append(reading(day, day % 2 / 2, location))
            feed.append(
                make_paid_search_row(
                    day, 100, 10 if day % 2 else 40, campaign_id, location=location
                )
            )
        readings += [reading(day, forecast_risk, location) for day in range(25, 32)]
    workspaces = [{"client_id": 1, "monthly_budget": Decimal(6000)}]
    tables = {
        "paid_search_feed": feed,
        "weather_readings": readings,
        "workspaces": workspaces,
    }
    spend = dict(
        select_values(
            run(models.budget_suggestions, **tables), "location", "suggested_spend"
        )
    )
    assert spend["Calm"] + spend["Storm"] == 1400
    assert 0.75 * 700 <= spend["Storm"] < 600


def test_every_paid_channel_and_target_location_gets_a_suggestion(run):
    budgets = {1: Decimal(3000), 2: Decimal(0), 3: None, 4: Decimal(300), 5: None}
    shared_targeting = {
        "channels": ["paid_search", "web"],
        "target_locations": ["Ash", "Elm", "Elm"],
    }
    rows = run(
        models.budget_suggestions,
        workspaces=[
            {
                "client_id": client_id,
                "monthly_budget": budgets[client_id],
                **shared_targeting,
            }
            for client_id in budgets
        ],
        paid_search_feed=[
            make_paid_search_row(20, 200, campaign=client_id, client=client_id)
            for client_id in (1, 2, 3)
        ],
    )
    assert sorted(
        select_values(rows, "client_id", "location", "budget_source", "suggested_spend")
    ) == [
        (1, "Ash", "monthly_budget", 665),
        (1, "Elm", "monthly_budget", 35),
        (2, "Ash", "monthly_budget", 0),
        (2, "Elm", "monthly_budget", 0),
        (3, "Ash", "last_week_spend", 190),
        (3, "Elm", "last_week_spend", 10),
        (4, "Ash", "monthly_budget", 35),
        (4, "Elm", "monthly_budget", 35),
        (5, "Ash", "none", 0),
        (5, "Elm", "none", 0),
    ]
