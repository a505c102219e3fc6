"""Physical plan scalability checks: predicate pushdown, column pruning, shuffles and joins."""

import re

import pytest

from squallmark.operators.digest.adapters import Feeds
from squallmark.plans.catalogue import PLANS
from squallmark.sources.inputs import Inputs
from tests.building import june
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def full_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: .*?, ReadSchema", get_physical_plan(df))
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("weekly_risk_summary", "GreaterThanOrEqual(fetch_date,2025-05-26)"),
        ("extreme_days", "GreaterThanOrEqual(fetch_date,2025-05-26)"),
        ("heat_stress", "GreaterThanOrEqual(fetch_date,2025-05-26)"),
        ("run_audit", "In(pipeline_run_id"),
        ("payload_violations", "LessThan(status,400)"),
        ("spend_at_risk", "GreaterThanOrEqual(fetch_date,2025-06-25)"),
        ("spend_at_risk", "GreaterThanOrEqual(date_start,2025-06-18)"),
        ("budget_pacing", "GreaterThanOrEqual(report_date,2025-05-01)"),
        ("channel_cards", "In(metric"),
    ],
)
def test_filters_are_pushed_down(spark, sample_folder, name, condition):
    assert condition in get_pushed_filters(PLANS[name](spark, sample_folder))


def test_digest_pushes_date_filters_down_to_feeds(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    weekly_feeds = Feeds.read(inputs).for_periods_ending(june(20), june(20))
    filters = get_pushed_filters(weekly_feeds.metric_rows(inputs["digest_runs"]))
    for column in ("report_date", "date_start", "started_at"):
        assert f"GreaterThanOrEqual({column},2025-06-1" in filters


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("heat_stress", "precipitation_prob"),
        ("high_risk_spells", "latitude"),
        ("missing_dates", "max_temp_c"),
        ("channel_freshness", "error_detail"),
        ("web_period_metrics", "landing_page"),
        ("budget_pacing", "actions"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_folder, name, column):
    schemas = re.findall(
        r"ReadSchema: .*", get_physical_plan(PLANS[name](spark, sample_folder))
    )
    assert schemas and column not in " ".join(schemas)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("risk_score", 0),
        ("latest_observations", 1),
        ("weather_run_outcomes", 2),
        ("row_violations", 1),
    ],
)
def test_shuffle_counts(spark, sample_folder, name, shuffles):
    assert (
        get_physical_plan(PLANS[name](spark, sample_folder)).count("- Exchange")
        == shuffles
    )


def test_highly_compressed_log_is_not_broadcast(spark, sample_folder):
    plan = get_physical_plan(PLANS["last_good_snapshot"](spark, sample_folder))
    assert (
        "SortMergeJoin [client_id" in plan
        and "BroadcastHashJoin [client_id" not in plan
    )
