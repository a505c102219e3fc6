"""Compare plans with their reference SQL, where it exists, on sample and edge-case data.

Every plan must also return no rows for empty input.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from squallmark.plans import sql
from squallmark.plans.catalogue import PLANS
from tests.comparing import assert_matches_sql

STATEMENTS = {
    **{name: name for name in PLANS if name in sql.names()},
    "stream_latest_observations": "current_risk",
    "stream_weekly_risk": "weekly_risk",
    "stream_anomaly_alerts": "anomaly_alerts",
    "stream_channel_status": "channel_status",
    "stream_web_metrics": "web_periods",
    "stream_lead_upsert": "current_leads",
}
CASES = [
    *[(data, name) for data in ("sample", "awkward") for name in STATEMENTS],
    *[("empty", name) for name in PLANS],
]


def check(spark, data, folder, name):
    result_df = PLANS[name](spark, folder)
    if data == "empty":
        assert result_df.collect() == []
    else:
        row_count = assert_matches_sql(
            result_df, folder, sql.load_statement(STATEMENTS[name])
        )
        assert row_count > 0, "the comparison proves nothing without rows"


@pytest.fixture(scope="module")
def checks(request, spark, sample_folder, awkward_folder, empty_folder):
    """Run the selected cases concurrently; one case on data this small leaves most cores idle."""
    folders = {
        "sample": sample_folder,
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            check, spark, folder=folders[case["data"]], **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_plan_returns_expected_rows(checks, data, name):
    checks[data, name].result()
