import calendar
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squallmark.functions import dates, numbers, risk, text


@pytest.fixture(scope="module")
def x(spark):
    return F.col("x")


def evaluate(spark, expression, values, data_type=pa.float64()):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("places", [2, 3])
def test_binary_rounding_matches_python_near_ties(spark, x, places):
    values = [(2 * step + 1) / (2 * 10**places) for step in range(-50_000, 50_000)]
    values += [0.125, 2.675, 1234.565, 0.0005, 1e-300, 4.4e12 + 0.125, 1e300]
    expected = [round(value, places) for value in values]
    assert evaluate(spark, numbers.round_binary(x, places), values) == expected


@settings(max_examples=10, deadline=None, database=None)
@for_all(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=200), st.integers(0, 3))
def test_binary_rounding_matches_python_for_arbitrary_floats(spark, x, values, places):
    expected = [round(value, places) for value in values]
    assert evaluate(spark, numbers.round_binary(x, places), values) == expected


@pytest.mark.parametrize(
    ("values", "places", "mean"),
    [
        ([0.001, 0.002], 3, 0.002),
        ([-0.1, -0.2], 1, -0.2),
        ([0.0499999, None], 1, 0.0),
        ([0.04999, 0.05001], 1, 0.1),
        ([None], 1, None),
        ([1e30, 3e30], 1, pytest.approx(2e30)),
    ],
)
def test_rounded_mean_rounds_ties_away_from_zero(spark, x, values, places, mean):
    assert evaluate(spark, numbers.rounded_mean(x, places), values) == [mean]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_match_decimal_arithmetic_under_any_partitioning(
    spark, x, partitions
):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-9000, 9000)) / 100 for _ in range(4)] for _ in range(2000)
    ]
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = spark.createDataFrame(rows, "g int, x double").repartition(partitions)
    result = (
        df.groupBy("g")
        .agg(numbers.rounded_sum(x, 1), numbers.rounded_mean(x, 2))
        .collect()
    )
    for group_id, total, mean in result:
        exact_total = sum(groups[group_id])
        assert total == float(exact_total.quantize(Decimal("0.1"), ROUND_HALF_UP))
        assert mean == float((exact_total / 4).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_rounded_ratio_avoids_double_rounding_just_below_tie(spark, x):
    ratio = numbers.rounded_ratio(F.lit(Decimal("500000")), x, 6)
    divisors = [10**12 + 1, 10**12, 0]
    assert evaluate(spark, ratio, divisors, pa.int64()) == [0, Decimal("1e-6"), None]


@pytest.mark.parametrize(
    ("high", "low", "swing", "midpoint"),
    [
        (34.1, 24.0, 10.1, 29.05),
        (34.123, 24.456, 9.67, 29.29),
        (2.675, 2.675, 0.0, 2.67),
        (0.25, 0.0, 0.25, 0.12),
        (20.0, 25.0, -5.0, 22.5),
        (None, 24.0, None, None),
        (34.0, None, None, None),
    ],
)
def test_temperature_features(spark, high, low, swing, midpoint):
    extremes = [F.lit(value).cast("double") for value in (high, low)]
    features = risk.temperature_range(*extremes), risk.temperature_midpoint(*extremes)
    assert tuple(spark.range(1).select(*features).first()) == (swing, midpoint)


def test_risk_index_caps_temperature_range_and_wind_but_not_rain(spark, x):
    cases = {
        (0, 0, 0): 0.0,
        (15, 100, 60): 1.0,
        (30, 100, 120): 1.0,
        (10.1, 10, 12): 0.292,
        (0, 120, 0): 0.6,
        (-15, 0, 0): -0.3,
        (None, 10, 12): None,
        (10, None, 12): None,
        (10, 10, None): None,
    }
    risk_index = risk.DEFAULT_RISK_MODEL.index(x[0], x[1], x[2])
    assert evaluate(spark, risk_index, list(cases), pa.list_(pa.float64())) == list(
        cases.values()
    )


def test_risk_band_lower_bounds_are_inclusive(spark, x):
    cases = {
        0.95: "HIGH",
        0.7: "HIGH",
        0.699: "MEDIUM",
        0.4: "MEDIUM",
        0.399: "LOW",
        None: None,
    }
    assert evaluate(spark, risk.DEFAULT_RISK_MODEL.band(x), list(cases)) == list(
        cases.values()
    )


def test_risk_weights_can_be_overridden(spark, x):
    wind_only_model = risk.RiskModel(
        temp_weight=0, rain_weight=0, wind_weight=1, wind_cap_kmh=100
    )
    assert evaluate(spark, wind_only_model.index(x, x, x), [25.0]) == [0.25]


def test_week_start_defaults_to_sunday_and_is_configurable(spark, x):
    days = [date(2024, 1, day) for day in (20, 21, 27)]
    sundays = evaluate(spark, dates.week_start(x), days, pa.date32())
    mondays = evaluate(spark, dates.week_start(x, calendar.MONDAY), days, pa.date32())
    assert [day.day for day in sundays] == [14, 21, 21]
    assert [day.day for day in mondays] == [15, 15, 22]


def test_timestamp_to_date_ignores_session_time_zone(spark, x):
    timestamps = [
        datetime(2025, 6, 1, *time, tzinfo=UTC) for time in ((0, 0), (18, 29), (18, 30))
    ]
    data_type = pa.timestamp("us", "UTC")
    assert [
        day.day for day in evaluate(spark, dates.utc_date(x), timestamps, data_type)
    ] == [1, 1, 1]
    assert [
        day.day
        for day in evaluate(spark, dates.business_date(x), timestamps, data_type)
    ] == [1, 1, 2]


@pytest.mark.parametrize(
    ("parser", "accepted", "refused"),
    [
        (
            text.parse_number,
            {"2.5": 2.5, " -3 ": -3, "1e2": 100, ".5": 0.5},
            ["", "trace", "1d", "0x1p3", "NaN", "Infinity", "1e999", "1,5", "true"],
        ),
        (
            text.parse_amount,
            {" 12.50 ": Decimal("12.5"), "-0.000001": Decimal("-1e-6")},
            ["", "+1", "1.", "1e3", "1.1234567", "1234567890123", "4\n", "٣"],
        ),
        (
            text.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-6-1",
                "2025-06",
                " 2025-06-01",
                "2025-06-01T00:00",
                "0000-01-01",
            ],
        ),
        (text.plain_label, {" Organic ": "organic", "ÉA\t": "Éa\t"}, [None]),
    ],
)
def test_text_parsing_is_strict(spark, x, parser, accepted, refused):
    result = evaluate(spark, parser(x), [*accepted, *refused], pa.string())
    assert result == [*accepted.values(), *[None] * len(refused)]
