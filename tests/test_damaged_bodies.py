"""Check that Spark parses fuzzed synthetic response bodies exactly as Python's JSON parser does."""

import json
import math
import random
import re

import pyarrow as pa

from squallmark.operators.weather import payloads
from squallmark.operators.weather.fields import MEASURES, REQUIRED_FIELDS
from tests.building import make_payload

TOKEN_PATTERN = re.compile(r'"[^"]*"|[\w.-]+|\S')
FUZZ_TOKENS = [
    *'{ } [ ] , : " \\ [] {} [[1]] {"a":[1]} null true NaN Infinity -0 01 1. .5 +1 0x1 1e2'.split(),
    *'1e999 1e-999 "" "2.5" "1,5" "NaN" "INF" "-Infinity" "daily" "time" \'a\' /**/'.split(),
    *['"\\u0074ime"', '"\\u0032"', '"\\x"', '"a\tb"', "\n", "\ufeff", ""],
    *["9" * 45, "0." + "3" * 45],
    *['"x":{"daily":1},', '"end_of_body":true,', ',{"end_of_body":true}]'],
]


def generate_fuzzed_bodies(count):
    rng = random.Random(1)
    for _ in range(count):
        tokens = [*TOKEN_PATTERN.findall(make_payload(2)), ""]
        numeric_indices = [
            index for index, token in enumerate(tokens) if token[:1].isdigit()
        ]
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.choice(
                rng.choice([numeric_indices, range(len(tokens)), [0, 1, 4, -1]])
            )
            tokens[index] = rng.choice(FUZZ_TOKENS) + rng.choice(
                ["", "", tokens[index]]
            )
        yield "".join(tokens)


def refuse(text):
    raise ValueError(text)


def parse_finite_float(value):
    if isinstance(value, bool | list | dict | None):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def reference_parse(body):
    """Return whether a body is readable, the first rule it violates, and its measures if valid."""
    try:
        payload = json.loads(body, parse_constant=refuse)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return False, "not_object", None
    daily = payload.get("daily")
    if not isinstance(daily, dict):
        return "daily" not in payload, "missing_daily", None
    lengths = {
        name: len(values) for name, values in daily.items() if isinstance(values, list)
    }
    is_readable = "time" in lengths or "time" not in daily
    if not daily.keys() >= set(REQUIRED_FIELDS):
        return is_readable, "missing_fields", None
    if not lengths.get("time"):
        return is_readable, "empty_series", None
    if any(lengths.get(name) != lengths["time"] for name in MEASURES):
        return True, "length_mismatch", None
    return (
        True,
        None,
        [[parse_finite_float(value) for value in daily[name]] for name in MEASURES],
    )


def test_parser_matches_reference_on_fuzzed_bodies(spark):
    responses_df = spark.createDataFrame(
        pa.table({"body": sorted(set(generate_fuzzed_bodies(80_000)))})
    )
    rows = payloads.parse(responses_df).collect()
    mismatches = []
    for body, is_readable, violation, series in rows:
        measures = series and [
            [parse_finite_float(value) for value in series[name]] for name in MEASURES
        ]
        if (is_readable, violation and violation.rule, measures) != reference_parse(
            body
        ):
            mismatches.append(body)
    assert mismatches == []
    assert sum(row.series is not None for row in rows) > 1000
