"""Validate the weather service's JSON payloads and flatten their parallel arrays.

Most bodies are valid, and a typed schema parses those fastest. The rest are reparsed as maps of
variants, which distinguish missing fields from null ones and isolate errors to a single element.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.errors import SquallmarkError
from squallmark.functions import json_text
from squallmark.functions.dates import utc_date
from squallmark.functions.evaluation import evaluate_once, prebuilt
from squallmark.functions.numbers import finite_or_null, sum_or_zero
from squallmark.functions.text import parse_date, parse_number
from squallmark.operators.joins import lookup
from squallmark.operators.weather.fields import MEASURES, REQUIRED_FIELDS, RESPONSE_KEY
from squallmark.session import materialize

_VARIANT_ARRAY_TYPE = "array<variant>"
_SERIES_SCHEMA = "time array<string>, " + ", ".join(
    f"{field} array<double>" for field in MEASURES
)

# Pairs of (required field, fallback alias).
_FieldAliases = frozenset[tuple[str, str]]


def parse(
    responses: DataFrame, spellings: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each ``body`` and add three columns.

    ``is_readable``
        False if the body is not a JSON object, or if ``daily`` or ``daily.time`` has the wrong
        type. Such a response counts as a failed fetch rather than as invalid data.
    ``shape_fault``
        The first shape rule the body violates, with details; null if there are no violations.
    ``series``
        The required arrays, with NaN for non-numeric measures; null if the shape is invalid.

    ``spellings`` maps a required field to an alias to use when that field is missing.
    """
    field_aliases = frozenset((spellings or {}).items())
    needs_fallback = F.isnull("_flawless")
    strict_parsed = (
        responses.withColumn(
            "_frame",
            json_text.parse_with_sentinel("body", f"daily struct<{_SERIES_SCHEMA}>"),
        )
        .withColumn("_flawless", evaluate_once(_parse_series_strict()))
        .withColumn("_flawed", F.when(needs_fallback, F.col("body")))
    )
    fallback_series = F.when(
        F.isnull("shape_fault"), _parse_series_lenient(field_aliases)
    )
    return (
        _with_daily(strict_parsed, "_flawed")
        .withColumn("_layout", _describe_required_fields(field_aliases))
        .withColumn(
            "shape_fault",
            evaluate_once(F.when(needs_fallback, _first_shape_violation())),
        )
        .select(
            *responses.columns,
            (~needs_fallback | _is_readable()).alias("is_readable"),
            "shape_fault",
            F.coalesce("_flawless", fallback_series).alias("series"),
        )
    )


def _with_daily(responses: DataFrame, body_column: str) -> DataFrame:
    """Parse the body and its ``daily`` into the maps ``_members`` and ``_daily`` (null for non-objects)."""
    parsed_columns = {
        "_frame": json_text.parse_with_sentinel(body_column),
        "_daily": json_text.parse_json_strict(body_column, "daily map<string,variant>")[
            "daily"
        ],
    }
    daily = F.when(F.isnotnull("_members"), json_text.deduplicate_keys("_daily"))
    return (
        responses.withColumns(parsed_columns)
        .withColumn("_members", json_text.extract_complete_object("_frame"))
        .withColumn("_daily", evaluate_once(daily))
    )


@prebuilt
def _parse_series_strict() -> Column:
    """Return the typed series if the body has a valid shape and all measures are numeric or null."""
    daily = F.get("_frame", 0)["daily"]
    day_count = F.array_size(daily["time"])
    is_valid = json_text.extract_complete_object("_frame").isNotNull() & (day_count > 0)
    for field in MEASURES:
        is_valid &= F.array_size(daily[field]) == day_count
    return F.when(is_valid, daily)


def _resolve_field_names(spellings: _FieldAliases) -> dict[str, Column]:
    resolved_names = {field: F.lit(field) for field in REQUIRED_FIELDS}
    for field, alias in spellings:
        if field not in resolved_names:
            raise SquallmarkError(
                f"{field} is none of the required fields {REQUIRED_FIELDS}."
            )
        resolved_names[field] = F.when(
            F.map_contains_key("_daily", field), field
        ).otherwise(alias)
    return resolved_names


@prebuilt
def _parse_series_lenient(spellings: _FieldAliases) -> Column:
    """Parse the series element by element. The body must have a valid shape."""

    def parse_measure(text: Column) -> Column:
        return F.when(
            text.isNotNull(), F.coalesce(parse_number(text), F.lit(float("nan")))
        )

    string_arrays = {
        field: F.col("_daily")[name].try_cast("array<string>")
        for field, name in _resolve_field_names(spellings).items()
    }
    measures = [
        F.transform(string_arrays[field], parse_measure).alias(field)
        for field in MEASURES
    ]
    return F.struct(string_arrays["time"].alias("time"), *measures)


@prebuilt
def _describe_required_fields(spellings: _FieldAliases) -> Column:
    """Return each required field's presence and length (null for non-arrays), in field order."""
    daily = F.col("_daily")
    resolved_names = _resolve_field_names(spellings)

    def describe_field(field: Column, resolved_name: Column) -> Column:
        return F.struct(
            field.alias("name"),
            F.map_contains_key(daily, resolved_name).alias("is_present"),
            F.array_size(daily[resolved_name].try_cast(_VARIANT_ARRAY_TYPE)).alias(
                "length"
            ),
        )

    field_metadata = F.zip_with(
        F.lit(list(resolved_names)), F.array(*resolved_names.values()), describe_field
    )
    return F.when(daily.isNotNull(), field_metadata)


@prebuilt
def _is_readable() -> Column:
    time_field = F.col("_layout")[0]
    return (
        F.when(F.isnull("_members"), False)
        .when(F.isnull("_daily"), ~F.map_contains_key("_members", "daily"))
        .otherwise(~time_field["is_present"] | time_field["length"].isNotNull())
    )


@prebuilt
def _first_shape_violation() -> Column:
    field_metadata = F.col("_layout")
    day_count = field_metadata[0]["length"]
    missing_fields = F.filter(field_metadata, lambda field: ~field["is_present"])[
        "name"
    ]
    mismatch = F.get(
        F.filter(field_metadata, lambda field: ~field["length"].eqNullSafe(day_count)),
        0,
    )
    return (
        F.when(F.isnull("_members"), _build_violation("not_object"))
        .when(F.isnull("_daily"), _build_violation("missing_daily"))
        .when(
            F.size(missing_fields) > 0,
            _build_violation("missing_fields", F.array_join(missing_fields, ",")),
        )
        .when(day_count.isNull() | (day_count == 0), _build_violation("empty_series"))
        .when(
            mismatch.isNotNull(),
            _build_violation(
                "length_mismatch", mismatch["name"], day_count, mismatch["length"]
            ),
        )
    )


def _build_violation(
    rule: str,
    field_names: Column | None = None,
    expected_length: Column | None = None,
    actual_length: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(field_names).cast("string").alias("field_names"),
        F.lit(expected_length).cast("int").alias("expected_length"),
        F.lit(actual_length).cast("int").alias("actual_length"),
    )


def find_shape_violations(responses: DataFrame) -> DataFrame:
    """Return one row per response with an invalid shape, reporting the first rule it violates."""
    invalid_responses = parse(responses).filter(F.col("shape_fault").isNotNull())
    return invalid_responses.select(*RESPONSE_KEY, "shape_fault.*").distinct()


def flatten(parsed: DataFrame) -> DataFrame:
    """Explode each parsed response into one typed row per day, with a zero-based ``day_index``.

    Invalid dates and measures become null; ``coerced_values`` counts the measures coerced to null.
    A response with no days produces one row with a null ``day_index``.
    """
    daily_values = F.col("cells")
    arrays = [F.col("series")[name].alias(name) for name in REQUIRED_FIELDS]
    typed_columns = {
        "fetch_date": parse_date(daily_values["time"]),
        "ingested_at": F.col("received_at"),
        **{
            column: finite_or_null(daily_values[field])
            for field, column in MEASURES.items()
        },
    }
    coerced_flags = [
        daily_values[field].isNotNull() & F.isnull(column)
        for field, column in MEASURES.items()
    ]
    return (
        parsed.select(
            "*", F.posexplode_outer(F.arrays_zip(*arrays)).alias("day_index", "cells")
        )
        .withColumns(typed_columns)
        .withColumn("coerced_values", sum(flag.cast("int") for flag in coerced_flags))
        .drop("series", "cells")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count occurrences and non-array values of each ``daily`` field, per received date.

    Nearly all bodies share a few schemas, so they are aggregated by schema before exploding fields.
    """
    observed_fields = F.transform(
        F.map_entries("_daily"),
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            entry["value"].try_cast(_VARIANT_ARRAY_TYPE).isNotNull().alias("is_array"),
        ),
    )
    schema_counts = materialize(
        _with_daily(responses, "body")
        .filter(F.col("_daily").isNotNull())
        .select(
            *RESPONSE_KEY,
            utc_date("received_at").alias("received_on"),
            observed_fields.alias("seen"),
        )
        .distinct()
        .groupBy("received_on", "seen")
        .agg(F.count("*").alias("bodies"))
    )
    # A null ``is_array`` includes a required field in the output without counting it as present.
    required_fields = F.transform(
        F.lit(list(REQUIRED_FIELDS)),
        lambda name: F.struct(name.alias("field_name"), F.lit(None).alias("is_array")),
    )
    is_array = F.col("is_array")
    body_count = F.col("bodies")
    field_counts = (
        schema_counts.select(
            "received_on", "bodies", F.inline(F.concat("seen", required_fields))
        )
        .groupBy("received_on", "field_name")
        .agg(
            sum_or_zero(F.when(is_array.isNotNull(), body_count)).alias("present"),
            sum_or_zero(F.when(~is_array, body_count)).alias("non_arrays"),
        )
    )
    daily_totals = schema_counts.groupBy("received_on").agg(
        F.sum(body_count).alias("payloads")
    )
    return lookup(field_counts, daily_totals, ["received_on"]).select(
        "received_on",
        "field_name",
        F.col("field_name").isin(*REQUIRED_FIELDS).alias("is_required"),
        "payloads",
        "present",
        "non_arrays",
    )
