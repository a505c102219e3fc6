"""Data quality checks that a payload's scored rows must pass before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.errors import InvalidRowsError
from squallmark.functions.evaluation import prebuilt
from squallmark.operators.weather.fields import REQUEST_KEY

# Non-nullable key and lineage columns, mapped to the rule that a null value violates.
NOT_NULL_RULES = {
    "fetch_date": "null_date",
    "location": "null_location",
    "pipeline_run_id": "null_run_id",
    "ingested_at": "null_ingested_at",
}
_MAX_REPORTED_VIOLATIONS = 5


def require_columns(df: DataFrame) -> None:
    """Raise ``InvalidRowsError`` if a column required by the checks is missing."""
    required_columns = (*NOT_NULL_RULES, "campaign_risk_index")
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise InvalidRowsError(f"The rows lack the columns {missing_columns}.")


@prebuilt
def row_faults() -> Column:
    """Aggregate a payload's rows into an array of rule violations, most basic first.

    Only the risk index is range-checked, so an outlier measure passes if the index is in [0, 1].
    A row with a null ``day_index`` is a placeholder for an empty payload.
    """
    is_data_row = F.col("day_index").isNotNull()
    risk_index = F.col("campaign_risk_index")
    is_out_of_range = ~risk_index.between(0, 1)
    invalid_scores = F.collect_list(
        F.when(is_out_of_range, F.struct("day_index", risk_index.alias("value")))
    )
    violations = [
        _build_violation("no_rows", F.count_if(~is_data_row)),
        *[
            _build_violation(rule, F.count_if(is_data_row & F.isnull(name)))
            for name, rule in NOT_NULL_RULES.items()
        ],
        _build_violation(
            "score_out_of_range",
            F.size(invalid_scores),
            F.sort_array(invalid_scores)["value"],
        ),
        _build_violation(
            "duplicate_date",
            F.count("fetch_date") - F.size(F.collect_set("fetch_date")),
        ),
    ]
    return F.filter(F.array(*violations), lambda violation: violation["bad_rows"] > 0)


def _build_violation(
    rule: str, bad_row_count: Column, bad_values: Column | None = None
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        bad_row_count.cast("bigint").alias("bad_rows"),
        F.lit(bad_values).cast("array<double>").alias("bad_values"),
    )


def row_violations(df: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one row per run, location and violated rule, given flattened or fact table rows.

    ``expected`` lists the runs and locations that should have rows.
    """
    require_columns(df)
    if "day_index" not in df.columns:
        df = df.withColumn("day_index", F.coalesce(F.unix_date("fetch_date"), F.lit(0)))
    if expected is not None:
        actual_keys = df.select(*REQUEST_KEY).distinct()
        missing_keys = (
            expected.select(*REQUEST_KEY)
            .distinct()
            .join(actual_keys, list(REQUEST_KEY), "left_anti")
        )
        df = df.unionByName(missing_keys, allowMissingColumns=True)
    return (
        df.groupBy(*REQUEST_KEY)
        .agg(row_faults().alias("faults"))
        .select(*REQUEST_KEY, F.posexplode("faults").alias("position", "fault"))
        .select(*REQUEST_KEY, "fault.*", (F.col("position") == 0).alias("is_first"))
    )


def require_valid_rows(df: DataFrame, expected: DataFrame | None = None) -> None:
    """Validate a manually built batch, raising ``InvalidRowsError`` on any rule violation."""
    if (
        violations := row_violations(df, expected)
        .filter("is_first")
        .take(_MAX_REPORTED_VIOLATIONS)
    ):
        examples = "; ".join(
            f"{row.location} in run {row.pipeline_run_id}: {row.rule} ({row.bad_rows})"
            for row in violations
        )
        raise InvalidRowsError(f"The batch breaks row rules, for example {examples}.")
