"""Helpers for inspecting Spark results and comparing them with DuckDB reference results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from squallmark.plans.sql import load_statement
from squallmark.sources.inputs import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        return pa.table(connection.sql(query))


def copy_inputs_with_history(
    folder: str,
    target_dir: Path,
    snapshot_filter: str = "true",
    completed_at: str = "now()",
) -> str:
    """Copy ``folder``, appending the weather load and the latest digest run to the history tables.

    Only that run's snapshots that match the SQL predicate ``snapshot_filter`` are appended.
    """
    latest_run_sql = (
        "SELECT run_id FROM digest_runs ORDER BY started_at DESC, run_id DESC LIMIT 1"
    )
    override_queries = {
        "digest_runs": f"""
            SELECT * REPLACE (if(run_id = ({latest_run_sql}), {completed_at}, completed_at) AS completed_at)
            FROM digest_runs""",
        "metric_snapshots": f"""
            FROM metric_snapshots UNION ALL BY NAME
            FROM ({load_statement("digest_run")}) AS added
            ANTI JOIN metric_snapshots USING (run_id, client_id, channel, metric) WHERE {snapshot_filter}""",
        "weather_readings": f"""
            FROM weather_readings UNION ALL BY NAME
            FROM ({load_statement("weather_ingest")}) AS added
            ANTI JOIN weather_readings USING (pipeline_run_id, location, fetch_date)""",
    }
    with connect_duckdb(folder) as connection:
        for name in SCHEMAS:
            relation = connection.sql(override_queries.get(name, f"FROM {name}"))
            relation.select(*connection.view(name).columns).write_parquet(
                f"{target_dir}/{name}.parquet"
            )
    return str(target_dir)


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> int:
    """Assert that the schema and rows match DuckDB's, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(folder, query)
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, tolerating floating-point summation error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"\n{got}\ninstead of\n{wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After an action on ``df``, this shows the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
