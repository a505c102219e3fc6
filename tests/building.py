"""Test data factories with sensible defaults, so that tests specify only the relevant fields."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squallmark.sources.inputs import SCHEMAS

ABSENT = object()


def june(day: int) -> date:
    """Return the given day of June 2025. Out-of-range days roll over into other months."""
    return date(2025, 5, 31) + timedelta(day)


def make_timestamp(day: int, hours: float = 3) -> datetime:
    return datetime(2025, 5, 31, tzinfo=UTC) + timedelta(days=day, hours=hours)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def append_input_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so running streams never see a partial file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(name)), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4()}.parquet")


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def select_values(rows: list[dict], *columns: str) -> list:
    """Return the given columns of each row as tuples, or as scalars for a single column."""
    return [
        tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        for row in rows
    ]


def make_payload(days: int = 2, first: date = june(20), **overrides) -> str:
    """Build a JSON response body with weather that worsens each day.

    ``overrides`` replace or add daily arrays. Pass ``ABSENT`` to remove one.
    """
    offsets = range(days)
    daily = {
        "time": [str(first + timedelta(offset)) for offset in offsets],
        "temperature_2m_max": [34.0 + offset for offset in offsets],
        "temperature_2m_min": [24.0 + offset for offset in offsets],
        "precipitation_sum": [offset * 12 / 10 for offset in offsets],
        "precipitation_probability_max": [min(10 * offset, 100) for offset in offsets],
        "windspeed_10m_max": [12.0 + offset for offset in offsets],
        "weathercode": [61 if offset % 2 else 1 for offset in offsets],
        **overrides,
    }
    return json.dumps(
        {
            "daily": {
                name: values for name, values in daily.items() if values is not ABSENT
            }
        }
    )


def make_response(
    location="Ash", body=make_payload(), run="w1", attempt=1, status=200, **others
) -> dict:
    return {
        "pipeline_run_id": run,
        "location": location,
        "attempt": attempt,
        "received_at": make_timestamp(22),
        "status": status,
        "body": body,
        **others,
    }


def reading(day=24, index=0.5, location="Ash", run="w0", **others) -> dict:
    """Build a weather reading with the given risk index.

    Temperature range and wind speed are zero, so precipitation probability alone sets the index.
    """
    return {
        "fetch_date": june(day),
        "location": location,
        "country": "India",
        "max_temp_c": 30.0,
        "min_temp_c": 30.0,
        "precipitation_mm": 1.0,
        "precipitation_prob": None if index is None else round(index * 200, 1),
        "windspeed_kmh": 0.0,
        "pipeline_run_id": run,
        "ingested_at": make_timestamp(20),
        **others,
    }


def digest_run(day, run=None, completed=True, **others) -> dict:
    return {
        "run_id": run or f"r{day}",
        "period_end": june(day),
        "started_at": make_timestamp(day + 1),
        "completed_at": make_timestamp(day + 1, 6) if completed else None,
        **others,
    }


def fetch(
    day, outcome="ok", attempt=1, client=1, channel="paid_search", **others
) -> dict:
    return {
        "run_id": f"r{day}",
        "client_id": client,
        "channel": channel,
        "attempt": attempt,
        "scheduled_at": make_timestamp(day + 1),
        "fetched_at": make_timestamp(day + 1, 3.5),
        "outcome": outcome,
        **others,
    }


def snapshot(
    day, value, metric="spend", client=1, channel="paid_search", **others
) -> dict:
    return {
        "run_id": f"r{day}",
        "client_id": client,
        "channel": channel,
        "metric": metric,
        "value": None if value is None else Decimal(str(value)),
        "period_start": june(day - 6),
        "period_end": june(day),
        "fetched_at": make_timestamp(day + 1, 3.5),
        "is_stale": False,
        **others,
    }


def make_paid_search_row(
    day, spend=10, conversions=1, campaign=1, client=1, **others
) -> dict:
    return {
        "campaign_id": campaign,
        "client_id": client,
        "location": "Ash",
        "report_date": june(day),
        "cost_micros": round(spend * 1_000_000),
        "impressions": 1000,
        "click_count": 100,
        "conversions": conversions,
        "exported_at": make_timestamp(day + 1, 0),
        **others,
    }


def session(
    session_id, day=20, medium="organic", visitor=None, goals=0, client=1, **others
) -> dict:
    return {
        "session_id": session_id,
        "client_id": client,
        "visitor_id": visitor,
        "started_at": make_timestamp(day),
        "received_at": make_timestamp(day, 4),
        "medium": medium,
        "goal_completions": goals,
        **others,
    }


def make_lead(lead_id, updated_day, stage="new", **others) -> dict:
    return {
        "lead_id": lead_id,
        "client_id": 1,
        "created_at": make_timestamp(20),
        "updated_at": make_timestamp(updated_day),
        "stage": stage,
        **others,
    }
