"""Load weather responses into the fact table and maintain its derived tables."""

import logging
from dataclasses import dataclass, replace
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import utc_date
from squallmark.operators.joins import large, lookup
from squallmark.operators.pruning import collect_distinct_values
from squallmark.operators.versions import get_earliest_per_key
from squallmark.operators.weather import history, verdicts
from squallmark.operators.weather.fields import (
    DAY_KEY,
    FACT_COLUMNS,
    MEASURES,
    REQUEST_KEY,
    RESPONSE_KEY,
)
from squallmark.operators.weather.verdicts import DEFAULT_SETTINGS, LOADED, LoadSettings
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.warehouse import AppendTable, KeyedTable, WriteResult, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. ``problems`` has a row for every skipped or rejected location."""

    rows: WriteResult
    problems: DataFrame

    def failed_runs(self) -> DataFrame:
        """Return each run that loaded no rows, with a sample error."""
        sample_error = F.concat_ws(": ", "location", "error")
        is_fetch_error = F.col("error").startswith("fetch")
        return (
            self.problems.filter(F.col("run_status") != LOADED)
            .groupBy("pipeline_run_id", "run_status")
            .agg(
                F.min_by(sample_error, F.struct(is_fetch_error, "location")).alias(
                    "error"
                )
            )
        )


class Quarantine:
    """Dead-letter store that keeps rejected responses in full, for replay without refetching."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._letters = warehouse.table(tables.QUARANTINE)

    def add(self, validated: DataFrame) -> WriteResult:
        """Quarantine the responses that failed validation, skipping any already stored."""
        dead_letters = verdicts.get_dead_letters(validated).withColumn(
            "received_on", utc_date("received_at")
        )
        return self._letters.append_new(dead_letters)

    def letters(self) -> DataFrame:
        """Return all dead letters, including recovered ones."""
        return self._letters.read().drop("received_on")

    def open_letters(self) -> DataFrame:
        """Return the dead letters that have not yet been recovered by a replay."""
        return self.letters().join(
            self._recovered().read(), list(RESPONSE_KEY), "left_anti"
        )

    def close(self, recovered: DataFrame) -> None:
        """Mark these dead letters as recovered."""
        self._recovered().append_new(recovered.select(*RESPONSE_KEY))

    def _recovered(self) -> AppendTable:
        return self._warehouse.table(tables.RECOVERED_DEAD_LETTERS)


def open_fact_table(
    warehouse: Warehouse, name: str = tables.DAILY_WEATHER.name
) -> AppendTable:
    """Open a weather fact table by name."""
    return warehouse.table(replace(tables.DAILY_WEATHER, name=name))


class WeatherLoader:
    """Loads responses into one fact table. Each response is parsed once per load."""

    def __init__(
        self,
        warehouse: Warehouse,
        locations: DataFrame,
        settings: LoadSettings = DEFAULT_SETTINGS,
        table: str = tables.DAILY_WEATHER.name,
    ) -> None:
        self.warehouse = warehouse
        self.locations = locations
        self.settings = settings
        self.facts = open_fact_table(warehouse, table)

    def load_runs(self, responses: DataFrame) -> LoadReport:
        """Load each run all-or-nothing; see ``verdicts.summarize_run_outcomes`` for the rule."""
        validated = self._judge(responses)
        statuses = verdicts.summarize_run_outcomes(validated).select(
            "pipeline_run_id", F.col("status").alias("run_status")
        )
        validated = lookup(validated, statuses, ["pipeline_run_id"])
        result = self.facts.append_new(
            self.fact_rows(validated.filter(F.col("run_status") == LOADED))
        )

        error = F.concat_ws(
            " ", F.coalesce("stage", F.lit("fetch")), F.coalesce("rule", "outcome")
        )
        problems = validated.filter(F.isnull("days")).select(
            *REQUEST_KEY, error.alias("error"), "run_status"
        )
        problem_log = self.warehouse.table(tables.LOAD_PROBLEMS)
        if count := problem_log.append_new(problems).appended:
            log.warning(
                "%d locations were skipped or refused; see %s", count, problem_log.name
            )
        return LoadReport(result, problems)

    def load_payloads(self, responses: DataFrame) -> WriteResult:
        """Load every valid payload regardless of its run's outcome, and quarantine the rest."""
        validated = self._judge(responses)
        Quarantine(self.warehouse).add(validated)
        return self.facts.append_new(self.fact_rows(validated))

    def load_new_days(self, responses: DataFrame) -> DataFrame:
        """Insert only the days not yet stored for their location, and return the inserted rows.

        The first write wins, so forecasts are never refreshed in this mode.
        """
        validated = verdicts.validate_requests(responses, self.settings)
        incoming = materialize(
            history.get_earliest_daily_records(self.fact_rows(validated))
        )
        new_rows = materialize(
            self.facts.not_stored(incoming, DAY_KEY).select(*FACT_COLUMNS)
        )
        self.facts.append(new_rows)
        return new_rows

    def replay(self) -> DataFrame:
        """Revalidate pending dead letters with this loader's settings, and load those that pass.

        Returns one row per dead letter with its old and new failed rule. A dead letter is marked
        recovered only after its rows are written, and those that still fail remain pending.
        """
        quarantine = Quarantine(self.warehouse)
        dead_letters = materialize(quarantine.open_letters().repartition(*RESPONSE_KEY))
        responses = dead_letters.select(
            *RESPONSE_KEY,
            "received_at",
            "body",
            F.lit(HTTPStatus.OK.value).alias("status"),
        )
        validated = materialize(verdicts.validate_responses(responses, self.settings))
        self.facts.append_new(self.fact_rows_once(validated))
        quarantine.close(validated.filter(F.isnull("rule")))

        old_rules = dead_letters.select(*RESPONSE_KEY, F.col("rule").alias("old_rule"))
        return old_rules.join(validated, list(RESPONSE_KEY)).select(
            *REQUEST_KEY,
            "old_rule",
            F.col("rule").alias("new_rule"),
            F.isnull("rule").alias("recovered"),
            F.coalesce(F.array_size("days"), F.lit(0))
            .cast("bigint")
            .alias("rows_loaded"),
            F.array_max("days.campaign_risk_index").alias("peak_risk_index"),
        )

    def fact_rows(self, validated: DataFrame) -> DataFrame:
        """Build fact rows from the responses that passed validation."""
        return verdicts.fact_rows(validated, self.locations, self.settings)

    def fact_rows_once(self, validated: DataFrame) -> DataFrame:
        """Like ``fact_rows``, but deduplicate across valid attempts of the same request."""
        order_by = ["ingested_at", *MEASURES.values()]
        return get_earliest_per_key(
            self.fact_rows(validated), self.facts.spec.keys, order_by
        )

    def _judge(self, responses: DataFrame) -> DataFrame:
        return materialize(verdicts.validate_requests(responses, self.settings))


def init_current_weather(warehouse: Warehouse, observations: DataFrame) -> KeyedTable:
    """Open the current weather table and insert ``observations`` for any missing days."""
    target = warehouse.keyed_table(tables.CURRENT_WEATHER)
    if target.revision():
        observations = observations.join(
            large(target.read()), list(DAY_KEY), "left_anti"
        )
    target.upsert(observations.withColumn("merge_action", F.lit("kept")))
    return target


def merge_current_weather(target: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert the fact rows that are newer than the stored ones, and return those changes.

    Reads only the version columns for the incoming days, and writes only new or updated rows.
    """
    latest = materialize(history.get_latest_daily_records(incoming))
    existing = target.read(
        F.col("fetch_date").isin(collect_distinct_values(latest, "fetch_date"))
    )
    changes = materialize(history.get_upserted_days(existing, latest))
    target.upsert(changes)
    return changes
