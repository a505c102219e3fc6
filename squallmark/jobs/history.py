"""Warehouse history tables that jobs append to and reports read from."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from squallmark.jobs.fetch import parse_landed_feeds
from squallmark.operators.digest.adapters import FEED_TABLES, Feeds
from squallmark.operators.digest.fields import PERIOD_DAYS
from squallmark.operators.digest.runs import find_missed_periods
from squallmark.operators.pruning import collect_distinct_values, matching
from squallmark.operators.weather.fields import SCORE_COLUMNS
from squallmark.operators.weather.scoring import as_facts
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.inputs import Inputs, InputOverlay
from squallmark.sources.warehouse import Warehouse

# Maps each historical input table to its target table in the warehouse.
DIGEST_HISTORIES = {
    "digest_runs": tables.DIGEST_RUNS,
    "channel_fetches": tables.CHANNEL_FETCHES,
    "metric_snapshots": tables.METRIC_SNAPSHOTS,
}
HISTORIES = {"weather_readings": tables.DAILY_WEATHER, **DIGEST_HISTORIES}


class History:
    """Manages a warehouse's history of weather, runs, fetches and snapshots."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def adopt(self, inputs: Inputs, table_names: Iterable[str] = HISTORIES) -> None:
        """Import the input folder's history rows that the warehouse lacks, without duplicates.

        Existing rows are never modified, and an interrupted call is safe to retry. After an
        import, the folder only needs to contain rows added since.
        """
        for name in table_names:
            df = inputs.optional(name)
            table = self.warehouse.table(HISTORIES[name])
            if name == "weather_readings":
                table.append_new(df, distinct=True, derive=as_facts)
            else:
                table.append_new(df, distinct=True)

    def enter_run(self, run_id: str, period_end: date) -> Row:
        """Register a run starting now, unless it already exists, and return its calendar entry."""
        runs = self.warehouse.table(tables.DIGEST_RUNS)
        entry = [(run_id, period_end, datetime.now(UTC), None)]
        runs.append_new(self.warehouse.spark.createDataFrame(entry, runs.spec.columns))
        return runs.read().filter(F.col("run_id") == run_id).first()

    def calendar(self) -> DataFrame:
        """Return all runs, taking ``completed_at`` from this warehouse's run log where logged."""
        run_log = self.warehouse.keyed_table(tables.RUN_LOG).read()
        completions = run_log.select("run_id", F.struct("completed_at").alias("logged"))
        return (
            self.warehouse.table(tables.DIGEST_RUNS)
            .read()
            .join(completions, "run_id", "left")
            .withColumn(
                "completed_at",
                F.coalesce("logged", F.struct("completed_at")).completed_at,
            )
            .drop("logged")
        )

    def feeds_to_catch_up(self, inputs: Inputs) -> Feeds:
        """Union the input folder's feeds with landed pages that overlap periods pending backfill.

        Feeds in the folder are optional if the warehouse has its own fetched pages.
        """
        pages = self.warehouse.table(tables.CHANNEL_PAGES)
        if pages.is_unwritten():
            return Feeds.read(inputs)
        calendar = self.calendar()
        backfilled = self.warehouse.table(tables.CATCH_UP_LOG).read()
        pending = find_missed_periods(calendar).join(
            backfilled, "period_end", "left_anti"
        )
        bounds = [
            F.date_add("period_end", days)
            for days in (1 - PERIOD_DAYS, PERIOD_DAYS - 1)
        ]
        overlapping = pending.select(F.explode(F.sequence(*bounds)).alias("period_end"))
        run_ids = collect_distinct_values(
            matching(calendar, overlapping, ["period_end"]), "run_id"
        )
        landed_feeds = vars(parse_landed_feeds(pages.read_partitions(run_ids))).values()
        named_feeds = zip(FEED_TABLES.values(), landed_feeds)
        return Feeds(
            *[inputs.optional(name).unionByName(df) for name, df in named_feeds]
        )

    def over(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` overlaid with the warehouse's current history tables."""
        overlay = {
            name: self.warehouse.table(spec).read() for name, spec in HISTORIES.items()
        }
        overlay["weather_readings"] = overlay["weather_readings"].drop(*SCORE_COLUMNS)
        overlay["digest_runs"] = materialize(self.calendar())
        return Inputs(inputs.spark, InputOverlay(str(inputs.folder), overlay))
