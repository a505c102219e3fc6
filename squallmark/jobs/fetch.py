"""Distributed fetching from the weather service and the marketing platforms.

Raw responses are written to a landing table before parsing. A request that has already landed is
never resent, so a restart with the same run id only fetches what is missing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from squallmark.functions.evaluation import evaluate_once
from squallmark.operators.digest.adapters import FEED_TABLES, Feeds
from squallmark.operators.digest.fields import FETCH_KEY, PERIOD_DAYS
from squallmark.operators.pruning import collect_distinct_values
from squallmark.operators.versions import get_latest_per_key
from squallmark.operators.weather.fields import REQUEST_KEY
from squallmark.operators.weather.requests import is_successful_response
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.http import HttpSource, RetryPolicy
from squallmark.sources.inputs import SCHEMAS
from squallmark.sources.warehouse import Warehouse

PAGE_KEY = (*FETCH_KEY, "page")
PLATFORM_RETRIES = RetryPolicy(max_attempts=4)

_PAGES_PER_ROW = 1000
_NOT_CONFIGURED = "not_configured"
_WEATHER_PARAMETERS = (
    "latitude",
    "longitude",
    "timezone",
    "past_days",
    "start_date",
    "end_date",
)


def _build_url(endpoint: str, **parameters: Column) -> Column:
    """Append a query string to the endpoint, omitting null parameters."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in parameters.items()
    ]
    separator = "&" if "?" in endpoint else "?"
    return F.concat(F.lit(endpoint + separator), F.concat_ws("&", *pairs))


def _split_into_batches(
    requests: DataFrame, keys: Sequence[str], batch_size: int
) -> list[DataFrame]:
    """Split requests into batches of about ``batch_size``, to be sent and committed one by one."""
    requests = materialize(requests)
    num_batches = -(-requests.count() // batch_size)
    return [
        requests.filter(F.pmod(F.xxhash64(*keys), F.lit(num_batches)) == i)
        for i in range(num_batches)
    ]


def fetch_weather(
    requests: DataFrame,
    endpoint: str,
    source: HttpSource,
    warehouse: Warehouse,
    run_id: str,
) -> DataFrame:
    """Send regular or backfill weather requests, and return their rows from the landing table.

    A run requests each location once, but a backfill may request several gaps per location. Those
    land under the ids ``<run_id>-from-<start_date>`` and are loaded as separate runs.
    """
    parameters = {
        name: F.col(name) for name in _WEATHER_PARAMETERS if name in requests.columns
    }
    url = _build_url(endpoint, daily=F.array_join("daily", ","), **parameters)
    pipeline_run_id = F.concat_ws(
        "-from-", F.lit(run_id), parameters.get("start_date", F.lit(None))
    )
    requests = materialize(
        requests.withColumns({"pipeline_run_id": pipeline_run_id, "url": url})
    )
    run_ids = collect_distinct_values(requests, "pipeline_run_id")

    landing = warehouse.table(tables.WEATHER_RESPONSES)
    pending = requests.join(
        landing.read_partitions(run_ids), list(REQUEST_KEY), "left_anti"
    )
    for batch in _split_into_batches(pending, REQUEST_KEY, source.requests_per_commit):
        landing.append(source.fetch(batch, REQUEST_KEY))
    return landing.read_partitions(run_ids)


@dataclass(frozen=True)
class Platform:
    """Endpoint and HTTP settings, such as retries and request limits, for one channel's feed.

    The endpoint takes ``client_id``, ``first_day``, ``last_day`` and a 1-based ``page``, and returns
    ``{"pages": n, "rows": [...]}`` with rows in the schema of the channel's input table. The
    source's transport handles authentication and any vendor-specific protocol.
    """

    endpoint: str
    source: HttpSource = HttpSource(PLATFORM_RETRIES)


class ChannelFetch:
    """Fetches the last seven days from every client's connected platforms for one digest run."""

    def __init__(
        self,
        platforms: Mapping[str, Platform],
        warehouse: Warehouse,
        run_id: str,
        period_end: date,
    ) -> None:
        self.platforms = platforms
        self.run_id = run_id
        self.period_end = period_end
        self.pages = warehouse.table(tables.CHANNEL_PAGES)
        self.fetch_log = warehouse.table(tables.CHANNEL_FETCHES)

    def execute(self, workspaces: DataFrame, scheduled_at: datetime) -> DataFrame:
        """Fetch and land every page, and return the run's fetch log entries.

        The first page gives the page count. The remaining pages are fetched as independent
        requests, so a large client does not cause skew. Every connected channel gets a log entry;
        one without a configured platform is logged as failed.
        """
        client_channels = workspaces.select(
            F.lit(self.run_id).alias("run_id"),
            "client_id",
            F.explode(F.array_distinct(F.array_compact("channels"))).alias("channel"),
        )
        self._land(client_channels.withColumn("page", F.lit(1)))
        multi_page = _parse_pages(self._attempts()).filter(
            (F.col("page") == 1) & (F.col("pages") > 1)
        )
        self._land(_expand_remaining_pages(multi_page))
        unconfigured = client_channels.filter(
            ~F.col("channel").isin(*self.platforms)
        ).withColumns(
            {
                "attempt": F.lit(1),
                "scheduled_at": F.lit(scheduled_at),
                "fetched_at": F.current_timestamp(),
                "outcome": F.lit("failed"),
                "error": F.lit(_NOT_CONFIGURED),
                "error_detail": F.lit("No platform is configured for this channel"),
            }
        )
        self.fetch_log.append_new(
            self._log_entries(scheduled_at).unionByName(unconfigured)
        )
        return self.fetch_log.read_partitions([self.run_id])

    def feeds(self) -> Feeds:
        """Return this run's landed pages as typed feeds; see ``parse_landed_feeds``."""
        return parse_landed_feeds(self._attempts())

    def _attempts(self) -> DataFrame:
        return self.pages.read_partitions([self.run_id])

    def _land(self, requests: DataFrame) -> None:
        pending = requests.join(self._attempts(), list(PAGE_KEY), "left_anti")
        parameters = {
            "client_id": F.col("client_id"),
            "first_day": F.lit(self.period_end - timedelta(PERIOD_DAYS - 1)),
            "last_day": F.lit(self.period_end),
            "page": F.col("page"),
        }
        configured = pending.filter(F.col("channel").isin(*self.platforms))
        batch_sizes = [
            platform.source.requests_per_commit for platform in self.platforms.values()
        ]
        for batch in _split_into_batches(
            configured, PAGE_KEY, min(batch_sizes, default=1)
        ):
            attempts = []
            for channel, platform in self.platforms.items():
                channel_batch = batch.filter(F.col("channel") == channel)
                with_url = channel_batch.withColumn(
                    "url", _build_url(platform.endpoint, **parameters)
                )
                attempts.append(platform.source.fetch(with_url, PAGE_KEY))
            self.pages.append(reduce(DataFrame.unionByName, attempts))

    def _log_entries(self, scheduled_at: datetime) -> DataFrame:
        """Build one log entry per client and channel: ``ok`` only if all pages and rows parse."""
        response_error = F.when(is_successful_response(), "unreadable").otherwise(
            F.concat(F.lit("http_"), "status")
        )
        page_error = F.when(F.isnull("pages"), F.coalesce("error", response_error))
        total_pages = F.count("*")
        failed_pages = F.count(page_error)
        invalid_rows = F.sum("misfits")
        is_complete = failed_pages + invalid_rows == 0
        outcome = (
            F.when(is_complete, "ok")
            .when(failed_pages < total_pages, "partial")
            .otherwise("failed")
        )
        error_detail = F.concat_ws(
            "; ",
            F.when(
                failed_pages > 0,
                F.format_string(
                    "%d of %d pages did not arrive", failed_pages, total_pages
                ),
            ),
            F.when(
                invalid_rows > 0,
                F.format_string("%d rows could not be read in full", invalid_rows),
            ),
        )
        page_stats = (
            _parse_pages(self._attempts())
            .withColumn("misfits", _count_invalid_rows())
            .drop("rows")
        )
        return (
            get_latest_per_key(page_stats, PAGE_KEY, ["attempt"])
            .groupBy(*FETCH_KEY)
            .agg(
                F.max("attempt").alias("attempt"),
                F.lit(scheduled_at).alias("scheduled_at"),
                F.max("received_at").alias("fetched_at"),
                outcome.alias("outcome"),
                F.coalesce(
                    F.min(page_error), F.when(invalid_rows > 0, "unreadable_rows")
                ).alias("error"),
                F.nullif(error_detail, F.lit("")).alias("error_detail"),
            )
        )


def parse_landed_feeds(attempts: DataFrame) -> Feeds:
    """Parse landed pages into typed feeds, keeping only rows for the requested client.

    Numeric strings are cast to numbers. A value that cannot be cast makes its fetch ``partial``.
    """
    return Feeds(*[_extract_feed(attempts, channel) for channel in FEED_TABLES])


def _parse_pages(attempts: DataFrame) -> DataFrame:
    """Add ``pages`` and ``rows`` columns, which are null unless the response is a valid page."""
    payload = F.col("reply")
    rows = F.try_variant_get(payload, "$.rows", "array<variant>")
    page_count = F.try_variant_get(payload, "$.pages", "int")
    return (
        attempts.withColumn(
            "reply",
            evaluate_once(
                F.try_parse_json(F.when(is_successful_response(), F.col("body")))
            ),
        )
        .withColumn("rows", evaluate_once(F.when(page_count.isNotNull(), rows)))
        .withColumn("pages", F.when(F.isnotnull("rows"), page_count))
        .drop("reply", "body")
    )


def _extract_feed(attempts: DataFrame, channel: str) -> DataFrame:
    row = F.col("row")
    return (
        _parse_pages(attempts.filter(F.col("channel") == channel))
        .select(F.col("client_id").alias("asked_for"), F.explode("rows").alias("row"))
        .filter(_extract_client_id(row) == F.col("asked_for"))
        .select(_try_cast_variant(row, _get_feed_schema(channel)).alias("row"))
        .select("row.*")
    )


def _expand_remaining_pages(first_pages: DataFrame) -> DataFrame:
    """Generate pages 2 to ``pages`` per fetch, exploding in two steps to bound the array size."""
    last_page = F.least(
        F.col("first").cast("bigint") + _PAGES_PER_ROW - 1, F.col("pages")
    ).cast("int")
    return (
        first_pages.select(*FETCH_KEY, "pages")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(2), "pages", F.lit(_PAGES_PER_ROW)))
        )
        .repartition(*FETCH_KEY, "first")
        .select(*FETCH_KEY, F.explode(F.sequence("first", last_page)).alias("page"))
    )


def _get_feed_schema(channel: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[FEED_TABLES[channel]])


def _try_cast_variant(value: Column, data_type: DataType) -> Column:
    return F.try_variant_get(value, "$", data_type.simpleString())


def _extract_client_id(row: Column) -> Column:
    return F.try_variant_get(row, "$.client_id", "bigint")


def _count_invalid_rows() -> Column:
    """Count a page's ``rows`` that lack a client id or contain a value that cannot be cast."""

    def count_for_channel(channel: str) -> Column:
        schema = _get_feed_schema(channel)
        invalid_rows = F.filter(
            "rows",
            lambda row: _extract_client_id(row).isNull() | _is_lossy_cast(row, schema),
        )
        return F.when(F.col("channel") == channel, F.array_size(invalid_rows))

    return F.coalesce(*map(count_for_channel, FEED_TABLES), F.lit(0))


def _is_lossy_cast(value: Column, data_type: DataType) -> Column:
    """Check whether casting a JSON value to ``data_type`` would null it or any nested value."""
    is_lossy = (
        value.isNotNull()
        & ~F.is_variant_null(value)
        & _try_cast_variant(value, data_type).isNull()
    )
    if isinstance(data_type, StructType):
        for field in data_type:
            field_value = F.try_variant_get(value, f"$.{field.name}", "variant")
            is_lossy |= _is_lossy_cast(field_value, field.dataType)
    elif isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        is_lossy |= F.exists(
            elements, lambda x: _is_lossy_cast(x, data_type.elementType)
        )
    return is_lossy
