"""Build the digest components: the summary bar, channel cards and anomaly list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import AMOUNT_TYPE, safe_divide, relative_change
from squallmark.operators.digest.fields import (
    CHANNEL_KEY,
    DIGEST_KEY,
    HEADLINE_METRICS,
    RUN_ORDER,
    SERIES_KEY,
)
from squallmark.operators.joins import large, with_join_hint
from squallmark.operators.versions import get_latest_per_key
from squallmark.session import materialize

SUMMARY_METRICS = ("spend", "conversions")
_DISPLAYED_METRICS = sorted({*SUMMARY_METRICS}.union(*HEADLINE_METRICS.values()))
_SUMMARY_INPUT_COLUMNS = ("value", "prior_value", "is_stale")
_CARD_POSITIONS = range(1, max(map(len, HEADLINE_METRICS.values())) + 1)

# Join and grouping keys. Sorting is fastest with a high-cardinality first key, so run_id is last.
_FETCH_GROUP_KEY = (*CHANNEL_KEY, "run_id")
_DIGEST_GROUP_KEY = ("client_id", "run_id")


def is_displayed_metric() -> Column:
    """Check whether a row's metric appears on a card or in the summary bar."""
    return F.col("metric").isin(_DISPLAYED_METRICS)


def get_display_values(
    runs: DataFrame,
    attempts: DataFrame,
    snapshots: DataFrame,
    run_filter: Column | None = None,
) -> DataFrame:
    """For every fetch, return the latest non-stale snapshot of each metric as of that run.

    ``snapshots`` must be deduplicated; extra columns are passed through. A fetch with no non-stale
    snapshot yields one row with a null ``metric``. ``run_filter`` selects the runs to return, but
    values are forward-filled from all runs.

    The selected runs are indexed, and each non-stale snapshot is exploded over the indexes up to
    the next one. This yields at most one row per series and run without a range join. Only the
    run index, which grows by about one row a day, is computed in a single partition.
    """
    is_selected = F.lit(True) if run_filter is None else run_filter
    preceding_window = Window.orderBy(*RUN_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_runs = runs.select(
        "run_id",
        is_selected.alias("is_wanted"),
        F.count("*").over(preceding_window).alias("position"),
        F.count_if(is_selected).over(preceding_window).alias("slot"),
        F.count_if(is_selected).over(full_window).alias("slots"),
    )
    selected_runs = indexed_runs.filter("is_wanted").select("slot", "run_id")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("position")
    values = (
        snapshots.filter(~F.col("is_stale"))
        .join(indexed_runs, "run_id")
        .withColumn("until", F.coalesce(F.lead("slot").over(series_window), "slots"))
        .filter(F.col("slot") < F.col("until"))
        .withColumn("slot", F.explode(F.sequence("slot", F.col("until") - 1)))
        .withColumnRenamed("run_id", "source_run_id")
        .join(selected_runs, "slot")
        .withColumn("is_stale", F.col("source_run_id") != F.col("run_id"))
        .drop("position", "is_wanted", "slot", "slots", "until")
    )
    return _join_to_fetches(attempts.join(selected_runs, "run_id", "left_semi"), values)


def get_fallback_snapshots(
    runs: DataFrame,
    attempts: DataFrame,
    run_snapshots: DataFrame,
    history: DataFrame,
    run_id: str | None,
) -> DataFrame:
    """Return the latest earlier non-stale snapshot for each series missing or stale in a run.

    The lookback is unbounded, so the full history is scanned, but only rows for the missing series
    are shuffled. If every channel is fresh, no history rows are shuffled.
    """
    is_target_run = F.col("run_id") == run_id
    sort_key = F.struct(*RUN_ORDER)
    is_usable = is_displayed_metric() & ~F.col("is_stale")
    channels = attempts.filter(is_target_run).select(*CHANNEL_KEY).distinct()
    fresh_series = large(run_snapshots.filter(is_usable).select(*SERIES_KEY).distinct())
    card_series = channels.withColumn("metric", F.explode(_get_headline_metrics()))
    missing_series = materialize(
        card_series.join(fresh_series, list(SERIES_KEY), "left_anti")
    )

    target_sort_key = runs.filter(is_target_run).select(sort_key).scalar()
    earlier_runs = runs.filter(sort_key < target_sort_key).select(*RUN_ORDER)
    # Spend and conversions count toward the summary even when they are not on the card.
    is_off_card = ~F.array_contains(
        _get_headline_metrics(), F.col("metric")
    ).eqNullSafe(True)
    missing_flags = with_join_hint(
        missing_series.withColumn("is_lacking", F.lit(True)), missing_series.count()
    )
    candidates = (
        history.filter(is_usable)
        .join(missing_flags, list(SERIES_KEY), "left")
        .filter(
            F.col("is_lacking") | is_off_card & F.col("metric").isin(*SUMMARY_METRICS)
        )
        .join(earlier_runs, "run_id")
    )
    return (
        get_latest_per_key(candidates, SERIES_KEY, RUN_ORDER)
        .join(fresh_series, list(SERIES_KEY), "left_anti")
        .join(channels, list(CHANNEL_KEY), "left_semi")
        .select(*history.columns)
    )


def build_channel_views(
    runs: DataFrame,
    attempts: DataFrame,
    evaluated: DataFrame,
    run_filter: Column | None = None,
) -> DataFrame:
    """Build one row per fetch with its ``card`` and its summary bar inputs.

    ``evaluated`` comes from ``changes.evaluate_snapshots``. A channel without headline metrics has
    a null card, but its spend and conversions still count toward the summary.
    """
    return _aggregate_views(
        get_display_values(runs, attempts, _build_card_entries(evaluated), run_filter)
    )


def build_channel_views_for_run(
    attempts: DataFrame, evaluated: DataFrame, run_id: str | None
) -> DataFrame:
    """Build the same rows as ``build_channel_views`` for a single run.

    ``evaluated`` must contain the run's own snapshots and those from ``get_fallback_snapshots``.
    """
    is_target_run = F.col("run_id") == run_id
    entries = _build_card_entries(evaluated).filter(~F.col("is_stale"))
    values = entries.withColumns(
        {"is_stale": ~is_target_run, "run_id": F.lit(run_id).cast("string")}
    )
    return _aggregate_views(_join_to_fetches(attempts.filter(is_target_run), values))


def _join_to_fetches(attempts: DataFrame, values: DataFrame) -> DataFrame:
    return (
        attempts.select(*_FETCH_GROUP_KEY)
        .distinct()
        .join(large(values), list(_FETCH_GROUP_KEY), "left")
    )


def _get_headline_metrics() -> Column:
    """Return the headline metrics for a row's channel, or null if it has none."""
    return F.coalesce(
        *[
            F.when(F.col("channel") == channel, F.lit(list(metrics)))
            for channel, metrics in HEADLINE_METRICS.items()
        ]
    )


def _build_card_entries(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(is_displayed_metric()).withColumns(
        {
            "place": F.array_position(_get_headline_metrics(), F.col("metric")),
            "entry": F.struct(
                "metric", "value", "rel_change", "is_anomaly", "fetched_at"
            ),
        }
    )


def _aggregate_views(display_values: DataFrame) -> DataFrame:
    headline_metrics = _get_headline_metrics()
    position = F.col("place")
    summary_input = F.struct("entry.value", "prior_value", "is_stale")
    entries = F.array(
        *[_single_value_where(F.col("entry"), position == i) for i in _CARD_POSITIONS]
    )
    is_stale = F.count_if((position > 0) & ~F.col("is_stale")) < F.size(
        headline_metrics
    )
    card = F.struct(
        "channel", is_stale.alias("is_stale"), F.array_compact(entries).alias("metrics")
    )
    return display_values.groupBy(*_FETCH_GROUP_KEY).agg(
        F.when(headline_metrics.isNotNull(), card).alias("card"),
        *[
            _single_value_where(summary_input, F.col("metric") == name).alias(name)
            for name in SUMMARY_METRICS
        ],
    )


def _single_value_where(value: Column, condition: Column) -> Column:
    """Aggregate to the value of the single row matching ``condition``, or null if none matches."""
    return F.first(F.when(condition, value), ignorenulls=True)


def _sum_current_and_prior(metric: str) -> tuple[Column, Column]:
    """Return aggregates for a metric's current and prior totals over the same set of channels."""
    value = F.col(metric)["value"]
    prior = F.col(metric)["prior_value"]
    matching_prior = F.when(value.isNotNull(), prior)
    is_comparable = F.count(matching_prior) == F.count(value)
    return F.sum(value), F.when(is_comparable, F.sum(matching_prior))


def build_summary_bar() -> Column:
    """Aggregate a client's channel views into a summary; null if none has spend or conversions."""
    spend, prior_spend = _sum_current_and_prior("spend")
    conversions, prior_conversions = _sum_current_and_prior("conversions")
    cpa = safe_divide(spend, conversions)
    is_stale = F.max(F.greatest("spend.is_stale", "conversions.is_stale"))
    summary = F.struct(
        spend.cast(AMOUNT_TYPE).alias("total_spend"),
        conversions.cast(AMOUNT_TYPE).alias("total_conversions"),
        cpa.alias("blended_cpa"),
        relative_change(spend, prior_spend).alias("spend_change"),
        relative_change(conversions, prior_conversions).alias("conversions_change"),
        relative_change(cpa, safe_divide(prior_spend, prior_conversions)).alias(
            "cpa_change"
        ),
        is_stale.alias("is_stale"),
    )
    return F.when(is_stale.isNotNull(), summary)


def build_summaries(
    runs: DataFrame, attempts: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Build the summary bar per run and client: spend, conversions, blended CPA and their changes.

    ``deltas`` comes from ``changes.compute_as_of_deltas``.
    """
    is_summary_metric = F.col("metric").isin(*SUMMARY_METRICS)
    summary_deltas = deltas.filter(is_summary_metric).select(
        "run_id", *SERIES_KEY, *_SUMMARY_INPUT_COLUMNS
    )
    summary_inputs = {
        name: F.when(F.col("metric") == name, F.struct(*_SUMMARY_INPUT_COLUMNS))
        for name in SUMMARY_METRICS
    }
    return (
        get_display_values(runs, attempts, summary_deltas)
        .filter(is_summary_metric)
        .withColumns(summary_inputs)
        .groupBy(*_DIGEST_GROUP_KEY)
        .agg(build_summary_bar().alias("summary"))
        .select(*DIGEST_KEY, "summary.*")
    )


def channel_cards(views: DataFrame) -> DataFrame:
    """Return each channel's headline metrics. A card is stale unless all came from its own run."""
    return views.filter(F.isnotnull("card")).select(*DIGEST_KEY, "card.*")


def build_client_digests(
    runs: DataFrame, views: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one digest per run and client that has a card: summary, cards and the run's anomalies."""
    cards = F.sort_array(F.collect_list("card"))
    digests = views.groupBy(*_DIGEST_GROUP_KEY).agg(
        build_summary_bar().alias("summary"), cards.alias("cards")
    )
    anomalies = events.groupBy(*_DIGEST_GROUP_KEY).agg(
        F.sort_array(F.collect_list(F.struct("channel", "metric", "rel_change"))).alias(
            "anomalies"
        )
    )
    return (
        digests.filter(F.size("cards") > 0)
        .join(large(anomalies), list(_DIGEST_GROUP_KEY), "left")
        .join(runs.select("run_id", "period_end"), "run_id")
        .withColumn("anomalies", F.coalesce("anomalies", F.array()))
        .select(*DIGEST_KEY, "period_end", "summary", "cards", "anomalies")
    )
