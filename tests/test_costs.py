"""Tests for job shuffle volume and memory usage on sizeable synthetic histories."""

import pytest
from pyspark.sql import functions as F

from squallmark.jobs.compaction import compact_facts
from squallmark.jobs.history import History
from squallmark.jobs.stores import ClientStore
from squallmark.jobs.weather import open_fact_table
from squallmark.operators.models.conversions import FEATURES, fit_conversions
from squallmark.operators.pruning import semi_join_on_id
from squallmark.operators.weather.scoring import as_facts
from squallmark.plans.catalogue import PLANS
from squallmark.sources.inputs import Inputs, InputOverlay
from tests.building import (
    june,
    select_values,
    reading,
    collect_rows,
    make_paid_search_row,
    snapshot,
)
from tests.measuring import measured

ROW_COUNT = 12_000
CLIENT_COUNT = ROW_COUNT // 20


@pytest.fixture
def readings(spark, given):
    """Build readings for four days and 100 locations, with one run per five locations."""
    template_df = given(weather_readings=[reading()])["weather_readings"]
    columns = {
        "fetch_date": F.date_add(F.lit(june(1)), F.expr("int(id % 4)")),
        "location": F.expr("concat('place ', id div 4 % 100)"),
        "pipeline_run_id": F.expr("md5(string(id div 20))"),
    }

    def build_readings(row_count=ROW_COUNT):
        ids_df = spark.range(0, row_count, numPartitions=1)
        return (
            ids_df.crossJoin(F.broadcast(template_df)).withColumns(columns).drop("id")
        )

    return build_readings


@pytest.fixture
def landed(spark, tmp_path):
    """Write DataFrames to an input directory as Parquet."""

    def write_inputs(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/landed/{name}.parquet")
        return Inputs(spark, f"{tmp_path}/landed")

    return write_inputs


def test_compaction_does_not_shuffle_unique_rows(spark, warehouse, readings):
    fact_table = open_fact_table(warehouse)
    fact_table.append(as_facts(readings()))
    fact_table.append(as_facts(readings(40)))
    with measured(spark) as metrics:
        report_df = compact_facts(fact_table)
    assert (
        select_values(collect_rows(report_df), "rows_after", "files_after")
        == [(ROW_COUNT // 4, 1)] * 4
    )
    assert as_facts(readings()).exceptAll(fact_table.read()).isEmpty()
    assert 0 < metrics.shuffled_bytes < 30 * ROW_COUNT


def test_compaction_preserves_rows_on_key_hash_collision(
    warehouse, readings, monkeypatch
):
    fact_table = open_fact_table(warehouse)
    fact_table.append(as_facts(readings(40).union(readings(8))))
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.hash(*keys).cast("bigint") % 2)
    compact_facts(fact_table)
    assert sorted(fact_table.read().collect()) == sorted(
        as_facts(readings(40)).collect()
    )


def test_history_import_deduplicates_in_one_shuffle(spark, warehouse, readings, landed):
    modified_df = readings(1).withColumn("windspeed_kmh", F.lit(None).cast("double"))
    inputs = landed(weather_readings=readings().union(readings(40)).union(modified_df))
    with measured(spark) as metrics:
        History(warehouse).adopt(inputs, ["weather_readings"])
    stored_df = open_fact_table(warehouse).read()
    assert stored_df.count() == ROW_COUNT + 1
    assert as_facts(readings().union(modified_df)).exceptAll(stored_df).isEmpty()
    # Each input row is shuffled once, plus one record for the row count.
    assert metrics.shuffled_rows == ROW_COUNT + 41 + 1


def test_append_new_does_not_shuffle_keys_of_other_runs(spark, warehouse, readings):
    fact_table = open_fact_table(warehouse)
    fact_table.append(as_facts(readings(ROW_COUNT - 10)))
    batch_df = spark.createDataFrame(
        as_facts(readings(ROW_COUNT + 20)).tail(60), fact_table.spec.columns
    )
    with measured(spark) as metrics:
        assert [fact_table.append_new(batch_df) for _ in range(2)] == [
            (30, 30),
            (0, 60),
        ]
    assert as_facts(readings(ROW_COUNT + 20)).exceptAll(fact_table.read()).isEmpty()
    assert 0 < metrics.shuffled_rows < ROW_COUNT / 10


def test_append_new_is_exact_when_runs_exceed_broadcast_limit(
    warehouse, readings, monkeypatch
):
    monkeypatch.setattr("squallmark.sources.warehouse.BROADCAST_NUMBERS", 2)
    fact_table = open_fact_table(warehouse)
    fact_table.append(readings(30), derive=as_facts)
    batch_df = readings(80).union(readings(80))
    assert fact_table.append_new(batch_df, distinct=True, derive=as_facts) == (50, 30)
    assert sorted(fact_table.read().collect()) == sorted(
        as_facts(readings(80)).collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "current_weather_upsert",
        "extreme_days",
        "latest_observations",
        "client_risk_outlook",
        "conversion_forecast",
        "extreme_day_performance",
        "high_risk_spells",
        "risk_weight_calibration",
    ],
)
def test_no_task_sorts_entire_history_input_split(spark, given, readings, landed, name):
    row_count = 1_000_000
    history_df = landed(weather_readings=readings(row_count))["weather_readings"]
    base_inputs = given(
        workspaces=[
            {"client_id": 1, "category": "cafes", "target_locations": ["place 1"]}
        ],
        paid_search_feed=[
            make_paid_search_row(day, location="place 1") for day in (1, 2, 20)
        ],
    )
    with measured(spark) as metrics:
        PLANS[name](
            spark, InputOverlay(base_inputs.folder, {"weather_readings": history_df})
        ).collect()
    assert 0 < metrics.scan_memory < 120 * row_count


@pytest.mark.parametrize(
    "name",
    [
        "latest_observations",
        "high_risk_spells",
    ],
)
def test_single_day_input_split_is_distributed_across_tasks(
    spark, readings, landed, name
):
    row_count = 1_000_000
    stormy_day_columns = {
        "fetch_date": F.lit(june(1)),
        "precipitation_prob": F.lit(100.0),
        "windspeed_kmh": F.lit(60.0),
    }
    inputs = landed(
        weather_readings=readings(row_count).withColumns(stormy_day_columns)
    )
    with measured(spark) as metrics:
        locations = [
            row.location for row in PLANS[name](spark, inputs.folder).collect()
        ]
    assert sorted(locations) == sorted(f"place {i}" for i in range(100))
    assert 0 < metrics.scan_memory < 120 * row_count


@pytest.mark.parametrize(
    "name",
    [
        "paid_campaign_days",
        "client_risk_outlook",
        "conversion_forecast",
        "extreme_day_performance",
        "risk_weight_calibration",
    ],
)
def test_no_task_sorts_entire_feed_input_split(spark, given, landed, name):
    row_count = 1_500_000
    base_inputs = given(
        workspaces=[{"client_id": 1, "category": "cafes", "target_locations": ["Ash"]}],
        weather_readings=[{**reading(), "location": "Ash", "fetch_date": june(1)}],
        paid_search_feed=[make_paid_search_row(1)],
    )
    ids_df = spark.range(0, row_count, numPartitions=1)
    exports_df = ids_df.crossJoin(
        F.broadcast(base_inputs["paid_search_feed"])
    ).withColumns(
        {"campaign_id": F.col("id") % 100, "exported_at": F.timestamp_seconds("id")}
    )
    feed_df = landed(paid_search_feed=exports_df.drop("id"))["paid_search_feed"]
    with measured(spark) as metrics:
        PLANS[name](
            spark, InputOverlay(base_inputs.folder, {"paid_search_feed": feed_df})
        ).collect()
    assert 0 < metrics.scan_memory < 80 * row_count


@pytest.fixture
def training_days(spark):
    """Build 60 days of training data per campaign, across two categories."""
    return spark.range(ROW_COUNT).selectExpr(
        "'paid_search' AS channel",
        "id div 60 AS campaign_id",
        "string(id div 60 % 2) AS category",
        "id % 7 AS conversions",
        *[f"id % {7 + index} / 10 AS {name}" for index, name in enumerate(FEATURES)],
    )


def test_fit_does_not_shuffle_training_rows_by_category(
    spark, training_days, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with measured(spark) as metrics:
        model_rows = fit_conversions(training_days).collect()
    assert [row.training_days for row in model_rows] == [60] * (ROW_COUNT // 60)
    assert ROW_COUNT <= metrics.shuffled_rows < 1.5 * ROW_COUNT


def test_fit_is_unchanged_when_categories_exceed_broadcast_limit(
    training_days, monkeypatch
):
    def fit_levels():
        return dict(
            fit_conversions(training_days).select("campaign_id", "level").collect()
        )

    expected = fit_levels()
    monkeypatch.setattr("squallmark.operators.joins._BROADCAST_ROWS", 1)
    assert fit_levels() == pytest.approx(expected)


@pytest.fixture
def snapshots(spark, given):
    """Build two weekly snapshots of ten metrics per client; only client 0's spend changes."""
    metric_names = ["spend", *[f"metric {i}" for i in range(9)]]
    inputs = given(
        metric_snapshots=[
            snapshot(day, 100, name) for day in (10, 17) for name in metric_names
        ]
    )
    clients_df = spark.range(CLIENT_COUNT).toDF("client_id")
    snapshots_df = inputs["metric_snapshots"].drop("client_id").crossJoin(clients_df)
    has_changed = F.expr("client_id = 0 AND metric = 'spend' AND run_id = 'r17'")
    return snapshots_df.withColumn(
        "value", F.when(has_changed, 200).otherwise(F.col("value"))
    )


def test_publish_deduplicates_in_one_shuffle_with_bounded_task_size(
    spark, warehouse, snapshots, landed, monkeypatch
):
    monkeypatch.setattr("squallmark.sources.warehouse._MOST_TASK_ROWS", 1000)
    monkeypatch.setattr(ClientStore, "BUCKETS", 1)
    history_df = landed(metric_snapshots=snapshots.union(snapshots.limit(40)))[
        "metric_snapshots"
    ]
    store = ClientStore(warehouse)
    clients_df = spark.range(CLIENT_COUNT).toDF("client_id")
    with measured(spark) as metrics:
        assert store.publish(clients_df, history_df) == (ROW_COUNT, 0)
    assert metrics.shuffled_rows - clients_df.count() < 1.1 * ROW_COUNT
    rows_per_file_df = store.table.read().groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1500


def test_alerts_shuffle_batch_once_to_write_and_once_to_evaluate(
    spark, snapshots, landed, configure
):
    inputs = landed(metric_snapshots=snapshots)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with measured(spark) as metrics:
        alerts = collect_rows(PLANS["stream_anomaly_alerts"](spark, inputs.folder))
    assert select_values(alerts, "run_id", "client_id", "top_change") == [
        ("r17", 0, 1.0)
    ]
    assert ROW_COUNT < metrics.shuffled_rows < 3 * ROW_COUNT


@pytest.mark.parametrize("most", [2, 3])
def test_semi_join_is_exact_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr("squallmark.operators.pruning.BROADCAST_NUMBERS", most)
    matched_df = semi_join_on_id(
        spark.range(9), spark.range(3).union(spark.range(2)), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == [0, 1, 2]
