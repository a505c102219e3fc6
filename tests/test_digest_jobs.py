import json

import pytest

from squallmark.errors import UnknownRunError
from squallmark.jobs.digest import (
    DigestInputs,
    DigestRun,
    backfill_snapshots,
    run_digest,
)
from squallmark.jobs.stores import ClientStore, DigestStore, Outbox
from squallmark.operators.digest import cards, changes
from squallmark.operators.digest.adapters import Feeds
from squallmark.operators.digest.fields import HEADLINE_METRICS
from squallmark.operators.digest.freshness import get_final_fetches
from squallmark.plans import digests
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.inputs import Inputs
from tests.building import (
    make_timestamp,
    digest_run,
    fetch,
    june,
    append_input_file,
    select_values,
    collect_rows,
    make_paid_search_row,
    session,
    snapshot,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.crashing import crash_before_writing, crash_while_writing

OUTPUT_TABLES = (
    tables.METRIC_SNAPSHOTS,
    tables.ANOMALY_EVENTS,
    tables.CLIENT_DIGESTS,
    tables.RUN_LOG,
)


@pytest.fixture
def morning(given):
    """Build inputs where client 1 has doubled spend and a failed web fetch, and client 2 is new."""
    return given(
        digest_runs=[digest_run(13), digest_run(20, completed=False)],
        channel_fetches=[
            fetch(20),
            fetch(20, "failed", channel="web", error="timeout"),
            fetch(20, client=2),
        ],
        metric_snapshots=[snapshot(13, 50), snapshot(13, 8, "sessions", channel="web")],
        paid_search_feed=[
            make_paid_search_row(20, 100),
            make_paid_search_row(20, 7, campaign=2, client=2),
        ],
        web_sessions=[session(1)],
    )


def start(inputs, warehouse, day=20):
    return DigestRun(DigestInputs.read(inputs), warehouse, f"r{day}", june(day))


def count_stored_rows(warehouse):
    return [
        warehouse.spark.table(f"{warehouse.namespace}.{spec.name}").count()
        for spec in OUTPUT_TABLES
    ]


def test_crashed_run_is_logged_incomplete_and_finishes_on_restart(morning, warehouse):
    with crash_before_writing(tables.CLIENT_DIGESTS):
        start(morning, warehouse).execute()
    run_log = warehouse.keyed_table(tables.RUN_LOG)
    assert select_values(collect_rows(run_log.read()), "run_id", "status") == [
        ("r20", "incomplete")
    ]
    assert run_log.read().first().errors == ["RuntimeError: staged crash"]

    append_input_file(
        morning.folder,
        "paid_search_feed",
        [make_paid_search_row(20, 999, exported_at=make_timestamp(22))],
    )
    result = collect_rows(start(morning, warehouse).execute())
    assert select_values(
        [row for row in result if row["is_anomaly"]], "value", "rel_change"
    ) == [(100, 1.0)]
    # The run log entry has three revisions: started, crashed and finished.
    assert count_stored_rows(warehouse) == [10, 1, 2, 3]
    entry = select_values(
        collect_rows(run_log.read()),
        "status",
        "channels_failed",
        "rows_written",
        "errors",
    )
    assert entry == [("partial", ["web"], 10, ["timeout"])]

    document = json.loads(DigestStore(warehouse).document("r20", 1))
    assert select_values(document["cards"], "channel", "is_stale") == [
        ("paid_search", False),
        ("web", True),
    ]
    assert select_values(document["cards"][1]["metrics"], "metric", "value") == [
        ("sessions", 8)
    ]
    assert select_values(document["anomalies"], "metric") == ["spend"]
    assert document["summary"]["total_spend"] == 100

    rerun_result = collect_rows(start(morning, warehouse).execute())
    assert sorted(rerun_result, key=repr) == sorted(result, key=repr)
    assert count_stored_rows(warehouse) == [10, 1, 2, 3]


def test_run_messages_are_queued_exactly_once(morning, warehouse):
    append_input_file(
        morning.folder, "workspaces", [{"client_id": 1, "client_name": " Ash & Co "}]
    )
    start(morning, warehouse).execute()
    outbox = Outbox(warehouse)
    fetches_df = get_final_fetches(morning["channel_fetches"])
    queue_args = DigestStore(warehouse).read("r20"), fetches_df, morning["workspaces"]
    assert (outbox.queue(*queue_args), outbox.queue(*queue_args)) == ((3, 0), (0, 3))

    title = "Ash & Co, week ending 2025-06-20"
    assert {
        row.kind: row.text.splitlines() for row in outbox.messages.read().collect()
    } == {
        "digest": [
            title,
            "Total: spend 100.00 (up 100.0%), conversions 1, blended CPA 100.00",
            "Flagged: paid search spend up 100.0%",
            "paid search: spend 100 (up 100.0%), cpa 100, conversions 1",
            "web (stale, fetched 2025-06-14): sessions 8",
        ],
        "anomaly_alert": [title, "Unusual movement: paid search spend up 100.0%"],
        "channel_alert": [title, "Could not be fetched: web (timeout)"],
    }


def test_edge_case_digests_produce_exactly_the_expected_messages(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    client_ids = set(select_values(collect_rows(inputs["workspaces"]), "client_id"))
    failures_df = get_final_fetches(inputs["channel_fetches"]).filter(
        "state = 'failed'"
    )
    failed_keys = set(select_values(collect_rows(failures_df), "run_id", "client_id"))
    expected = []
    for record in collect_rows(digests.client_digest(spark, awkward_folder)):
        key = record["run_id"], record["client_id"]
        should_send = {
            "digest": True,
            "anomaly_alert": record["anomalies"],
            "channel_alert": key in failed_keys,
        }
        expected += [
            (*key, kind)
            for kind in should_send
            if should_send[kind] and record["client_id"] in client_ids
        ]
    messages = collect_rows(digests.digest_messages(spark, awkward_folder))
    assert expected and sorted(
        select_values(messages, "run_id", "client_id", "kind")
    ) == sorted(expected)
    assert not any("null" in text for text in select_values(messages, "text"))


def test_incremental_digests_match_full_recompute(spark, sample_folder, warehouse):
    inputs = DigestInputs.read(Inputs(spark, sample_folder))
    run_id = run_digest(inputs, warehouse).first().run_id
    history_df = inputs.history.unionByName(
        warehouse.table(tables.METRIC_SNAPSHOTS).read()
    )
    evaluated_df = changes.evaluate_snapshots(history_df, inputs.overrides)
    views_df = cards.build_channel_views(inputs.calendar, inputs.attempts, evaluated_df)
    recomputed_df = cards.build_client_digests(
        inputs.calendar, views_df, changes.get_anomaly_events(evaluated_df)
    )
    expected = collect_rows(recomputed_df.filter(recomputed_df.run_id == run_id))
    assert expected
    assert_same_rows(
        collect_rows(DigestStore(warehouse).read().drop("narrative")), expected
    )


def test_later_run_compares_against_stored_snapshots(morning, warehouse):
    start(morning, warehouse).store_snapshots()
    append_input_file(morning.folder, "digest_runs", [digest_run(27, completed=False)])
    append_input_file(morning.folder, "channel_fetches", [fetch(27)])
    append_input_file(
        morning.folder, "paid_search_feed", [make_paid_search_row(27, 110)]
    )
    later_run = start(morning, warehouse, 27)
    later_run.store_snapshots()
    spend_df = later_run.compare_with_prior_week().filter("metric = 'spend'")
    assert select_values(
        collect_rows(spend_df), "value", "prior_value", "is_anomaly"
    ) == [(110, 100, False)]


def test_unknown_run_raises_error(morning, warehouse):
    with pytest.raises(UnknownRunError):
        run_digest(DigestInputs.read(morning), warehouse, "r99")


def test_backfill_fills_gaps_idempotently_and_writes_log_last(given, warehouse):
    inputs = given(
        digest_runs=[digest_run(1), digest_run(3, completed=False), digest_run(4)],
        paid_search_feed=[make_paid_search_row(1)],
        metric_snapshots=[snapshot(3, None)],
    )
    snapshot_table = warehouse.table(tables.METRIC_SNAPSHOTS)
    snapshot_table.append(inputs["metric_snapshots"])
    backfill_args = Feeds.read(inputs), inputs["digest_runs"], warehouse

    with crash_while_writing(tables.METRIC_SNAPSHOTS):
        backfill_snapshots(*backfill_args)
    with crash_before_writing(tables.CATCH_UP_LOG):
        backfill_snapshots(*backfill_args)
    backfilled = collect_rows(backfill_snapshots(*backfill_args))
    assert (
        sorted(select_values(backfilled, "period_end")) == [june(2)] * 5 + [june(3)] * 4
    )
    assert len(set(select_values(backfilled, "run_id"))) == 2 and all(
        select_values(backfilled, "is_stale")
    )
    assert backfill_snapshots(*backfill_args).isEmpty()
    assert snapshot_table.read().count() == 10


def test_storing_run_again_replaces_its_documents(spark, given, warehouse):
    inputs = given(
        digest_runs=[digest_run(1), digest_run(2)],
        channel_fetches=[fetch(1), fetch(2), fetch(2, client=2)],
        metric_snapshots=[snapshot(1, 5)],
    )
    runs_df = inputs["digest_runs"]
    store = DigestStore(warehouse)
    digests_df = materialize(digests.client_digest(spark, inputs.folder))
    assert store.store(runs_df, digests_df) == 3
    assert store.store(runs_df, digests_df) == 0

    store.store(runs_df.filter("run_id = 'r2'"), digests_df.filter("client_id = 2"))
    assert sorted(select_values(collect_rows(store.read()), "run_id", "client_id")) == [
        ("r1", 1),
        ("r2", 2),
    ]
    assert store.document("r2", 1) is None

    assert (store.add_narratives(), store.add_narratives()) == (2, 0)
    assert json.loads(store.document("r1", 1))["narrative"].startswith(
        "This week spend was 5.00."
    )


def test_client_store_reads_only_requested_clients(given, warehouse):
    inputs = given(
        workspaces=[{"client_id": client_id} for client_id in range(40)],
        metric_snapshots=[
            snapshot(1, client_id, client=client_id) for client_id in range(50)
        ]
        * 2,
    )
    store = ClientStore(warehouse)
    assert store.publish(inputs["workspaces"], inputs["metric_snapshots"]) == (40, 0)
    assert store.publish(inputs["workspaces"], inputs["metric_snapshots"]) == (0, 40)
    assert collect_rows(store.read([7])) == [snapshot(1, 7, client=7)]
    assert sorted(select_values(collect_rows(store.read([1, 2, 45])), "client_id")) == [
        1,
        2,
    ]
    assert store.read([]).isEmpty()
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(store.read([7]))

    store.publish(
        inputs["workspaces"].filter("client_id <> 2"), inputs["metric_snapshots"]
    )
    assert select_values(
        collect_rows(ClientStore(warehouse).read([1, 2])), "client_id"
    ) == [1]


def test_cards_match_anomalies_when_prior_value_is_restated_later(morning, warehouse):
    append_input_file(
        morning.folder,
        "metric_snapshots",
        [snapshot(13, 99, run_id="again", fetched_at=make_timestamp(22))],
    )
    start(morning, warehouse).execute()
    document = json.loads(DigestStore(warehouse).document("r20", 1))
    flagged = [
        entry for entry in document["cards"][0]["metrics"] if entry["is_anomaly"]
    ]
    deltas = [
        select_values(entries, "metric", "rel_change")
        for entries in (flagged, document["anomalies"])
    ]
    assert deltas == [[("spend", 1.0)]] * 2


def test_custom_detector_applies_to_events_digest_and_run_log(morning, warehouse):
    def flag_cpa_only(_run, evaluated_df):
        return evaluated_df.withColumn("is_anomaly", evaluated_df.metric == "cpa")

    run_digest(DigestInputs.read(morning), warehouse, detector=flag_cpa_only)
    document = json.loads(DigestStore(warehouse).document("r20", 1))
    assert select_values(document["cards"][0]["metrics"], "is_anomaly") == [
        False,
        True,
        False,
    ]
    assert select_values(document["anomalies"], "metric") == ["cpa"]
    assert (
        select_values(
            collect_rows(warehouse.table(tables.ANOMALY_EVENTS).read()), "metric"
        )
        == ["cpa"] * 2
    )
    assert warehouse.keyed_table(tables.RUN_LOG).read().first().anomalies_flagged == 2


def test_summary_does_not_require_thresholds(spark, tmp_path):
    append_input_file(tmp_path, "digest_runs", [digest_run(1), digest_run(8)])
    append_input_file(tmp_path, "channel_fetches", [fetch(8)])
    append_input_file(tmp_path, "metric_snapshots", [snapshot(1, 40), snapshot(8, 50)])
    summaries = collect_rows(digests.digest_summary(spark, str(tmp_path)))
    assert select_values(summaries, "run_id", "total_spend", "spend_change") == [
        ("r8", 50, 0.25)
    ]


def test_unneeded_history_is_filtered_before_shuffle(given):
    metrics = HEADLINE_METRICS["paid_search"]
    rows = [
        snapshot(day, 1, name, client_id)
        for day in (1, 2)
        for name in metrics
        for client_id in (1, 2)
    ]
    inputs = given(
        digest_runs=[digest_run(1), digest_run(2)],
        channel_fetches=[fetch(2), fetch(2, "failed", client=2)],
        metric_snapshots=[
            row for row in rows if (row["run_id"], row["client_id"]) != ("r2", 2)
        ],
    )
    history_df = inputs["metric_snapshots"]
    log_dfs = (inputs["digest_runs"], inputs["channel_fetches"])
    current_run_df = history_df.filter("run_id = 'r2'")
    fallback_df = cards.get_fallback_snapshots(
        *log_dfs, current_run_df, history_df, "r2"
    )
    assert (
        select_values(collect_rows(fallback_df), "run_id", "client_id")
        == [("r1", 2)] * 3
    )
    pre_shuffle_plan = get_physical_plan(fallback_df).partition("Partial")[2]
    assert "is_lacking" in pre_shuffle_plan.partition("Exchange")[0]
