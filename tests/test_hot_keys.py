"""Tests that core operators return exact results when a hot key is split across many tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from squallmark.operators import ordered
from squallmark.operators.joins import lookup, with_join_hint
from squallmark.operators.pruning import matching
from squallmark.operators.versions import get_latest_per_key
from squallmark.plans import sql
from squallmark.plans.catalogue import PLANS
from tests.comparing import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def steps(spark):
    """Return a DataFrame skewed toward one key, and its rows as sorted lists grouped by key."""
    rng = random.Random(3)
    rows = [(rng.choice("abhhhhhhhz"), step, rng.randint(-5, 5)) for step in range(400)]
    shuffled_rows = rng.sample(rows, len(rows))
    df = spark.createDataFrame(shuffled_rows, "key string, step int, amount int")
    return df, [
        list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_accumulate_across_partitions(steps, backwards):
    df, groups = steps
    partitioned_df = ordered.with_slice_id(df, ["key"], ["step"])
    assert (
        partitioned_df.filter("key = 'h'")
        .select(ordered.SLICE_COLUMN)
        .distinct()
        .count()
        > 3
    )
    totals_df = ordered.with_running_totals(
        partitioned_df, ["key"], ["step"], {"sum": F.col("amount")}, backwards=backwards
    )
    expected = {}
    for group in groups:
        _, step_ids, amounts = zip(*sorted(group, reverse=backwards))
        expected.update(zip(step_ids, accumulate(amounts)))
    assert dict(totals_df.select("step", "sum").collect()) == expected


def test_lead_values_span_partitions_smaller_than_the_offset(spark):
    values = [3, None, 1, 4, None, 5, 9, 2, 6]
    rows = [("h", *row) for row in enumerate(values)]
    df = spark.createDataFrame(rows[::-1], "key string, i int, v int")
    result = ordered.sort_with_lead_values(df, ["key"], ["i"], "v", 3).collect()
    padded = values[1:] + [None] * 3
    assert [row.next for row in result] == [
        padded[i : i + 3] for i in range(len(values))
    ]


def test_duplicate_rows_are_split_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "id * 0 AS key", "id * 0 AS step"
    )
    partition_sizes_df = (
        ordered.with_slice_id(duplicates_df, ["key"], ["step"])
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 2000


def test_tied_rows_share_a_rank_and_leave_gaps(steps):
    ranked_rows = ordered.with_rank(steps[0], [-F.col("amount")], "rank").collect()
    assert len(ranked_rows) == 400
    for row in ranked_rows:
        assert row.rank == 1 + sum(other.amount > row.amount for other in ranked_rows)


def test_latest_per_key_partially_deduplicates_before_shuffle(steps):
    plan = get_physical_plan(get_latest_per_key(steps[0], ["key"], ["step"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_lookup_uses_skew_join_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    join_key = F.col("id") % 500
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(join_key)
    skewed_df = spark.range(90_000).select(
        skewed_key.alias("key"), F.expr("md5(string(id)) AS v")
    )
    lookup_df = (
        spark.range(1000).groupBy(join_key.alias("key")).agg(F.max("id").alias("top"))
    )
    result_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.count("top"), F.max("v"))
    )
    assert sum(row[1] for row in result_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("size", [3, 1_000_001])
def test_matching_filters_to_batch_keys_at_any_batch_size(spark, size):
    df = spark.range(size + 100)
    batch_df = spark.range(size).union(spark.range(3))
    assert matching(df, batch_df, ["id"]).count() == size


def test_join_hint_broadcasts_only_for_small_row_counts(spark):
    plans = [
        get_physical_plan(
            spark.range(9).join(with_join_hint(spark.range(3), row_count), "id")
        )
        for row_count in (3, 10**7)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_risk_trend_stays_sorted_across_partitions(spark, awkward_folder):
    trend_rows = PLANS["risk_trend"](spark, awkward_folder).collect()
    sort_keys = [(row.location, -row.fetch_date.toordinal()) for row in trend_rows]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "name", ["risk_trend", "risk_ranking", "goal_attribution", "peer_benchmarks"]
)
def test_results_match_sql_when_groups_span_partitions(spark, awkward_folder, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_folder), awkward_folder, sql.load_statement(name)
    )
