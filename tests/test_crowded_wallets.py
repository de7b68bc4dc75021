"""Tests for skew handling, triggered by low thresholds and checked against reference results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    make_feed_row,
    create_clean_feed,
    query_files,
    collect_sorted_rows,
    create_isolated_session,
)
from tillbook.operators import skew
from tillbook.operators.components import connected_components
from tillbook.operators.interest_variants import lowest_balance_payouts
from tillbook.operators.intraday import balance_after_each_row, daily_minimum_balances
from tillbook.operators.overdraft_guard import replay_with_guard
from tillbook.plans.catalog import sql_definitions
from tillbook.sources.inputs import Inputs

SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize(
    "total, own, is_crowded",
    [(270, 90, False), (450, 150, True), (3000, 300, False), (6000, 600, True)],
    ids=["a third of few", "a third of more", "less than a task", "huge in itself"],
)
def test_split_hot_keys_applies_skew_thresholds(
    spark, monkeypatch, total, own, is_crowded
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", (100, 500))
    feed_df = spark.range(total).selectExpr(f"if(id < {own}, 0, id) AS user_id")
    regular_df, hot_df = skew.split_hot_keys(feed_df)
    assert (hot_df is not None) == is_crowded
    assert regular_df.count() == (total - own if is_crowded else total)


@pytest.mark.parametrize(
    "listed_wallets", [1000, 1], ids=["split by filter", "split by join"]
)
def test_running_balance_matches_reference_sql(
    spark, awkward_dir, monkeypatch, listed_wallets
):
    monkeypatch.setattr(skew, "LISTED_GROUPS", listed_wallets)
    monkeypatch.setattr(skew, "LANE_ROWS", 2)
    result_df = balance_after_each_row(
        Inputs(spark, str(awkward_dir)).feed(), crowded_rows=8
    )
    assert_same_rows(
        result_df,
        query_files(awkward_dir, SQL_DEFINITIONS["running_balance_per_event"]),
    )


def test_daily_minimum_balance_payouts_match_reference_sql(spark, awkward_dir):
    inputs = Inputs(spark, str(awkward_dir))
    result_df = lowest_balance_payouts(
        daily_minimum_balances(inputs.feed(), crowded_rows=8), inputs.rates()
    )
    assert_same_rows(
        result_df, query_files(awkward_dir, SQL_DEFINITIONS["interest_lowest_balance"])
    )


def reference_replay(rows: list[dict]) -> list[tuple]:
    wallet_states = defaultdict(lambda: [0, 0, Fraction(0), Fraction(0)])
    for row in sorted(
        rows, key=lambda row: (row["event_time"], -Fraction(row["amount"]))
    ):
        state, amount = wallet_states[row["user_id"]], Fraction(row["amount"])
        count_index, total_index = (0, 3) if state[3] + amount >= 0 else (1, 2)
        state[count_index] += 1
        state[total_index] += amount
    return [
        (user_id, *state[:2], *map(float, state[2:]))
        for user_id, state in wallet_states.items()
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"crowded_rows": 100}, {"crowded_rows": 1}],
    ids=["at once", "one streamed", "all streamed"],
)
def test_overdraft_guard_matches_reference_replay(spark, limits):
    rng = random.Random(3)
    amounts = [
        "0.1",
        "0.2",
        "0.3",
        "1",
        "0",
        "-0.1",
        "-0.3",
        "-0.7",
        "-5",
        "-0.00000007",
    ]
    rows = [make_feed_row(98, 1, -1), make_feed_row(99, 1, 1), make_feed_row(99, 2, -1)]
    for _ in range(900):
        user_id = rng.choice([1, rng.randint(2, 30)])
        event_time = f"2025-05-01 10:{rng.randrange(20):02}:{rng.randrange(3):02}"
        rows += [make_feed_row(user_id, event_time, rng.choice(amounts))] * rng.choice(
            [1, 1, 2, 7]
        )
    non_finite_rows = [
        make_feed_row(1, 1, "NaN"),
        make_feed_row(1, 1, "-Infinity"),
        make_feed_row(97, 1, "Infinity"),
    ]
    result_df = replay_with_guard(
        create_clean_feed(spark, rows + non_finite_rows), **limits
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(reference_replay(rows))


def test_replay_job_count_does_not_grow_with_wallet_size(spark):
    def count_replay_jobs(num_rows: int) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"replay-{num_rows}")
        feed_df = spark.range(num_rows).selectExpr(
            "1 AS user_id",
            "timestamp_seconds(id) AS event_time",
            "if(id % 2 = 0, 1d, -2d) AS amount",
        )
        result = collect_sorted_rows(replay_with_guard(feed_df, crowded_rows=1))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert result == [(1, num_rows * 3 / 4, num_rows / 4, -num_rows / 2, 0)]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay-{num_rows}")
        )

    assert count_replay_jobs(600_000) <= count_replay_jobs(400)


def test_overdraft_guard_accepts_all_rows_of_hot_key_with_sufficient_funds(spark):
    rows = [make_feed_row(1, 1, 10), make_feed_row(1, 2, -3), make_feed_row(1, 2, -3)]
    assert collect_sorted_rows(
        replay_with_guard(create_clean_feed(spark, rows), crowded_rows=1)
    ) == [(1, 3, 0, 0, 4)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "LANE_ROWS", 100)
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = create_isolated_session(spark, settings)
    skewed_df = session.range(3000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key"
    )
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(
        skewed_df, lookup_df, ["key"], skew.group_sizes(skewed_df, "key"), how
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    key_partition_counts = Counter(
        collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    )
    assert max(key_partition_counts.values()) == 1000 / 8


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("many", 1001), ("one", 1)], "name string, times long"
    )
    repeated_df = skew.repeat_rows(counts_df, col("times"), share=100)
    partition_assignments = collect_sorted_rows(
        repeated_df.select("name", spark_partition_id())
    )
    assert Counter(name for name, _ in partition_assignments) == {
        "many": 1001,
        "one": 1,
    }
    assert max(Counter(partition_assignments).values()) <= 200


@pytest.mark.parametrize("lane_rows", [1000, 250], ids=["plain joins", "salted joins"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, lane_rows
):
    monkeypatch.setattr(skew, "LANE_ROWS", lane_rows)
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1000, leaf) for leaf in range(500, 800)]
    edges += [(rng.randint(-300, -1), rng.randint(-300, -1)) for _ in range(170)]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    ignored_edges = [*edges[:9], (2000, 2000), (2001, None)]
    edges_df = spark.createDataFrame(edges + ignored_edges, "a long, b long")
    expected = [(node, min(component)) for node, component in components.items()]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)
