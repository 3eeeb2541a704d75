"""Salted joins and distributed ranking."""

import random

import pytest

from dinelens.operators.ranking import (
    with_average_rank,
    with_global_row_number,
    top_k_per_group,
)
from dinelens.operators.skew import (
    HotKeys,
    join_and_group,
    join_lookup,
    join_many_to_many,
)
from tests.helpers import assert_rows_equal, make_df, collect_tuples

ROWS = [(["hot", None, f"k{i % 40}"][i % 3], i) for i in range(900)]


def session_with_config(spark, **sql_conf):
    session = spark.newSession()
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join_with_aqe_or_salting(spark, how, adaptive):
    session = session_with_config(
        spark, autoBroadcastJoinThreshold=-1, adaptive_skewJoin_enabled=adaptive
    )
    df = make_df(session, ROWS, "key string, a bigint")
    lookup_df = make_df(
        session, [("hot", 1), ("hot", 2), ("k5", 3), (None, 4)], "key string, b bigint"
    )
    assert_rows_equal(
        collect_tuples(join_lookup(df, lookup_df, ["key"], how)),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_skewed_partition_is_split_in_join_with_own_aggregate(spark):
    session = session_with_config(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=40,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").max("value", "count"))


def test_large_side_is_not_shuffled_before_broadcast_join(spark):
    session = session_with_config(spark, autoBroadcastJoinThreshold="1k")
    left = session.range(10_000).selectExpr("id % 3 as owner", "id as key")
    right = session.range(5).selectExpr("id as key", "id % 2 as partner")
    plan = get_final_plan(
        join_and_group(
            left, right, ["key"], ["owner", "partner"], expected_rows=10**9
        ).count()
    )
    assert "hashpartitioning" not in plan.split("BroadcastHashJoin")[1]


def test_many_to_many_join_handles_skew_on_both_sides(large_spark):
    left = make_df(large_spark, ROWS, "key string, a bigint")
    right = make_df(
        large_spark,
        [(["hot", "k2"][i % 2], i) for i in range(60)],
        "key string, b bigint",
    )
    assert_rows_equal(
        collect_tuples(join_many_to_many(left, right, ["key"])),
        collect_tuples(left.join(right, "key")),
    )


def test_splitting_hot_grouping_key_preserves_group_counts(large_spark):
    left = make_df(
        large_spark, [(owner, i % 50) for owner, i in ROWS], "owner string, key bigint"
    )
    right = make_df(
        large_spark, [(i % 50, i % 7) for i in range(200)], "key bigint, partner bigint"
    )
    group_cols = ["owner", "partner"]
    counts_df = join_and_group(left, right, ["key"], group_cols).count()
    assert_rows_equal(
        collect_tuples(counts_df, *group_cols, "count"),
        collect_tuples(left.join(right, "key").groupBy(*group_cols).count()),
    )


def test_salting_balances_hot_and_null_keys(large_spark):
    df = make_df(large_spark, ROWS, "key string, a bigint")
    hot_keys = HotKeys(df, ["key"])
    group_sizes = collect_tuples(
        hot_keys.scatter(df).groupBy("key", hot_keys.salt).count(), "count"
    )
    assert max(group_sizes)[0] < 1.3 * len(ROWS) / 8


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 800, 1, 40).selectExpr("id div 800 as key")
    hot_keys = HotKeys(duplicates_df, ["key"])
    assert hot_keys.scatter(duplicates_df).distinct().count() >= 6


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_per_group(
        spark.range(100).selectExpr("id", "id % 2 as key"), ["key"], ["id"], 3
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(0).sample(range(10_000), 500)
    numbered_df = with_global_row_number(
        make_df(session, zip(values), "x bigint"), ["x"]
    )
    assert sorted(collect_tuples(numbered_df, "position", "x")) == list(
        enumerate(sorted(values), start=1)
    )


def test_ties_get_average_rank(spark):
    df = make_df(
        spark, [("a", 5), ("a", 1), ("a", 5), ("a", 9), ("b", 5)], "g string, x bigint"
    )
    assert_rows_equal(
        collect_tuples(with_average_rank(df, "x", ["g"])),
        [
            ("a", 1, 1.0, 4),
            ("a", 5, 2.5, 4),
            ("a", 5, 2.5, 4),
            ("a", 9, 4.0, 4),
            ("b", 5, 1.0, 1),
        ],
    )
