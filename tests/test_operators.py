"""Test the operators on skewed data against standard windows, joins and plain Python."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, row_number, when

from paperlake.operators.components import connected_components
from paperlake.operators.ordered import (
    after,
    before,
    first_n_per_key,
    with_running_aggregates,
)
from paperlake.operators.pairs import aggregate_pairs
from paperlake.operators.skew import HotKeys, lookup, with_group_aggregates
from paperlake.workspace import Staged
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

ROW_COUNT = 6_000
EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, strained):
    """Yield data with half its rows on key 0 and a quarter on key 1, using 8 shuffle partitions."""
    with settings(spark, EIGHT_PARTITIONS_CONF | {"spark.paperlake.hotKeyRows": "500"}):
        yield spark.range(ROW_COUNT).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 ELSE id % 1001 END AS key",
            "nullif(pmod(hash(id), 50), 0) AS value",
        )


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_hot_keys_are_detected_by_sampling(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert {row.key for row in skewed.filter(hot_keys.is_hot()).collect()} == {0, 1}
    assert hot_keys.most_rows == pytest.approx(ROW_COUNT / 2, rel=0.2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS looked_up")
    joined_df = lookup(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )
    assert get_max_partition_size(joined_df) < ROW_COUNT / 4


def test_repartition_splits_only_hot_keys(skewed):
    df = HotKeys.find(skewed, ["key"]).repartition(skewed, ["id"])
    partition_counts = Counter(
        key for part in df.rdd.glom().collect() for key in {row.key for row in part}
    )
    assert {key for key, count in partition_counts.items() if count > 1} == {0, 1}


def test_lookup_broadcasts_only_when_row_count_is_within_threshold(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS key")
    with settings(spark, {"spark.paperlake.broadcastRows": "100"}):
        plans = [
            get_physical_plan(lookup(skewed, lookup_df, ["key"], ["id"], table_rows=n))
            for n in (100, 101)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_group_aggregates_match_window_and_distribute_hot_null_key(skewed):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    result_df = with_group_aggregates(
        df, ["key"], ["id"], least_size=2, total=F.sum("value")
    )
    window = Window.partitionBy("key")
    total = when(F.count("key").over(window) >= 2, F.sum("value").over(window))
    assert_same_rows(
        collect_rows(result_df), collect_rows(df.withColumn("total", total))
    )
    assert get_max_partition_size(result_df) < ROW_COUNT / 4


@pytest.mark.parametrize("null_key", [0, 3])
def test_mostly_unique_mode_matches_default_and_distributes_hot_keys(skewed, null_key):
    df = skewed.withColumn("key", nullif("key", lit(null_key)))
    df = df.union(df.filter("id < 100"))
    expected_df, result_df = (
        with_group_aggregates(
            df, ["key"], ["id"], 2, mostly_unique, total=F.sum("value")
        )
        for mostly_unique in (False, True)
    )
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())
    assert get_max_partition_size(result_df) < ROW_COUNT / 4


def test_running_aggregates_match_window_and_balance_partitions(skewed):
    value = col("value")
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], total=before("sum", value), least=after("min", value)
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = {
        "total": F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "least": F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    }
    assert_same_rows(
        collect_rows(result_df), collect_rows(skewed.withColumns(expected_cols))
    )
    assert get_max_partition_size(result_df) < ROW_COUNT / 3


@pytest.mark.parametrize("size", [2, 2_000])
def test_first_n_per_key_matches_row_number_for_small_and_large_n(skewed, size):
    ranked_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    result_df = first_n_per_key(skewed, ["key"], ["id"], size, "n")
    assert_same_rows(
        collect_rows(result_df), collect_rows(ranked_df.filter(col("n") <= size))
    )


def test_aggregate_pairs_across_tile_boundaries(spark):
    groups = [
        [],
        [1],
        [2, 1],
        [1, 2],
        list(range(64)),
        list(range(65)),
        list(range(200, 0, -1)),
    ]
    df = spark.createDataFrame(
        [(members, 1) for members in groups], "members array<int>, n int"
    )
    totals = aggregate_pairs(df, "members", n=F.sum).collect()
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    assert {(row.first, row.second): row.n for row in totals} == expected


def test_connected_components_converge_quickly_on_chain_star_and_isolated_node(
    spark, strained
):
    chain_edges = [(node, node + 1) for node in range(5_000)]
    star_edges = [(-1, -node) for node in range(2, 3_000)]
    edges = chain_edges + star_edges + [(9_999, 9_999)]
    random.Random(5).shuffle(edges)
    staged_patch = patch("paperlake.operators.components.Staged", wraps=Staged)
    with settings(spark, EIGHT_PARTITIONS_CONF), staged_patch as staged_spy:
        result_df = connected_components(
            spark.createDataFrame(edges, "left long, right long")
        )
        stats_df = result_df.groupBy("component").agg(
            F.min("node"), F.max("node"), F.count("*")
        )
        component_stats = sorted(tuple(row[1:]) for row in stats_df.collect())
    assert component_stats == [
        (-2_999, -1, 2_999),
        (0, 5_000, 5_001),
        (9_999, 9_999, 1),
    ]
    assert staged_spy.call_count <= 20
