"""Tests for KeyedTable merges, commits and restores."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, lit

from paperlake import Lake
from paperlake.operators.merge import WhenMatched, sum_on_match
from paperlake.sinks.commits import Increment
from paperlake.sinks.journal import ConcurrentWriteError, Journal
from paperlake.sinks.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    crash_before,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture
def table(lake):
    return lake.keyed_table("counts", ["key"], null_keys=True)


def make_sum_clause():
    return WhenMatched(values=sum_on_match("n"), delete_if=sum_on_match("n")["n"] == 0)


def rows(table, counts):
    records = [{"key": key, "n": n} for key, n in counts.items()]
    return make_df(table.spark, records, "key string, n bigint")


def collect_as_dict(df):
    pairs = df.select("key", "n").collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_merge_upserts_rows_and_keeps_unmatched_target_rows(table):
    assert not table.exists()
    table.merge(rows(table, {"kept": 1, "replaced": 2, None: 3}))
    commit = table.merge(
        rows(table, {"replaced": None, None: 4, "new": 5}), metrics={"rows_in": 9}
    )
    assert collect_as_dict(table.read()) == {
        "kept": 1,
        "replaced": None,
        None: 4,
        "new": 5,
    }
    assert commit.metrics == dict(
        rows_in=9, rows_inserted=1, rows_updated=2, rows_deleted=0
    )
    history_df = table.history().orderBy("commit_no").select("operation", "table_rows")
    assert list(map(tuple, history_df.collect())) == [("create", 3), ("merge", 4)]


def test_merge_updates_only_rows_matching_condition(table):
    table.create(rows(table, {"a": 5, "b": 5, "c": 5}))
    update_if_greater = WhenMatched(update_if=expr("source.n > target.n"))
    table.merge(rows(table, {"a": 6, "b": 4, "c": None, "d": 1}), update_if_greater)
    assert collect_as_dict(table.read()) == {"a": 6, "b": 5, "c": 5, "d": 1}
    assert collect_as_dict(table.changes(1)) == {"a": 6, "d": 1}
    actions = dict(table.read_with_actions(1).select("key", "merge_action").collect())
    assert actions == {"a": "updated", "b": "kept", "c": "kept", "d": "inserted"}


def test_random_merges_match_reference_dict_at_every_commit(lake, table, strained):
    rng = random.Random(2)
    keys = [None, *map(str, range(40))]
    states = [{str(key): 1 for key in range(10, 600)}]
    table.create(rows(table, states[0]), expected_rows=len(states[0]))
    for _ in range(9):
        deltas = {key: rng.choice([-1, 1]) for key in rng.sample(keys, 25)}
        totals = states[-1] | {
            key: states[-1].get(key, 0) + n for key, n in deltas.items()
        }
        states.append({key: n for key, n in totals.items() if n})
        assert table.merge(rows(table, deltas), make_sum_clause()).table_rows == len(
            states[-1]
        )
    assert [
        collect_as_dict(table.read(commit_no)) for commit_no in range(len(states))
    ] == states
    assert collect_as_dict(lake.sql("SELECT * FROM counts")) == states[-1]
    assert collect_as_dict(table.read_with_actions(9)) == states[-1]
    assert table.head().buckets and 1 < len(table.head().change_sets) < 9


def test_commit_range_read_matches_individual_reads(table, strained):
    table.create(rows(table, {None: 1, "": None, "a": 1, "b": 1}))
    # The null key and "a" are deleted and reinserted. The third merge is large enough to trigger
    # compaction in the fourth.
    bulk = dict.fromkeys(map(str, range(30)), 1)
    for deltas in (
        {None: -1, "a": -1, "c": 1},
        {None: 5, "c": 1},
        bulk | {"a": 2},
        {"b": 1},
        {},
    ):
        table.merge(rows(table, deltas), make_sum_clause())
    assert len(table.head().change_sets) == 2
    table.restore(2)
    table.merge(rows(table, {"c": 3, None: -5}), make_sum_clause())
    table.add_columns({"note": "string"})
    states = [collect_rows(table.read(commit_no)) for commit_no in range(9)]
    for commit_range in (range(9), range(2, 4), range(0, 4, 2)):
        added_cols = {"note": None} if 8 in commit_range else {}
        expected = [
            row | added_cols | {"commit_no": n}
            for n in commit_range
            for row in states[n]
        ]
        assert_same_rows(collect_rows(table.read(commit_range)), expected)
    with pytest.raises(LookupError, match="no commit 9"):
        table.read(range(10))


def test_commit_range_read_scans_snapshot_once_and_preserves_bucketing(lake, strained):
    table = lake.keyed_table("large", ["key"])
    table.create(rows(table, dict.fromkeys(map(str, range(400)), 1)), expected_rows=400)
    for i in range(3):
        table.merge(rows(table, {"1": i, f"new{i}": 1}))
    states_df = table.read(range(4))
    plan = get_physical_plan(states_df)
    assert plan.count(") Scan parquet") == 3 and plan.count("Bucketed: true") == 1
    result = sorted(states_df.select("commit_no", "key", "n").collect())
    assert len(result) == 400 + 401 + 402 + 403
    assert [n for _, key, n in result if key == "1"] == [1, 0, 1, 2]


def test_small_merges_are_compacted_into_few_change_sets(table):
    for i in range(20):
        commit = table.merge(rows(table, {"key": i}))
    assert len(commit.change_sets) < 5
    assert collect_as_dict(table.read()) == {"key": 19}


def test_bucketed_table_read_shuffles_only_changes(lake, strained):
    table = lake.keyed_table("large", ["key"])
    table.create(rows(table, dict.fromkeys(map(str, range(400)), 1)), expected_rows=400)
    table.merge(rows(table, {"1": 2}))
    plan = get_physical_plan(table.read())
    assert "Bucketed: true" in plan and plan.count(") Exchange") == 1


def test_replayed_increment_is_skipped(table):
    for writer, seq_no in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        table.merge(
            rows(table, {"key": 1}),
            make_sum_clause(),
            increment=Increment(writer, seq_no),
        )
    assert collect_as_dict(table.read()) == {"key": 3}


def test_commits_are_atomic_and_reads_are_snapshot_isolated(lake, table):
    table.create(rows(table, {"a": 1}))
    snapshot_df = table.read()
    with crash_before(Journal, "put"):
        table.merge(rows(table, {"a": 2, "b": 2}))
    assert collect_as_dict(table.read()) == {"a": 1}
    table.merge(rows(table, {"a": 3}))
    assert (collect_as_dict(snapshot_df), collect_as_dict(table.read())) == (
        {"a": 1},
        {"a": 3},
    )
    assert collect_as_dict(lake.sql("SELECT * FROM counts")) == {"a": 3}


def test_conflicting_concurrent_write_fails_without_committing(table):
    stale_head = table.create(rows(table, {"a": 1}))
    table.merge(rows(table, {"a": 2}))
    with patch.object(KeyedTable, "head", return_value=stale_head), pytest.raises(
        ConcurrentWriteError
    ):
        table.merge(rows(table, {"a": 3}))
    assert collect_as_dict(table.read()) == {"a": 2}


def test_restore_creates_commit_and_allows_replay_of_rolled_back_increment(table):
    table.create(rows(table, {"a": 1}))
    table.merge(rows(table, {"a": 2, "b": 2}), increment=Increment("load", 1))
    assert table.restore(0).commit_no == 2
    assert collect_as_dict(table.read()) == {"a": 1}
    table.merge(rows(table, {"b": 3}), increment=Increment("load", 1))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 3}
    assert collect_as_dict(table.changes(2)) == {"b": 3}


def test_invalid_operations_fail_before_writing(table):
    with pytest.raises(LookupError, match="there is no table"):
        table.read()
    source_df = rows(table, {"a": 1})
    table.create(source_df)
    with pytest.raises(FileExistsError):
        table.create(source_df)
    with pytest.raises(ValueError, match="n bigint"):
        table.merge(source_df.withColumn("n", lit("text")))
    with pytest.raises(LookupError, match="no commit 4"):
        table.restore(4)
    assert table.head().commit_no == 0


def test_reopened_lake_discovers_tables_without_original_catalog(spark, lake, table):
    with settings(spark, {"spark.paperlake.bucketRows": "1"}):
        table.create(rows(table, {"a": 1, "b": 1}), expected_rows=2)
    table.merge(rows(table, {"a": 2}))
    lake.table("copy").overwrite(table.read())
    reopened = Lake.open(spark, lake.root, f"{lake.database}_again")
    query = "SELECT key, counts.n + copy.n AS n FROM counts JOIN copy USING (key) WHERE key = :key"
    assert collect_as_dict(reopened.sql(query, key="a")) == {"a": 4}
    assert spark.catalog.currentDatabase() == "default"
