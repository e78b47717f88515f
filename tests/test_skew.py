"""Tests that joins and running aggregates match native Spark and spread hot keys across tasks."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tickmark import session
from tickmark.operators import flows, joins, ordering
from tickmark.operators.joins import Groups, blocked_join
from tickmark.plans import analytics


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one key, a third have a null key, the rest span 200 keys."""
    key_expr = "case id % 3 when 0 then 'hot' when 1 then null else string(id % 200) end as key"
    return spark.range(0, 6000, 1, 8).selectExpr(key_expr, "id as value")


def largest_partition_share(df):
    sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def count_selected_keys(df):
    return (
        df.groupBy("key").count().filter("key = 'hot' or key like '1%' or key is null")
    )


def check_joins(df, size="count"):
    key_counts = count_selected_keys(df)
    groups = Groups.of(key_counts, ["key"], size)
    groups = groups if size else groups.against(df)
    for actual, how in [
        (groups.matching(df), "left_semi"),
        (groups.attach(df), "inner"),
        (groups.look_up(df), "left"),
        (groups.excluding(df), "left_anti"),
    ]:
        assert_rows_equal(actual, collect_rows(df.join(key_counts, "key", how)))
    assert set(collect_rows(groups.matching(df))) <= set(
        collect_rows(groups.candidates(df))
    )


def test_broadcast_joins(rows):
    check_joins(rows)


def test_joins_with_prefilter_and_salting(rows, as_if_large):
    check_joins(rows)


def test_joins_with_hot_keys_found_by_sampling(rows, as_if_large):
    check_joins(rows, size=None)
    for keys in (
        count_selected_keys(rows),
        count_selected_keys(rows).filter("key != 'hot'"),
    ):
        assert (
            largest_partition_share(
                Groups.of(keys, ["key"]).against(rows).look_up(rows)
            )
            < 0.2
        )


def test_joins_with_too_many_groups_for_prefilter(rows, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SCREEN_WORDS", 1)
    check_joins(rows)


def test_small_groups_are_joined_without_shuffle(rows, capsys):
    Groups.of(count_selected_keys(rows), ["key"], "count").matching(rows).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_prefilter_drops_most_unmatched_rows(spark, as_if_large):
    keys = spark.range(20_000).selectExpr("string(id) as key")
    groups = Groups.of(keys.filter("key like '%7'"), ["key"])
    assert 2_000 <= groups.candidates(keys).count() < 3_000


def test_join_spreads_hot_and_null_keys_across_partitions(rows, as_if_large):
    assert (
        largest_partition_share(
            Groups.of(count_selected_keys(rows), ["key"], "count").look_up(rows)
        )
        < 0.2
    )


def test_aqe_splits_hot_key_of_unknown_size(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) as key"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    new_session = spark.newSession()
    session.set_defaults(new_session, session.DEFAULTS | settings)
    df = new_session.range(0, 90_000, 1, 16).selectExpr(
        key_expr, "xxhash64(id) as value"
    )
    groups = Groups.of(df.select("key").distinct(), ["key"])
    joined_rows = collect_rows(
        groups.matching(df).withColumn("task", F.spark_partition_id())
    )
    hot_key_counts = Counter(task for key, _, task in joined_rows if key == "hot")
    assert hot_key_counts.total() == 30_000 and max(hot_key_counts.values()) <= 10_000


def test_many_to_many_join_returns_all_pairs_without_skew(spark, as_if_large):
    exprs = [
        "id < 40 as key",
        "if(id < 40, 40, 2) left_rows",
        "if(id < 40, 40, 2) right_rows",
    ]
    left, right = (spark.range(42).selectExpr(*exprs, f"id as {name}") for name in "ab")
    pairs = blocked_join(left, right, ["key"]).select("a", "b")
    assert_rows_equal(
        pairs, [(a, b) for a in range(42) for b in range(42) if (a < 40) == (b < 40)]
    )
    assert largest_partition_share(pairs) < 0.3


def test_sort_splits_repeated_key_across_adjacent_partitions(rows):
    sorted_df = ordering.sort_rows(rows, ["key"], 8)
    keys = [key for key, _ in collect_rows(sorted_df)]
    assert keys == sorted(keys, key=lambda key: (key is not None, key))
    assert largest_partition_share(sorted_df) < 0.25


def check_running_aggregates(df, group_cols):
    window = Window.partitionBy(F.lit(0), *group_cols).orderBy("value")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    term = F.expr("value * 37 % 1001")
    for transform, expected in [
        (ordering.with_sums_before, F.coalesce(F.sum(term).over(window), F.lit(0))),
        (ordering.with_maxima_before, F.max(term).over(window)),
    ]:
        assert_rows_equal(
            transform(df, group_cols, ["value"], x=term),
            collect_rows(df.withColumn("x", expected)),
        )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_aggregates_on_small_input(rows, groups):
    check_running_aggregates(rows, groups)


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_aggregates_carry_across_partitions(rows, groups, as_if_large):
    check_running_aggregates(rows, groups)
    assert (
        largest_partition_share(ordering.with_position(rows, groups, ["value"])) < 0.25
    )


def test_prefix_sum_spreads_tied_rows_across_partitions(spark):
    df = spark.range(0, 6000, 1, 16).selectExpr("if(id % 2 = 0, null, id / 7) as key")
    totals = ordering.with_prefix_sum(df, ["key"], F.lit(1))
    assert_rows_equal(
        totals.select("before"), [(prefix_sum,) for prefix_sum in range(6000)]
    )
    assert largest_partition_share(totals) < 0.25


def test_monetary_unit_sample_shuffles_lines_once(spark, odd_books, capsys):
    analytics.monetary_unit_sample(spark, odd_books).explain()
    plan = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan, plan[1:]) if " Exchange " in line
    ]
    assert len([node for node in shuffle_inputs if "HashAggregate" not in node]) == 1
    assert not any("from_json" in line or "ExistingRDD" in line for line in plan)


def test_journal_netting_partitions_scale_with_ledger_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(flows, "LINES_PER_TASK", 100, raising=False)
    ledger = spark.range(4000).selectExpr(
        "string(id div 2) as gl_journal_id",
        "if(id % 2 = 0, 'cash', 'sales') as gl_account_number",
        "if(id % 2 = 0, 5D, -5D) as gl_local_amount",
    )
    pairs = flows.compute_account_pair_flows(ledger)
    pairs.explain()
    [num_partitions] = re.findall(
        r"hashpartitioning\(gl_journal_id#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) >= 40
    assert_rows_equal(pairs, [("cash", "sales", 2000, 10_000.0)])


def test_pair_by_rank_drops_unmatched_rows_of_larger_side(spark, as_if_large):
    records = [("g", True, n) for n in range(300)] + [
        ("g", False, -n) for n in range(200)
    ]
    random.Random(5).shuffle(records)
    df = spark.createDataFrame(
        [*records, ("h", True, 1)], "g string, side boolean, n int"
    )
    pairs = ordering.pair_by_rank(df, ["g"], "side", ["n"]).selectExpr(
        "plus.n a", "minus.n b"
    )
    assert_rows_equal(pairs, [(n, n - 199) for n in range(200)])
