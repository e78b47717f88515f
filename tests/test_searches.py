"""Test duplicate, similarity, connected-component and subset-sum searches against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_rows_equal, collect_rows
from tests.tables import NAN, Balance, Line, journal
from tickmark.operators import duplicates, explaining, hierarchy, linking, similarity


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    line_hash = duplicates._line_hash
    colliding_hash = lambda seed: F.lit(0).cast("long") if seed < 2 else line_hash(seed)
    monkeypatch.setattr(duplicates, "_line_hash", colliding_hash)
    lines = (
        journal("a", 1.0, 1.0, 2.0)
        + journal("b", 2.0, 1.0, 1.0)
        + journal("c", 1.0, 2.0, 2.0)
    )
    result_df = duplicates.find_duplicate_journals(tables.ledger(spark, lines))
    assert_rows_equal(result_df, [("a", "a", 2, 3), ("b", "a", 2, 3)])


def test_duplicate_detection_distinguishes_null_unit_from_null_account(spark):
    lines = journal("a", 1.0, 2.0, unit=None, account="x")
    lines += journal("b", 1.0, 2.0, unit="x", account=None)
    assert duplicates.find_duplicate_journals(tables.ledger(spark, lines)).isEmpty()


def test_reversals_match_in_date_order_and_exclude_identical_journals(spark):
    lines = [
        *journal("accrual 2", 5.0, date="2023-02-01"),
        *journal("accrual 1", 5.0, 0.0, NAN, date="2023-01-01"),
        *journal("reversal", -5.0, date="2023-03-01"),
        *journal("undated reversal", -5.0, date=None),
        *journal("wash 1", 1.0, -1.0),
        *journal("wash 2", 1.0, -1.0),
    ]
    result_df = duplicates.find_reversed_journals(tables.ledger(spark, lines))
    assert_rows_equal(result_df, [("accrual 1", "reversal", 59)])


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_near_duplicates_match_brute_force_jaccard_similarity(spark, threshold):
    rng = random.Random(2)
    amounts = {
        f"J{n:03d}": set(rng.sample(range(1, 16), rng.randint(3, 12)))
        for n in range(120)
    }
    lines = [
        line
        for journal_id in amounts
        for line in journal(journal_id, *map(float, amounts[journal_id]), None, 0.0)
    ]
    scored_pairs = [
        (a, b, len(amounts[a] & amounts[b]) / len(amounts[a] | amounts[b]))
        for a, b in combinations(
            [journal_id for journal_id in amounts if len(amounts[journal_id]) >= 5], 2
        )
    ]
    result_df = similarity.find_near_duplicates(
        tables.ledger(spark, lines + lines[::3]), threshold
    )
    assert_rows_equal(
        result_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_frequent_lines_do_not_generate_candidate_pairs(spark, monkeypatch):
    join_results = []
    blocked_join = similarity.blocked_join

    def spy_blocked_join(*args):
        join_results.append(blocked_join(*args))
        return join_results[-1]

    monkeypatch.setattr(similarity, "blocked_join", spy_blocked_join)
    lines = [
        line
        for n in range(500)
        for line in journal(f"J{n}", 1.0, 2.0, 3.0, 4.0, 10.0 + n)
    ]
    assert similarity.find_near_duplicates(tables.ledger(spark, lines)).isEmpty()
    assert all(pairs.isEmpty() for pairs in join_results)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = spark.createDataFrame(
        chain + star + star + [(5, 5)], "source long, target long"
    )
    nodes = [(n // 1000, n) for n in [*range(300), *range(1000, 1300), 2000]]
    components_df = linking.with_connected_component(
        spark.createDataFrame(nodes, "part long, n long"), "n", edges
    )
    sizes = Counter(collect_rows(components_df))
    assert (
        sorted(sizes.values()) == [1, 300, 300]
        and len({label for _, label in sizes}) == 3
    )


def test_lineages_handle_deep_hierarchies_and_cycles(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(100)}
    parents |= {f"r{n}": f"r{(n + 1) % 7}" for n in range(7)} | {
        "tail": "r0",
        "top": None,
    }
    expected = []
    for node in parents:
        lineage = [node]
        while parents[lineage[-1]] in parents.keys() - lineage:
            lineage.append(parents[lineage[-1]])
        expected.append((node, lineage))
    tree = spark.createDataFrame(list(parents.items()), "node string, parent string")
    assert_rows_equal(
        hierarchy.compute_lineages(tree, "node", "parent").table, expected
    )


def test_finds_one_and_two_line_explanations_that_sum_to_difference(spark, as_if_large):
    rng = random.Random(4)
    cents = {
        str(n): rng.choices(range(-40, 41), k=rng.randint(0, 9)) for n in range(150)
    }
    differences = {
        account: rng.choice([-1, 1]) * rng.randint(1, 60) for account in cents
    }
    lines = [Line(account="0", amount=NAN), Line(account="1", amount=None)] + [
        Line(account=account, amount=amount / 100, journal=rng.choice(["a", "b", None]))
        for account in cents
        for amount in cents[account]
    ]
    balances = [
        Balance(account=a, ending=(sum(cents[a]) - differences[a]) / 100) for a in cents
    ]
    result_df = explaining.find_explaining_lines(
        tables.ledger(spark, lines), tables.balance(spark, balances)
    )

    subsets, sizes = defaultdict(list), {}
    for row in result_df.collect():
        sizes[row.account_number] = row.set_size
        if row.set_size:
            subsets[row.account_number].append(round(row.gl_local_amount * 100))
    for account, difference in differences.items():
        matching_sizes = [
            n for n in (1, 2) if difference in map(sum, combinations(cents[account], n))
        ]
        assert sizes[account] == len(subsets[account])
        assert (
            sizes[account] == matching_sizes[0]
            if matching_sizes
            else sizes[account] not in (1, 2)
        )
        assert not subsets[account] or sum(subsets[account]) == difference
        assert Counter(subsets[account]) <= Counter(cents[account])


def test_larger_explanations_require_common_cause(spark):
    lines = [
        *journal("twice", 1.0, 10.0, 100.0, account="repeats") * 2,
        *journal("stray", 1.0, 10.0, 100.0, account="journal"),
        *journal("other", 1000.0, account="journal"),
        *[Line(account="whole", amount=10.0**n, journal=str(n)) for n in range(3)],
        *[Line(account="chance", amount=10.0**n, journal=str(n)) for n in range(4)],
    ]
    ending_balances = {"repeats": 111.0, "journal": 1000.0, "chance": 1000.0}
    balances = [
        Balance(account=account, ending=ending)
        for account, ending in ending_balances.items()
    ]
    result_df = explaining.find_explaining_lines(
        tables.ledger(spark, lines), tables.balance(spark, balances)
    )
    assert_rows_equal(
        result_df.groupBy("account_number", "basis", "set_size").agg(
            F.sum("gl_local_amount")
        ),
        [
            ("repeats", "repeated_lines", 3, 111.0),
            ("journal", "one_journal", 3, 111.0),
            ("whole", "all_lines", 3, 111.0),
            ("chance", "unexplained", 0, None),
        ],
    )


def test_explanations_have_no_line_count_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(explaining, "COPIES_PER_LOT", 7)
    lines = journal("eleven", *[1.0] * 11) + journal("rest", 1000.0)
    lines += [Line(account="whole", amount=1.0, journal=str(n)) for n in range(5000)]
    lines += [Line(account="repeats", amount=1.0)] * 31
    balances = [Balance(ending=1000.0), Balance(account="repeats", ending=1.0)]
    result_df = explaining.find_explaining_lines(
        tables.ledger(spark, lines), tables.balance(spark, balances)
    )
    assert_rows_equal(
        result_df.groupBy("basis", "set_size").count(),
        [
            ("one_journal", 11, 11),
            ("all_lines", 5000, 5000),
            ("repeated_lines", 30, 30),
        ],
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count(" Window ") == plan.count("row_number(), 2, Partial") == 1


def test_identical_journals_are_verified_once_and_expanded_to_all_pairs(
    spark, monkeypatch
):
    candidate_dfs = []
    candidate_pairs = similarity._candidate_pairs

    def spy_candidate_pairs(*args):
        candidate_dfs.append(candidate_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidate_pairs", spy_candidate_pairs)
    amounts = [1.0, 2.0, 3.0, 4.0, 5.0]
    lines = [line for n in range(1000) for line in journal(f"J{n}", *amounts)]
    result_df = similarity.find_near_duplicates(
        tables.ledger(spark, lines + journal("K", *amounts, 6.0))
    )
    ordered_pairs_df = result_df.distinct().filter("journal_id_a < journal_id_b")
    assert_rows_equal(
        ordered_pairs_df.groupBy("similarity").count(), [(1.0, 499_500), (5 / 6, 1000)]
    )
    assert result_df.count() == 500_500 and candidate_dfs[0].count() == 1
