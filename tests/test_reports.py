"""Test how the unbalanced and completeness report variants differ, using hand-checkable data."""

from decimal import Decimal

import pytest

from tests import tables
from tests.comparing import assert_rows_equal, collect_rows
from tests.tables import INFINITY, NAN, Balance, Line, journal
from tickmark.operators import accounts, completeness, imbalances, unbalanced
from tickmark.plans.books import Books
from tickmark.sources.schemas import AMOUNT, JOURNAL

JOURNALS = [
    *journal("balanced", 0.1, 0.2, -0.3),
    *journal("cent", 5.01, -5.0, 0.0, None, 0.000004),
    *journal("half", 1.005, -1.0),
    *journal("over half", 1.005001, -1.0),
    *journal("under half", 1.004999, -1.0),
    *journal("over noise", 1.000011, -1.0),
    *journal("noise", 1.00001, -1.0),
    *journal("nan", 1.0, -1.0, NAN),
    *journal("infinite", INFINITY, 1.0),
    *journal("both infinities", INFINITY, -INFINITY),
    *journal(None, 7.0),
]
ALWAYS_UNBALANCED = {"cent", "over half", "infinite"}
NAN_JOURNALS = {"nan", "both infinities"}

LINES = [
    Line(account="both", amount=2.004),
    Line(account="both", amount=3.004),
    Line(account="ledger", amount=4.0),
    Line(account="nan", amount=NAN),
    Line(account="nan", amount=1.0),
    Line(account=None, amount=6.0),
]
BALANCES = [
    Balance(account="both", opening=10.0, ending=None),
    Balance(account="both", opening=None, ending=15.0),
    Balance(account="balance", opening=1.0, ending=3.0),
    Balance(account="nan", opening=1.0, ending=2.0),
    Balance(account=None, opening=0.0, ending=6.0),
]
MATCHED_ACCOUNT_ROW = ("U1", "2023", "both", 10.0, 5.008, 15.0, 0.008)


@pytest.mark.parametrize(
    "rule, flagged, shown_of_cent",
    [
        (unbalanced.CENTS, {"half"} | NAN_JOURNALS, [5.01, -5.0, 0.000004]),
        (
            unbalanced.EPSILON,
            {"half", "under half", "over noise"} | NAN_JOURNALS,
            [5.01, -5.0],
        ),
        (unbalanced.HALF_EVEN, set(), [5.01, -5.0, None, 0.000004]),
    ],
)
def test_each_rule_flags_expected_journals_and_lines(
    spark, rule, flagged, shown_of_cent
):
    report = unbalanced.find_unbalanced_lines(tables.ledger(spark, JOURNALS), rule)
    rows = collect_rows(report.select(JOURNAL, AMOUNT))
    assert {journal_id for journal_id, _ in rows} == ALWAYS_UNBALANCED | flagged
    assert_rows_equal(
        [row for row in rows if row[0] == "cent"], [("cent", x) for x in shown_of_cent]
    )


@pytest.mark.parametrize(
    "rule", [unbalanced.CENTS, unbalanced.EPSILON], ids=["cents", "epsilon"]
)
def test_detects_nan_omitted_from_parquet_statistics(spark, tmp_path, rule):
    path = tables.write(
        tmp_path / "gl.parquet", "general_ledger", journal("J", 0.0, NAN)
    )
    report = unbalanced.find_unbalanced_lines(spark.read.parquet(path), rule)
    assert_rows_equal(report.select(JOURNAL, AMOUNT), [("J", NAN)])


def test_decimal_amounts_keep_full_precision(spark):
    large = Decimal("9999999999999999.99")
    amounts = [
        ("off", large),
        ("off", Decimal("0.01") - large),
        ("even", large),
        ("even", -large),
    ]
    ledger = spark.createDataFrame(
        [(journal_id, "1", "", "", amount) for journal_id, amount in amounts],
        ", ".join(f"{name} string" for name in unbalanced.REPORT_COLUMNS[:4])
        + f", {AMOUNT} decimal(18,2)",
    )
    report = unbalanced.find_unbalanced_lines(ledger, unbalanced.EXACT)
    assert_rows_equal(report.select(JOURNAL, AMOUNT), amounts[:2])


@pytest.mark.parametrize(
    "how, expected",
    [
        (
            completeness.FULL,
            [
                MATCHED_ACCOUNT_ROW,
                (None, None, None, 0.0, 4.0, 0.0, 4.0),
                (None, None, None, 0.0, 6.0, 0.0, 6.0),
                ("U1", "2023", "balance", 1.0, 0.0, 3.0, -2.0),
                ("U1", "2023", "nan", 1.0, 0.0, 2.0, -1.0),
                ("U1", "2023", None, 0.0, 0.0, 6.0, -6.0),
            ],
        ),
        (
            completeness.UNFILLED,
            [
                MATCHED_ACCOUNT_ROW,
                (None, None, None, None, 4.0, None, None),
                ("U1", "2023", "balance", 1.0, None, 3.0, None),
                ("U1", "2023", "nan", 1.0, 1.0, 2.0, 0.0),
            ],
        ),
        (
            completeness.BALANCE_ACCOUNTS,
            [
                MATCHED_ACCOUNT_ROW,
                ("U1", "2023", "balance", 1.0, None, 3.0, -2.0),
                ("U1", "2023", "nan", 1.0, NAN, 2.0, NAN),
                ("U1", "2023", None, 0.0, None, 6.0, -6.0),
            ],
        ),
        (
            completeness.ROUNDED,
            [
                ("U1", "2023", "both", 10.0, 5.01, 15.0, 0.01),
                ("U1", "2023", "ledger", 0.0, 4.0, 0.0, 4.0),
                ("U1", "2023", None, 0.0, 6.0, 0.0, 6.0),
                ("U1", "2023", "balance", 1.0, 0.0, 3.0, -2.0),
                ("U1", "2023", "nan", 1.0, NAN, 2.0, NAN),
                ("U1", "2023", None, 0.0, 0.0, 6.0, -6.0),
            ],
        ),
    ],
)
def test_reconciliation_variants_handle_missing_accounts(spark, how, expected):
    ledger = tables.ledger(spark, LINES)
    balance = tables.balance(spark, BALANCES)
    assert_rows_equal(completeness.reconcile(ledger, balance, how), expected)


def test_journal_totals_use_column_pruning_and_predicate_pushdown(
    spark, data_dir, capsys
):
    unbalanced.compute_journal_totals(
        Books(spark, str(data_dir / "sf0.001")).ledger()
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<gl_local_amount:double,gl_journal_id:string>" in plan
    assert "Not(EqualTo(gl_local_amount,0.0))" in plan


def test_reconcile_shuffles_only_partial_aggregates(spark, data_dir, capsys):
    books = Books(spark, str(data_dir / "sf0.001"))
    completeness.reconcile(books.ledger(), books.balance()).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.count("functions=[partial_sum") == 2


def test_posting_corrections_balances_all_journals(spark, odd_books):
    ledger = Books(spark, odd_books).ledger()
    assert not imbalances.find_imbalances(ledger).isEmpty()
    assert imbalances.find_imbalances(
        ledger.union(imbalances.build_corrections(ledger))
    ).isEmpty()


def test_scorecard_includes_grand_total_for_empty_input(spark):
    scorecard = accounts.build_scorecard(
        tables.ledger(spark, []), tables.balance(spark, [])
    )
    assert_rows_equal(scorecard, [("all", None, None, 0, 0, 0.0, 0, 0)])
