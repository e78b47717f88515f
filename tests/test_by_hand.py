"""Check queries against hand-computed results on synthetic edge cases: ties, nulls, NaN, 0.005."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import tables
from tests.comparing import assert_rows_equal
from tests.tables import INFINITY, NAN, NEW_YEAR, Balance, Line, make_change, journal
from tickmark.cli import QUERIES

YEAR_KEY = ("U1", "2023")
KEY = (*YEAR_KEY, "100")
CHART_OF_ACCOUNTS = [("100", None, "cash", "asset"), ("200", None, "sales", "revenue")]


@pytest.fixture
def run(spark, tmp_path, request):
    """Return a function that runs the query the test is named after on the given tables."""

    def run_query(**input_tables):
        for table_name, rows in input_tables.items():
            tables.write(tmp_path / f"{table_name}.parquet", table_name, rows)
        return QUERIES[request.node.name.removeprefix("test_")](spark, str(tmp_path))

    return run_query


def test_journal_totals(run):
    lines = journal("half", -0.002, -0.003, 0.0) + journal("less", 0.004999)
    lines += (
        journal("nan", 1.0, NAN) + journal("void", 0.0, None) + journal(None, 1.0, 2.0)
    )
    expected = [
        ("half", 2, -0.005, 0.01),
        ("less", 1, 0.004999, 0.0),
        ("nan", 2, NAN, NAN),
    ]
    assert_rows_equal(run(general_ledger=lines), [*expected, (None, 2, 3.0, 3.0)])


def test_gl_by_account(run):
    lines = journal("J", 0.1, 0.2, None, 0.0) + journal("J", None, account=None)
    lines += journal("J", INFINITY, 1.0, account="200")
    expected = [
        (*KEY, 4, 0.3),
        (*YEAR_KEY, None, 1, None),
        (*YEAR_KEY, "200", 2, INFINITY),
    ]
    assert_rows_equal(run(general_ledger=lines), expected)


def test_tb_by_account(run):
    rows = [Balance(opening=1.5, ending=None)] * 2 + [Balance(unit=None, opening=NAN)]
    expected = [(*KEY, 2, 3.0, None), (None, "2023", "100", 1, NAN, 0.0)]
    assert_rows_equal(run(trial_balance=rows), expected)


def test_completeness_full_coalesced(run):
    lines = [
        Line(amount=2.0),
        Line(account=None, amount=5.0),
        Line(account="200", amount=NAN),
    ]
    rows = [
        Balance(opening=1.0, ending=2.995),
        Balance(account=None, opening=None, ending=5.0),
    ]
    assert_rows_equal(
        run(general_ledger=lines, trial_balance=rows),
        [
            (*KEY, 1.0, 2.0, 2.995, 0.005),
            (*YEAR_KEY, None, 0.0, 5.0, 0.0, 5.0),
            (*YEAR_KEY, None, 0.0, 0.0, 5.0, -5.0),
            (*YEAR_KEY, "200", 0.0, NAN, 0.0, NAN),
        ],
    )


def test_stack_then_audit(run):
    lines = journal("a", 1.0, -0.995, 0.0) + journal(
        "a", NAN, document="2", account="200"
    )
    lines += journal("a", 7.0, document=None, account=None)
    rows = [Balance(ending=0.001), Balance(account=None, ending=7.0)]
    expected = [(f"{year:04d}", 3, 4, 2) for year in range(25)]
    assert_rows_equal(run(base_ledger=lines, base_balance=rows), expected)


def test_ledger_control_totals(run):
    lines = journal("a", 5.0, -2.0, None, 0.0, 0.00001) + journal(None, NAN, -INFINITY)
    assert_rows_equal(
        run(general_ledger=[*lines, Line(year=None)]),
        [
            (*YEAR_KEY, 7, 1, 1, 1, 2, 1, 5.00001, -2.0),
            ("U1", None, 1, 0, 1, 0, 0, 1, 0.0, 0.0),
        ],
    )


def test_journal_id_mismatches(run):
    lines = (
        journal("U1-1-2023", 1.0) + journal("U1-1-2023 ", 2.0, NAN) + journal(None, 3.0)
    )
    assert_rows_equal(
        run(general_ledger=lines + journal(None, 4.0, unit=None)),
        [
            ("U1-1-2023 ", "U1-1-2023", "different", 2, 2.0),
            (None, "U1-1-2023", "missing", 1, 3.0),
            (None, None, "unbuildable", 1, 4.0),
        ],
    )


def test_repeated_lines(run):
    lines = [Line(amount=2.0)] * 3 + [Line(amount=5.0), Line(number="001")]
    lines += [Line(number="2", amount=NAN, date=None), Line(journal=None)] * 2
    assert_rows_equal(
        run(general_ledger=lines), [("J", "1", 4, 2, 4.0), ("J", "2", 2, 1, 0.0)]
    )


def test_document_number_gaps(run):
    lines = [
        Line(document=text)
        for text in ["3", "004", "4", "10", "7 ", "9" * 19, None, "12"]
    ]
    lines += [Line(document="6", unit=None), Line(document="8", year="2022")]
    assert_rows_equal(
        run(general_ledger=lines), [(*YEAR_KEY, 5, 9, 5), (*YEAR_KEY, 11, 11, 1)]
    )


def test_legacy_ledger_conform(run):
    legacy_row = ("u1 ", 7, "01", 10, date(2021, 5, 1), "100", Decimal("-0.10"), "text")
    conformed = ("u1 ", "01", "7", "10", "2021-05-01", "100", -0.1, "u1 -01-7")
    assert_rows_equal(
        run(legacy_ledger=[legacy_row, legacy_row, [None] * 8]),
        [conformed, conformed, [None] * 8],
    )


def test_unbalanced_status_changes(run):
    lines = (
        journal("mended", 1.0, -0.995)
        + journal("cut", 1.0, -1.0)
        + journal("kept", 1.0, -1.0)
    )
    feed = [
        make_change(9, "U", Line(journal="mended", number="2", amount=-1.0)),
        make_change(1, "D", Line(journal="mended", number="2")),
        make_change(2, "D", Line(journal="cut")),
        make_change(3, "d", Line(journal="kept")),
        make_change(4, "I", Line(journal="new", amount=NAN)),
    ]
    expected = [("mended", 0.005, 0.0, "repaired"), ("cut", 0.0, -1.0, "broken")]
    assert_rows_equal(run(general_ledger=lines, ledger_feed=feed * 2), expected)


def test_unbalanced_rule_disagreements(run):
    lines = (
        journal("half", 0.005, NAN)
        + journal("over", 0.005001)
        + journal("noise", 0.00001)
    )
    lines += journal("dust", *[0.00001] * 600) + journal(None, 0.005)
    expected = [
        ("half", 0.005, 0.005, True, False, True),
        ("dust", 0.006, 0.0, True, True, False),
    ]
    assert_rows_equal(run(general_ledger=lines), expected)


def test_top_unbalanced_journals(run):
    lines = [Line(journal=journal_id, amount=1.0) for journal_id in "fedcb"] + journal(
        "z", -5.0, NAN
    )
    lines += journal("y", 0.005, unit=None) + journal("x", 0.004)
    tied_rows = [
        (*YEAR_KEY, rank, journal_id, 1.0, 0.1)
        for rank, journal_id in enumerate("bcde", 2)
    ]
    expected = [
        (*YEAR_KEY, 1, "z", -5.0, 0.5),
        *tied_rows,
        (None, "2023", 1, "y", 0.005, 1.0),
    ]
    assert_rows_equal(run(general_ledger=lines), expected)


def test_unbalanced_suspect_lines(run):
    lines = (
        journal("a", 4.0, 2.0, -2.0, NAN)
        + journal("b", 1.0, 0.005)
        + journal(None, 1.0)
    )
    expected = [("1", 4.0, "remove"), ("2", 2.0, "flip_sign")]
    assert_rows_equal(
        run(general_ledger=lines),
        [
            ("a", line, "2023-03-01", "100", amount, 4.0, fix)
            for line, amount, fix in expected
        ],
    )


def test_offsetting_journals(run):
    totals = {"b": 0.01, "a": 0.005, "c": 0.014, "y": -0.012, "x": -0.01, "w": -0.015}
    lines = [
        Line(journal=journal_id, amount=total) for journal_id, total in totals.items()
    ]
    lines += journal("v", -0.01, year=None) + journal("a", NAN)
    assert_rows_equal(
        run(general_ledger=lines),
        [(*YEAR_KEY, "a", "x", 0.01), (*YEAR_KEY, "b", "y", 0.01)],
    )


def test_unbalanced_by_month(run):
    lines = (
        journal("J", 0.005, NAN)
        + journal("J", -0.005, date="2023-02-30")
        + journal("off", 1.0)
    )
    expected = [("J", "2023-03", 2, 0.005), ("J", "unknown", 1, -0.005)]
    assert_rows_equal(run(general_ledger=lines), expected)


def test_linked_exception_groups(run):
    postings = [("c", "1", 1.0), ("b", "1", 0.005), ("b", "2", NAN), ("a", "2", 1.0)]
    postings += [("d", "sound", 1.0), ("a", "sound", 1.0), ("e", None, 1.0)]
    lines = [
        Line(journal=journal_id, account=account, amount=amount)
        for journal_id, account, amount in postings
    ]
    result_df = run(
        general_ledger=lines, trial_balance=[Balance(account="sound", ending=2.0)]
    )
    assert_rows_equal(
        result_df,
        [
            *[(journal_id, "a", 3, 2) for journal_id in "abc"],
            ("d", "d", 1, 0),
            ("e", "e", 1, 0),
        ],
    )


def test_completeness_exceptions(run):
    lines = (
        journal("off", 0.005, NAN)
        + journal("even", 1.0)
        + journal("even", -1.0, account="2")
    )
    rows = [
        Balance(ending=1.0),
        Balance(account="3", opening=2.0),
        Balance(unit=None, ending=9.0),
    ]
    assert_rows_equal(
        run(general_ledger=lines, trial_balance=rows),
        [
            (*KEY, 0.0, 1.005, 1.0, 0.005, "mismatch", 3, 2),
            (*YEAR_KEY, "2", 0.0, -1.0, 0.0, -1.0, "ledger_only", 1, 0),
            (*YEAR_KEY, "3", 2.0, 0.0, 0.0, 2.0, "balance_only", 0, 0),
        ],
    )


def test_completeness_cleaned_keys(run):
    lines = [
        Line(unit=unit, amount=1.0) for unit in [" u1", " u1", "U1", "ü1", "  ", None]
    ]
    rows = [Balance(year="2023 ", opening=NAN, ending=3.0)]
    result_df = run(general_ledger=lines, trial_balance=rows)
    assert_rows_equal(
        result_df,
        [(*KEY, 0.0, 3.0, 3.0, 0.0, 3), ("ü1", *KEY[1:], 0.0, 1.0, 0.0, 1.0, 1)],
    )


def test_offsetting_account_differences(run):
    lines = [
        Line(account=account, amount=x)
        for account, x in [("9", 0.01), ("10", 0.005), (None, 0.01)]
    ]
    rows = [
        Balance(account="5", opening=NAN, ending=0.014),
        Balance(account="4", ending=0.004),
    ]
    assert_rows_equal(
        run(general_ledger=lines, trial_balance=rows), [(*YEAR_KEY, "10", "5", 0.01)]
    )


def test_trial_balance_footing(run):
    rows = [
        Balance(None, "2023", "1", 1.0, 0.004),
        Balance(None, "2023", None, -0.995, NAN),
    ]
    result_df = run(
        general_ledger=[Line(unit=None, amount=2.0), Line()], trial_balance=rows
    )
    expected = (None, "2023", 0.005, 2.0, 0.004, False, False, True)
    assert_rows_equal(
        result_df, [expected, (*YEAR_KEY, 0.0, 0.0, 0.0, True, True, True)]
    )


def test_balance_rollforward(run):
    rows = [Balance(year="2022", ending=1.0), Balance(opening=1.005, ending=NAN)]
    rows += [Balance(year="2024", opening=0.004), Balance(year="2026", opening=9.0)]
    rows += [Balance(account="200", opening=9.0), Balance(unit=None, opening=9.0)]
    assert_rows_equal(
        run(trial_balance=rows, chart_of_accounts=CHART_OF_ACCOUNTS),
        [(*KEY, 1.0, 1.005, 0.005)],
    )


def test_monthly_account_balances(run):
    lines = journal("J", 3.0, -0.005, NAN) + journal("J", 1.0, date="2022-12-31")
    lines += journal("J", 9.0, date="2023-3-01") + journal("J", 9.0, account=None)
    result_df = run(general_ledger=lines, trial_balance=[Balance(opening=5.0)] * 2)
    assert_rows_equal(
        result_df,
        [(*KEY, "2022-12", 1.0, 0.0, 11.0), (*KEY, "2023-03", 3.0, -0.005, 13.995)],
    )


def test_account_tree_completeness(run):
    chart = [("100", "a", "", None), ("a", "b", "", None), ("b", "a", "", None)]
    lines = journal("J", 1.0, NAN, unit=None) + journal("J", 9.0, account="unlisted")
    rows = [Balance(account="b", ending=0.005), Balance(year=None, ending=9.0)]
    assert_rows_equal(
        run(general_ledger=lines, trial_balance=rows, chart_of_accounts=chart),
        [("100", "2023", 0.0, 1.0, 0.0, 1.0)]
        + [(ancestor, "2023", 0.0, 1.0, 0.005, 0.995) for ancestor in "ab"],
    )


def test_unit_consolidation(run):
    units = [("U1", "top", ""), ("top", "unlisted", ""), ("idle", "top", "")]
    lines = (
        journal("J", 1.0, NAN)
        + journal("J", 9.0, unit="unlisted")
        + [Line(account=None)]
    )
    rows = [Balance(unit="top", ending=0.005)]
    assert_rows_equal(
        run(general_ledger=lines, trial_balance=rows, business_units=units),
        [(*KEY, 1, 0.0, 1.0, 0.0, 1.0), ("top", *KEY[1:], 2, 0.0, 1.0, 0.005, 0.995)],
    )


def test_out_of_year_postings(run):
    lines = journal("J", 0.005, NAN, date="2024-02-29", unit=None) + journal("J", 9.0)
    lines += journal("J", 9.0, date="2022-02-29") + journal("J", 9.0, year="FY24")
    assert_rows_equal(
        run(general_ledger=lines), [(None, "2023", "100", 2024, 2, 0.005)]
    )


def test_first_digit_test(run):
    lines = journal("J", -999.99, 1000.0, 1.0, 19.0, 0.99, NAN, INFINITY, None)
    counts = dict.fromkeys(range(1, 10), 0) | {1: 3, 9: 1}
    expected = [
        ("U1", digit, n, n / 4, math.log10(1 + 1 / digit))
        for digit, n in counts.items()
    ]
    assert_rows_equal(
        run(general_ledger=[*lines, Line(unit=None, amount=5.0)]), expected
    )


def test_account_pair_flows(run):
    postings = [
        ("a", 9.0),
        ("a", -1.0),
        ("b", -1.0),
        ("c", -3.0),
        ("d", NAN),
        (None, -4.0),
    ]
    lines = [
        Line(account=account, amount=x, journal=j)
        for account, x in postings
        for j in ("J", "K", None)
    ]
    expected = [("a", "b", 2, 4.0), ("a", "c", 2, 12.0)]
    assert_rows_equal(run(general_ledger=lines + journal("one-sided", 5.0)), expected)


def test_monetary_unit_sample(run):
    lines = (
        journal(None, 99_999.995, NAN, 0.005)
        + [Line(number="10", amount=-60_000.0)] * 2
    )
    sampled_rows = [
        (None, "3", 0.005, 1, 1),
        ("J", "10", -60_000.0, 2, 1),
        ("J", "2", 280_000.0, 3, 3),
    ]
    assert_rows_equal(
        run(general_ledger=[Line(number="2", amount=280_000.0), *lines]),
        [(*row[:2], "2023-03-01", "100", *row[2:]) for row in sampled_rows],
    )


def test_balance_aging(run):
    amounts_by_date = {
        "2024-01-05": 1.0,
        "2023-12-01": 2.0,
        "2023-11-30": 4.0,
        "2023-10-02": 8.0,
    }
    amounts_by_date |= {"2023-10-01": 16.0, "2023-12-30": -10.0, "2023-12-31": NAN}
    lines = [Line(date=day, amount=amount) for day, amount in amounts_by_date.items()]
    lines += journal("J", -1.0, unit="U2") + journal("J", -2.0, unit="U2", date=None)
    lines += journal("J", 9.0, account="200") + journal("J", 9.0, year="FY23")
    rows = [
        Balance(unit, opening=x)
        for unit, x in [("U2", -4.0), ("U3", 0.005), ("U4", 0.004)]
    ]
    assert_rows_equal(
        run(
            general_ledger=lines,
            trial_balance=rows,
            chart_of_accounts=CHART_OF_ACCOUNTS,
        ),
        [
            (*KEY, 21.0, 3.0, 4.0, 8.0, 6.0, 0.0),
            ("U2", *KEY[1:], -7.0, 0.0, 0.0, 0.0, -1.0, -6.0),
            ("U3", *KEY[1:], 0.005, 0.0, 0.0, 0.0, 0.0, 0.005),
        ],
    )


def test_journal_entry_tests(run):
    lines = journal("weekend", NAN, date="2023-03-04") + journal(
        "late", 1.0, date="2023-12-29"
    )
    lines += journal("round", -2000.0000004, 0.005) + journal(
        "rare", 1.0, 2.0, account="300"
    )
    lines += journal("sales", 1.0, account="200") + journal(
        "plain", -1.0, INFINITY, account="200"
    )
    lines += journal("plain", 0.0, date="2023-12-28", unit=None) + journal(
        None, 1.0, account="300"
    )
    totals = [
        ("weekend", 1, 0.0),
        ("late", 1, 1.0),
        ("round", 2, 0.005),
        ("rare", 2, 3.0),
    ]
    flagged = enumerate([*totals, ("sales", 1, 1.0)])
    assert_rows_equal(
        run(general_ledger=lines, chart_of_accounts=CHART_OF_ACCOUNTS),
        [(*row, *[i == flag_index for i in range(5)]) for flag_index, row in flagged],
    )


def test_ledger_line_history(run):
    old = Line(amount=1.0)
    new = Line(amount=NAN)
    null_key_line = Line(number=None)
    feed = [
        make_change(7, "I", old),
        make_change(2, "U", new, made=2),
        make_change(5, "D", old, made=1),
    ]
    feed += [make_change(3, "u", old), make_change(4, "D", null_key_line)]
    timestamps = [NEW_YEAR + timedelta(hours=offset) for offset in range(3)]
    assert_rows_equal(
        run(general_ledger=[old, old, null_key_line], ledger_feed=feed * 2),
        [
            *[(*old, None, None, 2, timestamps[2])] * 2,
            (*new, 2, timestamps[2], 5, timestamps[1]),
            (*old, 7, timestamps[0], None, None),
            (*null_key_line, None, None, None, None),
        ],
    )
