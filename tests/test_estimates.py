"""Test approximate aggregates against exact results and evaluate models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.tables import Line, journal
from tickmark.models import anomalies, risk, suggestions, trend
from tickmark.operators import screens
from tickmark.plans import analytics
from tickmark.plans.books import Books

CUTOFF_DATE = date(2025, 1, 1)
JOURNAL_SIZES_SQL = """select gl_journal_id, count(*) from general_ledger
    where gl_journal_id is not null group by all"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_books):
    return str(data_dir / "sf0.01") if request.param == "sample" else odd_books


def answer(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def compute_auc(folder, scores):
    """Return the ROC AUC on held-out reviews, with irregular as positive. Ties count as half."""
    held_out = answer(
        folder,
        f"""select gl_journal_id, arg_max(is_irregular, review_id) from journal_reviews
        where is_irregular in (0, 1) group by all having min(reviewed_on) >= '{CUTOFF_DATE}'""",
    )
    negatives, positives = (
        sorted(
            scores[journal_id]
            for journal_id, actual in held_out
            if journal_id in scores and actual == label
        )
        for label in (0, 1)
    )
    u_statistic = (
        sum(bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives)
        / 2
    )
    return u_statistic / (len(negatives) * len(positives))


def test_approx_journal_counts_are_within_tolerance(spark, folder):
    exact = answer(
        folder,
        """select gl_account_number, gl_fiscal_year, count(*), count(distinct gl_journal_id)
        from general_ledger where gl_account_number || gl_fiscal_year || gl_journal_id is not null
        group by gl_account_number, rollup (gl_fiscal_year)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(analytics.approx_journal_counts(spark, folder))
    }
    assert len(actual) == len(exact)
    for account, year, line_count, journal_count in exact:
        assert actual[account, year] == (
            line_count,
            pytest.approx(journal_count, rel=0.04, abs=1),
        )


def test_journal_count_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "string(id % 3) gl_account_number",
        "'2023' gl_fiscal_year",
        "string(id) gl_journal_id",
    )
    expected_df, actual_df = (
        screens.estimate_journal_counts(ledger).drop("line_count")
        for ledger in (lines_df, lines_df.union(lines_df).repartition(5))
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = answer(
        folder,
        """select gl_account_number, list_sort(list(abs(gl_local_amount))) from general_ledger
        where gl_account_number is not null and isfinite(gl_local_amount) and gl_local_amount != 0
        group by all""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(analytics.approx_amount_quantiles(spark, folder))
    }
    assert len(actual) == len(exact)
    for account, abs_amounts in exact:
        count, *estimates = actual[account]
        assert count == len(abs_amounts)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in abs_amounts
            assert bisect_left(abs_amounts, estimate) <= (quantile + 0.002) * count
            assert bisect_right(abs_amounts, estimate) >= (quantile - 0.002) * count


@pytest.mark.parametrize("history_years", [1, 3])
def test_forecast_extrapolates_linear_trend(spark, history_years):
    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    lines = [
        Line(date=f"{y}-{m:02d}-15", amount=7.0 + 3 * n)
        for n, (y, m) in enumerate(months)
    ]
    total = sum(line.amount for line in lines[-12:])
    forecast_df = trend.forecast_activity(
        tables.ledger(spark, lines), 2024, history_years
    )
    assert_rows_equal(forecast_df, [("U1", "100", total, total)])


def test_every_journal_gets_risk_score_between_zero_and_one(
    spark, odd_books, as_if_large
):
    rows = collect_rows(analytics.journal_risk_scores(spark, odd_books))
    assert_rows_equal([row[:2] for row in rows], answer(odd_books, JOURNAL_SIZES_SQL))
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_risk_scores_predict_held_out_labels_without_leakage(spark, data_dir):
    books = Books(spark, str(data_dir / "sf0.01"))
    flipped_label = F.expr(
        f"if(reviewed_on < '{CUTOFF_DATE}', is_irregular, 1 - is_irregular)"
    )
    scores, scores_after_flip = (
        {
            row[0]: row[2]
            for row in collect_rows(
                risk.compute_risk_scores(books.ledger(), reviews, CUTOFF_DATE)
            )
        }
        for reviews in (
            books.reviews(),
            books.reviews().withColumn("is_irregular", flipped_label),
        )
    )
    assert scores == scores_after_flip
    assert compute_auc(books.folder, scores) > 0.8


def test_single_class_labels_give_constant_risk_score(spark):
    ledger = tables.ledger(spark, journal("a", 1.0) + journal("b", 500.0, None))
    reviews = tables.create_df(
        spark, "journal_reviews", [(1, "a", date(2024, 1, 1), 0)]
    )
    assert_rows_equal(
        risk.compute_risk_scores(ledger, reviews, CUTOFF_DATE),
        [("a", 1, 1 / 3), ("b", 2, 1 / 3)],
    )


def test_suggests_known_account_for_each_line_with_unique_key(
    spark, odd_books, as_if_large
):
    rows = collect_rows(analytics.account_suggestions(spark, odd_books))
    unique_lines_sql = """select gl_journal_id, gl_line_number, max(gl_account_number) from general_ledger
        where gl_fiscal_year = '2024' and gl_journal_id || gl_line_number is not null
        group by all having count(*) = 1"""
    known_accounts_sql = "select gl_account_number from general_ledger where gl_fiscal_year in ('2022', '2023')"
    assert_rows_equal([row[:3] for row in rows], answer(odd_books, unique_lines_sql))
    assert {row[3:] for row in rows} <= set(answer(odd_books, known_accounts_sql)) - {
        (None,)
    }


def test_suggestion_accuracy_on_held_out_year(spark, data_dir):
    rows = collect_rows(analytics.account_suggestions(spark, str(data_dir / "sf0.01")))
    matches = [
        posted == suggested for _, _, posted, suggested in rows if posted is not None
    ]
    assert sum(matches) / len(matches) > 0.55


def test_posted_account_does_not_leak_into_suggestion(spark):
    lines = tables.generate_dirty_tables(seed=2)["general_ledger"]
    one_per_journal = {
        line.journal: line for line in lines if line.year == "2024"
    }.values()
    modified_lines = [
        line._replace(account="101") if line in one_per_journal else line
        for line in lines
    ]
    before, after = (
        {
            row[:2]: row[3]
            for row in collect_rows(
                suggestions.suggest_accounts(ledger, ["2022", "2023"], "2024")
            )
        }
        for ledger in (
            tables.ledger(spark, lines),
            tables.ledger(spark, modified_lines),
        )
    )
    line_keys = before.keys() & {
        (line.journal, line.number) for line in one_per_journal
    }
    assert len(line_keys) > 50 and all(before[key] == after[key] for key in line_keys)


def test_suggestion_is_null_without_training_data(spark):
    ledger = tables.ledger(spark, journal("J", 1.0, year="2024"))
    assert_rows_equal(
        suggestions.suggest_accounts(ledger, ["2023"], "2024"),
        [("J", "1", "100", None)],
    )


def test_every_journal_gets_finite_anomaly_score(spark, odd_books, as_if_large):
    rows = analytics.journal_anomaly_scores(spark, odd_books).collect()
    assert_rows_equal(
        [(r.gl_journal_id, r.line_count) for r in rows],
        answer(odd_books, JOURNAL_SIZES_SQL),
    )
    assert all(
        math.isfinite(row.anomaly_score) and row.anomaly_score >= 0 for row in rows
    )


def test_outliers_within_business_unit_score_highest_with_correct_reason(spark):
    rng = random.Random(6)
    u2_defaults = {"account": "666", "date": "2023-03-05"}
    lines = [
        *[Line(journal=f"usual {n}", amount=rng.uniform(50, 500)) for n in range(200)],
        *[
            Line("U2", journal=str(n), amount=rng.uniform(5e6, 5e7), **u2_defaults)
            for n in range(200)
        ],
        *journal("account", 160.5, account=u2_defaults["account"]),
        *journal("amount", 16_000_000.5),
        *journal("timing", 160.5, date=u2_defaults["date"]),
    ]
    scores_df = anomalies.compute_anomaly_scores(tables.ledger(spark, lines))
    top_df = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .limit(3)
        .select("gl_journal_id", "main_reason")
    )
    assert_rows_equal(
        top_df, [(component, component) for component in anomalies.SCORE_COMPONENTS]
    )


def test_anomaly_scores_predict_irregular_journals(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = analytics.journal_anomaly_scores(spark, folder).collect()
    assert compute_auc(folder, {r.gl_journal_id: r.anomaly_score for r in rows}) > 0.75
