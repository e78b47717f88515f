"""Analytical procedures: screening tests, sampling, estimates and model scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmark.models import anomalies, risk, suggestions, trend
from tickmark.operators import flows, screens
from tickmark.plans import sql
from tickmark.plans.books import Books

# Models are trained on the two preceding years, and on review labels up to the end of this year.
AUDITED_YEAR = 2024


def out_of_year_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cut-off test: total the lines booked in one fiscal year but dated in another."""
    return screens.find_out_of_year_postings(Books(spark, folder).ledger())


OUT_OF_YEAR_POSTINGS_SQL = f"""
with {sql.LINES_CTE}
select {sql.KEY}, year(day)::int as dated_year, count(*) as line_count,
    sum(amount)::double as amount
from lines
where regexp_full_match(fiscal_year, '[0-9]{{4}}') and year(day) != try_cast(fiscal_year as int)
group by all"""


def first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unit's leading digits with Benford's law to screen for fabricated amounts."""
    return screens.run_benford_test(Books(spark, folder).ledger())


FIRST_DIGIT_TEST_SQL = f"""
with {sql.LINES_CTE}, used as (
    select business_unit_code, left(floor(abs(gl_local_amount))::varchar, 1)::int as leading_digit
    from lines
    where business_unit_code is not null and isfinite(gl_local_amount) and abs(gl_local_amount) >= 1
)
select business_unit_code, range::int as digit,
    count(*) filter (leading_digit = range) as line_count,
    line_count / count(*) as observed_share, log10(1 + 1 / range) as expected_share
from used, range(1, 10) group by business_unit_code, range"""


def account_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flows between debit and credit accounts, to highlight rare account pairs."""
    return flows.compute_account_pair_flows(Books(spark, folder).ledger())


ACCOUNT_PAIR_FLOWS_SQL = f"""
with {sql.LINES_CTE}, nets as (
    select gl_journal_id, account_number, sum(amount)::double as net,
        sum(least(sum(amount), 0)) over (partition by gl_journal_id)::double as credits
    from lines where account_number is not null group by gl_journal_id, account_number
)
select debit.account_number as debit_account, credit.account_number as credit_account,
    count(*) as journal_count, sum(debit.net * credit.net / credit.credits) as amount
from nets debit join nets credit using (gl_journal_id) where debit.net > 0 and credit.net < 0
group by all"""


def monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample of lines, with selection probability proportional to amount."""
    return screens.sample_monetary_units(Books(spark, folder).ledger())


MONETARY_UNIT_SAMPLE_SQL = f"""
with {sql.LINES_CTE}, running as (
    select {sql.LINE_COLUMNS}, (abs(amount) * 1000000)::hugeint as own, sum(own) over (
        order by gl_journal_id nulls first, gl_line_number nulls first,
            gl_effective_date nulls first, gl_account_number nulls first, gl_local_amount
        rows unbounded preceding) as reached
    from lines where isfinite(gl_local_amount)
)
select {sql.LINE_COLUMNS}, ((reached - own) // 100000000000 + 1)::bigint as first_point,
    (reached // 100000000000 - first_point + 1)::bigint as point_count
from running where point_count > 0"""


def approx_journal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's distinct journal count, per year and across all years."""
    return screens.estimate_journal_counts(Books(spark, folder).ledger())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's line amount quantiles, for setting materiality."""
    return screens.estimate_amount_quantiles(Books(spark, folder).ledger())


def expected_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each account's activity in the audited year with the trend of the prior two years."""
    return trend.forecast_activity(Books(spark, folder).ledger(), AUDITED_YEAR)


EXPECTED_ACCOUNT_ACTIVITY_SQL = f"""
with {sql.LINES_CTE}, dated as (
    select business_unit_code, account_number, (year(day) - 2022) * 12 + month(day) as month,
        sum(amount) as total
    from lines where business_unit_code || account_number is not null group by all
), grid as (
    select distinct business_unit_code, account_number, range as month
    from dated, range(1, 37) where dated.month between 1 and 24
), points as (
    select business_unit_code, account_number, month, coalesce(total, 0) as total
    from grid left join dated using (business_unit_code, account_number, month)
)
select business_unit_code, account_number,
    12 * (regr_intercept(total, month) filter (month <= 24)
        + 30.5 * regr_slope(total, month) filter (month <= 24)) as expected_activity,
    (sum(total) filter (month > 24))::double as actual_activity
from points group by all"""


def journal_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each journal's probability of being irregular, training on past auditor reviews."""
    books = Books(spark, folder)
    return risk.compute_risk_scores(
        books.ledger(), books.reviews(), date(AUDITED_YEAR + 1, 1, 1)
    )


def account_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an account for each line of the audited year, training on the prior two years."""
    training_years = [str(AUDITED_YEAR - 2), str(AUDITED_YEAR - 1)]
    return suggestions.suggest_accounts(
        Books(spark, folder).ledger(), training_years, str(AUDITED_YEAR)
    )


def journal_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each journal's accounts, amounts and timing are for its unit."""
    return anomalies.compute_anomaly_scores(Books(spark, folder).ledger())
