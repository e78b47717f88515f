"""Queries for the unbalanced and completeness reports: variants, intermediate steps, full runs."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.jobs import audit, extracts, resumable
from tickmark.operators import completeness, unbalanced
from tickmark.plans import sql
from tickmark.plans.books import Books
from tickmark.sources import schemas

_TOTAL = "(sum(amount)::double + sum(rest))"
_NON_ZERO = "gl_local_amount != 0"
_ABOVE_NOISE = "abs(gl_local_amount) > 0.00001"


def _flagged_sql(line_filter: str, flag_condition: str) -> str:
    """Build the CTEs that flag journals. In DuckDB, as in Spark, NaN is greater than any number."""
    return f"""
with {sql.LINES_CTE}, kept as (from lines where {line_filter}), flagged as (
    select gl_journal_id, count(*) as line_count, {_TOTAL} as total
    from kept where gl_journal_id is not null group by all having {flag_condition}
)"""


_BY_CENTS = _flagged_sql(_NON_ZERO, "abs(total) >= 0.005")
_BY_EPSILON = _flagged_sql(_ABOVE_NOISE, "abs(total) > 0.00001")
_BY_HALF_EVEN = _flagged_sql(
    "gl_local_amount is distinct from 0",
    "abs(sum(amount)::double + sum(if(isnan(rest), 0, rest))) between 0.0050005 and 'inf'::double",
)
_FLAGGED_LINES = (
    f"select {sql.LINE_COLUMNS} from kept semi join flagged using (gl_journal_id)"
)


def _joined_totals_sql(
    exact: str = "sum({0})", rest: str = "sum({1})", rows: str = "true"
) -> str:
    """Build the CTEs that aggregate the ledger and trial balance by key and join them.

    `exact` and `rest` are aggregate templates over an amount ({0}) and its non-finite part ({1}).
    """

    def format_aggregates(amount_col: str, non_finite_col: str) -> str:
        return f"{exact} as {{0}}, {rest} as {{1}}".format(amount_col, non_finite_col)

    return f"""
with {sql.LINES_CTE}, {sql.BALANCES_CTE}, posted as (
    select gl_business_unit_code, gl_fiscal_year, gl_account_number, {format_aggregates("amount", "rest")}
    from lines where {rows} group by all
), stated as (
    select {sql.KEY}, {format_aggregates("opening", "opening_rest")}, {format_aggregates("ending", "ending_rest")}
    from balances where {rows} group by all
), matched as (
    select *, opening::double + opening_rest as opening_balance, amount::double + rest as activity,
        ending::double + ending_rest as ending_balance,
        (coalesce(opening, 0) + coalesce(amount, 0) - coalesce(ending, 0))::double
            + coalesce(opening_rest, 0) + coalesce(rest, 0) - coalesce(ending_rest, 0) as difference
    from stated full join posted on business_unit_code = gl_business_unit_code
        and fiscal_year = gl_fiscal_year and account_number = gl_account_number
)"""


_NAN_AS_ZERO = "if(isnan(sum({1})), 0, sum({0}))", "if(isnan(sum({1})), 0, sum({1}))"
_FILLED = """coalesce(opening_balance, 0) as opening_balance, coalesce(activity, 0) as activity,
    coalesce(ending_balance, 0) as ending_balance, difference"""
_EITHER_KEY = """coalesce(business_unit_code, gl_business_unit_code) as business_unit_code,
    coalesce(fiscal_year, gl_fiscal_year) as fiscal_year,
    coalesce(account_number, gl_account_number) as account_number"""


def nonzero_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines eligible under the cents rule: those with a nonzero amount."""
    return unbalanced.filter_eligible_lines(
        Books(spark, folder).ledger(), unbalanced.CENTS
    )


NONZERO_LINES_SQL = f"select * from general_ledger where {_NON_ZERO}"


def nonzero_lines_epsilon(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines eligible under the epsilon rule: those with an absolute amount above 0.00001."""
    return unbalanced.filter_eligible_lines(
        Books(spark, folder).ledger(), unbalanced.EPSILON
    )


NONZERO_LINES_EPSILON_SQL = f"select * from general_ledger where {_ABOVE_NOISE}"


def journal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal's net total and its absolute value rounded to cents."""
    return unbalanced.compute_journal_totals(Books(spark, folder).ledger())


JOURNAL_TOTALS_SQL = f"""
with {sql.LINES_CTE}
select gl_journal_id, count(*) as line_count, {_TOTAL} as total,
    abs(round(sum(amount), 2)::double + sum(rest)) as magnitude
from lines where {_NON_ZERO} group by all"""


def unbalanced_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per journal that is out of balance by a cent or more after rounding."""
    return unbalanced.find_unbalanced_journals(
        Books(spark, folder).ledger(), unbalanced.CENTS
    )


UNBALANCED_JOURNALS_SQL = f"{_BY_CENTS} select * from flagged"


def unbalanced_journals_epsilon(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per journal that is out of balance by more than 0.00001."""
    return unbalanced.find_unbalanced_journals(
        Books(spark, folder).ledger(), unbalanced.EPSILON
    )


UNBALANCED_JOURNALS_EPSILON_SQL = f"{_BY_EPSILON} select * from flagged"


def unbalanced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the lines of journals that don't balance to the cent."""
    return _write_unbalanced_report(Books(spark, folder), audit.STANDARD)


UNBALANCED_LINES_SQL = f"{_BY_CENTS} {_FLAGGED_LINES}"


def unbalanced_lines_epsilon(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the lines of journals that are out of balance by more than 0.00001."""
    return _write_unbalanced_report(Books(spark, folder), audit.VALIDATED)


UNBALANCED_LINES_EPSILON_SQL = f"{_BY_EPSILON} {_FLAGGED_LINES}"


def unbalanced_lines_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the unbalanced lines under banker's rounding, including null amounts."""
    return _write_unbalanced_report(Books(spark, folder), audit.CONCURRENT)


UNBALANCED_LINES_HALF_EVEN_SQL = f"{_BY_HALF_EVEN} {_FLAGGED_LINES}"


def unbalanced_lines_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the unbalanced lines of the legacy export, keeping amounts as decimals."""
    books = Books(spark, folder)
    return extracts.legacy_unbalanced(
        spark, books.path("legacy_ledger"), books.new_output()
    )


UNBALANCED_LINES_DECIMAL_SQL = f"""
select {sql.LINE_COLUMNS} from (
    select *,
        gl_business_unit_code || '-' || gl_doc_number || '-' || gl_fiscal_year as gl_journal_id
    from legacy_ledger)
where gl_journal_id is not null and {_NON_ZERO}
qualify sum(gl_local_amount) over (partition by gl_journal_id) != 0"""


def gl_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ledger activity by unit, year and account."""
    return completeness.aggregate_ledger_by_account(Books(spark, folder).ledger())


GL_BY_ACCOUNT_SQL = f"""
with {sql.LINES_CTE}
select {sql.KEY}, count(*) as line_count, if(count(gl_local_amount) > 0, {_TOTAL}, null) as activity
from lines group by all"""


def tb_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate opening and ending balances by unit, year and account."""
    return completeness.aggregate_balance_by_account(Books(spark, folder).balance())


TB_BY_ACCOUNT_SQL = f"""
with {sql.BALANCES_CTE}
select {sql.KEY}, count(*) as row_count,
    if(count(tb_amount_opening_balance) > 0, sum(opening)::double + sum(opening_rest), null)
        as opening_balance,
    if(count(tb_amount_ending_balance) > 0, sum(ending)::double + sum(ending_rest), null)
        as ending_balance
from balances group by all"""


def completeness_full(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all accounts, with 0 for missing sums and null keys for ledger-only ones."""
    return _write_completeness_report(Books(spark, folder), audit.STANDARD)


COMPLETENESS_FULL_SQL = f"""{_joined_totals_sql(*_NAN_AS_ZERO)}
select {sql.KEY}, {_FILLED} from matched"""


def completeness_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all accounts, with null amounts where a table lacks the account."""
    return _write_completeness_report(Books(spark, folder), audit.CONCURRENT)


COMPLETENESS_UNFILLED_SQL = f"""
{_joined_totals_sql(rest="sum(if(isnan({1}), 0, {1}))", rows=sql.KEY_NOT_NULL)}
select {sql.KEY}, opening_balance, activity, ending_balance,
    if(opening_balance + activity is null, null, difference) as difference
from matched"""


def completeness_tb_left(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return trial balance accounts, with null activity where no ledger lines match."""
    return _write_completeness_report(Books(spark, folder), audit.VALIDATED)


COMPLETENESS_TB_LEFT_SQL = f"""{_joined_totals_sql()}
select {sql.KEY}, opening_balance, activity, ending_balance, difference
from matched where opening_balance is not null"""


def completeness_full_coalesced(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all accounts, with join keys coalesced and NaN sums preserved."""
    return _write_completeness_report(Books(spark, folder), audit.KEYED)


COMPLETENESS_FULL_COALESCED_SQL = f"""{_joined_totals_sql()}
select {_EITHER_KEY}, {_FILLED} from matched"""


def completeness_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all accounts, with each sum rounded to cents before comparison."""
    return _write_completeness_report(Books(spark, folder), audit.ROUNDED)


COMPLETENESS_ROUNDED_SQL = f"""{_joined_totals_sql("round(sum({0}), 2)")}
select {_EITHER_KEY}, {_FILLED} from matched"""


def _summary_sql(lines: str, accounts: str) -> str:
    return f"""
select 'unbalanced' as report, count(*) as row_count,
    coalesce(sum({sql.exact_amount("abs(gl_local_amount)")}), 0)::double as absolute_total
from ({lines})
union all
select 'completeness', count(*), coalesce(sum({sql.exact_amount("abs(difference)")}), 0)::double
from ({accounts})"""


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write both standard reports sequentially and return a summary row for each."""
    return _run_audit(Books(spark, folder), audit.STANDARD)


AUDIT_RUN_SQL = _summary_sql(UNBALANCED_LINES_SQL, COMPLETENESS_FULL_SQL)


def audit_run_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Validate both schemas, write both strict reports, and return a summary row for each."""
    return _run_audit(Books(spark, folder), audit.VALIDATED)


AUDIT_RUN_VALIDATED_SQL = _summary_sql(
    UNBALANCED_LINES_EPSILON_SQL, COMPLETENESS_TB_LEFT_SQL
)


def audit_run_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """Write the half-even and unfilled reports concurrently and return a summary row for each."""
    return _run_audit(Books(spark, folder), audit.CONCURRENT)


AUDIT_RUN_CONCURRENT_SQL = _summary_sql(
    UNBALANCED_LINES_HALF_EVEN_SQL, COMPLETENESS_UNFILLED_SQL
)


def audit_run_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """Write both reports partitioned by fiscal year and return the number of findings per year."""
    books = Books(spark, folder)
    return resumable.run(spark, books.gl, books.tb, books.new_output())


AUDIT_RUN_RESUMABLE_SQL = f"""
with {sql.ENTRIES_CTE}, findings as (
    select fiscal_year, count(*) as lines, 0 as accounts, false as fails
    from lines where gl_journal_id is not null and isfinite(gl_local_amount) and {_NON_ZERO}
    group by fiscal_year, gl_journal_id having abs(sum(amount)) >= 0.005
    union all
    select fiscal_year, 0, 1, abs(sum(opening + amount - ending)) >= 0.005
    from entries group by {sql.KEY}
)
select fiscal_year, sum(lines)::bigint as unbalanced_lines, sum(accounts)::bigint as account_count,
    count(*) filter (fails) as failing_accounts
from findings group by all"""


def _write_unbalanced_report(books: Books, variant: audit.AuditConfig) -> DataFrame:
    ledger = variant.read(books.spark, books.gl, schemas.LEDGER_SCHEMA)
    return audit.write_unbalanced(
        ledger, books.new_output(audit.UNBALANCED), variant.rule
    )


def _write_completeness_report(books: Books, variant: audit.AuditConfig) -> DataFrame:
    ledger = variant.read(books.spark, books.gl, schemas.LEDGER_SCHEMA)
    balance = variant.read(books.spark, books.tb, schemas.BALANCE_SCHEMA)
    output_path = books.new_output(audit.COMPLETENESS)
    return audit.write_completeness(
        ledger, balance, output_path, variant.reconciliation
    )


def _run_audit(books: Books, variant: audit.AuditConfig) -> DataFrame:
    return audit.run(
        books.spark, books.gl, books.tb, books.new_output(), variant
    ).summary()
