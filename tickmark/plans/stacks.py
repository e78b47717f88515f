"""Plans that replicate one year of accounting data across 25 fiscal years and audit the result."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.jobs import stack
from tickmark.operators import stacking
from tickmark.plans import sql
from tickmark.plans.books import Books
from tickmark.sources import readers
from tickmark.sources.writers import write_dataset

COPIES = 25

_YEARS = f"(select printf('%04d', range) as new_year from range({COPIES}))"


def stack_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the base ledger replicated per fiscal year, with regenerated journal IDs."""
    books = Books(spark, folder)
    base_df = readers.read_ledger(spark, books.path("base_ledger"))
    return write_dataset(
        stacking.stack_ledger(base_df, COPIES), books.new_output(stack.LEDGER_FILE)
    )


STACK_GL_SQL = f"""
select base_ledger.* replace (new_year as gl_fiscal_year,
    gl_business_unit_code || '-' || gl_doc_number || '-' || new_year as gl_journal_id)
from base_ledger, {_YEARS}"""


def stack_tb(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the base trial balance replicated per fiscal year."""
    books = Books(spark, folder)
    base_df = readers.read_balance(spark, books.path("base_balance"))
    return write_dataset(
        stacking.stack_balance(base_df, COPIES), books.new_output(stack.BALANCE_FILE)
    )


STACK_TB_SQL = f"""
select base_balance.* replace (new_year as tb_fiscal_year) from base_balance, {_YEARS}"""

_STACKED = f"""lines as ({sql.select_lines(f"({STACK_GL_SQL})")}),
balances as ({sql.select_balances(f"({STACK_TB_SQL})")})"""


def stack_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate and write both base tables, and return control totals per table and year."""
    return stack.run(spark, *_get_paths(Books(spark, folder)), COPIES).summary()


STACK_RUN_SQL = f"""
with {_STACKED}
select 'gl' as dataset, fiscal_year, count(*) as row_count,
    count(distinct gl_journal_id) as key_count, sum(abs(amount))::double as absolute_total
from lines group by all
union all
select 'tb', fiscal_year, count(*), count(distinct [business_unit_code, account_number]),
    sum(abs(ending))::double
from balances group by all"""


def stack_then_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate both base tables, write both audit reports on them, and count findings per year."""
    return stack.run_with_audit(spark, *_get_paths(Books(spark, folder)), COPIES)


STACK_THEN_AUDIT_SQL = f"""
with {_STACKED}, sides as (
    select {sql.KEY}, 'ledger' as side, if(isnan(sum(rest)), 0, sum(amount)) as amount,
        if(isnan(sum(rest)), 0, sum(rest)) as rest
    from lines group by all
    union all
    select {sql.KEY}, 'balance', if(isnan(sum(opening_rest)), 0, sum(opening)),
        if(isnan(sum(opening_rest)), 0, sum(opening_rest))
    from balances group by all
    union all
    select {sql.KEY}, 'balance', if(isnan(sum(ending_rest)), 0, -sum(ending)),
        if(isnan(sum(ending_rest)), 0, -sum(ending_rest))
    from balances group by all
), findings as (
    select fiscal_year, count(*) as lines, 0 as accounts, false as fails
    from lines where gl_journal_id is not null and gl_local_amount != 0
    group by fiscal_year, gl_journal_id having abs(sum(amount)::double + sum(rest)) >= 0.005
    union all
    select fiscal_year, 0, 1, abs(sum(amount)::double + sum(rest)) >= 0.005
    from sides group by {sql.KEY}, if({sql.KEY_NOT_NULL}, 'both', side)
)
select fiscal_year, sum(lines)::bigint as unbalanced_lines, sum(accounts)::bigint as account_rows,
    count(*) filter (fails) as failing_accounts
from findings group by all"""


def _get_paths(books: Books) -> tuple[str, str, str]:
    return books.path("base_ledger"), books.path("base_balance"), books.new_output()
