"""Queries for reconciliation exceptions, balances over time, and hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.jobs import extracts
from tickmark.operators import accounts, aging, explaining, hierarchy
from tickmark.plans import sql
from tickmark.plans.books import Books

_COUNTED = f"""{sql.ENTRIES_CTE}, {sql.JOURNALS_CTE}, counted as (
    select {sql.KEY}, {sql.FIGURES},
        case when bool_and(is_line) then 'ledger_only' when bool_or(is_line) then 'mismatch'
            else 'balance_only' end as status,
        count(*) filter (is_line) as line_count,
        count(*) filter (gl_journal_id in (select gl_journal_id from unbalanced))
            as unbalanced_line_count
    from entries where {sql.KEY_NOT_NULL} group by all
)"""


def _transitive_closure_sql(tree: str, node_col: str, parent_col: str) -> str:
    return f"""covers (top, member) as (
    select {node_col}, {node_col} from {tree}
    union
    select top, {node_col} from covers join {tree} on {parent_col} = member
)"""


def completeness_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that fail to reconcile, why, and their lines in unbalanced journals."""
    books = Books(spark, folder)
    return accounts.find_exceptions(books.ledger(), books.balance())


COMPLETENESS_EXCEPTIONS_SQL = f"""
with {_COUNTED}
select * from counted where abs(difference) >= 0.005"""


def completeness_exception_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ledger lines of every unreconciled account as audit evidence."""
    books = Books(spark, folder)
    return extracts.exception_lines(spark, books.gl, books.tb, books.new_output())


COMPLETENESS_EXCEPTION_LINES_SQL = f"""
with {sql.UNRECONCILED_CTE}
select {sql.LEDGER_COLUMNS}, difference::double as difference
from lines join failing using ({sql.KEY})"""


def completeness_cleaned_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile accounts after trimming and uppercasing the join keys."""
    books = Books(spark, folder)
    return accounts.reconcile_normalized_keys(books.ledger(), books.balance())


COMPLETENESS_CLEANED_KEYS_SQL = f"""
with {sql.ENTRIES_CTE}, cleaned as (
    select * exclude ({sql.KEY}), [{sql.KEY}] as spelling, list_transform(spelling, lambda text:
        translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) as key
    from entries where {sql.KEY_NOT_NULL}
)
select key[1] as business_unit_code, key[2] as fiscal_year, key[3] as account_number, {sql.FIGURES},
    count(distinct spelling) as spellings
from cleaned where not list_contains(key, '') group by all"""


def offsetting_account_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return account pairs with offsetting differences, e.g. from posting to the wrong account."""
    books = Books(spark, folder)
    return accounts.find_offsetting_differences(books.ledger(), books.balance())


OFFSETTING_ACCOUNT_DIFFERENCES_SQL = f"""
with {sql.UNRECONCILED_CTE}, numbered as (
    select *, round(abs(difference), 2) as cents, row_number() over (
        partition by business_unit_code, fiscal_year, round(difference, 2)
        order by account_number) as k
    from failing
)
select business_unit_code, fiscal_year, high.account_number as over_account,
    low.account_number as under_account, cents::double as amount
from numbered high join numbered low using (business_unit_code, fiscal_year, cents, k)
where high.difference > 0 and low.difference < 0"""


def difference_explaining_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return a small subset of each unreconciled account's lines that sums to its difference."""
    books = Books(spark, folder)
    return explaining.find_explaining_lines(books.ledger(), books.balance())


def audit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize both reports' findings per unit and year, with subtotals and a grand total."""
    books = Books(spark, folder)
    return accounts.build_scorecard(books.ledger(), books.balance())


AUDIT_SCORECARD_SQL = f"""
with {_COUNTED}
select case grouping(business_unit_code, fiscal_year) when 0 then 'unit_year' when 1 then 'unit'
        else 'all' end as summary_level,
    business_unit_code, fiscal_year, count(*) as account_count,
    count(*) filter (abs(difference) >= 0.005) as failing_accounts,
    coalesce(sum(abs(difference)) filter (abs(difference) >= 0.005), 0) as absolute_difference,
    coalesce(sum(line_count), 0)::bigint as line_count,
    coalesce(sum(unbalanced_line_count), 0)::bigint as unbalanced_line_count
from counted group by rollup (business_unit_code, fiscal_year)"""


def trial_balance_footing(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether opening, activity and ending totals each net to zero per unit and year."""
    books = Books(spark, folder)
    return accounts.check_footing(books.ledger(), books.balance())


TRIAL_BALANCE_FOOTING_SQL = f"""
with {sql.ENTRIES_CTE}
select business_unit_code, fiscal_year, sum(opening)::double as opening_total,
    sum(amount)::double as activity_total, sum(ending)::double as ending_total,
    abs(sum(opening)) < 0.005 as opening_ok, abs(sum(amount)) < 0.005 as activity_ok,
    abs(sum(ending)) < 0.005 as ending_ok
from entries group by all"""


def balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return asset and liability accounts whose opening and prior-year ending balances differ."""
    books = Books(spark, folder)
    return accounts.find_rollforward_gaps(books.balance(), books.chart())


BALANCE_ROLLFORWARD_SQL = f"""
with {sql.BALANCES_CTE}, carried as (
    select *, try_cast(fiscal_year as int) as year
    from balances join chart_of_accounts using (account_number)
    where account_type in ('asset', 'liability') and regexp_full_match(fiscal_year, '[0-9]{{4}}')
), tested as (
    select business_unit_code, year from carried
    intersect
    select business_unit_code, year + 1 from carried
), sides as (
    select business_unit_code, year, account_number, 0 as ending, opening from carried
    union all
    select business_unit_code, year + 1, account_number, ending, 0 from carried
)
select business_unit_code, printf('%04d', year) as fiscal_year, account_number,
    sum(ending)::double as prior_ending, sum(opening)::double as opening_balance,
    sum(opening - ending)::double as gap
from sides semi join tested using (business_unit_code, year)
group by all having abs(sum(opening - ending)) >= 0.005"""


def monthly_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's monthly running balance, starting from its opening balance."""
    books = Books(spark, folder)
    return accounts.compute_monthly_balances(books.ledger(), books.balance())


MONTHLY_ACCOUNT_BALANCES_SQL = f"""
with {sql.LINES_CTE}, {sql.BALANCES_CTE}, months as (
    select {sql.KEY}, gl_effective_date[:7] as posting_month, sum(greatest(amount, 0)) as plus,
        sum(least(amount, 0)) as minus
    from lines where {sql.KEY_NOT_NULL} and day is not null group by all
), openings as (
    select {sql.KEY}, sum(opening) as opening from balances group by all
)
select {sql.KEY}, posting_month, plus::double as debits, minus::double as credits,
    (coalesce(opening, 0) + sum(plus + minus) over (partition by {sql.KEY} order by posting_month))
        ::double as closing_balance
from months left join openings using ({sql.KEY})"""


def account_tree_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the reconciliation up the chart of accounts to each financial statement heading."""
    books = Books(spark, folder)
    return hierarchy.roll_up_chart(books.ledger(), books.balance(), books.chart())


ACCOUNT_TREE_COMPLETENESS_SQL = f"""
with recursive {sql.ENTRIES_CTE},
{_transitive_closure_sql("chart_of_accounts", "account_number", "parent_account_number")}
select top as account_number, fiscal_year, {sql.FIGURES}
from entries join covers on member = account_number where fiscal_year is not null group by all"""


def unit_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consolidated reconciliation of each business unit and all its subsidiaries."""
    books = Books(spark, folder)
    return hierarchy.consolidate(books.ledger(), books.balance(), books.units())


UNIT_CONSOLIDATION_SQL = f"""
with recursive {sql.ENTRIES_CTE},
{_transitive_closure_sql("business_units", "business_unit_code", "parent_unit_code")}
select top as business_unit_code, fiscal_year, account_number, count(distinct member) as unit_count,
    {sql.FIGURES}
from entries join covers on member = business_unit_code where {sql.KEY_NOT_NULL} group by all"""


def balance_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each year-end asset and liability balance by the age of its open postings."""
    books = Books(spark, folder)
    return aging.compute_balance_aging(books.ledger(), books.balance(), books.chart())


BALANCE_AGING_SQL = f"""
with {sql.ENTRIES_CTE}, open_accounts as (
    select {sql.KEY}, sum(opening + amount) as balance
    from entries join chart_of_accounts using (account_number)
    where {sql.KEY_NOT_NULL} and regexp_full_match(fiscal_year, '[0-9]{{4}}')
        and account_type in ('asset', 'liability')
    group by all having abs(balance) >= 0.005
), allotted as (
    select {sql.KEY}, try_cast(fiscal_year || '-12-31' as date) - day as age,
        sign(balance) * greatest(0, least(abs(amount), abs(balance) + abs(amount) - sum(abs(amount))
            over (partition by {sql.KEY} order by day desc rows unbounded preceding))) as part
    from lines join open_accounts using ({sql.KEY})
    where day is not null and sign(amount) = sign(balance)
)
select {sql.KEY}, balance::double as balance,
    sum(if(age <= 30, part, 0))::double as days_0_30,
    sum(if(age between 31 and 60, part, 0))::double as days_31_60,
    sum(if(age between 61 and 90, part, 0))::double as days_61_90,
    sum(if(age > 90, part, 0))::double as days_over_90,
    (open_accounts.balance - coalesce(sum(part), 0))::double as undated
from open_accounts left join allotted using ({sql.KEY})
group by {sql.KEY}, open_accounts.balance"""
