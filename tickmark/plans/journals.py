"""Working through the unbalanced journals, and finding those that repeat or reverse others."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.jobs import extracts
from tickmark.operators import duplicates, imbalances, linking, similarity
from tickmark.plans import sql
from tickmark.plans.books import Books

_TRIPLES = f"""{sql.LINES_CTE}, triples as (
    select gl_journal_id, day, amount != 0 as counts,
        to_json([business_unit_code, account_number, amount::varchar])::varchar as triple,
        to_json([business_unit_code, account_number, (-amount)::varchar])::varchar as negated
    from lines where gl_journal_id is not null
)"""


def unbalanced_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return journals on which the three definitions of "unbalanced" disagree."""
    return imbalances.find_rule_disagreements(Books(spark, folder).ledger())


UNBALANCED_RULE_DISAGREEMENTS_SQL = f"""
with {sql.LINES_CTE}, totals as (
    select gl_journal_id, sum(amount) as every,
        sum(if(abs(gl_local_amount) > 0.00001, amount, 0)) as above_noise
    from lines where gl_journal_id is not null group by all
)
select gl_journal_id, every::double as total, above_noise::double as epsilon_total,
    abs(every) >= 0.005 as by_cents, abs(every) > 0.005 as by_half_even,
    abs(above_noise) > 0.00001 as by_epsilon
from totals where by_cents != by_half_even or by_cents != by_epsilon"""


def top_unbalanced_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest imbalances per unit and year for review."""
    return imbalances.largest(Books(spark, folder).ledger())


TOP_UNBALANCED_JOURNALS_SQL = f"""
with {sql.LINES_CTE}, {sql.JOURNALS_CTE}
select business_unit_code, fiscal_year,
    row_number() over (unit_year order by abs(total) desc, gl_journal_id)::int as imbalance_rank,
    gl_journal_id, total::double as total,
    abs(total)::double / (sum(abs(total)) over unit_year)::double as imbalance_share
from unbalanced window unit_year as (partition by business_unit_code, fiscal_year)
qualify imbalance_rank <= 5"""


def unbalanced_suspect_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return individual lines whose removal or sign flip would balance their journal."""
    return imbalances.find_suspect_lines(Books(spark, folder).ledger())


UNBALANCED_SUSPECT_LINES_SQL = f"""
with {sql.LINES_CTE}, {sql.JOURNALS_CTE}
select {sql.LINE_COLUMNS}, total::double as journal_total,
    case when abs(total - amount) < 0.005 then 'remove'
        when abs(total - amount - amount) < 0.005 then 'flip_sign' end as remedy
from lines join unbalanced using (gl_journal_id) where remedy is not null"""


def offsetting_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return journal pairs with offsetting imbalances, e.g. one entry split over two documents."""
    return imbalances.find_offsetting_journals(Books(spark, folder).ledger())


OFFSETTING_JOURNALS_SQL = f"""
with {sql.LINES_CTE}, {sql.JOURNALS_CTE}, numbered as (
    select *, round(abs(total), 2) as cents, row_number() over (
        partition by business_unit_code, fiscal_year, round(total, 2) order by gl_journal_id) as k
    from unbalanced
)
select business_unit_code, fiscal_year, debit.gl_journal_id as debit_journal_id,
    credit.gl_journal_id as credit_journal_id, cents::double as amount
from numbered debit join numbered credit using (business_unit_code, fiscal_year, cents, k)
where debit.total > 0 and credit.total < 0"""


def unbalanced_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return journals that balance overall but not in each month, distorting monthly closes."""
    return imbalances.find_monthly_imbalances(Books(spark, folder).ledger())


UNBALANCED_BY_MONTH_SQL = f"""
with {sql.LINES_CTE}, {sql.JOURNALS_CTE}
select gl_journal_id, if(day is null, 'unknown', gl_effective_date[:7]) as posting_month,
    count(*) as line_count, sum(amount)::double as month_total
from lines anti join unbalanced using (gl_journal_id) where gl_journal_id is not null
group by all having abs(sum(amount)) >= 0.005"""


def suspense_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a balancing line on the clearing account for each unbalanced journal."""
    books = Books(spark, folder)
    return extracts.corrections(spark, books.gl, books.new_output())


SUSPENSE_CORRECTIONS_SQL = f"""
with {sql.LINES_CTE}
select min(business_unit_code) as gl_business_unit_code, min(gl_doc_number) as gl_doc_number,
    min(fiscal_year) as gl_fiscal_year, 'ADJ' as gl_line_number,
    max(gl_effective_date) filter (day is not null) as gl_effective_date,
    '190000' as gl_account_number, -sum(amount)::double as gl_local_amount, gl_journal_id
from lines where gl_journal_id is not null
group by gl_journal_id having abs(sum(amount)) >= 0.005"""


def linked_exception_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The unbalanced journals in groups that are connected through failing accounts."""
    books = Books(spark, folder)
    return linking.find_exception_groups(books.ledger(), books.balance())


LINKED_EXCEPTION_GROUPS_SQL = f"""
with recursive {sql.UNRECONCILED_CTE}, {sql.JOURNALS_CTE}, links as (
    select distinct gl_journal_id, [{sql.KEY}] as account
    from lines semi join unbalanced using (gl_journal_id) semi join failing using ({sql.KEY})
), reach (gl_journal_id, other) as (
    select gl_journal_id, gl_journal_id from unbalanced
    union
    select reach.gl_journal_id, far.gl_journal_id
    from reach join links near on near.gl_journal_id = other join links far using (account)
), grouped as (
    select gl_journal_id, min(other) as group_id, count(*) as journal_count from reach group by all
), sizes as (
    select group_id, count(distinct account) as account_count
    from grouped left join links using (gl_journal_id) group by all
)
select gl_journal_id, group_id, journal_count, account_count
from grouped join sizes using (group_id)"""


def duplicate_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate entries posted under different journal ids."""
    return duplicates.find_duplicate_journals(Books(spark, folder).ledger())


DUPLICATE_JOURNALS_SQL = f"""
with {_TRIPLES}, contents as (
    select gl_journal_id, list(triple order by triple) as content, count(*) as line_count
    from triples where counts group by all having count(*) > 1
)
select gl_journal_id, min(gl_journal_id) over alike as group_id, count(*) over alike as group_size,
    line_count
from contents window alike as (partition by content) qualify group_size > 1"""


def reversed_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return journals paired with their exact reversals, and the number of days between them."""
    return duplicates.find_reversed_journals(Books(spark, folder).ledger())


REVERSED_JOURNALS_SQL = f"""
with {_TRIPLES}, contents as (
    select gl_journal_id as id, min(day) as day,
        list(triple order by triple) filter (counts) as content,
        list(negated order by negated) filter (counts) as mirror
    from triples group by all
), numbered as (
    select *, row_number() over (partition by content order by day, id) as k
    from contents where day is not null and content != mirror
)
select earlier.id as journal_id, later.id as reversal_id,
    (later.day - earlier.day)::int as days_apart
from numbered earlier join numbered later on earlier.mirror = later.content and earlier.k = later.k
where (earlier.day, earlier.id) < (later.day, later.id)"""


def near_duplicate_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all journal pairs with 5 or more distinct lines each and Jaccard similarity >= 0.7."""
    return similarity.find_near_duplicates(Books(spark, folder).ledger())


NEAR_DUPLICATE_JOURNALS_SQL = f"""
with {_TRIPLES}, members as (
    select gl_journal_id as id, triple, count(*) over (partition by gl_journal_id) as size
    from (select distinct gl_journal_id, triple from triples where counts) qualify size >= 5
)
select a.id as journal_id_a, b.id as journal_id_b,
    count(*) / (a.size + b.size - count(*)) as similarity
from members a join members b on a.triple = b.triple and a.id < b.id
group by a.id, b.id, a.size, b.size having count(*) * 10 >= (a.size + b.size - count(*)) * 7"""


def journal_entry_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standard journal entry tests' selection and return the journals with flags."""
    books = Books(spark, folder)
    chart_path = books.path("chart_of_accounts")
    return extracts.journal_entry_tests(spark, books.gl, chart_path, books.new_output())


JOURNAL_ENTRY_TESTS_SQL = f"""
with {sql.LINES_CTE}, used as (
    select *, count(distinct gl_journal_id) over (partition by business_unit_code, account_number)
        as users
    from lines left join chart_of_accounts using (account_number) where gl_journal_id is not null
)
select gl_journal_id, count(*) as line_count, sum(greatest(amount, 0))::double as debit_total,
    count(*) filter (isodow(day) > 5) > 0 as on_weekend,
    count(*) filter (regexp_full_match(fiscal_year, '[0-9]{{4}}')
        and day >= try_cast(fiscal_year || '-12-29' as date)) > 0 as at_year_end,
    count(*) filter (amount != 0 and amount % 1000 = 0) > 0 as round_amount,
    count(business_unit_code || account_number) filter (users = 1) > 0 as one_off_account,
    count(*) filter (amount > 0 and account_type = 'revenue') > 0 as revenue_debit
from used group by all
having on_weekend or at_year_end or round_amount or one_off_account or revenue_debit"""
