"""Queries for ingestion: data quality checks, table loads, and change feed processing."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.jobs import loading, updating
from tickmark.operators import changes, quality
from tickmark.plans import sql
from tickmark.plans.books import Books
from tickmark.sources import readers, schemas

EXPECTED_SCHEMAS = {
    "general_ledger": schemas.LEDGER_SCHEMA,
    "trial_balance": schemas.BALANCE_SCHEMA,
    "base_ledger": schemas.LEDGER_SCHEMA,
    "base_balance": schemas.BALANCE_SCHEMA,
    "legacy_ledger": schemas.LEDGER_SCHEMA,
}


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source table with the ledger or balance schema, column by column."""
    books = Books(spark, folder)
    tables = {
        name: (books.path(name), schema) for name, schema in EXPECTED_SCHEMAS.items()
    }
    return loading.check_schemas(spark, tables)


def validate_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger, requiring an exact match with the ledger schema."""
    return readers.read_ledger(spark, Books(spark, folder).gl)


VALIDATE_GL_SQL = "select * from general_ledger"


def validate_tb(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trial balance, requiring an exact match with the balance schema."""
    return readers.read_balance(spark, Books(spark, folder).tb)


VALIDATE_TB_SQL = "select * from trial_balance"


def ledger_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize debits, credits, journals, and lines the reports would drop, per unit and year."""
    return quality.compute_control_totals(Books(spark, folder).ledger())


LEDGER_CONTROL_TOTALS_SQL = f"""
with {sql.LINES_CTE}
select business_unit_code, fiscal_year, count(*) as line_count,
    count(*) filter (gl_local_amount is null) as null_lines,
    count(*) filter (gl_local_amount = 0) as zero_lines,
    count(*) filter (gl_local_amount != 0 and abs(gl_local_amount) <= 0.00001) as tiny_lines,
    count(*) filter (not isfinite(gl_local_amount)) as nonfinite_lines,
    count(distinct gl_journal_id) as journal_count,
    sum(greatest(amount, 0))::double as debit_total, sum(least(amount, 0))::double as credit_total
from lines group by all"""


def journal_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored journal ids that are missing or don't match the unit, document and year."""
    return quality.find_id_mismatches(Books(spark, folder).ledger())


JOURNAL_ID_MISMATCHES_SQL = f"""
with {sql.LINES_CTE}, ids as (
    select gl_journal_id as stored_id, amount,
        business_unit_code || '-' || gl_doc_number || '-' || fiscal_year as expected_id
    from lines
)
select stored_id, expected_id,
    case when expected_id is null then 'unbuildable' when stored_id is null then 'missing'
        else 'different' end as problem,
    count(*) as line_count, sum(amount)::double as total
from ids where not coalesce(stored_id = expected_id, false) group by all"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate journal lines in the export and the excess amount they add."""
    return quality.repeated_lines(Books(spark, folder).ledger())


REPEATED_LINES_SQL = f"""
with {sql.LINES_CTE}, exported as (
    select gl_journal_id, gl_line_number, count(*) as copies, sum(amount) as total
    from lines group by all
), different as (
    select gl_journal_id, gl_line_number, count(*) as versions, sum(amount) as total
    from (select distinct * from lines) group by all
)
select gl_journal_id, gl_line_number, copies, versions,
    (exported.total - different.total)::double as excess_amount
from exported join different using (gl_journal_id, gl_line_number) where copies > 1"""


def document_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return document number gaps per unit and year, which may indicate missing journals."""
    return quality.find_numbering_gaps(Books(spark, folder).ledger())


DOCUMENT_NUMBER_GAPS_SQL = f"""
with {sql.LINES_CTE}, numbers as (
    select distinct business_unit_code, fiscal_year, try_cast(gl_doc_number as bigint) as number
    from lines
    where business_unit_code || fiscal_year is not null
        and regexp_full_match(gl_doc_number, '[0-9]{{1,18}}')
), steps as (
    select *,
        lag(number) over (partition by business_unit_code, fiscal_year order by number) as prior
    from numbers
)
select business_unit_code, fiscal_year, prior + 1 as first_missing, number - 1 as last_missing,
    number - prior - 1 as missing_count
from steps where number - prior > 1"""


def ledger_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid ledger lines and return the quarantined ones with their rejection reasons."""
    books = Books(spark, folder)
    chart_path = books.path("chart_of_accounts")
    return loading.quarantine(
        spark, books.gl, chart_path, books.new_output()
    ).quarantined


LEDGER_QUARANTINE_SQL = f"""
with {sql.LINES_CTE}, judged as (
    select {sql.LEDGER_COLUMNS}, case
        when list_contains(list_transform([{sql.KEY}, gl_journal_id, gl_line_number],
            lambda text: trim(coalesce(text, ''), ' ')), '') then 'missing_key'
        when not coalesce(isfinite(gl_local_amount), false) then 'bad_amount'
        when day is null then 'bad_date'
        when account_number not in (select account_number from chart_of_accounts)
            then 'unknown_account' end as reason
    from lines
)
select * from judged where reason is not null"""


def legacy_ledger_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the legacy export, conformed to the ledger schema."""
    books = Books(spark, folder)
    return loading.conform(spark, books.path("legacy_ledger"), books.new_output())


LEGACY_LEDGER_CONFORM_SQL = """
select gl_business_unit_code, gl_doc_number, gl_fiscal_year::varchar as gl_fiscal_year,
    gl_line_number::varchar as gl_line_number, gl_effective_date::varchar as gl_effective_date,
    gl_account_number, gl_local_amount::varchar::double as gl_local_amount,
    gl_business_unit_code || '-' || gl_doc_number || '-' || gl_fiscal_year as gl_journal_id
from legacy_ledger"""


def ledger_sorted_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the ledger as evenly sized files sorted by journal, and return it."""
    books = Books(spark, folder)
    return loading.rewrite(spark, books.gl, books.new_output())


LEDGER_SORTED_REWRITE_SQL = "select * from general_ledger"


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ledger with the change feed's inserts, updates and deletes merged in."""
    books = Books(spark, folder)
    return updating.upsert_ledger(
        spark, books.gl, books.path("ledger_feed"), books.new_output()
    )


LEDGER_UPSERT_SQL = (
    f"with {sql.UPDATED_LEDGER_CTE} select {sql.LEDGER_COLUMNS} from updated"
)


def completeness_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the completeness report, apply the change feed to it, and return changed accounts."""
    books = Books(spark, folder)
    feed_path = books.path("ledger_feed")
    return updating.refresh_completeness(
        spark, books.gl, books.tb, feed_path, books.new_output()
    )


COMPLETENESS_REFRESH_SQL = f"""
with {sql.ENTRIES_CTE}, {sql.UPDATED_LEDGER_CTE}, both_times as (
    select {sql.KEY}, opening + amount - ending as earlier, opening - ending as later from entries
    union all
    select {sql.KEY}, 0, amount from new_lines
)
select {sql.KEY}, sum(earlier)::double as old_difference, sum(later)::double as new_difference
from both_times where {sql.KEY_NOT_NULL} group by all having sum(earlier) != sum(later)"""


def unbalanced_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return journals that become balanced or unbalanced when the change feed is applied."""
    books = Books(spark, folder)
    return changes.find_status_changes(books.ledger(), books.feed())


UNBALANCED_STATUS_CHANGES_SQL = f"""
with {sql.LINES_CTE}, {sql.UPDATED_LEDGER_CTE}, both_times as (
    select gl_journal_id, amount as earlier, 0 as later from lines
    union all
    select gl_journal_id, 0, amount from new_lines
)
select gl_journal_id, sum(earlier)::double as old_total, sum(later)::double as new_total,
    if(abs(sum(earlier)) >= 0.005, 'repaired', 'broken') as status
from both_times where gl_journal_id is not null group by all
having (abs(sum(earlier)) >= 0.005) != (abs(sum(later)) >= 0.005)"""


def ledger_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return SCD Type 2 line history, with each version's start and end change ids."""
    books = Books(spark, folder)
    return updating.line_history(
        spark, books.gl, books.path("ledger_feed"), books.new_output()
    )


LEDGER_LINE_HISTORY_SQL = f"""
with usable as (
    select distinct * from ledger_feed
    where change_type in ('I', 'U', 'D') and gl_journal_id || gl_line_number is not null
), versions as (
    select *, null::bigint as from_change_id, null::timestamp as valid_from from general_ledger
    union all
    select {sql.LEDGER_COLUMNS}, change_id, changed_at from usable where change_type != 'D'
), ended as (
    select *, (
        select min(change_id) from usable
        where gl_journal_id = versions.gl_journal_id and gl_line_number = versions.gl_line_number
            and coalesce(change_id > from_change_id, true)) as to_change_id
    from versions
)
select ended.*, changed_at as valid_to from ended left join usable on to_change_id = change_id"""
