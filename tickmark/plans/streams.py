"""Plans that run the streaming jobs over all currently available files."""

from pyspark.sql import DataFrame, SparkSession

from tickmark import session
from tickmark.plans import reports, sql
from tickmark.plans.books import Books
from tickmark.sources.schemas import LINE_KEY, AMOUNT
from tickmark.streaming import feed, ledger, monitors
from tickmark.streaming.running import SHUFFLE_PARTITIONS_KEY, Arrivals

_INSERTS = f"""inserts as (
    select distinct *, {sql.exact_amount("gl_local_amount")} as amount
    from ledger_feed where change_type = 'I'
)"""


def stream_unbalanced_journals(spark: SparkSession, folder: str) -> DataFrame:
    """The list of unbalanced journals that is kept current while ledger files arrive."""
    books = Books(spark, folder)
    return ledger.unbalanced_journals(spark, _ledger_source(books), books.new_output())


STREAM_UNBALANCED_JOURNALS_SQL = reports.UNBALANCED_JOURNALS_SQL


def stream_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incoming ledger files against the static trial balance."""
    books = Books(spark, folder)
    return ledger.completeness(
        spark, _ledger_source(books), books.tb, books.new_output()
    )


STREAM_COMPLETENESS_SQL = f"""
with {sql.ENTRIES_CTE}
select {sql.KEY}, {sql.FIGURES} from entries where {sql.KEY_NOT_NULL} group by all"""


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each change in the feed exactly once and return it with its validation outcome."""
    books = Books(spark, folder)
    ingested_df = feed.ingest(spark, _feed_source(books), books.new_output())
    return ingested_df.select(
        "change_id", "change_day", "change_type", *LINE_KEY, AMOUNT, "outcome"
    )


STREAM_FEED_INGEST_SQL = """
select distinct change_id, changed_at::date as change_day, change_type, gl_journal_id,
    gl_line_number, gl_local_amount,
    case when coalesce(change_type, '') not in ('I', 'U', 'D') then 'bad_type'
        when gl_journal_id || gl_line_number is null then 'no_address'
        when change_type != 'D' and not coalesce(isfinite(gl_local_amount), false) then 'bad_amount'
        else 'accepted' end as outcome
from ledger_feed"""


def stream_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changes, which may arrive out of order, into the stored ledger and return it."""
    books = Books(spark, folder)
    return feed.upsert_ledger(spark, books.gl, _feed_source(books), books.new_output())


STREAM_LEDGER_UPSERT_SQL = f"with {sql.UPDATED_LEDGER_CTE} select * from updated"


def stream_posting_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly debit and credit totals per unit, counting late arrivals separately."""
    books = Books(spark, folder)
    return monitors.posting_windows(spark, _feed_source(books), books.new_output())


STREAM_POSTING_WINDOWS_SQL = f"""
with {_INSERTS}, timed as (
    select *, received_at > changed_at + interval 24 hours as is_late from inserts
)
select gl_business_unit_code as business_unit_code, date_trunc('hour', changed_at) as window_start,
    count(*) filter (not is_late) as line_count, count(*) filter (is_late) as late_count,
    sum(if(is_late, 0, greatest(amount, 0)))::double as debit_total,
    sum(if(is_late, 0, least(amount, 0)))::double as credit_total
from timed group by all"""


def stream_overdue_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for feed journals that were unbalanced an hour after their first line."""
    books = Books(spark, folder)
    return monitors.overdue_journals(spark, _feed_source(books), books.new_output())


STREAM_OVERDUE_JOURNALS_SQL = f"""
with {_INSERTS}, opened as (
    select *, min(received_at) over (partition by gl_journal_id) as opened_at
    from inserts where gl_journal_id is not null
)
select gl_journal_id, opened_at,
    (sum(amount) filter (received_at <= opened_at + interval 1 hour))::double as total_at_deadline,
    sum(amount)::double as final_total, abs(sum(amount)) < 0.005 as resolved
from opened group by all having abs(total_at_deadline) >= 0.005"""


def _ledger_source(books: Books) -> Arrivals:
    return _available_now_source(books.spark, books.gl)


def _feed_source(books: Books) -> Arrivals:
    return _available_now_source(books.spark, books.path("ledger_feed"))


def _available_now_source(spark: SparkSession, path: str) -> Arrivals:
    """Build a source with state sized for the current input, as these streams are never resumed."""
    return Arrivals(
        path,
        state_partitions=int(
            session.derive_shuffle_config(spark, [path])[SHUFFLE_PARTITIONS_KEY]
        ),
    )
